"""Document fingerprints for finding the paragraphs that differ between two versions.

A fingerprint is an invertible Bloom lookup table (IBLT; Goodrich and Mitzenmacher, 2011) of the
text's paragraph digests. Each digest is added to three cells. Subtracting two sketches cancels all
shared paragraphs, and the rest are decoded by peeling pure cells, which hold a single digest
(Eppstein et al., 2011). If too many differ, decoding fails and is retried with larger sketches.

A sketch is stored as an array of its non-empty cells. All operations are row-level Spark SQL
expressions, so comparing texts needs no shuffle and takes O(n log n) time for n paragraphs.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.llm.texts import text_or_empty

# Cells in each of the three subtables. Nearly always enough to decode 20 differing paragraphs.
SKETCH_WIDTH = 16

_N_SUBTABLES = 3
_GROWTH_FACTOR = 4
_MAX_RETRIES = 16
# Each round peels all pure cells. A sketch that needs more rounds is retried at a larger width.
_PEELING_ROUNDS = 12

_CELL_SCHEMA = "struct<cell: bigint, n: bigint, digest: bigint, checksum: bigint>"


def _bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once however often `func` references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def _make_cell(
    cell_index: Column, count: Column, digest: Column, checksum: Column
) -> Column:
    return F.struct(
        cell_index.alias("cell"),
        count.alias("n"),
        digest.alias("digest"),
        checksum.alias("checksum"),
    )


def _checksum(digest: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(digest), 32)


def _make_cell_entries(digest: Column, count: Column, width: Column) -> Column:
    """Build a digest's cell entries, one per subtable."""
    indices = (
        subtable * width + F.pmod(F.xxhash64(digest, width, F.lit(subtable)), width)
        for subtable in range(_N_SUBTABLES)
    )
    return F.array(
        *(_make_cell(index, count, digest, _checksum(digest)) for index in indices)
    )


def _aggregate_cells(entries: Column) -> Column:
    """Aggregate entries by cell: sum counts, XOR digests and checksums, and drop empty cells."""

    def merge(acc: Column, entry: Column) -> Column:
        digest, checksum = (
            acc[name].bitwiseXOR(entry[name]) for name in ("digest", "checksum")
        )
        return _make_cell(entry.cell, acc.n + entry.n, digest, checksum)

    def aggregate_sorted(sorted_entries: Column) -> Column:
        def mark_run_end(entry: Column, index: Column) -> Column:
            return F.when(
                ~entry.cell.eqNullSafe(F.get(sorted_entries, index + 1).cell), index
            )

        def aggregate_runs(run_ends: Column) -> Column:
            def aggregate_run(end: Column, run_index: Column) -> Column:
                indices = F.sequence(
                    F.coalesce(F.get(run_ends, run_index - 1) + 1, F.lit(0)), end
                )
                zero = F.struct(*[F.lit(0)] * 4).cast(_CELL_SCHEMA)
                return F.aggregate(
                    indices, zero, lambda acc, i: merge(acc, F.get(sorted_entries, i))
                )

            return F.transform(run_ends, aggregate_run)

        return _bind(
            F.filter(F.transform(sorted_entries, mark_run_end), F.isnotnull),
            aggregate_runs,
        )

    cells = _bind(F.sort_array(entries), aggregate_sorted)
    return F.filter(
        cells, lambda cell: (cell.n != 0) | (cell.digest != 0) | (cell.checksum != 0)
    )


def paragraph_digests(text: Column) -> Column:
    """Return the `xxhash64` of each distinct paragraph (a trimmed, non-empty line)."""
    lines = F.transform(F.split(text, r"[\r\n]+"), lambda line: F.trim(line))
    return F.array_distinct(
        F.transform(F.array_remove(lines, ""), lambda line: F.xxhash64(line))
    )


def build_sketch(digests: Column, width: Column | int = SKETCH_WIDTH) -> Column:
    """Build an IBLT sketch from an array of distinct digests."""
    count, width = F.lit(1).cast("bigint"), F.lit(width).cast("bigint")
    return _aggregate_cells(
        F.flatten(
            F.transform(
                digests, lambda digest: _make_cell_entries(digest, count, width)
            )
        )
    )


def to_fingerprint(sketch: Column) -> Column:
    """Serialize a sketch, e.g. `[1F:1:9A0C...:77E1...,...]`. Equal texts give equal output."""

    def format_cell(cell: Column) -> Column:
        return F.concat_ws(
            ":", *map(F.hex, (cell.cell, cell.n, cell.digest, cell.checksum))
        )

    return F.concat(
        F.lit("["), F.concat_ws(",", F.transform(sketch, format_cell)), F.lit("]")
    )


def from_fingerprint(fingerprint: Column) -> Column:
    """Parse a stored fingerprint into a sketch, so `difference` can run without the source text."""

    def parse_cell(fields: Column) -> Column:
        return _make_cell(
            *(F.conv(fields[index], 16, -10).cast("bigint") for index in range(4))
        )

    cells = F.regexp_extract_all(fingerprint, F.lit("[0-9A-F:]+"), 0)
    return F.transform(cells, lambda cell: _bind(F.split(cell, ":"), parse_cell))


def difference(old: Column, new: Column, width: Column | int = SKETCH_WIDTH) -> Column:
    """Diff two sketches into sorted `removed` and `added` digests, or null if decoding fails."""
    width = F.lit(width).cast("bigint")

    def make_state(cells: Column, peeled: Column) -> Column:
        return F.struct(cells.alias("cells"), peeled.alias("peeled"))

    def is_pure(cell: Column) -> Column:
        return (F.abs(cell.n) == 1) & (cell.checksum == _checksum(cell.digest))

    def peel(state: Column, _: Column) -> Column:
        def remove_decoded(decoded: Column) -> Column:
            negated = F.flatten(
                F.transform(
                    decoded, lambda x: _make_cell_entries(x.digest, -x.n, width)
                )
            )
            next_state = make_state(
                _aggregate_cells(F.concat(state.cells, negated)),
                F.concat(state.peeled, decoded),
            )
            return F.when(F.size(decoded) > 0, next_state).otherwise(state)

        pure_cells = F.filter(state.cells, is_pure)
        decoded = F.array_distinct(
            F.transform(pure_cells, lambda c: c.dropFields("cell", "checksum"))
        )
        return F.when(
            F.size(state.cells) > 0, _bind(decoded, remove_decoded)
        ).otherwise(state)

    def finalize(state: Column) -> Column:
        def get_digests(sign: int) -> Column:
            return F.sort_array(F.filter(state.peeled, lambda x: x.n == sign).digest)

        changes = F.struct(
            get_digests(1).alias("removed"),
            get_digests(-1).alias("added"),
            width.alias("width"),
        )
        return F.when(F.size(state.cells) == 0, changes)

    diff_cells = _aggregate_cells(
        F.concat(old, F.transform(new, lambda c: c.withField("n", -c.n)))
    )
    initial_state = make_state(diff_cells, F.array()).cast(
        f"struct<cells: array<{_CELL_SCHEMA}>, peeled: array<struct<n: bigint, digest: bigint>>>"
    )
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_PEELING_ROUNDS)), initial_state, peel, finalize
    )


def version(text: Column) -> Column:
    """Return a struct of the text's sketch (`table`) and the `digests` to build larger ones."""
    return _bind(
        paragraph_digests(text),
        lambda digests: F.struct(
            digests.alias("digests"), build_sketch(digests).alias("table")
        ),
    )


def reconcile(old: Column, new: Column) -> Column:
    """Diff two `version` structs, returning `removed`, `added`, the `width` used, and `likeness`.

    `likeness` is the Jaccard similarity of their paragraph sets, or 1 if both are empty.
    """

    def compare(versions: Column) -> Column:
        old, new = versions[0], versions[1]

        def retry(changes: Column, width: Column) -> Column:
            retry_result = difference(
                build_sketch(old.digests, width),
                build_sketch(new.digests, width),
                width,
            )
            return F.coalesce(changes, retry_result)

        def with_similarity(changes: Column) -> Column:
            n_old = F.size(old.digests)
            jaccard = F.try_divide(
                n_old - F.size(changes.removed), n_old + F.size(changes.added)
            )
            return F.coalesce(
                changes.withField("likeness", F.coalesce(jaccard, F.lit(1.0))),
                F.raise_error("No table was large enough to tell two versions apart."),
            )

        first_attempt = difference(old.table, new.table).cast(
            "struct<removed: array<bigint>, added: array<bigint>, width: bigint>"
        )
        widths = F.lit(
            [
                SKETCH_WIDTH * _GROWTH_FACTOR**attempt
                for attempt in range(1, _MAX_RETRIES + 1)
            ]
        )
        return F.aggregate(widths, first_attempt, retry, with_similarity)

    return _bind(F.array(old, new), compare)


def with_fingerprint(docs: DataFrame) -> DataFrame:
    """Add a `fingerprint` column, ignoring blank lines, paragraph order and duplicates."""
    sketch = build_sketch(paragraph_digests(text_or_empty()))
    return docs.withColumn("fingerprint", to_fingerprint(sketch))


def compare_versions(docs: DataFrame, other_cols: Sequence[str]) -> DataFrame:
    """Add `fingerprint`, and compare `text` with the other versions in the same row.

    For each column in `other_cols`, adds `<name>_fingerprint` and `<name>_changes` (see
    `reconcile`). Null versions are treated as empty. Rows are processed independently.
    """
    texts = F.array(*map(text_or_empty, ["text", *other_cols]))
    # Temporarily store the versions in this output column, so that each is computed only once.
    versions = F.col("fingerprint")
    output_cols = {"fingerprint": to_fingerprint(versions[0].table)}
    for i, name in enumerate(other_cols, 1):
        output_cols[f"{name}_fingerprint"] = to_fingerprint(versions[i].table)
        output_cols[f"{name}_changes"] = reconcile(versions[0], versions[i])
    return docs.withColumn("fingerprint", F.transform(texts, version)).withColumns(
        output_cols
    )
