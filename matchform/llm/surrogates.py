"""Pseudonymize PII with keyed, format-preserving surrogates so texts still read naturally.

Each entity maps to one surrogate across the corpus, regardless of formatting. Surrogates are
unique and never equal a real entity in the corpus. Both properties are enforced by checking for
collisions and retrying with a new candidate.
"""

from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.llm.batches import map_texts
from matchform.llm.entities import KINDS, EntityDetector, surrogate
from matchform.llm.texts import sanitize_text
from matchform.operators.skew import salted_lookup_join
from matchform.session import ship_library
from matchform.sources.scratch import materialize

_ENTITY_KEY = ["kind", "value"]
_MENTIONS_SCHEMA = (
    "mentions array<struct<start: int, end: int, kind: string, value: string>>"
)
_SPANS_SCHEMA = "array<struct<start: int, end: int, kind: string>>"

_ATTEMPTS_PER_ROUND = 4
_MAX_ROUNDS = 64


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Assign a unique `surrogate` to each distinct (`kind`, `value`) pair.

    Each round generates a few candidates per entity and selects the first that is neither a real
    value nor already assigned. Collisions are resolved in favour of the entity that sorts first,
    so the result depends only on the key and the set of entities. Raises `RuntimeError` if a
    format runs out of values.
    """
    ship_library(entities.sparkSession)
    pending = distinct_entities = materialize(
        entities.select(_ENTITY_KEY).distinct(), "entities"
    )
    reserved = distinct_entities.select(F.col("value").alias("surrogate"))
    assignments = []
    for first_attempt in range(
        0, _MAX_ROUNDS * _ATTEMPTS_PER_ROUND, _ATTEMPTS_PER_ROUND
    ):
        generate_fn = partial(
            _generate_candidates,
            key,
            range(first_attempt, first_attempt + _ATTEMPTS_PER_ROUND),
        )
        accepted = (
            pending.mapInArrow(
                generate_fn, "kind string, value string, attempt int, surrogate string"
            )
            .join(reserved, "surrogate", "left_anti")
            .groupBy(_ENTITY_KEY)
            .agg(F.min_by("surrogate", "attempt").alias("surrogate"))
            .groupBy("surrogate")
            .agg(F.min(F.struct(_ENTITY_KEY)).alias("entity"))
        )
        assignments.append(
            materialize(accepted.select("entity.*", "surrogate"), "surrogates")
        )
        pending = materialize(
            pending.join(assignments[-1], _ENTITY_KEY, "left_anti"), "entities"
        )
        if pending.isEmpty():
            return reduce(DataFrame.union, assignments)
        reserved = reserved.union(assignments[-1].select("surrogate"))
    raise RuntimeError(
        f"No distinct surrogate is left of the kind {pending.first().kind}."
    )


def replace_entities(
    docs: DataFrame,
    key: bytes,
    detector: EntityDetector = EntityDetector(),
    spans: str | None = "entities",
) -> DataFrame:
    """Replace PII in `text` with surrogates. Anyone with `key` can test guesses of the originals.

    If `spans` is set, that column lists each surrogate's `start`, `end` and `kind` in the new
    text. An existing `n_chars` column is updated. Rows without PII, including those with null
    text, pass through unchanged and are not shuffled. Duplicate rows get identical texts. Rows
    containing PII are materialized to scratch storage.
    """
    if not key:
        raise ValueError("Surrogates need a secret key.")
    rows = docs.select(F.struct("*").alias("row"))
    text = sanitize_text("row.text")
    detected = map_texts(
        rows, partial(_detect_mentions, detector), _MENTIONS_SCHEMA, source=text
    )
    without_pii = detected.filter(F.size("mentions") == 0)
    # The row ids are non-deterministic, but stable once materialized.
    with_ids = detected.withColumn("number", F.monotonically_increasing_id())
    with_pii = materialize(with_ids.filter(F.size("mentions") > 0), "personal")

    mentions = with_pii.select("number", F.inline("mentions"))
    resolved = salted_lookup_join(
        mentions, assign_surrogates(mentions, key), _ENTITY_KEY, spread_by="number"
    )
    edits = F.sort_array(F.collect_list(F.struct("start", "end", "kind", "surrogate")))
    with_edits = with_pii.join(
        resolved.groupBy("number").agg(edits.alias("edits")), "number"
    )
    rewritten = map_texts(
        with_edits,
        _replace_mentions,
        f"text string, spans {_SPANS_SCHEMA}",
        keep=["row"],
        source=F.struct(text.alias("text"), "edits"),
    )

    changed = F.col("row").withField("text", F.col("text"))
    unchanged = F.col("row")
    if "n_chars" in docs.columns:
        changed = changed.withField(
            "n_chars", F.length("text").cast(dict(docs.dtypes)["n_chars"])
        )
    if spans:
        changed = changed.withField(spans, F.col("spans"))
        unchanged = unchanged.withField(spans, F.array().cast(_SPANS_SCHEMA))
    return (
        without_pii.select(unchanged.alias("row"))
        .union(rewritten.select(changed))
        .select("row.*")
    )


def _detect_mentions(detector: EntityDetector, texts: pa.StringArray) -> list[list]:
    has_name_cue = pc.match_substring_regex(texts, detector.name_cue).to_pylist()
    return [list(map(detector.mentions, texts.to_pylist(), has_name_cue))]


def _generate_candidates(
    key: bytes, attempts: range, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        entities = list(
            zip(batch["kind"].to_pylist(), batch["value"].to_pylist(), strict=True)
        )
        for attempt in attempts:
            candidates = pa.array(
                [surrogate(*entity, key, attempt) for entity in entities], pa.string()
            )
            with_attempt = batch.append_column(
                "attempt", pa.array([attempt] * len(batch), pa.int32())
            )
            yield with_attempt.append_column("surrogate", candidates)


def _replace_mentions(rows: pa.StructArray) -> list[list]:
    texts, spans = [], []
    for row in rows.to_pylist():
        parts, row_spans, cursor, offset = [], [], 0, 0
        for start, end, kind, value in map(dict.values, row["edits"]):
            replacement = KINDS[kind].dress(row["text"][start:end], value)
            parts += row["text"][cursor:start], replacement
            row_spans.append((start + offset, start + offset + len(replacement), kind))
            cursor = end
            offset = offset + len(replacement) - (end - start)
        texts.append("".join([*parts, row["text"][cursor:]]))
        spans.append(row_spans)
    return [texts, spans]
