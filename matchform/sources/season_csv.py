"""Parse season files: Latin-1 CSV files whose headers vary from file to file.

Spark's CSV source maps columns by position to a single schema, which silently swaps values when
headers differ, and it provides no row numbers. Instead, each file is a row of `file_name` and
`file_bytes`, parsed into records and fields with built-in string functions. This needs no shuffle
or Python worker, uses one query plan for any number of headers, and also supports streaming.
"""

from collections.abc import Iterable, Mapping, Sequence
from itertools import count, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.columns import (
    CORE_HEADERS,
    CSV_COLUMNS,
    FEATURES,
    FILE_ROW_KEY,
    MATCH_INFO_COLUMNS,
    MATCH_FIELDS,
    NUMERIC_ODDS_COLUMNS,
    ODDS_HEADERS,
)
from matchform.operators.rows import alias_columns
from matchform.sources.scratch import materialize

SUFFIX = ".csv"
OTHER_FIELDS = "other_fields"
# Optional column holding a chunk's row offset within its file; null for the first chunk.
ROWS_BEFORE = "rows_before"

# Spark can't plan a table much wider than this.
_MAX_COLUMNS = 20_000
# Number of leading bytes to search for the header before decoding the whole file.
_HEAD_BYTES = 2_048

# Seasons 2021/22 to 2024/25, and the top divisions of the big five European leagues.
DEFAULT_SEASONS = ("2122", "2223", "2324", "2425")
DEFAULT_DIVISIONS = ("E0", "SP1", "I1", "D1", "F1")

# Field values that are parsed as null.
_NULL_VALUES = ("", "NA", "N/A", "n/a", "#N/A", "NaN", "nan", "null", "NULL", "None")

# A field may start with a quoted part, where commas and newlines are literal and `""` is a quote.
_IN_QUOTES = r'(?:[^"]++|"")*+'
_QUOTED_PART = rf'(?:"{_IN_QUOTES}"?+)?+'
_LINE_END = r"\r?+(?:\n|\z)"
_RECORD = rf'{_QUOTED_PART}(?:[^"\r\n]++|(?<=,)"{_IN_QUOTES}"?+|"|\r(?!\n|\z))*+'
BLANK_OR_RECORD = rf"[ \t]*+{_LINE_END}|({_RECORD}){_LINE_END}"
_FIELD_AND_COMMA = rf"({_QUOTED_PART}[^,]*+),?"

_LOADER_COLUMNS = (*FILE_ROW_KEY, "path_no", *MATCH_FIELDS, OTHER_FIELDS)
_RESERVED_COLUMNS = (
    *_LOADER_COLUMNS,
    *MATCH_INFO_COLUMNS,
    *NUMERIC_ODDS_COLUMNS,
    *FEATURES,
)


def filter_csv_files(files_df: DataFrame) -> DataFrame:
    return files_df.filter(F.col("file_name").endswith(SUFFIX))


def file_names(seasons: Iterable[str], divisions: Iterable[str]) -> list[str]:
    """Return the file name for every combination of season and division."""
    return [
        f"{season}_{division}{SUFFIX}"
        for season, division in product(seasons, divisions)
    ]


def parse_file_name(file_name: Column) -> list[Column]:
    """Extract `file_season` and `file_division` from a file name; null if it has no underscore."""
    parts = F.split(F.left(file_name, F.length(file_name) - len(SUFFIX)), "_", 2)
    valid_parts = F.when(F.size(parts) == 2, parts)
    return alias_columns(
        {"file_season": valid_parts[0], "file_division": valid_parts[1]}
    )


def count_lines_after_header(file_bytes: Column) -> Column:
    """Return the physical line count, including blank lines, minus one (-1 for an empty file)."""
    text = _decode_text(file_bytes)
    is_unterminated = (F.length(file_bytes) > 0) & ~text.endswith("\n")
    n_newlines = F.length(file_bytes) - F.length(F.replace(text, F.lit("\n")))
    return (n_newlines + is_unterminated.cast("int") - 1).cast("bigint")


def _decode_text(file_bytes: Column) -> Column:
    return F.decode(file_bytes, "ISO-8859-1")


def _split_fields(record: Column) -> Column:
    def unquote(field: Column) -> Column:
        quoted_text = F.replace(
            F.regexp_extract(field, f'^"({_IN_QUOTES})', 1), F.lit('""'), F.lit('"')
        )
        trailing_text = F.regexp_replace(field, f"^{_QUOTED_PART}", "")
        return F.when(
            field.startswith('"'), F.concat(quoted_text, trailing_text)
        ).otherwise(field)

    unquoted_fields = F.transform(
        F.regexp_extract_all(record, F.lit(_FIELD_AND_COMMA)), unquote
    )
    return F.when(record.contains('"'), unquoted_fields).otherwise(F.split(record, ","))


def _field_value(position: Column) -> Column:
    """Return the field at the 1-based `position`, or null if it is missing or a null marker."""
    field = F.get("fields", position - 1)
    return F.when(~field.isin(*_NULL_VALUES), field)


def _header_position(name: Column | str) -> Column:
    return F.array_position("header", name).cast("int")


def _first_record(file_bytes: Column) -> Column:
    """Extract the first record, decoding the whole file only if the record reaches `_HEAD_BYTES`."""
    pattern = rf"\A(?:[ \t]*+\r?+\n)*+(?:{BLANK_OR_RECORD})"
    head = _decode_text(F.substring(file_bytes, 1, _HEAD_BYTES))
    fits_in_head = F.length(F.regexp_extract(head, pattern, 0)) < _HEAD_BYTES
    return F.regexp_extract(
        F.when(fits_in_head, head).otherwise(_decode_text(file_bytes)), pattern, 1
    )


def _parse_files(files_df: DataFrame) -> DataFrame:
    """Add each file's `records`, `header` fields and distinct header `names`."""
    records = F.regexp_extract_all(
        _decode_text(F.col("file_bytes")), F.lit(BLANK_OR_RECORD)
    )
    columns = {
        "records": F.array_remove(records, ""),
        "header": _first_record(F.col("file_bytes")),
    }
    if ROWS_BEFORE not in files_df.columns:
        columns[ROWS_BEFORE] = F.lit(None).cast("bigint")
    return (
        files_df.withColumns(columns)
        .withColumn("header", _split_fields(F.col("header")))
        .withColumn("names", F.array_remove(F.array_distinct("header"), ""))
    )


def _is_file_start() -> Column:
    """Flag one `_explode_records` row per file, even though every chunk repeats the header."""
    return (F.col("row_no") == 0) & F.col(ROWS_BEFORE).isNull()


def _n_parsed() -> Column:
    return F.greatest(F.size("records") - 1, F.lit(0)).cast("bigint")


def _explode_records(parsed_df: DataFrame) -> DataFrame:
    """Explode to one row per record with its `fields`. Headers and empty files get `row_no` 0."""
    exploded_df = parsed_df.select(
        "*", F.posexplode_outer("records").alias("row_no", "record")
    )
    row_no = F.coalesce("row_no", F.lit(0)).cast("bigint")
    return exploded_df.withColumns(
        {"row_no": row_no, "fields": _split_fields(F.col("record"))}
    )


def read_records(
    files_df: DataFrame,
    column_mapping: Mapping[str, str] = CSV_COLUMNS,
    passthrough_columns: Sequence[str] = (),
    include_file_markers: bool = False,
) -> DataFrame:
    """Parse files into one row of string values per record, keyed by `source_file` and `row_no`.

    `column_mapping` maps header names to column names; unmapped non-null fields go into the
    `other_fields` map. For duplicate header names, the first occurrence is used.
    `passthrough_columns` are copied from `files_df`. With `include_file_markers`, every file also
    emits a marker row with `row_no` 0, even if it is empty.
    """
    other_names = F.col("other_names")
    with_positions_df = (
        _parse_files(files_df)
        .withColumn("other_names", F.array_except("names", F.lit(list(column_mapping))))
        .withColumn("other_positions", F.transform(other_names, _header_position))
        .withColumn(
            "positions",
            F.transform(
                F.lit(list(column_mapping)).cast("array<string>"), _header_position
            ),
        )
    )
    mapped_fields = {
        name: F.col("values")[i] for i, name in enumerate(column_mapping.values())
    }
    other_fields = F.map_from_arrays(
        other_names, F.transform("other_positions", _field_value)
    )
    records_df = _explode_records(with_positions_df).withColumn(
        "values", F.transform("positions", _field_value)
    )
    row_no = F.col("row_no") + F.coalesce(ROWS_BEFORE, F.lit(0))
    return records_df.filter(
        (F.col("row_no") > 0) | (_is_file_start() & include_file_markers)
    ).select(
        F.col("file_name").alias("source_file"),
        row_no.alias("row_no"),
        *passthrough_columns,
        *alias_columns(
            {
                **mapped_fields,
                OTHER_FIELDS: F.map_filter(
                    other_fields, lambda _, value: value.isNotNull()
                ),
            }
        ),
    )


def match_fields(records_df: DataFrame) -> list[Column]:
    """Return all eleven match columns, using null for any that are missing from `records_df`."""
    null_string = F.lit(None).cast("string")
    return [
        F.col(name) if name in records_df.columns else null_string.alias(name)
        for name in MATCH_FIELDS
    ]


def header_names(files_df: DataFrame) -> DataFrame:
    """Return the distinct header names across all files in a `name` column."""
    return (
        _parse_files(files_df)
        .select(F.explode_outer("names").alias("name"))
        .dropna()
        .distinct()
    )


def match_column_mapping(files_df: DataFrame) -> dict[str, str]:
    """Return the header-to-column mapping for the match fields present in at least one file."""
    known_headers_df = header_names(files_df).filter(F.col("name").isin(*CSV_COLUMNS))
    present_headers = {row.name for row in known_headers_df.collect()}
    return {
        header: column
        for header, column in CSV_COLUMNS.items()
        if header in present_headers
    }


def table_column_mapping(files_df: DataFrame) -> dict[str, str]:
    """Map every header name in `files_df` to a unique column name.

    Names that collide (case-insensitively, as in Spark) get a numeric suffix. Raises `ValueError`
    if there are more than `_MAX_COLUMNS` header names.
    """
    headers = set(
        header_names(files_df).limit(_MAX_COLUMNS + 1).toArrow()["name"].to_pylist()
    )
    if len(headers) > _MAX_COLUMNS:
        raise ValueError(
            f"The files have over {_MAX_COLUMNS:,} header names, too many for one table. "
            f"`read_records` can give some of them columns and keep the rest in {OTHER_FIELDS}."
        )
    column_mapping = {
        header: column for header, column in CSV_COLUMNS.items() if header in headers
    }
    used_names = set(_RESERVED_COLUMNS)
    for header in sorted(headers - set(column_mapping)):
        candidates = (header if n == 1 else f"{header}_{n}" for n in count(1))
        column_mapping[header] = next(
            column for column in candidates if column.lower() not in used_names
        )
        used_names.add(column_mapping[header].lower())
    return column_mapping


def manifest(files_df: DataFrame) -> DataFrame:
    """Return each file's season, division, supplied `n_rows` and parsed record count."""
    counts_df = (
        _parse_files(files_df)
        .groupBy("file_name", "n_rows")
        .agg(F.sum(_n_parsed()).alias("n_parsed"))
    )
    return counts_df.select(
        "file_name", *parse_file_name(F.col("file_name")), "n_rows", "n_parsed"
    )


def header_report(files_df: DataFrame) -> DataFrame:
    """Validate each file's header and report any missing required columns."""

    def format_missing_headers(required: Sequence[str]) -> Column:
        return F.array_join(F.array_except(F.lit(sorted(required)), "names"), ",")

    report_df = _parse_files(files_df).select(
        "file_name",
        F.size("names").alias("n_columns"),
        F.array_contains("names", "Time").alias("has_time"),
        format_missing_headers(CORE_HEADERS).alias("missing_core"),
        format_missing_headers(ODDS_HEADERS).alias("missing_odds"),
    )
    return report_df.withColumn(
        "is_valid", F.concat("missing_core", "missing_odds") == ""
    )


def column_coverage(files_df: DataFrame) -> DataFrame:
    """Return the file count and the non-null and null record counts for each header name."""
    # Append a null sentinel name to every file to get the total record count in the same pass.
    parsed_df = _parse_files(files_df).withColumn(
        "names", F.array_append("names", F.lit(None))
    )
    is_record = F.col("row_no") > 0
    counts_df = (
        _explode_records(
            parsed_df.withColumn("positions", F.transform("names", _header_position))
        )
        .select(
            "row_no",
            ROWS_BEFORE,
            "fields",
            F.inline(F.arrays_zip("names", "positions")),
        )
        .groupBy(F.col("names").alias("column_name"))
        .agg(
            F.count_if(_is_file_start()).alias("n_files"),
            F.count_if(is_record & _field_value(F.col("positions")).isNotNull()).alias(
                "n_filled"
            ),
            F.count_if(is_record).alias("n_records"),
        )
    )
    counts_df = materialize(counts_df, "coverage")
    n_null = counts_df.agg(F.max("n_records")).scalar() - F.col("n_filled")
    return (
        counts_df.dropna(subset="column_name")
        .withColumn("n_null", n_null)
        .drop("n_records")
    )
