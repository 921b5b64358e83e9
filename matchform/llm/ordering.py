"""Global ordering by `doc_id` without a single-partition sort."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchform import settings
from matchform.operators.sampling import sample_exact
from matchform.sources.scratch import materialize

_to_sql_literal = 16


def _literal(value: int | Sequence) -> str:
    """Format an integer or nested list as a SQL literal. Much faster to build than `F.lit`."""
    return (
        f"{value}L"
        if isinstance(value, int)
        else f"array({', '.join(map(_literal, value))})"
    )


@dataclass(frozen=True)
class IdRanges:
    """Contiguous ID ranges, several per task, each starting at an ID present in the data.

    An ID is an integer or an array of integers.
    """

    starts: tuple

    @classmethod
    def of(cls, docs: DataFrame) -> "IdRanges":
        ids_df = docs.select("doc_id").dropna()
        min_id, n_ids = ids_df.agg(F.min("doc_id"), F.count("*")).first()
        if not n_ids:
            return cls((0,))
        n_ranges = _to_sql_literal * settings.task_count(docs.sparkSession)
        sampled_rows = sample_exact(
            ids_df, n_ranges, key=["doc_id"], rough_count=n_ids
        ).collect()
        boundaries = sorted([min_id, *(row.doc_id for row in sampled_rows)])
        return cls(tuple(start for start, _ in groupby(boundaries)))

    def start(self, range_index: Column) -> Column:
        """Return the first ID of a range, or null if the index is past the last range."""
        return F.get(F.expr(_literal(self.starts)), range_index)

    def number(self, doc_id: Column) -> Column:
        """Find the range index of an ID by binary search. Null IDs map to the first range."""
        steps = [
            F.lit(2**bit) for bit in reversed(range(len(self.starts).bit_length()))
        ]
        return F.aggregate(
            F.array(*steps),
            F.lit(0),
            lambda low, step: F.when(
                self.start(low + step) <= doc_id, low + step
            ).otherwise(low),
        )


def with_row_numbers(
    docs: DataFrame, tie_breakers: Sequence[Column] = ()
) -> tuple[DataFrame, int]:
    """Add a zero-based `row_number` ordered by `doc_id`, nulls first. Also return the row count.

    `tie_breakers` must be non-null integers. If a skewed ID exceeds one task's share of the rows,
    the table is materialized with an order-preserving composite key that splits even duplicates.
    """
    spark = docs.sparkSession
    row_number, range_sizes = _build_row_numbering(docs, tie_breakers)
    skew_threshold = max(
        sum(range_sizes) / settings.task_count(spark),
        settings.MIN_SLICE_ROWS.get(spark),
    )
    if max(range_sizes) <= skew_threshold:
        return docs.withColumn("row_number", row_number), sum(range_sizes)

    nulls_first = F.col("doc_id").isNotNull().cast("int"), F.coalesce(
        "doc_id", F.lit(0)
    )
    # The generated IDs are nondeterministic, but stable once materialized.
    sort_key = F.array(*nulls_first, *tie_breakers, F.monotonically_increasing_id())
    keyed_df = materialize(
        docs.select(F.struct("*").alias("row"), sort_key.alias("doc_id")), "keyed"
    )
    row_number, range_sizes = _build_row_numbering(keyed_df)
    numbered_df = keyed_df.select(
        F.col("row").withField("row_number", row_number).alias("row")
    )
    return numbered_df.select("row.*"), sum(range_sizes)


def _build_row_numbering(
    docs: DataFrame, tie_breakers: Sequence[Column] = ()
) -> tuple[Column, list[int]]:
    """Return the global row number (range offset plus local index) and the size of each range."""
    ranges = IdRanges.of(docs)
    range_index = ranges.number(F.col("doc_id"))
    counts = dict(docs.groupBy(range_index.alias("range")).count().collect())
    range_sizes = [counts.get(index, 0) for index in range(len(ranges.starts))]
    offsets = F.expr(_literal(list(accumulate(range_sizes[:-1], initial=0))))
    local_index = (
        F.row_number().over(
            Window.partitionBy(range_index).orderBy("doc_id", *tie_breakers)
        )
        - 1
    )
    return F.get(offsets, range_index) + local_index, range_sizes
