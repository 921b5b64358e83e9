"""Per-key window operations that stay exact and parallel under key skew.

A window partitioned by key sorts all of a key's rows in one task. Here a skewed key is
range-partitioned into slices, with boundaries sampled from the full sort order so that even rows
sharing a timestamp can be split. Windows then run per slice, with minimal state carried over from
earlier slices: a few rows, a sum or a last value. Without skewed keys, the plan is a plain
window.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from matchform import settings
from matchform.operators.rows import left_join_nulls_equal
from matchform.operators.skew import find_skewed_keys

_SLICE_COLUMN = "_slice"
_IS_TAIL_COLUMN = "_is_tail"
_MIN_SAMPLES_PER_SLICE = 64
# Minimum ratio of slice length to tail length. The tail is the overlap copied to the next slice.
_TAILS_PER_SLICE = 16
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class Timeline:
    """Windows partitioned by `key` and sorted by `order`, with `identity` as a unique tiebreaker.

    The methods first count rows per key and then sample the skewed keys, so materialize input that
    is expensive to compute. `census` is a cheaper DataFrame with similar key frequencies to count
    instead. Counts only affect the slicing and never change a result.
    """

    key: Sequence[str]
    order: Sequence[Column | str]
    identity: Sequence[str]
    census: DataFrame | None = None

    def look_back(
        self,
        df: DataFrame,
        max_preceding: int,
        build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    ) -> DataFrame:
        """Add window columns whose frames start at most `max_preceding` rows before each row."""
        sliced, is_skewed = self._slice(df, max_preceding)
        window_cols = dict(build_columns(self._within_slice()))
        if is_skewed is None:
            return sliced.withColumns(window_cols).drop(_SLICE_COLUMN)
        slice_offsets = F.when(F.col(_IS_TAIL_COLUMN), F.lit([0, 1])).otherwise(
            F.lit([0])
        )
        return (
            sliced.withColumn("_ahead", F.explode(slice_offsets))
            .withColumn(_SLICE_COLUMN, F.col(_SLICE_COLUMN) + F.col("_ahead"))
            .withColumns(window_cols)
            .filter(F.col("_ahead") == 0)
            .drop(_SLICE_COLUMN, _IS_TAIL_COLUMN, "_ahead")
        )

    def running_total(
        self,
        df: DataFrame,
        value: Column,
        output_col: str,
        total_col: str | None = None,
    ) -> DataFrame:
        """Add the cumulative sum of a non-null `value`, including the current row.

        `total_col`, if given, names an additional column with the sum over the whole key.
        """
        sliced, is_skewed = self._slice(df)
        totals = {output_col: F.sum(value).over(self._so_far())}
        if total_col:
            totals[total_col] = F.sum(value).over(self._whole_slice())
        summed = sliced.withColumns(totals)
        if is_skewed is None:
            return summed.drop(_SLICE_COLUMN)
        summed = self._with_other_slices(
            summed, sliced.filter(is_skewed), F.sum(value), F.sum
        )
        summed = summed.withColumn(
            output_col, F.col(output_col) + F.coalesce("_earlier", F.lit(0))
        )
        if total_col:
            summed = summed.withColumn(total_col, F.coalesce("_overall", total_col))
        return summed.drop("_earlier", "_overall")

    def number(
        self, df: DataFrame, output_col: str, size: str | None = None
    ) -> DataFrame:
        """Number each key's rows from 1. `size`, if given, names a column with their count."""
        return self.running_total(df, F.lit(1), output_col, size)

    def fill_forward(self, df: DataFrame, column: str) -> DataFrame:
        """Forward-fill nulls in `column` within each key, with unbounded lookback."""

        def last_non_null(col_name: str) -> Column:
            return F.last(col_name, ignorenulls=True)

        sliced, is_skewed = self._slice(df)
        filled = sliced.withColumn(column, last_non_null(column).over(self._so_far()))
        if is_skewed is None:
            return filled.drop(_SLICE_COLUMN)
        last_value = F.max_by(column, F.when(F.col(column).isNotNull(), self.place()))
        filled = self._with_other_slices(
            filled, sliced.filter(is_skewed), last_value, last_non_null
        )
        filled = filled.withColumn(column, F.coalesce(column, "_earlier"))
        return filled.drop("_earlier", "_overall")

    def last(self, df: DataFrame, n: int = 1) -> DataFrame:
        """Return each key's last `n` rows. Spark limits each partition before the shuffle."""
        desc_window = Window.partitionBy(*self.key).orderBy(
            *map(F.desc, self._sorting())
        )
        ranked = df.withColumn("_from_end", F.row_number().over(desc_window))
        return ranked.filter(F.col("_from_end") <= n).drop("_from_end")

    def place(self) -> Column:
        """Return the row's sort key: a struct of the `key`, `order` and `identity` columns."""
        sort_cols = (
            F.col(c) if isinstance(c, str) else c for c in (*self.key, *self._sorting())
        )
        return F.struct(*(col.alias(f"part_{i}") for i, col in enumerate(sort_cols)))

    def _sorting(self) -> list[Column | str]:
        return [*self.order, *self.identity]

    def _whole_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.key, _SLICE_COLUMN)

    def _within_slice(self) -> WindowSpec:
        return self._whole_slice().orderBy(*self._sorting())

    def _so_far(self) -> WindowSpec:
        return self._within_slice().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )

    def _slice(
        self, df: DataFrame, tail_rows: int = 1
    ) -> tuple[DataFrame, Column | None]:
        """Return `df` with slice numbers, and a skewed-key predicate (None if there is no skew).

        A skewed key's slices are numbered consecutively. All but its last end in a flagged tail of
        at least `tail_rows` rows. There are about as many slices as tasks, at any data volume.
        """
        spark = df.sparkSession
        min_slice_rows = settings.MIN_SLICE_ROWS.get(spark)
        row_counts = find_skewed_keys(
            df if self.census is None else self.census, self.key, min_slice_rows
        )
        slice_rows = max(
            min_slice_rows, sum(row_counts.values()) // settings.task_count(spark)
        )
        skewed_hashes = [
            key_hash for key_hash, size in row_counts.items() if size > slice_rows
        ]
        if not skewed_hashes:
            return df.withColumn(_SLICE_COLUMN, F.lit(0)), None
        is_skewed = F.xxhash64(*self.key).isin(skewed_hashes)
        samples_per_slice = max(_MIN_SAMPLES_PER_SLICE, _TAILS_PER_SLICE * tail_rows)
        samples_per_slice = max(min(samples_per_slice, slice_rows), tail_rows + 1)
        is_sampled = (
            F.pmod(F.xxhash64(*self.identity), max(1, slice_rows // samples_per_slice))
            == 0
        )
        bounds, n_bounds = self._tail_marks(
            df.filter(is_skewed & is_sampled), samples_per_slice, tail_rows
        )
        indexed = _with_count_below(
            df, "_marks", bounds, n_bounds, F.when(is_skewed, self.place())
        )
        n_below = F.col("_marks")
        sliced = indexed.withColumns(
            {_SLICE_COLUMN: F.shiftright(n_below, 1), _IS_TAIL_COLUMN: n_below % 2 == 1}
        )
        return sliced.drop("_marks"), is_skewed

    def _tail_marks(
        self, sample: DataFrame, samples_per_slice: int, tail_rows: int
    ) -> tuple[Column, int]:
        """Return the tails' start and end boundaries as a sorted constant array, and its length.

        Within a key, a tail ends every `samples_per_slice` sampled rows and spans `tail_rows` of
        them.
        """
        key_window = Window.partitionBy(*self.key)
        rank = F.row_number().over(key_window.orderBy(*self._sorting()))
        tail_end = rank + tail_rows
        is_tail_start = (tail_end % samples_per_slice == 0) & (
            tail_end <= F.count("*").over(key_window)
        )
        bound = F.when(
            is_tail_start | (rank % samples_per_slice == 0), self.place()
        ).alias("mark")
        bounds = sample.select(bound).agg(
            F.sort_array(F.collect_list("mark")).alias("marks")
        )
        bounds_json, n_bounds = bounds.select(
            F.to_json("marks", _LOSSLESS_JSON_OPTIONS), F.size("marks")
        ).first()
        return (
            F.from_json(
                F.lit(bounds_json),
                bounds.schema["marks"].dataType,
                _LOSSLESS_JSON_OPTIONS,
            ),
            n_bounds,
        )

    def _with_other_slices(
        self,
        df: DataFrame,
        skewed_df: DataFrame,
        slice_agg: Column,
        combine: Callable[[str], Column],
    ) -> DataFrame:
        """Add `slice_agg`, combined over earlier slices and over all slices, to skewed keys' rows.

        The broadcast table has one row per slice of a skewed key: about two per task at most.
        """
        key_window = Window.partitionBy(*self.key)
        preceding_window = key_window.orderBy(_SLICE_COLUMN).rowsBetween(
            Window.unboundedPreceding, -1
        )
        slice_key = [*self.key, _SLICE_COLUMN]
        summaries = (
            skewed_df.groupBy(*slice_key)
            .agg(slice_agg.alias("summary"))
            .select(
                *slice_key,
                combine("summary").over(preceding_window).alias("_earlier"),
                combine("summary").over(key_window).alias("_overall"),
            )
        )
        return left_join_nulls_equal(df, F.broadcast(summaries), slice_key).drop(
            _SLICE_COLUMN, _IS_TAIL_COLUMN
        )


def _with_count_below(
    df: DataFrame, output_col: str, sorted_array: Column, length: int, value: Column
) -> DataFrame:
    """Add the number of elements in `sorted_array` less than `value`, or 0 if `value` is null.

    Each binary search step is a separate projection, which keeps it in generated code.
    """
    df = df.withColumns({"_sought": value, output_col: F.lit(0)})
    count = F.col(output_col)
    for power in reversed(range(length.bit_length())):
        candidate_count = count + 2**power
        is_below = F.col("_sought") > F.get(sorted_array, candidate_count - 1)
        df = df.withColumn(
            output_col, F.when(is_below, candidate_count).otherwise(count)
        )
    return df.drop("_sought")
