"""Deterministic sampling and cross-validation fold assignment.

Randomness comes from a hash of the seed and the row's key, so results don't depend on row order,
partitioning or task retries.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchform import settings
from matchform.columns import MATCH_ID_KEY, N_FOLDS, SEED
from matchform.operators.rows import create_local_table
from matchform.sources.scratch import materialize

_OVERSAMPLING_FACTOR = 8


def _seeded_hash(key: Sequence[str], seed: int) -> Column:
    return F.xxhash64(F.lit(seed), *key)


def sample_exact(
    df: DataFrame,
    n: int,
    seed: int = SEED,
    key: Sequence[str] = MATCH_ID_KEY,
    rough_count: int | None = None,
) -> DataFrame:
    """Sample exactly `n` rows uniformly without replacement, or all rows if there are fewer.

    The rows with the lowest hashes are selected. A hash threshold limits the final task's input to
    a small multiple of `n` rows, and is raised if too few pass. Providing an approximate row count
    as `rough_count` avoids counting the input and doesn't affect the result.
    """
    n_rows = df.count() if rough_count is None else rough_count
    fraction = _OVERSAMPLING_FACTOR * n / max(n_rows, 1)
    row_hash = _seeded_hash(key, seed)
    while True:
        candidates_df = (
            df.filter(row_hash < int((2 * fraction - 1) * 2**63))
            if fraction < 1
            else df
        )
        sample_df = materialize(
            candidates_df.orderBy(row_hash, *key).limit(n), "sample"
        )
        if fraction >= 1 or sample_df.count() == n:
            return sample_df
        fraction *= _OVERSAMPLING_FACTOR


def stratified_folds(
    df: DataFrame,
    n_folds: int = N_FOLDS,
    seed: int = SEED,
    key: Sequence[str] = MATCH_ID_KEY,
) -> DataFrame:
    """Add `fold` so that fold sizes differ by at most one row, both overall and per `label`.

    Rows are ordered by label and seeded hash, then assigned to folds round-robin. Row numbers are
    computed within hash buckets, a few per task, and offset by the preceding buckets' row counts.
    `df` is read twice, so it should be materialized.
    """
    if n_folds < 2:
        raise ValueError(f"Cross-validation needs at least two folds, not {n_folds}.")
    spark = df.sparkSession
    bucket_bits = settings.task_count(spark).bit_length()
    bucketed_df = df.withColumn(
        "_stretch", F.shiftright(_seeded_hash(key, seed), 64 - bucket_bits)
    )
    bucket_cols = ["label", "_stretch"]
    bucket_counts = sorted(bucketed_df.groupBy(bucket_cols).count().collect())
    offsets = accumulate((row["count"] for row in bucket_counts), initial=0)
    offsets_df = create_local_table(
        spark,
        (
            (label, bucket, offset)
            for (label, bucket, _), offset in zip(bucket_counts, offsets)
        ),
        "label int, _stretch bigint, _start bigint",
    )
    row_index = (
        F.row_number().over(
            Window.partitionBy(bucket_cols).orderBy(_seeded_hash(key, seed), *key)
        )
        - 1
    )
    fold = ((F.col("_start") + row_index) % n_folds).cast("int")
    return bucketed_df.join(F.broadcast(offsets_df), bucket_cols).select(
        *df.columns, fold.alias("fold")
    )
