"""Skewed key detection and salted joins."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform import settings
from matchform.operators.rows import left_join_nulls_equal

# Salts are hash-partitioned, so several per task are needed to cover every task.
_SALTS_PER_TASK = 4
# One salt per N rows keeps a key's replicated rows N times fewer than its joined row pairs.
_ROWS_PER_SALT = 8


def find_skewed_keys(
    df: DataFrame, key_cols: Sequence[str], more_than: int
) -> dict[int, int]:
    """Map the `xxhash64` of each key with more than `more_than` rows to its row count.

    Only the top N keys are returned, where N is the task count. Any other key holds at most an
    average task's share of the rows, so it needs no skew handling.
    """
    counts = df.groupBy(F.xxhash64(*key_cols).alias("key_hash")).count()
    top_keys = (
        counts.filter(F.col("count") > more_than)
        .orderBy(F.desc("count"), "key_hash")
        .limit(settings.task_count(df.sparkSession))
    )
    return dict(top_keys.collect())


def salted_left_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], left_row_id: Column
) -> DataFrame:
    """Run a null-safe left join on `join_keys`, salting skewed many-to-many keys.

    Such a key multiplies rows inside one task while its input stays too small for adaptive query
    execution to detect the skew. Its left rows are therefore salted by `left_row_id`, and its
    right rows are replicated for each salt. Keys with more right rows get more salts.
    """
    n_salts = salt_counts(right, join_keys)
    if n_salts is not None:
        join_keys = [*join_keys, "_salt"]
        left = left.withColumn("_salt", F.pmod(F.hash(left_row_id), n_salts))
        left = left.repartition(settings.task_count(left.sparkSession), *join_keys)
        right = right.withColumn("_salt", F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return left_join_nulls_equal(left, right, join_keys).drop("_salt")


def salt_counts(df: DataFrame, key_cols: Sequence[str]) -> Column | None:
    """Return the number of salts for each row's key as a column, or None if no key is skewed."""
    threshold = settings.MAX_UNSALTED_MATCHES.get(df.sparkSession)
    max_salts = _SALTS_PER_TASK * settings.task_count(df.sparkSession)
    row_counts = find_skewed_keys(df, key_cols, threshold)
    if not row_counts:
        return None
    extra_salts = {
        hashed: math.ceil((n - threshold) / _ROWS_PER_SALT)
        for hashed, n in row_counts.items()
    }
    map_entries = (
        f"{hashed}L, {min(1 + n, max_salts)}" for hashed, n in extra_salts.items()
    )
    salts_by_hash = F.expr(f"map({', '.join(map_entries)})")
    key_hash = F.xxhash64(*key_cols)
    # Check `isin` first: it uses a hash set, whereas a map lookup is a linear scan.
    return F.when(key_hash.isin(list(row_counts)), salts_by_hash[key_hash]).otherwise(1)


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join `df`, whose keys may be skewed, to `lookup_df`, which has one row per key.

    Salting on the `spread_by` column distributes a key's rows across all tasks. Its lookup row is
    replicated only for the salts that occur, so replicas never outnumber the rows of `df`.
    `df` is read twice.
    """
    n_salts = _SALTS_PER_TASK * settings.task_count(df.sparkSession)
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(n_salts)))
    salts_by_key = salted.groupBy(*join_keys).agg(F.collect_set("_salt").alias("_salt"))
    replicated = salts_by_key.join(lookup_df, list(join_keys)).withColumn(
        "_salt", F.explode("_salt")
    )
    return salted.join(replicated, [*join_keys, "_salt"], how).drop("_salt")
