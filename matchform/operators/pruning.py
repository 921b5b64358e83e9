"""Prune a large table by key without shuffling the non-matching rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform import settings

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
_FILTER_WORDS = 2**19


def filter_by_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Return the rows whose `key` is in `keys`.

    A small key set is pushed down as an IN predicate, which enables data skipping on sorted
    Parquet tables. A larger one falls back to a left semi join.
    """
    isin_filter = _build_isin_filter(keys, key)
    if isin_filter is None:
        return rows.join(keys.select(key).distinct(), key, "left_semi")
    return rows.filter(isin_filter)


def prefilter_by_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Prefilter before a join: like `filter_by_keys` for a small key set, otherwise a no-op."""
    isin_filter = _build_isin_filter(keys, key)
    return rows if isin_filter is None else rows.filter(isin_filter)


def _build_isin_filter(keys: DataFrame, key: str) -> Column | None:
    max_keys = settings.MAX_LISTED_KEYS.get(keys.sparkSession)
    key_values = (
        keys.select(key).distinct().limit(max_keys + 1).toArrow()[key].to_pylist()
    )
    return F.col(key).isin(key_values) if len(key_values) <= max_keys else None


def split_by_keys(
    rows: DataFrame, keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose `key` may be in `keys` and those where it is null or definitely not.

    `rows` is not shuffled, which makes this useful before a highly selective join. It broadcasts
    a Bloom filter of bounded size, whose false positive rate grows with the number of keys.
    """
    word_index, key_mask = _bloom_word_and_mask(keys, key)
    bloom_df = keys.groupBy(word_index.alias("word")).agg(
        F.bit_or(key_mask).alias("mask")
    )
    packed_df = rows.select(F.struct("*").alias("row"), word_index, key_mask)
    probed_df = packed_df.toDF("row", "word", "bits").join(
        F.broadcast(bloom_df), "word", "left"
    )
    might_match = F.expr("coalesce(mask & bits = bits, false)")
    return probed_df.filter(might_match).select("row.*"), probed_df.filter(
        ~might_match
    ).select("row.*")


def flag_by_keys(
    rows: DataFrame, keys: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add `flag_col`, true for rows whose `key` may be in `keys`; see `split_by_keys`."""
    word_index, key_mask = _bloom_word_and_mask(keys, key)
    bloom_df = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(key_mask).alias("_mask")
    )
    probed_df = rows.join(F.broadcast(bloom_df), word_index == F.col("_word"), "left")
    might_match = F.coalesce(
        F.col("_mask").bitwiseAND(key_mask) == key_mask, F.lit(False)
    )
    return probed_df.withColumn(flag_col, might_match).drop("_word", "_mask")


def _bloom_word_and_mask(keys: DataFrame, key: str) -> tuple[Column, Column]:
    typed_key = F.col(key).cast(keys.schema[key].dataType)
    key_mask = _bit_mask(F.hash(typed_key, F.lit(0))).bitwiseOR(
        _bit_mask(F.hash(typed_key, F.lit(1)))
    )
    return F.pmod(F.xxhash64(typed_key), F.lit(_FILTER_WORDS)), F.when(
        typed_key.isNotNull(), key_mask
    )


def _bit_mask(position: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
