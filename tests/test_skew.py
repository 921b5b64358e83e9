"""Test salted joins on skewed keys and key-based pruning of large tables."""

import pytest
from pyspark.sql import functions as F

from matchform import settings
from matchform.operators import pruning, skew


@pytest.fixture
def shuffled_joins(configure):
    configure("spark.sql.shuffle.partitions", 16)
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


def test_salt_counts_scale_with_key_frequency(spark, configure):
    configure("spark.sql.shuffle.partitions", 2_000)
    rare_keys_df = spark.range(33 * 500).selectExpr("id DIV 33 AS k")
    df = rare_keys_df.union(spark.range(10**6).selectExpr("-1"))
    salt_counts_df = (
        df.select(skew.salt_counts(df, ["k"]).alias("n")).groupBy("n").count()
    )
    assert dict(salt_counts_df.collect()) == {2: 33 * 500, 8_000: 10**6}


def test_salted_lookup_join_distributes_hot_key_across_partitions(
    spark, shuffled_joins
):
    df = spark.range(6_000).withColumn("k", F.greatest(F.col("id") - 3_000, F.lit(0)))
    lookup_df = spark.range(2_000).select(
        F.col("id").alias("k"), (2 * F.col("id")).alias("twice")
    )
    joined_df = skew.salted_lookup_join(
        df, lookup_df, ["k"], spread_by="id", how="left"
    )
    result = joined_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert sorted(result.id) == list(range(6_000))
    assert result.twice.equals((2.0 * result.k).where(result.k < 2_000))
    assert result.task.value_counts().max() < 1_000


def test_key_filter_has_no_false_negatives_even_when_saturated(spark, monkeypatch):
    df = spark.range(5_000).select(F.nullif("id", F.lit(1)).cast("int").alias("k"))
    keys_df = spark.range(0, 5_000, 10).toDF("k")
    for n_words, max_candidates in ((2**19, 510), (1, 4_999)):
        monkeypatch.setattr(pruning, "_FILTER_WORDS", n_words)
        splits = pruning.split_by_keys(df, keys_df, "k")
        candidates, pruned = ([row.k for row in split.collect()] for split in splits)
        assert (
            set(range(0, 5_000, 10)) <= set(candidates)
            and len(candidates) <= max_candidates
        )
        assert (
            None in pruned
            and len(candidates) + len(pruned) == len({*candidates, *pruned}) == 5_000
        )


@pytest.mark.parametrize(
    "limit, plan_part", [(3, "PushedFilters: [In(id"), (2, "LeftSemi")]
)
def test_small_key_sets_are_pushed_down_to_scan(
    spark, tmp_path, configure, capsys, limit, plan_part
):
    configure(settings.MAX_LISTED_KEYS, limit)
    spark.range(100).write.parquet(str(tmp_path / "table"))
    source_df = spark.read.parquet(str(tmp_path / "table"))
    filtered_df = pruning.filter_by_keys(source_df, spark.range(98, 101), "id")
    filtered_df.explain("formatted")
    assert plan_part in capsys.readouterr().out and sorted(filtered_df.collect()) == [
        (98,),
        (99,),
    ]


def test_salted_lookup_join_aggregates_salts_without_extra_shuffle(
    spark, shuffled_joins
):
    df = spark.range(100).withColumn("k", F.col("id") % 7)
    joined_df = skew.salted_lookup_join(
        df, spark.range(7).selectExpr("id + 1 AS k"), ["k"], spread_by="id"
    )
    assert (
        joined_df._jdf.queryExecution().executedPlan().toString().count("Exchange ")
        == 4
    )
    assert sorted(row.id for row in joined_df.collect()) == [
        n for n in range(100) if n % 7
    ]
