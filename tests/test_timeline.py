"""Test that splitting skewed keys into slices rebalances partitions without changing results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from matchform import settings
from matchform.operators.skew import find_skewed_keys, salted_left_join
from matchform.operators.timeline import Timeline
from tests.comparing import assert_same_rows

N_ROWS = 6_000
TIMELINE = Timeline(["name"], ["moment"], ["id"])


@pytest.fixture
def rows(spark, configure):
    """Return skewed rows: half share one key, a sixth have a null key, and half share one timestamp."""
    configure(settings.MIN_SLICE_ROWS, 50)
    configure("spark.sql.shuffle.partitions", 16)
    return spark.range(N_ROWS, numPartitions=3).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 3 > 0 THEN string(id % 101) END AS name",
        "timestamp_micros(if(id % 4 < 2, 7, pmod(hash(id), 1000))) AS moment",
        "pmod(hash(id, 1), 10) AS amount",
        "if(id % 701 < 2, id, NULL) AS rarely",
    )


def reference_window():
    return Window.partitionBy("name").orderBy("moment", "id")


@pytest.mark.parametrize("reach", [1, 5, 400])
def test_look_back(rows, reach):
    def build_columns(window):
        return {"recent": F.sum("amount").over(window.rowsBetween(-reach, -1))}

    expected = rows.withColumns(build_columns(reference_window()))
    assert_same_rows(TIMELINE.look_back(rows, reach, build_columns), expected)


def test_running_total(rows):
    key_window = Window.partitionBy("name")
    expected = rows.select(
        "*", F.sum("amount").over(reference_window()), F.sum("amount").over(key_window)
    )
    assert_same_rows(
        TIMELINE.running_total(rows, F.col("amount"), "so_far", "overall"), expected
    )


def test_fill_forward_propagates_across_all_null_slices(rows):
    expected = rows.withColumn(
        "rarely", F.last("rarely", ignorenulls=True).over(reference_window())
    )
    assert_same_rows(TIMELINE.fill_forward(rows, "rarely"), expected)


def test_window_partition_size_is_bounded(rows):
    def build_columns(window):
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return {"seen": F.count("*").over(unbounded_window)}

    max_partition_size = (
        TIMELINE.look_back(rows, 5, build_columns).agg(F.max("seen")).first()[0]
    )
    assert max_partition_size < 1.5 * N_ROWS / 16


def test_inaccurate_key_distribution_does_not_change_results(spark, rows):
    key_sample_df = spark.range(5_000).selectExpr(
        "if(id % 2 = 0, '7', 'absent') AS name"
    )
    numbered_df = Timeline(["name"], ["moment"], ["id"], key_sample_df).number(
        rows, "place"
    )
    assert_same_rows(
        numbered_df, rows.select("*", F.row_number().over(reference_window()))
    )


def test_skewed_key_count_is_capped_at_partition_count(rows):
    key_counts = sorted(find_skewed_keys(rows, ["name"], more_than=0).values())
    assert len(key_counts) == 16
    assert key_counts[-2:] == [N_ROWS // 6, N_ROWS // 2]


def test_many_to_many_join_key_is_distributed_across_partitions(spark, configure):
    configure("spark.sql.shuffle.partitions", 16)
    left_df = spark.range(300).selectExpr("id", "if(id < 200, NULL, id) AS name")
    right_df = spark.range(250).selectExpr(
        "id AS other", "if(id < 200, NULL, id) AS name"
    )
    joined_df = salted_left_join(left_df, right_df, ["name"], F.col("id"))
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 200 * 200 + 100
    assert max(partition_sizes) < sum(partition_sizes) / 4
