"""Helpers for replaying stored tables as streams and deduplicating streams."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchform.sources.scratch import scratch_path


def replay(
    spark: SparkSession, path: str, schema: str, n_batches: int = 3
) -> DataFrame:
    """Replay a Parquet table as a stream of about `n_batches` micro-batches, e.g. for a backfill.

    Spark batches by file, so a table with too few files is first split in scratch space. `schema`
    columns missing from the table are omitted rather than null-filled, so jobs can report them.
    """
    source_df = spark.read.parquet(path)
    read_schema = StructType(
        [f for f in StructType.fromDDL(schema) if f.name in source_df.columns]
    )
    df = source_df.to(read_schema)
    n_files = len(df.inputFiles())
    if n_files < n_batches:
        path = scratch_path(spark, "feed")
        n_files = n_batches
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / n_batches)).parquet(
            path
        )
    reader = spark.readStream.schema(read_schema)
    return reader.option("maxFilesPerTrigger", math.ceil(n_files / n_batches)).parquet(
        path
    )


def deduplicate_stream(stream_df: DataFrame, id_column: str) -> DataFrame:
    """Keep the first record for each `id_column` value, no matter how late duplicates arrive.

    Spark's streaming deduplication shuffles all rows for a key to the task that holds its state.
    Deduplicating within each input partition first prevents skew from heavily duplicated keys.
    """
    with_partition_df = stream_df.withColumn("_partition", F.spark_partition_id())
    locally_deduped_df = with_partition_df.dropDuplicates(
        [id_column, "_partition"]
    ).drop("_partition")
    return locally_deduped_df.dropDuplicates([id_column])
