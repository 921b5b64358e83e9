"""A wrapper for a streaming query and the output table it maintains."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from matchform.sources import filesystem
from matchform.sources.scratch import temporarily_materialized
from matchform.sources.versioned_table import VersionedTable

# Use RocksDB unless the session overrides it. Spark's default store keeps all state on the heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class LiveTable:
    """A streaming table with exactly-once semantics across restarts on the same folder.

    Stateful streams must set `state_partitions`, which cannot change after the first start.
    """

    folder: str
    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    @classmethod
    def appending(
        cls, stream_df: DataFrame, folder: str, state_partitions: int | None = None
    ) -> "LiveTable":
        """Append a stream to a Parquet table."""
        path = table_path(folder)
        reader = stream_df.sparkSession.read.schema(stream_df.schema)
        writer = (
            _create_stream_writer(stream_df, state_partitions)
            .format("parquet")
            .option("path", path)
        )
        return cls(folder, writer, lambda: reader.parquet(path))

    @classmethod
    def upserting(
        cls,
        stream_df: DataFrame,
        folder: str,
        key_columns: Sequence[str],
        compute_changes: Callable[[DataFrame, VersionedTable], DataFrame] | None = None,
        state_partitions: int | None = None,
    ) -> "LiveTable":
        """Upsert each micro-batch, or `compute_changes(batch, table)` if given, on `key_columns`."""
        table = VersionedTable(
            stream_df.sparkSession, table_path(folder), key_columns, order=key_columns
        )

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id <= table.version:
                # Already committed, but the batch must still be evaluated to update the state store.
                batch_df.write.format("noop").mode("append").save()
            elif compute_changes is None:
                table.commit(batch_df, batch_id)
            else:
                # Materialize the batch so it can be read repeatedly and its joins can use
                # adaptive query execution, which Spark disables for stateful streams.
                with temporarily_materialized(
                    batch_df, "batch", table.spark
                ) as materialized_df:
                    table.commit(compute_changes(materialized_df, table), batch_id)

        return cls.per_batch(
            stream_df, folder, upsert_batch, table.read, state_partitions
        )

    @classmethod
    def per_batch(
        cls,
        stream_df: DataFrame,
        folder: str,
        write_batch: Callable[[DataFrame, int], None],
        read_table: Callable[[], DataFrame],
        state_partitions: int | None = None,
    ) -> "LiveTable":
        """Pass each micro-batch and its ID to `write_batch`, which must be idempotent."""
        writer = (
            _create_stream_writer(stream_df, state_partitions)
            .outputMode("update")
            .foreachBatch(write_batch)
        )
        return cls(folder, writer, read_table)

    def start(self, **trigger: object) -> StreamingQuery:
        """Start the query in the background, passing `trigger` to `DataStreamWriter.trigger`."""
        writer = self.writer.option("checkpointLocation", checkpoint_path(self.folder))
        return writer.trigger(**(trigger or {"processingTime": "0 seconds"})).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query and return the table."""
        self.start(availableNow=True).awaitTermination()
        return self.read()


def _create_stream_writer(
    stream_df: DataFrame, state_partitions: int | None
) -> DataStreamWriter:
    """Create a writer. Stateful streams use a cloned session to keep the caller's config intact."""
    if state_partitions is None:
        return stream_df.writeStream
    spark = stream_df.sparkSession
    view_name = f"stream_{uuid4().hex}"
    stream_session = spark.newSession()
    for name, value in {**_ROCKSDB_STATE_SETTINGS, **spark.conf.getAll}.items():
        if stream_session.conf.get(name, None) != value:
            stream_session.conf.set(name, value)
    stream_session.conf.set("spark.sql.shuffle.partitions", state_partitions)
    stream_df.createGlobalTempView(view_name)
    try:
        return stream_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        ).writeStream
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def get_or_init_stream_setting(
    spark: SparkSession, folder: str, name: str, default: int
) -> int:
    """Return a setting stored with the stream's checkpoint, initializing it to `default` if unset.

    An existing value takes precedence because the stream's state depends on it.
    """
    setting_path = f"{checkpoint_path(folder)}/{name}"
    if not filesystem.list_child_names(spark, setting_path):
        filesystem.make_folder(spark, f"{setting_path}/{default}")
    return int(*filesystem.list_child_names(spark, setting_path))


def checkpoint_path(folder: str) -> str:
    return f"{folder}/checkpoint"


def table_path(folder: str) -> str:
    return f"{folder}/table"
