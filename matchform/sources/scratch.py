"""Shared scratch storage that survives executor loss.

Each application gets its own subfolder of the shared folder configured in
`spark.checkpoint.dir`. The setting is optional only in local mode.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from matchform.sources import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scratch_folders_by_application: dict[tuple[str, str], str] = {}


def _get_shared_folder(spark: SparkSession) -> str:
    configured_folder = spark.conf.get(CHECKPOINT_SETTING, None)
    if configured_folder:
        return configured_folder
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        return f"file:{tempfile.gettempdir()}"
    if sc.getCheckpointDir():
        return sc.getCheckpointDir()
    raise RuntimeError(
        f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
    )


def _get_application_folder(spark: SparkSession) -> str:
    shared_folder = _get_shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, shared_folder)
    if cache_key not in _scratch_folders_by_application:
        _scratch_folders_by_application[cache_key] = filesystem.make_temporary_folder(
            spark, shared_folder, "matchform"
        )
    return _scratch_folders_by_application[cache_key]


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in shared scratch space, valid until the application ends."""
    return f"{_get_application_folder(spark)}/{label}-{uuid4().hex[:12]}"


def materialize(rows: DataFrame, label: str = "table") -> DataFrame:
    """Write `rows` to a scratch Parquet table and read it back to avoid recomputation."""
    return _read_materialized(
        rows.sparkSession, scratch_path(rows.sparkSession, label), rows
    )


@contextmanager
def temporarily_materialized(
    rows: DataFrame, label: str = "table", spark: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Materialize `rows` for the duration of the context, reading it back with `spark` if given."""
    spark = spark or rows.sparkSession
    with filesystem.temporary_folder(
        spark, _get_application_folder(spark), label
    ) as folder:
        yield _read_materialized(spark, f"{folder}/rows", rows)


def _read_materialized(spark: SparkSession, path: str, rows: DataFrame) -> DataFrame:
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def enable_checkpoints(spark: SparkSession) -> None:
    """Set a reliable directory for `checkpoint()` unless one is already configured."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(scratch_path(spark, "checkpoints"))
