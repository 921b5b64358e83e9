"""File and directory operations that Spark's readers lack, for any file system Spark supports."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from urllib.parse import quote
from uuid import uuid4

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` fully qualified with the scheme of the file system that Spark would use."""
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def in_task(qualified_path: str) -> tuple[FileSystem, str]:
    """Resolve a `qualify_path` result to an Arrow file system and path, for Python workers."""
    folder, _, name = qualified_path.rpartition("/")
    filesystem, folder_path = _resolve_arrow_folder(folder)
    return filesystem, f"{folder_path.rstrip('/')}/{name}"


@lru_cache(maxsize=64)
def _resolve_arrow_folder(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", f"{folder}/"), safe="/:@"))


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.exists(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """List the names directly inside a small folder; return an empty list if it doesn't exist."""
    filesystem, hadoop_path = _resolve(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in filesystem.listStatus(hadoop_path)]


def has_file(spark: SparkSession, folder: str, suffix: str) -> bool:
    """Return whether a file directly inside `folder` ends in `suffix`. Stops at the first match."""
    filesystem, hadoop_path = _resolve(spark, folder)
    if not filesystem.exists(hadoop_path):
        return False
    statuses = filesystem.listStatusIterator(hadoop_path)
    while statuses.hasNext():
        status = statuses.next()
        if status.isFile() and status.getPath().getName().endswith(suffix):
            return True
    return False


def list_matching_files(
    spark: SparkSession, folder: str, glob: str
) -> list[tuple[str, int]]:
    """Return the path and size of each file directly inside `folder` whose name matches `glob`."""
    filesystem, hadoop_path = _resolve(spark, folder)
    glob_filter = spark.sparkContext._jvm.org.apache.hadoop.fs.GlobFilter(glob)
    files = (
        status
        for status in filesystem.listStatus(hadoop_path, glob_filter)
        if status.isFile()
    )
    return [(file.getPath().toString(), file.getLen()) for file in files]


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy `source` to `target`, overwriting it. The paths may be on different file systems."""
    sc, delete_source = spark.sparkContext, False
    sc._jvm.org.apache.hadoop.fs.FileUtil.copy(
        *_resolve(spark, source),
        *_resolve(spark, target),
        delete_source,
        sc._jsc.hadoopConfiguration(),
    )


def make_folder(spark: SparkSession, folder: str) -> None:
    filesystem, hadoop_path = _resolve(spark, folder)
    filesystem.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder inside `parent` that is deleted when the application exits."""
    folder = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
    filesystem, hadoop_path = _resolve(spark, folder)
    filesystem.mkdirs(hadoop_path)
    filesystem.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Create a uniquely named folder inside `parent` that is deleted when the context exits."""
    folder = make_temporary_folder(spark, parent, prefix)
    try:
        yield folder
    finally:
        filesystem, hadoop_path = _resolve(spark, folder)
        filesystem.delete(hadoop_path, True)
        filesystem.cancelDeleteOnExit(hadoop_path)
