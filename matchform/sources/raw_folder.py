"""Read and write the raw folder, which stores season files unmodified under their original names."""

import re
from collections.abc import Collection, Iterator, Sequence
from functools import cache
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from matchform import settings
from matchform.operators.rows import create_local_table
from matchform.session import ship_library
from matchform.sources import filesystem, hidden_files
from matchform.sources.large_files import find_pieces, read_pieces, read_whole
from matchform.sources.scratch import materialize, scratch_path
from matchform.sources.season_csv import ROWS_BEFORE, SUFFIX

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

LEDGER = "_ledger"
_INDEX = "_matchform_index"
# Unsafe names are percent-encoded with this prefix, and only prefixed names are decoded. A name is
# unsafe if it escapes the folder, is rejected by Hadoop, or matches a checksum, ledger or index name.
_ESCAPED_PREFIX = "%escaped%"
_UNSAFE_NAME_PATTERN = re.compile(
    rf"[/:\0]|^(\.{{0,2}}|{LEDGER}|{_INDEX}|\..*\.crc)\Z|^{_ESCAPED_PREFIX}"
)


def stored_name(name: str) -> str:
    """Return the file name used in storage, escaping `name` only if it is unsafe."""
    return (
        _ESCAPED_PREFIX + quote(name, safe="")
        if _UNSAFE_NAME_PATTERN.search(name)
        else name
    )


def write_files_lazily(files_df: DataFrame, folder: str) -> DataFrame:
    """Return a DataFrame that, when evaluated, writes each `file_bytes` to its unique `file_name`.

    Writes are atomic and overwrite existing files, so they are safe for task retries and
    streaming readers. The result drops `file_bytes` and adds `stored_name`. An optional
    `subfolder` column sets the subdirectory for each file.
    """
    spark = files_df.sparkSession
    ship_library(spark)
    filesystem.make_folder(spark, folder)
    folder_uri = filesystem.qualify_path(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = filesystem.in_task(folder_uri)
        for batch in batches:
            names = list(map(stored_name, batch["file_name"].to_pylist()))
            if "subfolder" in batch.column_names:
                for subfolder in batch["subfolder"].unique():
                    fs.create_dir(f"{path}/{subfolder}")
                names = [
                    f"{subdir}/{name}"
                    for subdir, name in zip(batch["subfolder"], names)
                ]
            for name, content in zip(names, batch["file_bytes"]):
                temp_path = f"{path}/.{uuid4().hex}.part"
                with fs.open_output_stream(temp_path) as output:
                    output.write(content.as_buffer())
                fs.move(temp_path, f"{path}/{name}")
            metadata = batch.drop_columns("file_bytes")
            yield metadata.append_column("stored_name", pa.array(names, pa.string()))

    return files_df.mapInArrow(
        write_partition, files_df.drop("file_bytes").schema.add("stored_name", "string")
    )


def write_files(files_df: DataFrame, folder: str) -> Row:
    """Write files on the executors and return `n_files` and `plain` (no large or hidden files)."""
    is_hidden = _is_hidden(F.col("file_name"))
    is_large_or_hidden = (
        _is_large(files_df.sparkSession, F.length("file_bytes")) | is_hidden
    ).alias("special")
    aggregations = F.count("*").alias("n_files"), (F.count_if("special") == 0).alias(
        "plain"
    )
    written_df = write_files_lazily(
        files_df.select("file_name", "file_bytes", is_large_or_hidden), folder
    )
    return written_df.agg(*aggregations).first()


def unpack(files_df: DataFrame) -> str:
    """Write the files to a new raw folder in scratch space and return its path.

    Above `MAX_LISTED_FILES` files, also write an index so `read_files` can skip listing the folder.
    """
    spark = files_df.sparkSession
    folder = scratch_path(spark, "raw")
    with_length_df = files_df.select(
        "file_name", "file_bytes", F.length("file_bytes").alias("length")
    )
    writer = write_files_lazily(with_length_df, folder).write
    if files_df.count() > settings.MAX_LISTED_FILES.get(spark):
        writer.parquet(f"{folder}/{_INDEX}")
    else:
        writer.format("noop").mode("append").save()
    return folder


def split_large_files(files_df: DataFrame) -> DataFrame:
    """Split large CSV files into one row per chunk for parallelism. File names must be unique."""
    spark = files_df.sparkSession
    is_large = _is_large(spark, F.length("file_bytes"))
    large_df = files_df.filter(is_large)
    if large_df.count() == 0:
        return files_df
    chunks_df = read_files(spark, unpack(large_df)).join(
        large_df.drop("file_bytes"), "file_name", "right"
    )
    # A file containing only blank lines produces no chunks.
    chunks_df = chunks_df.withColumn("file_bytes", F.coalesce("file_bytes", F.lit(b"")))
    repartitioned_df = chunks_df.repartition(
        settings.task_count(spark), "file_name", ROWS_BEFORE
    )
    return files_df.filter(~is_large).unionByName(
        repartitioned_df, allowMissingColumns=True
    )


def read_files(
    spark: SparkSession, folder: str, names: Collection[str] | None = None
) -> DataFrame:
    """Read the folder's CSV files, or only those in `names`, without opening any other file.

    Large files are returned as multiple chunks, which `season_csv.read_records` numbers as a
    single file. Empty files may be omitted.
    """
    if names is None and not filesystem.has_file(spark, folder, SUFFIX):
        raise FileNotFoundError(
            f"There is no CSV file in {folder}. Land the season files first."
        )
    name_filter = (
        _file_name().endswith(SUFFIX)
        if names is None
        else _file_name().isin(list(names))
    )
    if filesystem.exists(spark, index_path := f"{folder}/{_INDEX}"):
        path = F.concat(
            F.lit(f"{filesystem.qualify_path(spark, folder)}/"), "stored_name"
        )
        listing_df = spark.read.parquet(index_path).select(path.alias("path"), "length")
        return _to_named_files(_read_listed_files(listing_df.filter(name_filter)))
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", _build_glob_pattern(names)
    )
    files_df = reader.load(folder).filter(~_is_hidden(_base_name()))
    is_large = _is_large(spark, F.col("length"))
    n_bytes, n_large = files_df.agg(F.sum("length"), F.count_if(is_large)).first()
    # Coalesce to avoid many tiny output files: Spark packs only a few dozen small files per task.
    n_partitions = (n_bytes or 0) // settings.FILE_PIECE_BYTES.get(spark)
    chunks_df = _as_single_chunks(files_df.filter(~is_large))
    chunks_df = chunks_df.coalesce(
        max(spark.sparkContext.defaultParallelism, n_partitions)
    )
    if n_large:
        chunks_df = chunks_df.union(_read_chunks(files_df.filter(is_large)))
    if (hidden_df := hidden_files.list_hidden(spark, folder)) is not None:
        chunks_df = chunks_df.union(_read_listed_files(hidden_df.filter(name_filter)))
    return _to_named_files(chunks_df)


def read_paths(spark: SparkSession, paths: Sequence[str] | DataFrame) -> DataFrame:
    """Read the files at `paths` like `read_files`, with no name filter and an added `path_no`.

    `path_no` starts at 1, and duplicate paths are returned once per occurrence. If the list is
    too large for the driver, pass a DataFrame of `path_no` and absolute `path` instead.
    """
    if not isinstance(paths, DataFrame):
        qualify_folder = cache(
            lambda folder: filesystem.qualify_path(spark, folder or ".").rstrip("/")
        )
        path_parts = (str(path).rpartition("/") for path in paths)
        absolute_paths = (
            f"{qualify_folder(folder + sep)}/{name}" for folder, sep, name in path_parts
        )
        paths = create_local_table(
            spark, enumerate(absolute_paths, 1), "path_no bigint, path string"
        )

    def add_file_lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            resolved_paths = map(filesystem.in_task, batch["path"].to_pylist())
            lengths = [
                fs.get_file_info(file_path).size for fs, file_path in resolved_paths
            ]
            yield batch.append_column("length", pa.array(lengths, pa.int64()))

    ship_library(spark)
    paths_df = paths.select("path_no", "path").repartition(settings.task_count(spark))
    listing_df = materialize(
        paths_df.mapInArrow(add_file_lengths, "path_no long, path string, length long")
    )
    n_paths, missing_path = listing_df.selectExpr(
        "count(*)", "min(nvl2(length, NULL, path))"
    ).first()
    if not n_paths:
        raise ValueError("The list of paths is empty.")
    if missing_path:
        raise FileNotFoundError(f"The listed file {missing_path} doesn't exist.")
    return _to_named_files(_read_listed_files(listing_df))


def watch_files(
    spark: SparkSession, folder: str, files_per_batch: int, assume_plain: bool = False
) -> DataFrame:
    """Streaming version of `read_files` that emits each file once.

    Set `assume_plain` only if no file is large and no name starts with `_` or `.`. It avoids
    several shuffles per micro-batch. Without it, catching up reads the whole backlog in one batch.
    """
    reader = spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
    options = {
        "pathGlobFilter": _build_glob_pattern(None),
        "maxFilesPerTrigger": files_per_batch,
    }
    # By default, Spark ignores files last modified more than a week before the newest one.
    files_df = reader.options(**options, maxFileAge="36500d").load(folder)
    files_df = files_df.filter(~_is_hidden(_base_name()))
    if assume_plain:
        return _to_named_files(_as_single_chunks(files_df))
    is_large = _is_large(spark, F.col("length"))
    large_or_hidden_df = files_df.filter(is_large).select("path", "length")
    large_or_hidden_df = large_or_hidden_df.union(
        hidden_files.watch_hidden(spark, folder)
    )
    return _to_named_files(
        _as_single_chunks(files_df.filter(~is_large)).union(
            _read_chunks(large_or_hidden_df.filter("length > 0"))
        )
    )


def _is_large(spark: SparkSession, length: Column) -> Column:
    return length > settings.FILE_PIECE_BYTES.get(spark)


def _build_glob_pattern(names: Collection[str] | None) -> str:
    if names is None:
        return f"*{SUFFIX}"
    escaped_names = (
        re.sub(r"[*?\[\]{},\\]", r"\\\g<0>", stored_name(name)) for name in names
    )
    return "{" + ",".join(escaped_names) + "}"


def _as_single_chunks(files_df: DataFrame) -> DataFrame:
    return files_df.select(
        "path", "content", F.lit(None).cast("bigint").alias(ROWS_BEFORE)
    )


def _read_chunks(listing_df: DataFrame) -> DataFrame:
    """Read large files in chunks, preserving the listing's other columns."""
    chunk_bytes = settings.FILE_PIECE_BYTES.get(listing_df.sparkSession)
    if listing_df.isStreaming:
        return read_pieces(find_pieces(listing_df, chunk_bytes))
    chunks_df = materialize(
        find_pieces(listing_df.select("path", "length").distinct(), chunk_bytes)
    )
    return read_pieces(
        chunks_df.join(listing_df.drop("length", "modificationTime", "content"), "path")
    )


def _read_listed_files(listing_df: DataFrame) -> DataFrame:
    is_large = _is_large(listing_df.sparkSession, F.col("length"))
    small_df = read_whole(listing_df.filter(~is_large))
    large_df = listing_df.filter(is_large)
    return (
        small_df if large_df.isEmpty() else small_df.unionByName(_read_chunks(large_df))
    )


def _to_named_files(files_df: DataFrame) -> DataFrame:
    named_df = files_df.withColumn("path", _file_name())
    return named_df.withColumnsRenamed({"path": "file_name", "content": "file_bytes"})


def _is_hidden(name: Column) -> Column:
    """Check for a hidden name. Spark still lists some (`_a=b.csv`), which must not be read twice."""
    return F.left(name, F.lit(1)).isin(*hidden_files.PREFIXES)


def _base_name() -> Column:
    return F.substring_index("path", "/", -1)


def _file_name() -> Column:
    name = _base_name()
    decoded = F.try_url_decode(F.substr(name, F.lit(len(_ESCAPED_PREFIX) + 1)))
    return F.coalesce(F.when(name.startswith(_ESCAPED_PREFIX), decoded), name)
