"""Readers for the input tables, stored as `<table>.parquet` in a single data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_MATCH_FIELDS_DDL = (
    "division string, match_date string, match_time string, home_team string, away_team string, "
    "fthg int, ftag int, ftr string, b365h string, b365d string, b365a string"
)

# The columns that the streaming jobs read from each feed.
FEED_SCHEMAS = {
    "raw_matches": f"match_id bigint, source_file string, {_MATCH_FIELDS_DDL}",
    "match_updates": f"update_id bigint, match_id bigint, sent_at timestamp_ntz, {_MATCH_FIELDS_DDL}",
    "forecasts": (
        "forecast_id bigint, model_name string, match_id bigint, issued_at timestamp_ntz, "
        "prediction int, p_h double, p_d double, p_a double"
    ),
}


def parquet_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(parquet_path(data_dir, table_name))


def raw_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw, uncleaned matches, each with a unique `match_id`."""
    return read_table(spark, data_dir, "raw_matches")


def match_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed of fixtures, results and corrections. Each row is a full match snapshot."""
    return read_table(spark, data_dir, "match_updates")


def forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the predicted classes and probabilities submitted by external models."""
    return read_table(spark, data_dir, "forecasts")


def season_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read archived file versions: `file_name`, `fetched_at`, `file_bytes`, null `download_id`."""
    files_df = read_table(spark, data_dir, "season_files")
    null_download_id = F.lit(None).cast("bigint").alias("download_id")
    return files_df.select("file_name", "fetched_at", "file_bytes", null_download_id)


def file_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read successful downloads as file versions named `<season>_<division>.csv`."""
    downloads_df = read_table(spark, data_dir, "file_downloads").filter(
        F.col("file_bytes").isNotNull()
    )
    file_name = F.concat("season", F.lit("_"), "division", F.lit(".csv")).alias(
        "file_name"
    )
    return downloads_df.select(file_name, "fetched_at", "file_bytes", "download_id")
