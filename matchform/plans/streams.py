"""Queries that replay stored feeds through the streaming jobs and return the final tables."""

import math

from pyspark.sql import DataFrame, SparkSession

from matchform.columns import FILE_ROW_KEY, FORM_MEANS, MATCH_FIELDS
from matchform.jobs.forecasting import publish_baseline
from matchform.operators.metrics import MODEL_COLUMN
from matchform.plans.features import MODEL_TABLE_COLUMNS
from matchform.sources import raw_folder, tables
from matchform.sources.scratch import scratch_path
from matchform.streaming import forecasts, matches
from matchform.streaming.feeds import replay

_N_BATCHES = 3
_ROWS_PER_STATE_PARTITION = 10_000_000


def stream_load_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest season files into the match table as they arrive in the raw folder."""
    landing_dir = scratch_path(spark, "raw")
    n_files, plain = raw_folder.write_files(
        tables.season_files(spark, data_dir), landing_dir
    )
    files_per_batch = max(1, math.ceil(n_files / _N_BATCHES))
    files = raw_folder.watch_files(spark, landing_dir, files_per_batch, plain)
    return (
        matches.ingest_files(files, _new_stream_folder(spark))
        .catch_up()
        .select(*FILE_ROW_KEY, *MATCH_FIELDS)
    )


def stream_upsert_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the update feed into a table holding the latest state of each match."""
    live_table = matches.latest_states(
        _replay_feed(spark, data_dir, "match_updates"), _new_stream_folder(spark)
    )
    return live_table.catch_up().select(
        "match_id", "update_id", "sent_at", *MATCH_FIELDS
    )


def stream_closing_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each match's opening and closing implied probabilities from the update feed."""
    updates = _replay_feed(spark, data_dir, "match_updates")
    return matches.opening_and_closing_odds(
        updates, _new_stream_folder(spark)
    ).catch_up()


def stream_team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each team's five-game form as results arrive, including out-of-order results."""
    live_table = matches.current_team_form(
        _replay_feed(spark, data_dir, "raw_matches"), _new_stream_folder(spark)
    )
    return live_table.catch_up().select("team", "n_games", "last_kickoff", *FORM_MEANS)


def stream_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the model table incrementally, recomputing later rows when a match arrives late."""
    live_table = matches.model_table(
        _replay_feed(spark, data_dir, "raw_matches"), _new_stream_folder(spark)
    )
    return live_table.catch_up().select(*MODEL_TABLE_COLUMNS)


def stream_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the weekly class balance as results arrive."""
    live_table = matches.weekly_balance(
        _replay_feed(spark, data_dir, "raw_matches"), _new_stream_folder(spark)
    )
    return live_table.catch_up()


def stream_forecast_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor each model's monthly accuracy and log loss as forecasts arrive."""
    forecast_stream = _replay_feed(spark, data_dir, "forecasts")
    raw_matches = tables.raw_matches(spark, data_dir)
    n_partitions = _estimate_state_partitions(tables.forecasts(spark, data_dir))
    scores = forecasts.monthly_scores(
        forecast_stream, raw_matches, _new_stream_folder(spark), n_partitions
    ).catch_up()
    return scores.select(
        MODEL_COLUMN, "month_start", "n_scored", "accuracy", "log_loss"
    )


def stream_settle_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate streaming forecasts by joining them to results sent within the following week."""
    feeds = (
        _replay_feed(spark, data_dir, name) for name in ("forecasts", "match_updates")
    )
    source_tables = tables.forecasts(spark, data_dir), tables.match_updates(
        spark, data_dir
    )
    n_partitions = _estimate_state_partitions(*source_tables)
    live_table = forecasts.settled_forecasts(
        *feeds, _new_stream_folder(spark), state_partitions=n_partitions
    )
    return live_table.catch_up()


def stream_score_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast fixtures with the saved baseline as their odds arrive on the update feed."""
    raw_matches = tables.raw_matches(spark, data_dir)
    model = publish_baseline(raw_matches, scratch_path(spark, "model"))
    updates = _replay_feed(spark, data_dir, "match_updates")
    return forecasts.fixture_forecasts(
        updates, raw_matches, model, _new_stream_folder(spark)
    ).catch_up()


def _replay_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return replay(
        spark,
        tables.parquet_path(data_dir, name),
        tables.FEED_SCHEMAS[name],
        _N_BATCHES,
    )


def _estimate_state_partitions(*feeds: DataFrame) -> int:
    """Return the state partition count: one per core, or more if the feeds' state wouldn't fit."""
    required_partitions = (
        sum(feed.count() for feed in feeds) // _ROWS_PER_STATE_PARTITION
    )
    return max(
        required_partitions, feeds[0].sparkSession.sparkContext.defaultParallelism
    )


def _new_stream_folder(spark: SparkSession) -> str:
    return scratch_path(spark, "live")
