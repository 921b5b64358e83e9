"""Streaming jobs that generate, settle and score forecasts."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform import settings
from matchform.jobs.forecasting import forecast
from matchform.ml.base import OutcomeModel
from matchform.operators import form, metrics
from matchform.operators.forecasts import filter_valid_predictions
from matchform.operators.metrics import MODEL_COLUMN
from matchform.operators.model_table import (
    fixture_features,
    filter_fixtures,
    filter_labelled_matches,
    with_kickoff,
)
from matchform.sources.scratch import materialize
from matchform.sources.versioned_table import VersionedTable
from matchform.streaming.feeds import deduplicate_stream
from matchform.streaming.live_table import LiveTable, get_or_init_stream_setting


def monthly_scores(
    forecasts: DataFrame,
    matches: DataFrame,
    folder: str,
    state_partitions: int | None = None,
) -> LiveTable:
    """Maintain accuracy and log loss per model and issue month, scored against static `matches`.

    Forecasts are deduplicated by `forecast_id` using an on-disk state store. Each micro-batch
    merges its partial aggregates into those already stored for the same months.
    """
    key_columns = [MODEL_COLUMN, "month_start"]
    results_df = materialize(
        filter_labelled_matches(matches).select("match_id", "label"), "results"
    )
    month_start = F.trunc(F.col("issued_at").cast("date"), "month").alias("month_start")
    scorers = {"n_scored": metrics.n_scored, **metrics.STANDARD_METRICS}

    def merge_scores(batch_df: DataFrame, table: VersionedTable) -> DataFrame:
        aggregates_df = metrics.tally(
            batch_df.join(results_df, "match_id"), [MODEL_COLUMN, month_start]
        )
        existing_df = table.read_if_exists()
        if existing_df is not None:
            aggregates_df = metrics.merge(
                aggregates_df.unionByName(existing_df.select(aggregates_df.columns)),
                key_columns,
            )
        return aggregates_df.select("*", *metrics.measure(scorers))

    deduped_df = deduplicate_stream(filter_valid_predictions(forecasts), "forecast_id")
    n_partitions = state_partitions or settings.task_count(forecasts.sparkSession)
    return LiveTable.upserting(
        deduped_df, folder, key_columns, merge_scores, n_partitions
    )


def settled_forecasts(
    forecasts: DataFrame,
    updates: DataFrame,
    folder: str,
    within_days: int = 7,
    state_partitions: int | None = None,
) -> LiveTable:
    """Append each forecast joined to every result for its match sent up to `within_days` later.

    Either side of the stream-stream join may arrive first or late, so both are kept in on-disk
    state. The join key adds a salt, which spreads heavily forecast matches across tasks, and a
    time bucket, which limits comparisons to results close in time.
    """
    spark = forecasts.sparkSession
    n_partitions = state_partitions or settings.task_count(spark)
    # More salts reduce hot-key skew but replicate every result. The square root balances the two.
    n_salts = get_or_init_stream_setting(
        spark, folder, "fan-out", math.ceil(math.sqrt(n_partitions))
    )

    def get_time_bucket(timestamp_column: str) -> Column:
        return F.floor(F.unix_date(F.col(timestamp_column).cast("date")) / within_days)

    predictions_df = forecasts.select(
        "forecast_id", MODEL_COLUMN, "match_id", "issued_at", "prediction"
    )
    predictions_df = deduplicate_stream(
        filter_valid_predictions(predictions_df), "forecast_id"
    ).withColumns(
        {
            "period": get_time_bucket("issued_at"),
            "salt": F.pmod(F.hash("forecast_id"), n_salts),
        }
    )
    results_df = filter_labelled_matches(updates).select(
        "update_id", "match_id", "sent_at", "label"
    )
    results_df = (
        deduplicate_stream(results_df, "update_id")
        .withColumn(
            "period",
            F.explode(
                F.array(get_time_bucket("sent_at") - 1, get_time_bucket("sent_at"))
            ),
        )
        .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1))))
    )
    issued_at = F.col("issued_at")
    is_within_window = F.col("sent_at").between(
        issued_at, issued_at + F.make_dt_interval(F.lit(within_days))
    )
    settled_df = (
        predictions_df.join(results_df, ["match_id", "period", "salt"])
        .filter(is_within_window)
        .select(
            "forecast_id", "update_id", MODEL_COLUMN, "match_id", "prediction", "label"
        )
        .withColumn("is_correct", F.col("prediction") == F.col("label"))
    )
    return LiveTable.appending(settled_df, folder, n_partitions)


def fixture_forecasts(
    updates: DataFrame, matches: DataFrame, model: OutcomeModel, folder: str
) -> LiveTable:
    """Forecast each fixture update using its odds and the team form computed from `matches`.

    Upserts on `update_id` are idempotent, so no deduplication state is needed.
    """
    form_history = materialize(
        form.build_form_history(with_kickoff(matches)), "form-history"
    )

    def forecast_batch(batch_df: DataFrame, _: VersionedTable) -> DataFrame:
        features_df = fixture_features(batch_df.distinct(), form_history, ["update_id"])
        return forecast(model, features_df, ["update_id", "match_id"])

    return LiveTable.upserting(
        filter_fixtures(updates), folder, ["update_id"], forecast_batch
    )
