"""Queries that evaluate external models' forecasts, rule-based baselines and bookmakers.

A forecast is scored if it predicts a valid class and its match has a valid result. Forecasts are
not deduplicated, so one that was delivered twice counts twice.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.columns import ODDS_COLUMNS, OUTCOMES
from matchform.functions.outcomes import decode_label
from matchform.functions.scoring import has_probabilities
from matchform.operators import forecasts, metrics
from matchform.operators.metrics import MODEL_COLUMN
from matchform.plans.features import feature_matrix
from matchform.sources import tables
from matchform.sources.outputs import Outputs
from matchform.sources.scratch import materialize

_FOLD_KEY = (MODEL_COLUMN, "fold")


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy per model and fold."""
    metric_cols = _metric_columns(metrics.n_scored, metrics.n_correct, metrics.accuracy)
    return _aggregate_metric_stats(spark, data_dir, *_FOLD_KEY).select(
        *_FOLD_KEY, *metric_cols
    )


def forecast_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute macro and weighted F1 per model and fold, which expose missed draws."""
    metric_cols = _metric_columns(
        metrics.n_scored, metrics.f1_macro, metrics.f1_weighted
    )
    return _aggregate_metric_stats(spark, data_dir, *_FOLD_KEY).select(
        *_FOLD_KEY, *metric_cols
    )


def forecast_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log loss per model and fold, over the forecasts that have all probabilities."""
    stats = metrics.tally(
        _load_scored_forecasts(spark, data_dir).filter(has_probabilities()), _FOLD_KEY
    )
    n_scored = F.col("n_with_loss").alias("n_scored")
    return stats.select(*_FOLD_KEY, n_scored, *_metric_columns(metrics.log_loss))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each model's confusion matrix, as counts and normalized by true outcome."""
    return metrics.confusion_matrix(
        _aggregate_metric_stats(spark, data_dir, MODEL_COLUMN)
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's precision, recall, F1 and support, per outcome and overall."""
    return metrics.classification_report(
        _aggregate_metric_stats(spark, data_dir, MODEL_COLUMN)
    )


def cv_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each model's mean and standard deviation of four metrics across folds to CSV."""
    return Outputs.at(spark, output_dir).csv_report(
        "cv_metrics", _summarize_models(spark, data_dir), MODEL_COLUMN
    )


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the models by mean accuracy, with each metric formatted as mean ± std."""
    return metrics.leaderboard(_summarize_models(spark, data_dir))


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model with the highest mean accuracy, with its cross-validation summary."""
    return metrics.best_model(_summarize_models(spark, data_dir))


def best_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classification report of the model with the highest mean accuracy."""
    return metrics.best_model_report(
        materialize(_aggregate_metric_stats(spark, data_dir, *_FOLD_KEY), "tallies")
    )


def division_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, macro F1 and draw recall per model and division."""
    metric_cols = _metric_columns(metrics.n_scored, metrics.accuracy, metrics.f1_macro)
    draw_recall = metrics.recall(OUTCOMES.index("D")).alias("draw_recall")
    stats = _aggregate_metric_stats(spark, data_dir, MODEL_COLUMN, "division")
    return stats.select(MODEL_COLUMN, "division", *metric_cols, draw_recall)


def forecast_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted probabilities with observed frequencies, in ten bins."""
    valid_forecasts = forecasts.filter_valid_probabilities(
        _load_scored_forecasts(spark, data_dir)
    )
    return forecasts.compute_calibration(valid_forecasts, by=[MODEL_COLUMN])


def decoded_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each forecast's class code to H, D or A, or null for an unknown code."""
    predicted_result = decode_label(F.col("prediction")).alias("predicted_ftr")
    return tables.forecasts(spark, data_dir).select(
        "forecast_id", MODEL_COLUMN, "match_id", predicted_result
    )


def baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate three rule-based baselines on the usable matches, as a benchmark for models."""
    predictions = forecasts.predict_with_rules(feature_matrix(spark, data_dir))
    stats = metrics.tally(predictions, ["rule_name"])
    return stats.select(
        "rule_name", metrics.n_scored().alias("n_matches"), *metrics.measure()
    )


def model_vs_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model with the betting market on exactly the matches that it forecast."""
    matches = tables.raw_matches(spark, data_dir)
    return forecasts.compare_models_to_market(
        tables.forecasts(spark, data_dir), matches
    )


def bookmaker_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare two bookmakers per division, to choose whose odds to use in the features."""
    bookmakers = {"b365": ODDS_COLUMNS, "bk2": ("bk2h", "bk2d", "bk2a")}
    return forecasts.compare_bookmakers(tables.raw_matches(spark, data_dir), bookmakers)


def overround_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of the bookmaker's overround per division."""
    quantiles = {"q05": 0.05, "q50": 0.5, "q95": 0.95}
    return forecasts.compute_overround_quantiles(
        tables.raw_matches(spark, data_dir), quantiles
    )


def _load_scored_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    matches = tables.raw_matches(spark, data_dir)
    return forecasts.join_forecasts_to_results(
        tables.forecasts(spark, data_dir), matches, ["division"]
    )


def _aggregate_metric_stats(spark: SparkSession, data_dir: str, *by: str) -> DataFrame:
    return metrics.tally(_load_scored_forecasts(spark, data_dir), by)


def _summarize_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.summarize_folds(_aggregate_metric_stats(spark, data_dir, *_FOLD_KEY))


def _metric_columns(*scorers: Callable[[], Column]) -> list[Column]:
    """Return one metric column per scorer, aliased to the scorer's function name."""
    return metrics.measure({scorer.__name__: scorer for scorer in scorers})
