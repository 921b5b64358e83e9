"""Queries that profile the model table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.columns import IMPLIED_PROB_COLUMNS, KEY_FEATURES, MATCH_ID_KEY, SEED
from matchform.jobs import studies
from matchform.operators import forecasts, profile, sampling
from matchform.operators.model_table import feature_matrix, model_table
from matchform.sources import tables
from matchform.sources.outputs import Outputs
from matchform.sources.scratch import materialize


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the model table's rows and columns."""
    table = _build_model_table(spark, data_dir)
    return table.agg(
        F.count("*").alias("n_rows"), F.lit(len(table.columns)).alias("n_columns")
    )


def preview_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five usable matches."""
    table = _build_model_table(spark, data_dir).select(
        "match_id", *studies.PREVIEW_COLUMNS
    )
    row_no = F.col("position").alias("row_no")
    return profile.preview(table, MATCH_ID_KEY).select(
        "match_id", row_no, *studies.PREVIEW_COLUMNS
    )


def sample_exact(
    spark: SparkSession, data_dir: str, n: int = 2_000, seed: int = SEED
) -> DataFrame:
    """Draw a reproducible sample of exactly `n` matches with their key features, for plotting."""
    matches = tables.raw_matches(spark, data_dir)
    features_df = model_table(matches).select("match_id", "y_ftr", *KEY_FEATURES)
    return sampling.sample_exact(features_df, n, seed, rough_count=matches.count())


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count home wins, draws and away wins, with their proportions and frequency ranks."""
    return profile.class_balance(_build_model_table(spark, data_dir)).drop("n_rows")


def export_run_meta(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a run's row count, fold count, seed and class balance as JSON; return it by class."""
    meta = studies.write_run_meta(
        _build_model_table(spark, data_dir), Outputs.at(spark, output_dir)
    )
    shares = F.explode("class_balance").alias("y_ftr", "share")
    return meta.select(shares, "n_rows", "n_splits", "random_state")


def division_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count usable matches, outcomes and teams per division."""
    return profile.division_counts(_build_model_table(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the six key odds and form features."""
    return profile.correlation_matrix(_build_model_table(spark, data_dir))


def feature_histogram_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with 20 equal-width bins for each key feature and outcome."""
    features_df = _materialize_signals(spark, data_dir)
    return profile.histograms(features_df, profile.value_ranges(features_df))


def feature_pair_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 20x20 joint histogram for each pair of key features, per outcome."""
    features_df = _materialize_signals(spark, data_dir)
    return profile.pair_histograms(features_df, profile.value_ranges(features_df))


def feature_density_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a smooth density curve at 200 points for each key feature and outcome."""
    features_df = _materialize_signals(spark, data_dir)
    return profile.densities(features_df, profile.value_ranges(features_df))


def odds_vs_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare implied probabilities with observed outcome frequencies in ten calibration bins."""
    calibration = forecasts.compute_calibration(
        feature_matrix(_build_model_table(spark, data_dir)), IMPLIED_PROB_COLUMNS
    )
    return calibration.withColumnsRenamed(
        {"n_scored": "n_matches", "mean_probability": "mean_implied"}
    )


def season_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature and class balance drift across seasons."""
    return profile.season_drift(_build_model_table(spark, data_dir))


def feature_quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the edges of 256 approximately equal-frequency bins for each feature."""
    return profile.quantile_cuts(_build_model_table(spark, data_dir))


def _build_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_table(tables.raw_matches(spark, data_dir))


def _materialize_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        _build_model_table(spark, data_dir).select("y_ftr", *KEY_FEATURES), "signals"
    )
