"""Queries that prepare the feature matrix for training: folds, scaling, encoding and weights."""

from pyspark.sql import DataFrame, SparkSession

from matchform.columns import FEATURES, N_FOLDS, SEED
from matchform.ml.validation import Folds
from matchform.operators import preprocessing, sampling
from matchform.plans.features import feature_matrix
from matchform.sources import tables
from matchform.sources.scratch import materialize


def stratified_folds(
    spark: SparkSession, data_dir: str, n_folds: int = N_FOLDS, seed: int = SEED
) -> DataFrame:
    """Randomly split the usable matches into folds stratified by label."""
    return sampling.stratified_folds(
        _materialize_features(spark, data_dir, "match_id", "label"), n_folds, seed
    )


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the fifteen features to z-scores; constant features become 0."""
    features_df = _materialize_features(spark, data_dir, "match_id", *FEATURES)
    return preprocessing.Scaling.learn(features_df).apply(features_df)


def one_hot_division(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each raw match's division using the categories found in the usable matches."""
    categories = materialize(
        feature_matrix(spark, data_dir).select("division").distinct()
    )
    matches = tables.raw_matches(spark, data_dir).select("match_id", "division")
    encoded = preprocessing.one_hot_divisions(matches, categories)
    return encoded.select("match_id", "division", "n_categories", "hot_index")


def fold_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform each held-out fold with scaling and division encoding fit on the other folds."""
    design_matrix = preprocessing.build_fold_design_matrix(
        Folds.deal(feature_matrix(spark, data_dir)).rows
    )
    return design_matrix.select(
        "match_id", "label", "fold", "scaled", "n_columns", "hot_index"
    )


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each match so that all classes contribute equally to training."""
    return preprocessing.with_balanced_weights(
        _materialize_features(spark, data_dir, "match_id", "label")
    )


def _materialize_features(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return materialize(feature_matrix(spark, data_dir).select(*columns), "examples")
