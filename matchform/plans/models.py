"""Queries that train, validate and tune the classifiers."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace
from functools import reduce
from itertools import product, starmap

from pyspark.ml.classification import NaiveBayes, RandomForestClassifier
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchform.columns import (
    FEATURES,
    FORM_FEATURES,
    MARKET_FEATURES,
    PROBABILITY_COLUMNS,
    SEED,
)
from matchform.functions.outcomes import season_year
from matchform.jobs import forecasting
from matchform.ml.base import Classifier
from matchform.ml.boosting import BoostedTrees
from matchform.ml.estimators import count_categories
from matchform.ml.logistic import LogisticRegression
from matchform.ml.svm import MARGINS, KernelSvm
from matchform.ml.validation import (
    FULL_CLASSIFIERS,
    Candidate,
    Folds,
    walk_forward_validate,
)
from matchform.operators import model_table
from matchform.operators.form import windowed_column_name
from matchform.operators.metrics import (
    MODEL_COLUMN,
    STANDARD_METRICS,
    Metrics,
    rank_models,
)
from matchform.operators.rows import create_local_table
from matchform.plans.features import feature_matrix
from matchform.sources import tables
from matchform.sources.outputs import Outputs
from matchform.sources.scratch import materialize

_TEST_FOLD = 0
_PREDICTION_COLUMNS = ("match_id", "label", "fold", "prediction")
_SUMMARY_COLUMNS = tuple(
    f"{metric}_{stat}" for metric in STANDARD_METRICS for stat in ("mean", "std")
)

_CATEGORY_SETS = {
    "none": (),
    "division": ("division",),
    "division_teams": ("division", "home_team", "away_team"),
}

_DEFAULT_BOOSTING = BoostedTrees()
# A hyperparameter grid of small ensembles, plus the default model for comparison.
_BOOSTING_GRID = (
    *(
        BoostedTrees(n_rounds=n_rounds, max_depth=depth, learning_rate=rate)
        for rate, depth, n_rounds in product((0.08, 0.3), (5, 3), (25, 50, 100))
    ),
    BoostedTrees(n_rounds=200),
    _DEFAULT_BOOSTING,
)


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the class-weighted logistic baseline on all usable matches and predict in-sample."""
    examples = materialize(feature_matrix(spark, data_dir), "examples")
    predictions = LogisticRegression().fit(examples).predict(examples)
    return predictions.select("match_id", "label", "prediction", *PROBABILITY_COLUMNS)


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic baseline's standardized coefficients for each outcome."""
    examples = materialize(feature_matrix(spark, data_dir), "examples")
    return LogisticRegression().fit(examples).coefficients()


def score_fixtures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the logistic baseline, then write fixture forecasts from the saved model."""
    outputs = Outputs.at(spark, output_dir)
    matches = tables.raw_matches(spark, data_dir)
    model = forecasting.publish_baseline(matches, outputs.path("model"))
    forecasts = forecasting.forecast(model, forecasting.upcoming_features(matches))
    return outputs.table("fixture_forecasts", forecasts)


def svm_rbf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the SVM with fold 0 held out; return margins and predictions for all matches."""
    predictions = _predict_all(
        _build_folds(spark, data_dir), KernelSvm(calibration_folds=0)
    )
    return predictions.select(*_PREDICTION_COLUMNS, *MARGINS)


def svm_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and calibrate the SVM with fold 0 held out; return class probabilities."""
    predictions = _predict_all(_build_folds(spark, data_dir), KernelSvm())
    return predictions.select(*_PREDICTION_COLUMNS, *PROBABILITY_COLUMNS)


def boosted_trees(
    spark: SparkSession, data_dir: str, classifier: BoostedTrees = _DEFAULT_BOOSTING
) -> DataFrame:
    """Train boosted trees with fold 0 held out; return class probabilities for all matches."""
    predictions = _predict_all(_build_folds(spark, data_dir), classifier)
    return predictions.select(*_PREDICTION_COLUMNS, *PROBABILITY_COLUMNS)


def boosting_loss_curve(
    spark: SparkSession, data_dir: str, classifier: BoostedTrees = _DEFAULT_BOOSTING
) -> DataFrame:
    """Track training and validation (fold 0) log loss to show when boosting starts to overfit."""
    return _build_folds(spark, data_dir).loss_curve(_TEST_FOLD, classifier)


def cross_val_predict(
    spark: SparkSession,
    data_dir: str,
    classifiers: Mapping[str, Candidate] = FULL_CLASSIFIERS,
) -> DataFrame:
    """Return each classifier's out-of-fold prediction for every match."""
    return _build_folds(spark, data_dir).predict(classifiers)


def compare_models(
    spark: SparkSession,
    data_dir: str,
    classifiers: Mapping[str, Candidate] = FULL_CLASSIFIERS,
) -> DataFrame:
    """Rank the classifiers by mean accuracy on the same five folds, reporting all four metrics."""
    folds = _build_folds(spark, data_dir)
    ranked = rank_models(folds.compare(classifiers))
    return ranked.select(MODEL_COLUMN, "model_rank", _n_rows(folds), *_SUMMARY_COLUMNS)


def compare_own_classifiers(
    spark: SparkSession,
    data_dir: str,
    classifiers: Mapping[str, Candidate] | None = None,
) -> DataFrame:
    """Rank `pyspark.ml` classifiers or pipelines against the logistic baseline on the same folds.

    Defaults to Gaussian naive Bayes and a random forest, trained on the fifteen features.
    """
    if classifiers is None:
        classifiers = {
            "naive_bayes": NaiveBayes(modelType="gaussian"),
            "random_forest": RandomForestClassifier(numTrees=50, maxDepth=8, seed=SEED),
        }
    return compare_models(
        spark, data_dir, {"logreg": LogisticRegression(), **classifiers}
    )


def categorical_feature_search(
    spark: SparkSession,
    data_dir: str,
    category_sets: Mapping[str, Sequence[str]] = _CATEGORY_SETS,
) -> DataFrame:
    """Cross-validate the baseline with each set of categorical columns; flag the most accurate.

    `n_categories` counts the columns' distinct values across all rows. Ties go to the first set.
    """
    table = model_table.model_table(tables.raw_matches(spark, data_dir))
    extra_columns = sorted(set().union(*category_sets.values()) - {"division"})
    folds = Folds.deal(
        model_table.feature_matrix(table, keep=["match_id", *extra_columns])
    )

    def evaluate_set(index: int, name: str) -> DataFrame:
        columns = category_sets[name]
        n_categories = F.lit(count_categories(folds.rows, columns)).cast("bigint")
        summary = replace(folds, categories=columns).compare(
            {name: LogisticRegression()}
        )
        return summary.withColumns(
            {"n_categories": n_categories, "place": F.lit(index)}
        )

    rank = F.row_number().over(Window.orderBy(F.desc("accuracy_mean"), "place"))
    return reduce(
        DataFrame.union, starmap(evaluate_set, enumerate(category_sets))
    ).select(
        F.col(MODEL_COLUMN).alias("category_set"),
        "n_categories",
        _n_rows(folds),
        *_SUMMARY_COLUMNS,
        (rank == 1).alias("is_best"),
    )


def cross_validate(
    spark: SparkSession,
    data_dir: str,
    classifier: Candidate = FULL_CLASSIFIERS["logreg"],
    scorers: Metrics = STANDARD_METRICS,
) -> DataFrame:
    """Score a classifier, by default the logistic baseline, on each of five held-out folds."""
    folds = _build_folds(spark, data_dir)
    return folds.score(classifier, scorers).select(
        "fold", _n_rows(folds), "n_test", *scorers
    )


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the baseline on odds, form and both to measure the gain from form features."""
    feature_sets = {"odds": MARKET_FEATURES, "form": FORM_FEATURES, "all": FEATURES}
    folds = _build_folds(spark, data_dir)
    summary = folds.compare(
        {name: LogisticRegression(features=feature_sets[name]) for name in feature_sets}
    )
    feature_counts = ((name, len(features)) for name, features in feature_sets.items())
    with_counts = summary.join(
        create_local_table(
            spark, feature_counts, f"{MODEL_COLUMN} string, n_features int"
        ),
        MODEL_COLUMN,
    )
    return with_counts.select(
        F.col(MODEL_COLUMN).alias("feature_set"),
        "n_features",
        _n_rows(folds),
        *_SUMMARY_COLUMNS,
    )


def form_window_search(
    spark: SparkSession, data_dir: str, windows: Sequence[int] = (3, 5, 10, 38)
) -> DataFrame:
    """Cross-validate the baseline for each form window size; flag the lowest log loss."""
    form_features = {
        size: [windowed_column_name(name, size) for name in FORM_FEATURES]
        for size in windows
    }
    features = [
        *MARKET_FEATURES,
        *(name for names in form_features.values() for name in names),
    ]
    table = model_table.model_table_windows(
        tables.raw_matches(spark, data_dir), windows
    )
    folds = Folds.deal(
        model_table.feature_matrix(table, features=features), features=features
    )
    candidates = {
        str(size): LogisticRegression(features=[*MARKET_FEATURES, *names])
        for size, names in form_features.items()
    }
    summary = folds.compare(candidates).withColumn(
        "window_size", F.col(MODEL_COLUMN).cast("int")
    )
    return summary.select(
        "window_size", _n_rows(folds), *_SUMMARY_COLUMNS, _is_best("window_size")
    )


def boosting_settings_search(
    spark: SparkSession,
    data_dir: str,
    candidates: Iterable[BoostedTrees] = _BOOSTING_GRID,
) -> DataFrame:
    """Tune boosting rounds, depth and learning rate by cross-validation; flag the best log loss."""
    folds = _build_folds(spark, data_dir)
    param_columns = ("n_rounds", "max_depth", "learning_rate")
    summary = folds.search_boosting(candidates)
    return summary.select(
        *param_columns, _n_rows(folds), *_SUMMARY_COLUMNS, _is_best(*param_columns)
    )


def season_forward_validation(
    spark: SparkSession, data_dir: str, seasons: Sequence[int] = range(2021, 2025)
) -> DataFrame:
    """Run walk-forward validation of the baseline: train on past seasons, test on the next."""
    table = model_table.model_table(tables.raw_matches(spark, data_dir))
    with_season = table.withColumn("season_year", season_year(F.col("kickoff")))
    examples = model_table.feature_matrix(with_season, keep=["match_id", "season_year"])
    return walk_forward_validate(examples, LogisticRegression(), "season_year", seasons)


def _build_folds(spark: SparkSession, data_dir: str) -> Folds:
    return Folds.deal(feature_matrix(spark, data_dir))


def _predict_all(folds: Folds, classifier: Classifier) -> DataFrame:
    return folds.train_without(_TEST_FOLD, classifier).predict(folds.inputs, _TEST_FOLD)


def _n_rows(folds: Folds) -> Column:
    return F.lit(folds.rows.count()).cast("bigint").alias("n_rows")


def _is_best(*tie_breakers: str) -> Column:
    rank = F.row_number().over(Window.orderBy("log_loss_mean", *tie_breakers))
    return (rank == 1).alias("is_best")
