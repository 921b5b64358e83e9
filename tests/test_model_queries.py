"""Test the sampling, estimation and training queries against reference implementations."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import VectorAssembler

from matchform.columns import (
    CATEGORICAL_COLUMNS,
    FEATURES,
    FORM_FEATURES,
    KEY_FEATURES,
    MARKET_FEATURES,
    PROBABILITY_COLUMNS,
)
from matchform.ml.boosting import BoostedTrees
from matchform.ml.validation import FULL_CLASSIFIERS
from matchform.operators import sampling
from matchform.operators.metrics import STANDARD_METRICS
from matchform.operators.preprocessing import Scaling
from matchform.plans import (
    evaluation,
    features_sql,
    models,
    preparation,
    profiles,
    streams,
)
from tests import brute_force, made_up
from tests.comparing import assert_same_rows, to_sorted_rows, run_sql

METRICS = list(STANDARD_METRICS)
MEANS, STDS = ([f"{name}_{stat}" for name in METRICS] for stat in ("mean", "std"))


def frame(df, *sort_columns: str) -> pd.DataFrame:
    return (
        df.toArrow()
        .to_pandas()
        .sort_values(list(sort_columns or ["match_id"]), ignore_index=True)
    )


def step(cte_name: str, data_dir: str) -> pd.DataFrame:
    return run_sql(
        f"{features_sql.FEATURE_CTES} FROM {cte_name} ORDER BY match_id", data_dir
    ).to_pandas()


@pytest.fixture(scope="module")
def table(spark, awkward_dir):
    """Return the model table computed by DuckDB, joined to the library's fold assignments."""
    folds = frame(preparation.stratified_folds(spark, awkward_dir))
    return step("model", awkward_dir).merge(folds, how="left", validate="1:1")


def logistic_scores(
    test_df, train_df, features=FEATURES, categories=CATEGORICAL_COLUMNS
) -> list[float]:
    probabilities = brute_force.logistic_probabilities(
        test_df, train_df, features, categories
    )
    return brute_force.scores(test_df.label.to_numpy(), probabilities)


def cross_validation_scores(
    df, features=FEATURES, categories=CATEGORICAL_COLUMNS
) -> np.ndarray:
    splits = ((df[df.fold == fold], df[df.fold != fold]) for fold in range(5))
    return np.array([logistic_scores(*split, features, categories) for split in splits])


def test_folds_are_balanced_per_class_and_overall(table):
    counts = pd.crosstab(table.label, table.fold, margins=True).drop(columns="All")
    assert counts.columns.tolist() == list(range(5)) and counts.loc["All"].sum() == len(
        table
    )
    assert np.ptp(counts.to_numpy(), axis=1).max() <= 1


@pytest.mark.parametrize(
    "draw",
    [
        lambda df, seed: sampling.stratified_folds(df, 5, seed)
        .where("fold = 0")
        .drop("fold"),
        lambda df, seed: sampling.sample_exact(df, 1_000, seed),
    ],
    ids=["folds", "sample"],
)
def test_sampling_is_uniform_and_depends_only_on_seed(spark, configure, draw):
    df = spark.range(5_000).selectExpr("id AS match_id", "int(id % 3) AS label")
    sample = to_sorted_rows(draw(df, 42))
    ids = np.array(sample)[:, 0]
    assert len(set(ids)) == 1_000
    assert_allclose(
        [(ids < 2_500).mean(), (ids % 5 == 0).mean()], [0.5, 0.2], atol=0.05
    )
    assert to_sorted_rows(draw(df, 43)) != sample
    configure("spark.sql.shuffle.partitions", 37)
    assert to_sorted_rows(draw(df.repartition(7), 42)) == sample


def test_sample_is_independent_of_row_count_estimate(spark):
    df = spark.range(5_000).toDF("match_id")
    samples = [
        to_sorted_rows(sampling.sample_exact(df, 20, rough_count=n))
        for n in (1, 5_000, 10**6)
    ]
    assert len(samples[0]) == 20
    assert samples[0] == samples[1] == samples[2]


def test_sample_larger_than_table_returns_all_rows(spark, awkward_dir, table):
    expected = table[["match_id", "y_ftr", *KEY_FEATURES]].itertuples(index=False)
    assert_same_rows(profiles.sample_exact(spark, awkward_dir), expected)


def test_preprocessing_is_fitted_on_training_folds_only(spark, tmp_path):
    matches = made_up.make_edge_case_tables()["raw_matches"][:300]
    matches.append(made_up.match(99, 3_000, "Club A", "Club B", division="Unique"))
    data_dir = made_up.write_tables(tmp_path, {"raw_matches": matches})
    design_df = frame(preparation.fold_design_matrix(spark, data_dir))
    df = step("model", data_dir).merge(design_df, "left")
    assert df.hot_index.isna().any()
    for fold, test_df in df.groupby("fold"):
        (n_columns,) = set(test_df.n_columns)
        one_hot = test_df.hot_index.to_numpy()[:, None] == np.arange(15, n_columns)
        expected = brute_force.design_matrix(test_df, df[df.fold != fold], FEATURES)
        assert_allclose(
            np.hstack([np.stack(test_df.scaled), one_hot]), expected, atol=1e-9
        )


def test_densities_match_exact_gaussian_kde(spark, awkward_dir, table):
    curves = frame(profiles.feature_density_by_class(spark, awkward_dir), "point_no")
    assert len(curves) == 6 * 3 * 200
    for (feature, outcome), curve in curves.groupby(["feature", "y_ftr"]):
        values = table[table.y_ftr == outcome][feature]
        bandwidth = values.std() * len(values) ** -0.2
        x = np.linspace(table[feature].min(), table[feature].max(), 200)
        expected = np.exp(
            -(((x[:, None] - values.to_numpy()) / bandwidth) ** 2) / 2
        ).sum(axis=1)
        expected /= len(table) * bandwidth * np.sqrt(2 * np.pi)
        assert_allclose(curve.x, x, atol=1e-12)
        assert_allclose(curve.bandwidth, bandwidth)
        assert_allclose(curve.density, expected, atol=1e-4 * expected.max())


def is_near_quantile(values: pd.Series, estimate: float, quantile: float) -> bool:
    lower_rank = (values < estimate - 1e-9).mean()
    upper_rank = (values <= estimate + 1e-9).mean()
    return (
        lower_rank < upper_rank and lower_rank - 0.002 <= quantile <= upper_rank + 0.002
    )


def test_quantile_bin_edges_are_within_tolerance(spark, sample_dir):
    df = step("model", sample_dir)
    edges = profiles.feature_quantile_bins(spark, sample_dir).collect()
    assert len(edges) == 15 * 255 and {edge.n_matches for edge in edges} == {len(df)}
    assert all(
        is_near_quantile(df[edge.feature], edge.cut_value, edge.cut_no / 256)
        for edge in edges
    )


def test_overround_quantiles_are_within_tolerance(spark, awkward_dir):
    odds_df = step("parsed WHERE overround IS NOT NULL", awkward_dir)
    leagues = evaluation.overround_quantiles(spark, awkward_dir).collect()
    assert {league.division for league in leagues} == set(odds_df.division)
    for division, n_matches, *quantiles in leagues:
        values = odds_df.overround[[name == division for name in odds_df.division]]
        assert n_matches == len(values)
        assert all(
            is_near_quantile(values, *pair)
            for pair in zip(quantiles, [0.05, 0.5, 0.95])
        )


def test_logistic_regression(spark, awkward_dir, table):
    predictions = frame(models.logistic_regression(spark, awkward_dir))
    expected = brute_force.logistic_probabilities(table, table, FEATURES)
    assert_allclose(predictions[list(PROBABILITY_COLUMNS)], expected, atol=1e-8)
    assert predictions.prediction.tolist() == expected.argmax(axis=1).tolist()
    n_terms = len(FEATURES) + len(set(table.division)) + 1
    assert models.logistic_coefficients(spark, awkward_dir).count() == 3 * n_terms


def test_cross_validation(spark, awkward_dir, table):
    scores = frame(models.cross_validate(spark, awkward_dir), "fold")
    assert scores.n_test.tolist() == np.bincount(table.fold).tolist()
    assert set(scores.n_rows) == {len(table)}
    assert_allclose(scores[METRICS], cross_validation_scores(table), atol=1e-7)


def test_feature_ablation(spark, awkward_dir, table):
    summary = frame(models.feature_ablation(spark, awkward_dir), "n_features")
    assert summary.feature_set.tolist() == ["odds", "form", "all"]
    scores = [
        cross_validation_scores(table, group)
        for group in (MARKET_FEATURES, FORM_FEATURES, FEATURES)
    ]
    assert_allclose(summary[MEANS], np.mean(scores, axis=1), atol=1e-7)
    assert_allclose(summary[STDS], np.std(scores, axis=1), atol=1e-7)


def test_form_window_search(spark, awkward_dir, table):
    summary = frame(
        models.form_window_search(spark, awkward_dir, [2, 5]), "log_loss_mean"
    )
    assert summary.is_best.tolist() == [True, False] and summary.log_loss_mean.is_unique
    default_window_scores = summary.set_index("window_size")[MEANS].loc[5]
    assert_allclose(
        default_window_scores, cross_validation_scores(table).mean(axis=0), atol=1e-7
    )


def test_forward_validation_trains_on_prior_seasons_only(spark, awkward_dir, table):
    season = (table.kickoff - pd.DateOffset(months=6)).dt.year
    expected = [
        (year, len(train_df), len(test_df), *logistic_scores(test_df, train_df))
        for year in (2021, 2024)
        for train_df, test_df in [(table[season < year], table[season == year])]
    ]
    seasons = [int(season.min()), 2021, 2024, 2030]
    assert_same_rows(
        models.season_forward_validation(spark, awkward_dir, seasons), expected, 1e-7
    )


def expected_forecasts(train_df, data_dir: str) -> list[tuple]:
    fixtures_df = (
        run_sql(features_sql.FIXTURE_FEATURES, data_dir)
        .to_pandas()
        .dropna(subset=FEATURES)
    )
    probabilities = brute_force.logistic_probabilities(fixtures_df, train_df, FEATURES)
    return [
        (i, "HDA"[p.argmax()], *p.tolist())
        for i, p in zip(fixtures_df.match_id, probabilities)
    ]


def test_fixtures_are_scored_by_saved_model(spark, awkward_dir, table, tmp_path):
    forecasts = models.score_fixtures(spark, awkward_dir, str(tmp_path))
    assert_same_rows(forecasts, expected_forecasts(table, awkward_dir), 1e-7)
    assert {path.name for path in tmp_path.glob("[!.]*")} == {
        "model",
        "fixture_forecasts",
    }


def test_streaming_fixture_scoring_matches_batch(spark, awkward_dir, table, tmp_path):
    tables = made_up.make_edge_case_tables()
    played_matches = [row for row in tables["raw_matches"] if row["fthg"] is not None]
    updates = {
        -1 - row["update_id"]: row
        for row in tables["match_updates"]
        if row["fthg"] is None
    }
    fixtures = [
        row | {"match_id": surrogate_id} for surrogate_id, row in updates.items()
    ]
    data_dir = made_up.write_tables(
        tmp_path, {"raw_matches": played_matches + fixtures}
    )
    expected = [
        (
            updates[surrogate_id]["update_id"],
            updates[surrogate_id]["match_id"],
            *forecast,
        )
        for surrogate_id, *forecast in expected_forecasts(table, data_dir)
    ]
    assert expected
    assert_same_rows(streams.stream_score_fixtures(spark, awkward_dir), expected, 1e-7)


def test_boosting_queries_use_same_folds_and_model(spark, awkward_dir, table):
    estimator = BoostedTrees(n_rounds=3, max_depth=2)
    test_df = frame(
        models.boosted_trees(spark, awkward_dir, estimator).where("fold = 0")
    )
    cv_predictions = frame(
        models.cross_val_predict(spark, awkward_dir, {"trees": estimator})
    )
    loss_curve = frame(
        models.boosting_loss_curve(spark, awkward_dir, estimator), "round_no"
    )
    probabilities = test_df[list(PROBABILITY_COLUMNS)].to_numpy()
    assert cv_predictions.fold.tolist() == table.fold.tolist()
    assert_allclose(
        cv_predictions[cv_predictions.fold == 0][list(PROBABILITY_COLUMNS)],
        probabilities,
    )
    expected_loss = brute_force.scores(test_df.label.to_numpy(), probabilities)[-1]
    assert loss_curve.test_log_loss.iloc[-1] == pytest.approx(expected_loss)


def test_hyperparameter_search_matches_standalone_cross_validation(spark, awkward_dir):
    estimator = BoostedTrees(n_rounds=3, max_depth=2)
    candidates = [
        estimator,
        replace(estimator, n_rounds=6),
        replace(estimator, learning_rate=0.5),
    ]
    search_results = models.boosting_settings_search(spark, awkward_dir, candidates)
    summary = frame(search_results, "learning_rate", "n_rounds")
    assert summary.n_rounds.tolist() == [3, 6, 3]
    assert np.flatnonzero(summary.is_best).tolist() == [summary.log_loss_mean.idxmin()]
    expected = frame(
        models.compare_models(spark, awkward_dir, {"trees": estimator}), "model_rank"
    )
    assert_allclose(summary[MEANS + STDS].head(1), expected[MEANS + STDS])


def test_custom_estimators_are_ranked_with_builtin_classifiers(
    spark, awkward_dir, table
):
    assembler = VectorAssembler(inputCols=list(MARKET_FEATURES), outputCol="features")
    candidates = FULL_CLASSIFIERS | {
        "boosted_trees": BoostedTrees(n_rounds=3, max_depth=2),
        "bayes": Pipeline(stages=[assembler, NaiveBayes(modelType="gaussian")]),
        "bare bayes": NaiveBayes(modelType="gaussian"),
    }
    ranking = frame(models.compare_models(spark, awkward_dir, candidates), "model_rank")
    assert ranking.model_rank.tolist() == [1, 2, 3, 4, 5] and set(ranking.n_rows) == {
        len(table)
    }
    assert (
        ranking.accuracy_mean.is_monotonic_decreasing
        and ranking.log_loss_mean.is_unique
    )
    means = ranking.set_index("model_name")[MEANS]
    assert_allclose(
        means.loc["logreg"], cross_validation_scores(table).mean(axis=0), atol=1e-7
    )
    for name, features in {"bayes": MARKET_FEATURES, "bare bayes": FEATURES}.items():
        splits = (
            (table[table.fold == fold], table[table.fold != fold]) for fold in range(5)
        )
        expected = np.mean(
            [naive_bayes_scores(*split, list(features)) for split in splits], axis=0
        )
        assert_allclose(means.loc[name], expected, atol=1e-5)


def naive_bayes_scores(test_df, train_df, features) -> list[float]:
    by_class = train_df.groupby("label")[features]
    variances = (
        by_class.var(ddof=0).to_numpy() + 1e-9 * train_df[features].var(ddof=0).max()
    )
    deviations = test_df[features].to_numpy()[:, None] - by_class.mean().to_numpy()
    log_likelihoods = -(deviations**2 / variances + np.log(variances)).sum(axis=2) / 2
    probabilities = brute_force.softmax(
        log_likelihoods + np.log(by_class.size().to_numpy())
    )
    return brute_force.scores(test_df.label.to_numpy(), probabilities)


def test_categorical_feature_search(spark, awkward_dir, table):
    summary = frame(
        models.categorical_feature_search(spark, awkward_dir), "n_categories"
    )
    column_sets = [[], ["division"], ["division", "home_team", "away_team"]]
    assert summary.category_set.tolist() == ["none", "division", "division_teams"]
    assert summary.n_categories.tolist() == [
        table[cols].nunique(dropna=False).sum() for cols in column_sets
    ]
    assert np.flatnonzero(summary.is_best).tolist() == [summary.accuracy_mean.idxmax()]
    expected = np.array(
        [
            cross_validation_scores(table, FEATURES, cols).mean(axis=0)
            for cols in column_sets
        ]
    )
    assert_allclose(summary[MEANS][:2], expected[:2], atol=1e-7)
    assert_allclose(summary[MEANS][2:], expected[2:], atol=0.01)


def test_default_boosting_beats_class_prior_baseline_on_test_fold(spark, sample_dir):
    larger_sample_dir = str(Path(sample_dir).with_name("sf0.01"))
    test_df = frame(models.boosted_trees(spark, larger_sample_dir).where("fold = 0"))
    priors = test_df.label.value_counts(normalize=True)
    scores = brute_force.scores(
        test_df.label.to_numpy(), test_df[list(PROBABILITY_COLUMNS)].to_numpy()
    )
    assert 5 * len(test_df) > 20_000
    assert (
        scores[0] > priors.max() + 0.03 and scores[-1] < -priors @ np.log(priors) - 0.02
    )
