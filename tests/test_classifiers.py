"""Tests for the classifiers against exact single-machine reference implementations."""

import pickle
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from matchform import settings
from matchform.columns import PROBABILITY_COLUMNS
from matchform.ml.blocks import Blocks
from matchform.ml.boosting import BoostedTrees
from matchform.ml.logistic import LogisticRegression
from matchform.ml.shards import (
    GrowingTree,
    Shard,
    PassSpec,
    bytes_per_row,
    consecutive_spans,
)
from matchform.ml.training import LOCAL, Rows
from matchform.ml.trees import (
    DIVISION,
    MAX_PACKED_ROWS,
    FIXED_POINT_SCALE,
    DivisionSplitCandidates,
    SplitRule,
    Sums,
    Tree,
    pack_gradients,
)
from matchform.ml.validation import Folds
from tests import brute_force
from tests.made_up import POINT_FEATURES, make_labelled_points

TRAIN_POINTS = make_labelled_points(600)
TEST_POINTS = make_labelled_points(400, seed=1).replace({"F1": "never seen"})
SMALL_BOOSTED_TREES = BoostedTrees(n_rounds=10, max_depth=3, learning_rate=0.3)


@pytest.fixture
def fit(store_points):
    return lambda classifier, rows=TRAIN_POINTS: classifier.fit(
        store_points(rows), POINT_FEATURES
    )


@pytest.fixture
def predict(store_points):
    def collect_predictions(
        model, rows=TEST_POINTS, columns=PROBABILITY_COLUMNS
    ) -> np.ndarray:
        predictions = model.predict(store_points(rows)).toArrow().to_pandas()
        return predictions.sort_values("match_id")[list(columns)].to_numpy()

    return collect_predictions


@pytest.mark.parametrize("n_shared", [100, 3, 0])
def test_logistic_regression_matches_exact_solution(fit, predict, configure, n_shared):
    configure(settings.SHARED_DIVISIONS, n_shared)
    configure(settings.BLOCK_ROWS, 100 if n_shared else 1_000)
    expected = brute_force.logistic_probabilities(
        TEST_POINTS, TRAIN_POINTS, POINT_FEATURES
    )
    assert_allclose(predict(fit(LogisticRegression())), expected, atol=1e-9)


def test_logistic_coefficients_reproduce_probabilities(fit, predict):
    model = fit(LogisticRegression())
    terms = {
        (row.y_ftr, row.term): row.coefficient for row in model.coefficients().collect()
    }
    names = [
        *POINT_FEATURES,
        "",
        "D1",
        "E0",
        "F1",
        "SP1",
        "rare",
        "é",
        None,
        "intercept",
    ]
    coefficients = np.array(
        [[terms.pop((outcome, name)) for outcome in "HDA"] for name in names]
    )
    scores = (
        brute_force.design_matrix(TEST_POINTS, TRAIN_POINTS, POINT_FEATURES)
        @ coefficients[:-1]
    )
    assert not terms
    assert_allclose(coefficients.sum(axis=1), 0, atol=1e-9)
    assert_allclose(
        brute_force.softmax(scores + coefficients[-1]), predict(model), atol=1e-9
    )


@pytest.mark.parametrize("max_depth, overlap", [(2, False), (1, True)])
def test_boosting_matches_exact_greedy_reference(fit, predict, max_depth, overlap):
    rows = TRAIN_POINTS.head(200)
    classifier = BoostedTrees(
        10, max_depth, 0.3, row_share=1, column_share=1, overlap=overlap
    )
    expected = brute_force.boosted_probabilities(
        rows, POINT_FEATURES, 10, max_depth, 0.3
    )
    assert_allclose(predict(fit(classifier, rows), rows), expected, atol=2e-4)


@pytest.mark.parametrize("max_depth", [3, 5])
def test_overlapping_and_sequential_rounds_give_similar_predictions(
    fit, predict, max_depth
):
    classifiers = (
        BoostedTrees(30, max_depth, overlap=overlap) for overlap in (True, False)
    )
    overlapping, sequential = (
        predict(fit(clf, make_labelled_points(3_000))) for clf in classifiers
    )
    losses = [
        brute_force.scores(TEST_POINTS.label.to_numpy(), p)[-1]
        for p in (overlapping, sequential)
    ]
    assert losses[0] == pytest.approx(losses[1], abs=0.01)
    assert (overlapping.argmax(axis=1) == sequential.argmax(axis=1)).mean() >= 0.95


def test_trees_are_independent_of_row_order_and_partitioning(fit, configure):
    rows = make_labelled_points(70_000)
    classifier = replace(SMALL_BOOSTED_TREES, n_rounds=4)
    expected_rounds = fit(classifier, rows).fits[0].rounds
    assert any(DIVISION in tree.tests for trees in expected_rounds for tree in trees)
    for n_shared, block_rows in [(0, 100_000), (1, 2_000)]:
        configure(settings.SHARED_DIVISIONS, n_shared)
        configure(settings.BLOCK_ROWS, block_rows)
        assert fit(classifier, rows[::-1]).fits[0].rounds == expected_rounds


def test_task_result_is_much_smaller_than_full_shard():
    rng, n_features = np.random.default_rng(0), 15
    n_rows = settings.SHARD_BYTES.default // bytes_per_row(n_features)
    divisions = np.arange(n_rows) * 3_000 // n_rows
    rows = Rows(
        features=rng.integers(256, size=(n_rows, n_features), dtype=np.uint8),
        labels=rng.integers(3, size=n_rows),
        row_keys=rng.integers(2**62, size=n_rows),
        division_keys=divisions,
        slots=np.where(divisions < 2, 5_000 + divisions, LOCAL),
    )
    trees = (
        Tree(*[tuple(range(2**depth - 1))] * 2) for depth in range(5) for _ in range(3)
    )
    growing_trees = [
        GrowingTree(n % 3, n, tuple(range(14)), tree) for n, tree in enumerate(trees)
    ]
    shard = Shard.of(0, rows, consecutive_spans([255] * n_features))
    sums = shard.candidate_sums(
        PassSpec(SplitRule(1.0, 1.0), 0.9, 0.9, (), growing_trees)
    )
    assert sums.slots.tolist() == [5_000, 5_001] and sums.local.keys.shape[1] < 300
    assert len(pickle.dumps(sums)) < len(pickle.dumps(shard)) / 20


@pytest.mark.parametrize("least_curvature", [0.0, 1.0, 6.0])
def test_candidate_pruning_keeps_best_division_split(least_curvature):
    rng = np.random.default_rng(0)
    rule = SplitRule(1.0, least_curvature)
    sums = FIXED_POINT_SCALE * np.stack(
        [rng.integers(-4, 5, (600, 40)), rng.integers(0, 9, (600, 40))]
    )
    sums *= np.arange(40) < rng.integers(1, 41, (600, 1))
    keys = np.tile(np.arange(40), (600, 1))
    local_totals = sums.sum(axis=2)
    totals = local_totals + FIXED_POINT_SCALE * np.stack(
        [rng.integers(-30, 30, 600), rng.integers(0, 9, 600)]
    )
    pruned = rule.contenders(local_totals, DivisionSplitCandidates(sums, keys))
    expected_splits = rule.best(totals, sums, DIVISION, keys)
    for actual, expected in zip(
        rule.best(totals, pruned.right_sums, DIVISION, pruned.keys), expected_splits
    ):
        assert_array_equal(actual, expected)


def test_packed_sums_are_exact_at_boundary_values():
    for gradient in (-1, 1):
        packed = pack_gradients(
            np.full(MAX_PACKED_ROWS, gradient), np.full(MAX_PACKED_ROWS, 0.5)
        )
        sums = Sums.unpack(packed.sum(keepdims=True), MAX_PACKED_ROWS)
        for _ in range(8):
            sums += sums
        scaled_row_count = FIXED_POINT_SCALE * sums.n_rows
        assert sums.values.tolist() == [
            [gradient * scaled_row_count],
            [scaled_row_count // 2],
        ]


def test_loss_curve_decreases_and_ends_at_final_model_loss(store_points):
    folds = Folds.deal(store_points(TRAIN_POINTS), features=POINT_FEATURES)
    curve = (
        folds.loss_curve(0, SMALL_BOOSTED_TREES)
        .toArrow()
        .to_pandas()
        .sort_values("round_no")
    )
    predictions = (
        folds.train_without(0, SMALL_BOOSTED_TREES)
        .predict(folds.rows)
        .toArrow()
        .to_pandas()
    )
    assert curve.round_no.tolist() == list(range(1, 11)) and set(curve.n_rows) == {600}
    assert (np.diff([np.log(3), *curve.train_log_loss]) < 0).all()
    for is_test, rows in predictions.groupby(predictions.fold == 0):
        column = "test_log_loss" if is_test else "train_log_loss"
        loss = brute_force.scores(
            rows.label.to_numpy(), rows[list(PROBABILITY_COLUMNS)].to_numpy()
        )[-1]
        assert curve[column].iloc[-1] == pytest.approx(loss)


def test_training_recovers_from_eviction_of_all_cached_blocks(spark, fit, monkeypatch):
    classifier = BoostedTrees(n_rounds=185, max_depth=1)
    expected_rounds = fit(classifier).fits[0].rounds
    original_sum = Blocks.sum
    pass_counter = iter(range(1_000))
    block_manager = spark.sparkContext._jsc.sc().env().blockManager().master()
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoint_counts = []

    def sum_with_eviction(blocks, *args):
        if next(pass_counter) % 30 == 1:
            for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
                block_manager.removeRdd(rdd_id, True)
            checkpoint_counts.append(len(list(checkpoint_dir.rglob("rdd-*"))))
        return original_sum(blocks, *args)

    monkeypatch.setattr(Blocks, "sum", sum_with_eviction)
    assert fit(classifier).fits[0].rounds == expected_rounds
    assert max(checkpoint_counts) == checkpoint_counts[-1] == 1 and not any(
        checkpoint_dir.rglob("rdd-*")
    )
    assert not spark.sparkContext._jsc.getPersistentRDDs()
