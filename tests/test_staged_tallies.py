"""Test per-round evaluation metrics for boosted trees."""

import numpy as np
import pytest

from matchform.ml import boosting
from matchform.ml.arrays import one_hot_encode, log_softmax
from tests.comparing import assert_same_rows
from tests.made_up import POINT_FEATURES, make_labelled_points


def test_metrics_break_ties_by_lowest_class_index():
    rng = np.random.default_rng(0)
    scores = rng.integers(3, size=(3, 500)) / 2
    labels = rng.integers(3, size=500)
    *confusion, n_rows, loss = boosting._tally_metrics(
        scores, labels, 1.0 * one_hot_encode(labels)
    ).values()
    assert (
        confusion == np.bincount(3 * labels + scores.argmax(axis=0)).tolist()
        and n_rows == 500
    )
    assert loss == pytest.approx(
        -log_softmax(scores)[labels, range(500)].sum(), abs=1e-9
    )


def test_only_requested_rounds_are_evaluated(store_points):
    df = store_points(make_labelled_points(200).assign(part=0))
    model = boosting.BoostedTrees(n_rounds=4, max_depth=1).fit(df, POINT_FEATURES)
    expected = model.staged_tallies(df, "part").filter("round_no IN (2, 4)")
    assert_same_rows(model.staged_tallies(df, "part", rounds=[2, 4]), expected)
