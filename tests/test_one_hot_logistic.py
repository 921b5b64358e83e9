"""Test the logistic regression baseline with multiple categorical columns."""

import pickle

import pytest
from numpy.testing import assert_allclose

from matchform.columns import PROBABILITY_COLUMNS
from matchform.ml.blocks import Blocks
from matchform.ml.logistic import LogisticRegression
from tests import brute_force
from tests.made_up import POINT_FEATURES, make_labelled_points

CATEGORICAL_COLUMNS = ["division", "team"]
ESTIMATOR = LogisticRegression().with_categories(POINT_FEATURES, CATEGORICAL_COLUMNS)


def with_teams(points, n_teams):
    return points.assign(team=(points.match_id % n_teams).astype(str))


def test_fit_converges_without_collecting_offsets_to_driver(store_points, monkeypatch):
    train_df = with_teams(make_labelled_points(900), 300)
    test_df = with_teams(make_labelled_points(400, seed=1), 400)
    original_sum, result_sizes = Blocks.sum, []

    def sum_and_record_size(*args):
        result_sizes.append(len(pickle.dumps(sums := original_sum(*args))))
        return sums

    monkeypatch.setattr(Blocks, "sum", sum_and_record_size)
    fitted = ESTIMATOR.fit(store_points(train_df))
    predictions = (
        fitted.transform(store_points(test_df))
        .orderBy("match_id")
        .select(*PROBABILITY_COLUMNS)
    )
    expected = brute_force.logistic_probabilities(
        test_df, train_df, POINT_FEATURES, CATEGORICAL_COLUMNS
    )
    assert_allclose(predictions.collect(), expected, atol=2e-3)
    assert fitted.model.offsets.count() == 308 and max(result_sizes) < 308 * 3 * 8 / 2


@pytest.mark.parametrize("n_rows, expected", [(0, [1 / 3] * 3), (1, [0, 0, 1])])
def test_fit_handles_empty_and_single_row_input(store_points, n_rows, expected):
    df = store_points(with_teams(make_labelled_points(5), 2).assign(label=2))
    predictions = ESTIMATOR.fit(df.filter(f"match_id < {n_rows}")).transform(df)
    assert_allclose(predictions.select(*PROBABILITY_COLUMNS).collect(), [expected] * 5)
