"""Tests that a logistic regression pass processes rows in small chunks."""

import tracemalloc

import numpy as np
from numpy.testing import assert_allclose

from matchform.ml import logistic
from matchform.ml.arrays import one_hot_encode, softmax
from matchform.ml.training import LOCAL, Block, Rows


def test_chunked_pass_uses_less_memory_than_block_and_matches_unchunked(monkeypatch):
    rng = np.random.default_rng(0)
    n_rows = 100_000
    columns = list(range(15))
    divisions = np.maximum(np.arange(n_rows) // 1_500 - 12, 0)
    features = rng.normal(size=(n_rows, 15))
    labels = rng.integers(3, size=n_rows)
    rows = Rows(
        features, labels, np.arange(n_rows), divisions, np.where(divisions, LOCAL, 0)
    )
    objective = logistic._Objective(
        columns, np.zeros(15), np.ones(15), np.ones(3), np.ones(3, bool), n_shared=1
    )
    params = rng.normal(size=51) / 5
    block = Block(rows, {0: rows.row_keys % 5 > 0})
    tracemalloc.start()
    chunked_sums = logistic._evaluate_block(
        {0: objective}, columns, {0: params}, block
    )[0]
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < features.nbytes
    monkeypatch.setattr(logistic, "_PIECE_ROWS", n_rows)
    for name, expected in logistic._evaluate_block(
        {0: objective}, columns, {0: params}, block
    )[0].items():
        assert_allclose(chunked_sums[name], expected, rtol=1e-9, atol=1e-7)


def test_optimize_offsets_exponentiates_each_score_once(monkeypatch):
    rng = np.random.default_rng(0)
    n_rows = 9_000
    original_exp = np.exp
    input_sizes = []
    runs = logistic._DivisionRuns(np.arange(n_rows) // 1_000)
    labels = rng.integers(3, size=n_rows)
    scores = rng.normal([[3], [0], [-2]], size=(3, n_rows))
    weights = 1.0 + labels
    scores[0, 0] = 1e4
    monkeypatch.setattr(
        np,
        "exp",
        lambda values: input_sizes.append(values.size) or original_exp(values),
    )
    offsets = logistic._optimize_offsets(runs, labels, scores, weights)
    assert sum(input_sizes) < 2 * scores.size
    residuals = softmax(scores + runs.spread(offsets)) - one_hot_encode(labels)
    assert_allclose(runs.sum(weights * residuals) + offsets, 0, atol=1e-8)
