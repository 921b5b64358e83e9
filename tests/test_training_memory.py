"""Test that preparing a training set does not copy its blocks."""

import tracemalloc
from types import SimpleNamespace

import numpy as np
from numpy.testing import assert_allclose

from matchform.ml import training
from matchform.ml.training import LOCAL, Block, Rows


def test_summarize_fits_peak_memory_is_below_half_block_size():
    rng = np.random.default_rng(0)
    keys = np.arange(100_000)
    features = rng.normal(5, size=(len(keys), 15))
    train_mask = keys % 5 > 0
    rows = Rows(features, keys % 3, keys, keys // 1_000, np.full(len(keys), LOCAL))
    blocks = SimpleNamespace(sum=lambda func: func(Block(rows, {0: train_mask})))
    tracemalloc.start()
    summary = training.summarize_fits(blocks, 0)[0]
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < features.nbytes / 2
    assert (summary.n_rows, summary.n_divisions) == (80_000, 100)
    assert_allclose(summary.mean, features[train_mask].mean(axis=0))
    assert_allclose(summary.spread, features[train_mask].std(axis=0))
