"""Test that a boosting shard stores each row's bins and division only once."""

import pickle

import numpy as np
from numpy.testing import assert_array_equal

from matchform.ml.binning import BinnedRows
from matchform.ml.shards import Shard, bytes_per_row, consecutive_spans
from matchform.ml.training import Rows
from matchform.ml.trees import DIVISION, Tree, add_rounds


def test_shard_uses_at_most_one_byte_per_feature_and_preserves_scores():
    rng = np.random.default_rng(0)
    n_rows = 150_000
    bin_counts = [256] * 4 + [20] * 11
    bins = rng.integers(bin_counts, size=(n_rows, len(bin_counts)), dtype=np.uint8)
    labels, keys, divisions = rng.integers([[3], [2**62], [300]], size=(3, n_rows))
    spans = consecutive_spans(n_bins - 1 for n_bins in bin_counts)
    shard = Shard.of(0, Rows(bins, labels, keys, divisions, divisions), spans)
    assert len(pickle.dumps(shard)) // n_rows <= bytes_per_row(len(bin_counts)) <= 32
    rounds = [
        [Tree((feature, DIVISION, DIVISION), (9, 130 + feature, 299), (1, 2, 4, 8))] * 3
        for feature in range(len(bin_counts))
    ]
    expected = add_rounds(np.zeros((3, n_rows)), rounds, BinnedRows.of(bins, divisions))
    division_order = np.argsort(divisions, kind="stable")
    assert_array_equal(shard.after(rounds).scores, expected[:, division_order])
