"""Test chunked boosting passes and tree prediction."""

import tracemalloc

import numpy as np
import pytest
from numpy.testing import assert_array_equal

from matchform.ml import shards
from matchform.ml.binning import BinnedRows
from matchform.ml.shards import GrowingTree, Shard, PassSpec, consecutive_spans
from matchform.ml.training import Rows
from matchform.ml.trees import DIVISION, SplitRule, Tree


def test_chunked_pass_limits_peak_memory_and_matches_unchunked_sums(monkeypatch):
    rng, n_rows = np.random.default_rng(0), 1_000_000
    bins = rng.integers(8, size=(n_rows, 2), dtype=np.uint8)
    labels, keys, divisions = rng.integers([[3], [2**62], [300]], size=(3, n_rows))
    shard = Shard.of(
        0, Rows(bins, labels, keys, divisions, divisions), consecutive_spans([7, 7])
    )
    growing_trees = [
        GrowingTree(n, n + 2**30, (0, 1), Tree((0, 1, 1), (3, 2, 5))) for n in range(3)
    ]
    pass_spec = PassSpec(SplitRule(1.0, 1.0), 0.9, 0.9, (), growing_trees)
    tracemalloc.start()
    chunked_sums = shard.candidate_sums(pass_spec)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 16 * n_rows
    monkeypatch.setattr(shards, "_CHUNK_ROWS", n_rows)
    unchunked_sums = shard.candidate_sums(pass_spec)
    assert_array_equal(chunked_sums.cuts.values, unchunked_sums.cuts.values)
    assert_array_equal(chunked_sums.shared, unchunked_sums.shared)


@pytest.mark.parametrize("depth", [1, 2, 5, 7, 8, 10])
def test_tree_predicts_leaf_value_for_each_row(depth):
    rng = np.random.default_rng(depth)
    bins = rng.integers(8, size=(300, 9), dtype=np.uint8)
    divisions = np.arange(300) % 4
    split_features, split_values = rng.integers(
        [[DIVISION], [0]], [[9], [7]], (2, 2**depth - 1)
    ).tolist()

    def find_leaf(row: int) -> int:
        node = 0
        for width in 2 ** np.arange(depth):
            feature = split_features[width - 1 + node]
            split_value = split_values[width - 1 + node]
            in_division = feature == DIVISION and divisions[row] == split_value
            node += width * (
                bins[row, feature] > split_value if feature >= 0 else in_division
            )
        return node

    tree = Tree(tuple(split_features), tuple(split_values), tuple(range(2**depth)))
    assert tree.predict(BinnedRows.of(bins, divisions)).tolist() == list(
        map(find_leaf, range(300))
    )
