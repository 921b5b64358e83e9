"""Test that tree prediction skips branches for divisions absent from the input."""

from dataclasses import replace

import numpy as np

from matchform.ml.binning import BinnedRows
from matchform.ml.trees import DIVISION, Tree


def test_predict_skips_feature_reads_for_absent_division_branch():
    accessed_features = []

    class BinsSpy(list):
        def __getitem__(self, feature):
            accessed_features.append(feature)
            return super().__getitem__(feature)

    bins = np.array([[0, 9], [9, 0], [9, 0], [0, 9]], np.uint8)
    rows = BinnedRows.of(bins, np.array([7, 7, 8, 8]))
    tree = Tree((DIVISION, 0, 1), (8, 4, 4), (10, 20, 30, 40))
    assert tree.predict(rows).tolist() == [10, 30, 20, 40]
    assert tree.predict(replace(rows[:2], bins=BinsSpy(rows[:2].bins))).tolist() == [
        10,
        30,
    ]
    assert accessed_features == [0]
