"""Tests for joint histograms against sums computed separately for each feature and tree."""

import numpy as np
import pytest
from numpy.testing import assert_array_equal

from matchform.ml.histograms import Histograms, bundle_features, group_trees


@pytest.mark.parametrize("n_rows, most_additions", [(0, 20), (50, 20), (200_000, 4)])
def test_joint_histograms_match_direct_sums_with_bounded_additions_per_row(
    n_rows, most_additions
):
    rng = np.random.default_rng(0)
    bins = rng.integers([[256], [12], [12], [1]], size=(4, n_rows), dtype=np.uint8)
    bins[3] = bins[1] + bins[2]
    packed = rng.integers(-(2**40), 2**40, n_rows)
    leaf_counts = [1, 2, 4, 8, 16]
    leaf_ids = [
        rng.integers(count + 1, size=n_rows, dtype=np.uint8) for count in leaf_counts
    ]
    bundles = bundle_features(bins)
    groups = group_trees(
        dict(enumerate(leaf_counts)), n_rows, max(b.n_codes for b in bundles)
    )
    assert sorted(sum(groups, [])) == [0, 1, 2, 3, 4]
    assert sorted(feature for b in bundles for feature in b.features) == [0, 1, 2, 3]
    assert len(groups) * len(bundles) <= most_additions
    for trees in groups:
        histograms = Histograms(
            [leaf_ids[t] for t in trees], [leaf_counts[t] for t in trees], packed
        )
        leaf_masks = [
            leaf_ids[t] == leaf + 1 for t in trees for leaf in range(leaf_counts[t])
        ]
        for bundle in bundles:
            sums_by_code = histograms.by(bundle.codes, bundle.n_codes)
            for feature in bundle.features:
                expected = [
                    packed[mask] @ (bins[feature, mask, None] > range(30))
                    for mask in leaf_masks
                ]
                assert_array_equal(
                    bundle.above_cuts(sums_by_code, feature, 30), expected
                )
