"""Histogram aggregation by tree leaf and feature bin, with few additions per row.

Boosting time is dominated by accumulating every row once per tree and feature. To reduce this,
features with few distinct bin combinations are bundled, and trees with few leaves are grouped.
The histogram of a single tree and feature is a marginal of the resulting joint table, whose size
doesn't grow with the row count.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache, reduce
from itertools import combinations

import numpy as np

# These limits keep a codes-by-states table small enough to fit in the CPU cache.
_MAX_CODES = 2**10
_MAX_STATES = 85
# With fewer rows per cell, computing the marginals costs more than the joint table saves.
_ROWS_PER_CELL = 2
# Sample size for choosing feature bundles. It has no effect on the resulting sums.
_TRIAL_ROWS = 2**15
_CHUNK_ROWS = 2**15


@dataclass(frozen=True)
class Bundle:
    """Dictionary-encoded features: a code per row for its bin combination, and each code's bins."""

    features: tuple[int, ...]
    codes: np.ndarray
    bins: np.ndarray

    @classmethod
    def of(cls, features: tuple[int, ...], bins: np.ndarray) -> "Bundle":
        if len(features) == 1:
            codes = bins[features[0]].copy()
            n_codes = int(codes.max(initial=0)) + 1
            return cls(features, codes, np.arange(n_codes, dtype=np.uint8)[None])
        codes = np.zeros(bins.shape[1], np.intp)
        bins_by_code = np.zeros((0, 1), np.intp)
        for feature in features:
            joint = codes << 8 | bins[feature]
            is_present = np.bincount(joint, minlength=1) > 0
            codes = (np.cumsum(is_present) - 1)[joint]
            uniques = np.flatnonzero(is_present)
            bins_by_code = np.vstack([bins_by_code[:, uniques >> 8], uniques & 255])
        code_dtype = np.min_scalar_type(codes.max(initial=0))
        return cls(features, codes.astype(code_dtype), bins_by_code.astype(np.uint8))

    @property
    def n_codes(self) -> int:
        return self.bins.shape[1]

    def decode(self, bins: np.ndarray) -> None:
        """Decode the bundled features into `bins` in place. A single feature's codes are its bins."""
        if len(self.features) == 1:
            bins[self.features[0]] = self.codes
            return
        codes = self.codes.astype(np.intp)
        for feature, bin_by_code in zip(self.features, self.bins):
            bin_by_code.take(codes, out=bins[feature], mode="wrap")

    def above_cuts(
        self, histogram: np.ndarray, feature: int, n_cuts: int
    ) -> np.ndarray:
        """Convert a leaf-by-code histogram to right-child sums for each cut point of `feature`."""
        bins = self.bins[self.features.index(feature)]
        sort_order = np.argsort(bins, kind="stable")
        suffix_sums = np.zeros((len(histogram), self.n_codes + 1), np.int64)
        np.cumsum(
            histogram.take(sort_order[::-1], axis=1), axis=1, out=suffix_sums[:, 1:]
        )
        n_above = self.n_codes - np.searchsorted(
            bins[sort_order], np.arange(n_cuts), "right"
        )
        return suffix_sums.take(n_above, axis=1)


def bundle_features(bins: np.ndarray) -> list[Bundle]:
    """Assign each feature to one bundle, greedily merging the most interdependent ones first."""
    n_features, n_rows = bins.shape
    max_codes = min(_MAX_CODES, n_rows // (_ROWS_PER_CELL * _MAX_STATES))
    sample = bins[:, :: 1 + n_rows // _TRIAL_ROWS].astype(np.int64)

    @cache
    def count_codes(features: tuple[int, ...]) -> int:
        joint = reduce(lambda acc, feature: 257 * acc + sample[feature], features, 0)
        return 1 + np.count_nonzero(np.diff(np.sort(joint)))

    groups = [(feature,) for feature in range(n_features)]
    while pairs := [
        (a, b) for a, b in combinations(groups, 2) if count_codes(a + b) <= max_codes
    ]:
        a, b = min(
            pairs,
            key=lambda pair: count_codes(sum(pair, ()))
            / math.prod(map(count_codes, pair)),
        )
        groups = [group for group in groups if group not in (a, b)] + [a + b]
    return [Bundle.of(group, bins) for group in groups]


def group_trees(
    leaf_counts: Mapping[int, int], n_rows: int, n_codes: int
) -> list[list[int]]:
    """Group trees that benefit from a joint histogram, given `n_rows` rows and `n_codes` codes."""
    max_states = min(_MAX_STATES, n_rows // (_ROWS_PER_CELL * max(n_codes, 1)))
    groups: list[list[int]] = []
    for tree in sorted(leaf_counts, key=leaf_counts.get, reverse=True):
        for group in groups:
            if (
                math.prod(leaf_counts[member] + 1 for member in (*group, tree))
                <= max_states
            ):
                group.append(tree)
                break
        else:
            groups.append([tree])
    return groups


class Histograms:
    """Sums of `packed` row values, grouped by an arbitrary code and the leaves of several trees.

    A row's state in a tree is its leaf index plus one, or 0 if the row is excluded from that tree.
    """

    def __init__(
        self,
        states: Sequence[np.ndarray],
        leaf_counts: Sequence[int],
        packed: np.ndarray,
    ):
        self._shape = [count + 1 for count in leaf_counts]
        self._packed = packed
        self._joint = states[0].astype(np.uint16)
        for tree_states, n_states in zip(states[1:], self._shape[1:]):
            self._joint = self._joint * n_states + tree_states

    def by(self, codes: np.ndarray, n_codes: int) -> np.ndarray:
        """Return a histogram with one row per leaf, ordered by tree, and one column per code."""
        return self.margins(self.add_to(self.empty_table(n_codes), codes))

    def empty_table(self, n_codes: int) -> np.ndarray:
        """Return a zeroed table with one axis per tree and one for codes.

        The table can also accumulate other rows for the same trees.
        """
        return np.zeros((*self._shape, n_codes), np.int64)

    def add_to(self, table: np.ndarray, codes: np.ndarray) -> np.ndarray:
        flat = table.reshape(-1)
        stride = np.min_scalar_type(table.size).type(table.shape[-1])
        for start in range(0, len(codes), _CHUNK_ROWS):
            chunk = slice(start, start + _CHUNK_ROWS)
            cell_indices = self._joint[chunk] * stride + codes[chunk]
            np.add.at(flat, cell_indices.astype(np.intp), self._packed[chunk])
        return table

    @staticmethod
    def margins(table: np.ndarray) -> np.ndarray:
        tree_axes = range(table.ndim - 1)
        marginals = (
            table.sum(axis=tuple(set(tree_axes) - {axis})) for axis in tree_axes
        )
        return np.concatenate([marginal[1:] for marginal in marginals])
