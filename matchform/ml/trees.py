"""Regression trees on binned rows: tree structure, gradient statistics and split selection."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np

from matchform.ml.binning import BinnedRows

# Sentinel values used in place of a node's split feature index.
NO_SPLIT = -1
DIVISION = -2

# Gradients and Hessians (curvatures) are stored as fixed-point integers with this scale. Their
# sums are then exact in any order, so the trees are identical on any cluster.
FIXED_POINT_SCALE = 2**12
# Up to this row count, both sums can be packed into one 64-bit integer and accumulated with a
# single addition.
MAX_PACKED_ROWS = 2**20 - 1
_CURVATURE_BITS = 31
# Sized so that a batch's candidate splits fit in the CPU cache.
_LEAVES_PER_BATCH = 16


@dataclass(frozen=True)
class Tree:
    """A complete binary tree, stored level by level. A node without a split sends all rows left.

    On a level with `n` nodes, node `i` has children `i` and `n + i` on the next level.
    """

    tests: tuple[int, ...] = ()
    cuts: tuple[int, ...] = ()
    values: tuple[float, ...] = ()

    @property
    def n_leaves(self) -> int:
        return len(self.tests) + 1

    @property
    def depth(self) -> int:
        return len(self.tests).bit_length()

    def deepened(
        self, features: np.ndarray, thresholds: np.ndarray, values: np.ndarray
    ) -> "Tree":
        """Return a copy with every leaf split. `values` rows are the left, then right children."""
        new_values = tuple(values.ravel().tolist())
        return Tree(
            (*self.tests, *features.tolist()),
            (*self.cuts, *thresholds.tolist()),
            new_values,
        )

    @property
    def leaves_from_left(self) -> np.ndarray:
        return np.arange(self.n_leaves).reshape([2] * self.depth).T.ravel()

    def places_of(self, rows: BinnedRows) -> np.ndarray:
        """Return the 1-based position of each row's leaf in `leaves_from_left`.

        Evaluating every node on all rows with byte masks is faster than per-row traversal.
        """
        first_leaf = np.min_scalar_type(self.n_leaves).type(1)
        positions = self._places(rows, 0, 1, first_leaf)
        return positions if positions.ndim else np.full(len(rows), positions)

    def _places(
        self, rows: BinnedRows, node: int, width: int, first_leaf: np.integer
    ) -> np.ndarray:
        """Return all rows' leaf positions in this subtree, or `first_leaf` if none go right."""
        n_subtree_leaves = self.n_leaves // width
        if n_subtree_leaves == 1:
            return first_leaf
        left = (
            first_leaf
            if n_subtree_leaves == 2
            else self._places(rows, node, 2 * width, first_leaf)
        )
        feature = self.tests[width - 1 + node]
        threshold = self.cuts[width - 1 + node]
        if feature >= 0:
            goes_right = rows.bins[feature] > threshold
        elif feature == DIVISION and threshold in rows.code_of_division:
            goes_right = rows.division_codes == rows.code_of_division[threshold]
            if not goes_right.any():
                return left
        else:
            return left
        if n_subtree_leaves == 2:
            return goes_right.view(np.uint8) + first_leaf
        right = self._places(
            rows, width + node, 2 * width, first_leaf + n_subtree_leaves // 2
        )
        if not left.ndim:
            # `np.maximum` is ten times slower with a scalar operand than with an array.
            return goes_right.view(np.uint8) * (right - left) + left
        # Every leaf position in the right subtree is greater than all those in the left.
        return np.maximum(left, goes_right.view(np.uint8) * right)

    def predict(self, rows: BinnedRows) -> np.ndarray:
        leaf_values = np.zeros(self.n_leaves + 1, np.float32)
        leaf_values[1:] = np.array(self.values)[self.leaves_from_left]
        return leaf_values.take(self.places_of(rows), mode="wrap")


# One boosting round: a tree for each class.
Round = Sequence[Tree]


def add_rounds(
    scores: np.ndarray, rounds: Iterable[Round], rows: BinnedRows
) -> np.ndarray:
    """Add the trees' predictions in place to `scores`, which has one row per class."""
    for trees in rounds:
        for class_scores, tree in zip(scores, trees):
            class_scores += tree.predict(rows)
    return scores


def pack_gradients(gradients: np.ndarray, hessians: np.ndarray) -> np.ndarray:
    """Pack each row's gradient (in [-1, 1]) and Hessian (at most 0.5) into one integer."""
    packed = np.rint(gradients * FIXED_POINT_SCALE).astype(np.int32).astype(np.int64)
    packed <<= _CURVATURE_BITS
    packed += np.rint(hessians * FIXED_POINT_SCALE).astype(np.int32)
    return packed


def _sum_dtype(n_rows: int) -> type:
    return np.int32 if n_rows * FIXED_POINT_SCALE < 2**31 else np.int64


@dataclass(frozen=True)
class Sums:
    """Stacked gradient and Hessian sums, in the narrowest integer dtype that `n_rows` allows."""

    values: np.ndarray
    n_rows: int

    @classmethod
    def unpack(cls, packed: np.ndarray, n_rows: int) -> "Sums":
        values = np.empty((2, *packed.shape), _sum_dtype(n_rows))
        values[0], values[1] = packed >> _CURVATURE_BITS, packed & (
            2**_CURVATURE_BITS - 1
        )
        return cls(values, n_rows)

    def __add__(self, other: "Sums") -> "Sums":
        n_rows = self.n_rows + other.n_rows
        return Sums(np.add(self.values, other.values, dtype=_sum_dtype(n_rows)), n_rows)


class Splits(NamedTuple):
    """One split per leaf. Rows go right if their bin exceeds, or their division equals, `cuts`."""

    worth: np.ndarray
    tests: np.ndarray
    cuts: np.ndarray
    right_sums: np.ndarray

    def or_better(self, other: "Splits") -> "Splits":
        """Return the higher-scoring split per leaf. Tie-breaking ignores operand order."""
        wins_tie = np.where(
            other.tests == self.tests, other.cuts < self.cuts, other.tests > self.tests
        )
        is_better = np.where(
            other.worth == self.worth, wins_tie, other.worth > self.worth
        )
        return Splits(
            *(np.where(is_better, new, current) for new, current in zip(other, self))
        )


class DivisionSplitCandidates(NamedTuple):
    """Candidate divisions per leaf, in ascending key order, with their right-child sums."""

    right_sums: np.ndarray
    keys: np.ndarray


@dataclass(frozen=True)
class SplitRule:
    """Second-order leaf values and split scores (Chen and Guestrin, 2016).

    Sums use the layout of `Sums.values`, and `totals` holds the sums over entire leaves.
    """

    leaf_penalty: float
    min_child_curvature: float
    min_gain: float = 1e-6

    def best(
        self,
        totals: np.ndarray,
        right_sums: np.ndarray,
        features: np.ndarray,
        thresholds: np.ndarray,
    ) -> Splits:
        """Select each leaf's best split along the last axis, subject to `min_gain`.

        Ties go to the first candidate.
        """
        leaves = np.arange(totals.shape[1])
        features, thresholds = (
            np.broadcast_to(arr, right_sums.shape[1:]) for arr in (features, thresholds)
        )
        no_split = Splits(
            worth=self._worth(totals) + self.min_gain * FIXED_POINT_SCALE,
            tests=np.full_like(leaves, NO_SPLIT),
            cuts=np.zeros_like(leaves),
            right_sums=np.zeros_like(totals),
        )
        if thresholds.size == 0:
            return no_split
        batches = (
            slice(start, start + _LEAVES_PER_BATCH)
            for start in leaves[::_LEAVES_PER_BATCH]
        )
        batch_scores = (
            self._split_worth(totals[:, batch, None], right_sums[:, batch])
            for batch in batches
        )
        best_idx = np.concatenate([scores.argmax(axis=1) for scores in batch_scores])
        best_sums = right_sums[:, leaves, best_idx]
        scores = self._split_worth(totals, best_sums)
        return no_split.or_better(
            Splits(
                scores,
                features[leaves, best_idx],
                thresholds[leaves, best_idx],
                best_sums,
            )
        )

    def contenders(
        self, partial_totals: np.ndarray, divisions: DivisionSplitCandidates
    ) -> DivisionSplitCandidates:
        """Prune fully aggregated divisions that cannot be a leaf's best split for any leaf totals.

        The score is convex in a split's two sums, so its maximum lies on their convex hull. Sorted
        by Hessian, a hull point has the running maximum or minimum gradient from either end.
        `partial_totals` covers part of each leaf, which is enough to show that most candidates
        meet the minimum Hessian for the left child.
        """
        if divisions.keys.size == 0:
            return divisions
        stacked = np.stack([divisions.keys, *divisions.right_sums])
        stacked = np.take_along_axis(stacked, np.lexsort(stacked)[None], axis=2)
        keys, gradients, hessians = stacked
        eligible = hessians >= self._least_curvature
        eligible[:, 1:] &= (np.diff(gradients) != 0) | (np.diff(hessians) != 0)
        known_valid = eligible & (
            partial_totals[1, :, None] - hessians >= self._least_curvature
        )
        keep_mask = eligible & ~known_valid
        for sign, direction in product((1, -1), repeat=2):
            signed_gradients = np.where(known_valid, sign * gradients, -np.inf)[
                :, ::direction
            ]
            running_max = np.maximum.accumulate(
                np.insert(signed_gradients, 0, -np.inf, axis=1), axis=1
            )
            keep_mask[:, ::direction] |= signed_gradients > running_max[:, :-1]
        keep_idx = np.lexsort((keys, ~keep_mask))[
            None, :, : keep_mask.sum(axis=1).max()
        ]
        stacked = np.take_along_axis(stacked, keep_idx, axis=2)
        return DivisionSplitCandidates(stacked[1:], stacked[0])

    def child_values(self, totals: np.ndarray, splits: Splits) -> np.ndarray:
        """Return the leaf values of the left and right children."""
        gradients, hessians = np.stack(
            [totals - splits.right_sums, splits.right_sums], axis=1
        )
        return -gradients / (hessians + self._penalty)

    @property
    def _penalty(self) -> float:
        return max(float(self.leaf_penalty) * FIXED_POINT_SCALE, 1.0)

    @property
    def _least_curvature(self) -> int:
        return round(self.min_child_curvature * FIXED_POINT_SCALE)

    def _split_worth(self, totals: np.ndarray, right_sums: np.ndarray) -> np.ndarray:
        left_sums = totals - right_sums
        scores = self._worth(left_sums)
        scores += self._worth(right_sums)
        scores[np.minimum(left_sums[1], right_sums[1]) < self._least_curvature] = 0
        return scores

    def _worth(self, sums: np.ndarray) -> np.ndarray:
        scores = np.square(sums[0], dtype=np.float64)
        scores /= sums[1] + self._penalty
        return scores
