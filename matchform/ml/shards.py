"""Executor-side gradient boosting: build per-shard histograms for the trees being grown."""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import accumulate, pairwise
from operator import add
from typing import NamedTuple

import numpy as np

from matchform.ml.arrays import N_CLASSES, one_hot_encode, seeded_hash, softmax
from matchform.ml.binning import BinnedRows
from matchform.ml.histograms import Bundle, Histograms, bundle_features, group_trees
from matchform.ml.training import LOCAL, Rows
from matchform.ml.trees import (
    MAX_PACKED_ROWS,
    DivisionSplitCandidates,
    Round,
    SplitRule,
    Sums,
    Tree,
    add_rounds,
    pack_gradients,
)

# Rows processed per chunk, chosen so that intermediate arrays stay in the CPU cache.
_CHUNK_ROWS = 2**16


def bytes_per_row(n_features: int) -> int:
    """Estimate a shard's row size: about a byte per feature, plus label, row hash and scores."""
    return n_features + 1 + 4 + 4 * N_CLASSES


def consecutive_spans(sizes: Iterable[int]) -> list[slice]:
    return [slice(*bounds) for bounds in pairwise(accumulate(sizes, initial=0))]


class GrowingTree(NamedTuple):
    """A partially built tree, its feature subset, and its seed for row and division sampling."""

    class_code: int
    seed: int
    features: tuple[int, ...]
    tree: Tree = Tree()


@dataclass(frozen=True)
class PassSpec:
    """Task parameters for one training pass of one fit."""

    rule: SplitRule
    row_share: float
    column_share: float
    unapplied: Sequence[Round]
    growing: Sequence[GrowingTree]

    @property
    def leaf_counts(self) -> list[int]:
        return [growing_tree.tree.n_leaves for growing_tree in self.growing]

    def leaf_spans(self) -> Iterator[tuple[GrowingTree, slice]]:
        """Pair each growing tree with its slice of the combined leaf axis."""
        return zip(self.growing, consecutive_spans(self.leaf_counts))

    def leaves_from_left(self, trees: Iterable[int]) -> np.ndarray:
        """Map tree indices to their leaves' indices on the combined leaf axis, left to right."""
        starts = list(accumulate(self.leaf_counts, initial=0))
        return np.concatenate(
            [starts[i] + self.growing[i].tree.leaves_from_left for i in trees]
        )

    def drawn_rows(self, growing_tree: GrowingTree, lots: np.ndarray) -> np.ndarray:
        # Multiplying by a random odd number permutes the 32-bit row hash space.
        return lots * np.uint32(growing_tree.seed | 1) <= int(
            self.row_share * (2**32 - 1)
        )

    def drawn_divisions(self, division_keys: np.ndarray) -> np.ndarray:
        """Return a (leaf, division) mask of the indicators sampled for each growing leaf's tree."""
        seeds = np.array([[growing_tree.seed] for growing_tree in self.growing])
        is_sampled = (
            seeded_hash(division_keys ^ seeds, 0) <= self.column_share * 2.0**64
        )
        return np.repeat(is_sampled, self.leaf_counts, axis=0)


@dataclass(frozen=True)
class CandidateSums:
    """Partial split statistics for one fit's growing leaves. Size doesn't grow with row count.

    `cuts` holds the right-child sums for each threshold of each feature, followed by the totals.
    `shared` holds the sums for the shared divisions in `slots`, which lists only those present in
    the contributing tasks.
    """

    rule: SplitRule
    cuts: Sums
    slots: np.ndarray
    shared: np.ndarray
    local: DivisionSplitCandidates

    @property
    def totals(self) -> np.ndarray:
        return self.cuts.values[:, :, -1]

    def __add__(self, other: "CandidateSums") -> "CandidateSums":
        cuts = self.cuts + other.cuts
        slots = np.union1d(self.slots, other.slots)
        shared = np.zeros((*self.totals.shape, len(slots)), cuts.values.dtype)
        for operand in (self, other):
            shared[:, :, np.searchsorted(slots, operand.slots)] += operand.shared
        local = DivisionSplitCandidates(
            *(np.concatenate(pair, -1) for pair in zip(self.local, other.local))
        )
        local = self.rule.contenders(cuts.values[:, :, -1], local)
        return CandidateSums(self.rule, cuts, slots, shared, local)


@dataclass(frozen=True)
class Shard:
    """One fit's binned rows within a task, with their class scores as of the last update.

    Every pass transfers the shard from Spark's cache to Python, so it stores no redundant data.
    Bins are stored only as the codes in `bundles`. Rows are sorted by division, and
    `division_bounds` holds each division's start index followed by the end of the last one.
    `spans` holds each feature's slice of the combined split thresholds, and `lots` holds the row
    hashes used for subsampling.
    """

    fit: int
    spans: Sequence[slice]
    bundles: Sequence[Bundle]
    code_of_division: dict[int, int]
    division_bounds: np.ndarray
    slot_of_code: np.ndarray
    labels: np.ndarray
    lots: np.ndarray
    scores: np.ndarray

    @classmethod
    def of(cls, fit: int, binned: Rows, spans: Sequence[slice]) -> "Shard":
        order = np.argsort(binned.division_keys, kind="stable")
        keys, starts = np.unique(binned.division_keys[order], return_index=True)
        return cls(
            fit=fit,
            spans=spans,
            bundles=bundle_features(np.ascontiguousarray(binned.features[order].T)),
            code_of_division={key: code for code, key in enumerate(keys.tolist())},
            division_bounds=np.append(starts, len(binned)),
            slot_of_code=binned.slots[order[starts]],
            labels=binned.labels.astype(np.int8)[order],
            lots=binned.row_keys.astype(np.uint32)[order] | 1,
            scores=np.zeros((N_CLASSES, len(binned)), np.float32),
        )

    def __len__(self) -> int:
        return len(self.labels)

    def after(self, rounds: Sequence[Round]) -> "Shard":
        scores = self.scores.copy()
        for chunk in self._chunks():
            add_rounds(scores[:, chunk], rounds, self._part(chunk)._decoded())
        return replace(self, scores=scores)

    def candidate_sums(self, spec: PassSpec) -> CandidateSums:
        n_parts = max(1, math.ceil(len(self) / MAX_PACKED_ROWS))
        bounds = (len(self) * i // n_parts for i in range(n_parts + 1))
        sums = reduce(
            add, (self._part(slice(*pair))._sums(spec) for pair in pairwise(bounds))
        )
        cut_sums, division_sums = np.split(
            sums.values, [self.spans[-1].stop + 1], axis=2
        )
        is_local = self.slot_of_code == LOCAL
        keys = np.array(list(self.code_of_division), np.int64)[is_local]
        local_candidates = DivisionSplitCandidates(
            division_sums[:, :, is_local] * spec.drawn_divisions(keys),
            np.tile(keys, (cut_sums.shape[1], 1)),
        )
        return CandidateSums(
            spec.rule,
            cuts=Sums(cut_sums, sums.n_rows),
            slots=self.slot_of_code[~is_local],
            shared=division_sums[:, :, ~is_local],
            local=spec.rule.contenders(cut_sums[:, :, -1], local_candidates),
        )

    def _chunks(self) -> Iterator[slice]:
        return (
            slice(start, start + _CHUNK_ROWS)
            for start in range(0, len(self), _CHUNK_ROWS)
        )

    def _part(self, span: slice) -> "Shard":
        return replace(
            self,
            bundles=[
                replace(bundle, codes=bundle.codes[span]) for bundle in self.bundles
            ],
            division_bounds=self.division_bounds.clip(span.start, span.stop)
            - span.start,
            labels=self.labels[span],
            lots=self.lots[span],
            scores=self.scores[:, span],
        )

    def _decoded(self) -> BinnedRows:
        bins = np.empty((len(self.spans), len(self)), np.uint8)
        for bundle in self.bundles:
            bundle.decode(bins)
        sizes = np.diff(self.division_bounds)
        codes = np.arange(len(sizes), dtype=np.min_scalar_type(len(sizes)))
        return BinnedRows(bins, np.repeat(codes, sizes), self.code_of_division)

    def _sums(self, spec: PassSpec) -> Sums:
        """Sum gradient statistics per growing leaf: above each threshold, overall and by division."""
        n_leaves = sum(spec.leaf_counts)
        n_cuts = self.spans[-1].stop
        groups = list(self._tree_groups(spec))
        sums = np.zeros((n_leaves, n_cuts + 1 + len(self.slot_of_code)), np.int64)
        division_sums = sums[:, n_cuts + 1 :]
        tables = [{} for _ in self.bundles]
        for chunk in map(self._part, self._chunks()):
            rows = chunk._decoded()
            divisions = rows.division_codes
            start = int(divisions[0])
            end = int(divisions[-1]) + 1
            for trees, histograms in chunk._histograms(spec, groups, rows):
                code_sums = histograms.by(divisions - start, end - start)
                division_sums[spec.leaves_from_left(trees), start:end] += code_sums
                for bundle, bundle_tables in zip(chunk.bundles, tables):
                    if trees not in bundle_tables:
                        bundle_tables[trees] = histograms.empty_table(bundle.n_codes)
                    histograms.add_to(bundle_tables[trees], bundle.codes)
        for bundle, bundle_tables in zip(self.bundles, tables):
            code_sums = np.zeros((n_leaves, bundle.n_codes), np.int64)
            for trees, table in bundle_tables.items():
                code_sums[spec.leaves_from_left(trees)] = Histograms.margins(table)
            for feature in bundle.features:
                span = self.spans[feature]
                sums[:, span] = bundle.above_cuts(
                    code_sums, feature, span.stop - span.start
                )
        for growing_tree, leaves in spec.leaf_spans():
            for unsampled_feature in set(range(len(self.spans))).difference(
                growing_tree.features
            ):
                sums[leaves, self.spans[unsampled_feature]] = 0
        sums[:, n_cuts] = division_sums.sum(axis=1)
        return Sums.unpack(sums, len(self))

    def _tree_groups(self, spec: PassSpec) -> Iterator[tuple[int, ...]]:
        """Yield index groups of same-class growing trees whose histograms are built together."""
        n_codes = max(bundle.n_codes for bundle in self.bundles)
        leaf_counts = spec.leaf_counts
        for class_code in range(N_CLASSES):
            trees = (
                i
                for i, tree in enumerate(spec.growing)
                if tree.class_code == class_code
            )
            groups = group_trees({i: leaf_counts[i] for i in trees}, len(self), n_codes)
            yield from map(tuple, groups)

    def _histograms(
        self, spec: PassSpec, groups: list[tuple], rows: BinnedRows
    ) -> Iterator[tuple[tuple, Histograms]]:
        """Yield each group from `_tree_groups` with its histograms over `rows`."""
        probs = softmax(add_rounds(self.scores.copy(), spec.unapplied, rows))
        gradients = probs - one_hot_encode(self.labels)
        packed = [
            pack_gradients(grad, 2 * p * (1 - p)) for grad, p in zip(gradients, probs)
        ]
        for trees in groups:
            growing_trees = [spec.growing[i] for i in trees]
            states = [
                growing_tree.tree.places_of(rows)
                * spec.drawn_rows(growing_tree, self.lots).view(np.uint8)
                for growing_tree in growing_trees
            ]
            leaf_counts = [growing_tree.tree.n_leaves for growing_tree in growing_trees]
            yield trees, Histograms(
                states, leaf_counts, packed[growing_trees[0].class_code]
            )
