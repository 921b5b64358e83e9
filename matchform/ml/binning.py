"""Deterministic quantile binning for tree training, independent of partitioning.

Spark's quantile sketch depends on row order, and shifting one cut point changes every later tree.
Instead, values are quantized into cells of about four significant digits and counted exactly.
The number of cells is bounded by the range of the values, not by the number of rows.
"""

from dataclasses import dataclass

import numpy as np

from matchform.ml.training import TrainingSet

# A cell is a float32 value with the lowest ten mantissa bits cleared.
_CELL_MASK = np.uint32(0xFFFFFC00)
_LARGEST = np.finfo(np.float32).max


def _quantize(values: np.ndarray) -> np.ndarray:
    clipped = np.clip(values, -_LARGEST, _LARGEST).astype(np.float32)
    return (clipped.view(np.uint32) & _CELL_MASK).view(np.float32)


@dataclass(frozen=True)
class _CellCounts:
    cells: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "_CellCounts":
        return cls(*np.unique(_quantize(values), return_counts=True))

    def __add__(self, other: "_CellCounts") -> "_CellCounts":
        cells, inverse = np.unique(
            np.append(self.cells, other.cells), return_inverse=True
        )
        return _CellCounts(
            cells, np.bincount(inverse, np.append(self.counts, other.counts))
        )

    def cuts(self, max_bins: int) -> np.ndarray:
        """Return the inclusive upper edge of every bin except the last."""
        if len(self.cells) < 2:
            return self.cells[:0]
        ranks = self.counts.sum() * np.arange(1, max_bins) / max_bins
        cut_indices = np.searchsorted(np.cumsum(self.counts), ranks)
        return self.cells[np.unique(np.minimum(cut_indices, len(self.cells) - 2))]


@dataclass(frozen=True)
class BinnedRows:
    """Tree input: one array of bin indices per feature, plus integer-encoded divisions."""

    bins: np.ndarray
    division_codes: np.ndarray
    code_of_division: dict[int, int]

    @classmethod
    def of(cls, bins: np.ndarray, division_keys: np.ndarray) -> "BinnedRows":
        keys, codes = np.unique(division_keys, return_inverse=True)
        return cls(
            bins=np.ascontiguousarray(bins.T),
            division_codes=codes.astype(np.min_scalar_type(len(keys))),
            code_of_division={key: code for code, key in enumerate(keys.tolist())},
        )

    def __getitem__(self, rows: slice) -> "BinnedRows":
        return BinnedRows(
            self.bins[:, rows], self.division_codes[rows], self.code_of_division
        )

    def __len__(self) -> int:
        return len(self.division_codes)


@dataclass(frozen=True)
class Bins:
    """The cut points between each feature's bins, in ascending order."""

    cuts: list[np.ndarray]

    def apply(self, features: np.ndarray) -> np.ndarray:
        """Return the bin index of each value."""
        indices = [
            np.searchsorted(cuts, _quantize(v))
            for cuts, v in zip(self.cuts, features.T)
        ]
        return np.column_stack(indices).astype(np.uint8)


def learn_bins(training: TrainingSet, max_bins: int) -> dict[int, Bins]:
    """Compute approximately equal-frequency bins for each fit from its own training rows."""
    counts = training.blocks.sum(
        lambda block: {
            fit_id: [_CellCounts.of(values) for values in rows.features.T]
            for fit_id, rows in block.per_fit()
        }
    )
    return {
        fit_id: Bins([histogram.cuts(max_bins) for histogram in counts[fit_id]])
        for fit_id in counts
    }
