"""Ragged arrays: one variable-length numeric row per text, stored as flat values and offsets."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class Ragged:
    """A ragged array whose row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def of_rows(cls, rows: list[np.ndarray]) -> "Ragged":
        return cls.of_sizes(np.concatenate(rows), np.fromiter(map(len, rows), np.int64))

    @classmethod
    def ranges(cls, starts: np.ndarray, sizes: np.ndarray, step: int = 1) -> "Ragged":
        """Build one range per row: `sizes[i]` values from `starts[i]` in increments of `step`."""
        offsets = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        shifts = np.repeat(starts - step * offsets[:-1], sizes)
        return cls(shifts + step * np.arange(offsets[-1]), offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self):
        return map(self.__getitem__, range(len(self)))

    @property
    def starts(self) -> np.ndarray:
        return self.offsets[:-1]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def sums(self) -> np.ndarray:
        return np.bincount(self.owners, self.values, len(self)).astype(
            self.values.dtype
        )

    def distinct(self) -> "Ragged":
        """Return each row's distinct values in ascending order."""
        return Ragged.of_rows([sorted_set(row) for row in self])

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def sorted_set(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate values. Several times faster than the hash-based `np.unique`."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
