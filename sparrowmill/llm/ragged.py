"""Ragged arrays: variable-length lists stored in one flat NumPy array."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by ``len(values)``."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    sorted_values = np.sort(values)
    bounds = run_bounds(sorted_values)
    return sorted_values[bounds[:-1]], bounds[1:] - bounds[:-1]


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    return np.arange(sizes.sum()) + np.repeat(
        starts - (np.cumsum(sizes) - sizes), sizes
    )


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length lists, where list ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray | list[int]) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The parent list index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def where(self, mask: np.ndarray) -> RaggedArray:
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.bounds))

    def distinct(self) -> RaggedArray:
        """Return a copy with each list sorted and deduplicated."""
        sorted_values = self.values.copy()
        for start, stop in pairwise(self.bounds.tolist()):
            sorted_values[start:stop].sort()
        is_first = np.ones(len(sorted_values) + 1, bool)
        is_first[1:-1] = sorted_values[1:] != sorted_values[:-1]
        is_first[self.bounds] = True
        return RaggedArray(sorted_values, self.bounds).where(is_first[:-1])

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum ``terms`` per list. ``terms`` must have one element per value."""
        totals = np.zeros(len(self), terms.dtype)
        non_empty = self.sizes > 0
        totals[non_empty] = np.add.reduceat(terms, self.bounds[:-1][non_empty])
        return totals

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), self.values)
