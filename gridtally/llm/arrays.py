"""Ragged numeric arrays, one list per text, stored flat so numpy can vectorize over a batch."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length lists, where list `i` is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> RaggedArray:
        """Split values into consecutive lists of the given sizes."""
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def of_rows(cls, matrix: np.ndarray) -> RaggedArray:
        """Build one list per row of a matrix."""
        return cls(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])

    @classmethod
    def of_arrow(cls, lists: pa.Array) -> RaggedArray:
        """Build from an Arrow list array, treating nulls as empty lists."""
        sizes = lists.value_lengths().fill_null(0).to_numpy()
        return cls.of_sizes(lists.flatten().to_numpy(), sizes)

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> RaggedArray:
        """Build one list of UTF-8 bytes per text, treating nulls as empty strings."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
        return cls(values, bounds - bounds[0])

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    @property
    def sizes(self) -> np.ndarray:
        """The length of each list."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of each value's parent list."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Return the lists at the given indices, in that order."""
        starts = self.bounds[indices]
        positions = build_ranges(starts, self.bounds[indices + 1] - starts)
        return RaggedArray(self.values[positions.values], positions.bounds)

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values of each list by a boolean mask."""
        positions = np.flatnonzero(mask)
        return RaggedArray(
            self.values[positions], np.searchsorted(positions, self.bounds)
        )

    def reduce(self, ufunc: np.ufunc, dtype: type | None = None) -> np.ndarray:
        """Reduce each list to a scalar. An empty list reduces to 0."""
        non_empty = self.sizes > 0
        result = np.zeros(len(self), dtype or self.values.dtype)
        result[non_empty] = ufunc.reduceat(
            self.values, self.bounds[:-1][non_empty], dtype=dtype
        )
        return result

    def distinct(self) -> RaggedArray:
        """Return each list deduplicated and sorted in ascending order."""
        values = self.values.copy()
        for start, end in pairwise(self.bounds.tolist()):
            values[start:end].sort()
        is_first = np.ones(len(values) + 1, bool)
        is_first[1:-1] = values[1:] != values[:-1]
        is_first[self.bounds] = True
        return RaggedArray(values, self.bounds).where(is_first[:-1])

    def to_arrow(self) -> pa.Array:
        """Convert to an Arrow list array, reinterpreting uint64 hashes as int64."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(self.bounds, values)

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array holding the raw bytes of each list."""
        offsets = pa.py_buffer(self.bounds.astype(np.int64) * self.values.itemsize)
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        large_binary = pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, offsets, data]
        )
        return large_binary.cast(pa.binary())


class HashSet:
    """Sorted distinct hashes with a lookup-table prefilter that quickly rejects most non-members."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes)

    @cached_property
    def _flags(self) -> np.ndarray:
        flags = np.zeros(1 << min(len(self.hashes).bit_length() + 7, 25), bool)
        flags[self.hashes.view(np.int64) & (len(flags) - 1)] = True
        return flags

    def members_among(self, lists: RaggedArray) -> RaggedArray:
        """Filter each list to the hashes that are in the set."""
        candidates = lists.where(
            self._flags[lists.values.view(np.int64) & (len(self._flags) - 1)]
        )
        positions = np.searchsorted(self.hashes, candidates.values)
        return candidates.where(
            self.hashes.take(positions, mode="clip") == candidates.values
        )


def build_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> RaggedArray:
    """Return the integer range `[start, start + size)` for each start and size."""
    bounds = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    return RaggedArray(
        np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1]), bounds
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of unsigned 64-bit integers."""
    mixed = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ (mixed >> 27)) * 0x94D049BB133111EB
    return mixed ^ (mixed >> 31)
