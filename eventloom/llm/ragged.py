"""Ragged arrays: variable-length sequences stored in a single flat array."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa

# Batch lookups to bound memory: each output value needs several temporary 64-bit indices.
LOOKUP_BATCH_SIZE = 32 * 1024


def _lengths_to_bounds(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length sequences backed by a flat array and its offsets.

    Sequence `i` is `values[bounds[i]:bounds[i + 1]]`. Together, the sequences cover all values.
    """

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_lengths(
        cls, values: np.ndarray, lengths: Sequence[int] | np.ndarray
    ) -> Self:
        """Split `values` into sequences of the given lengths."""
        return cls(values, _lengths_to_bounds(lengths))

    @classmethod
    def of_lists(cls, lists: pa.ListArray) -> Self:
        """Build from an Arrow list array without nulls."""
        return cls.of_lengths(
            lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
        )

    @classmethod
    def of_binaries(cls, binaries: pa.Array, dtype: type) -> Self:
        """Build from an Arrow string or binary array without nulls, reading its bytes as `dtype`."""
        array = binaries.cast(pa.large_binary())
        _, offsets, data = array.buffers()
        byte_bounds = np.frombuffer(offsets, np.int64)[
            array.offset : array.offset + len(array) + 1
        ]
        values = np.frombuffer(
            memoryview(data or b"")[byte_bounds[0] : byte_bounds[-1]], dtype
        )
        return cls(values, (byte_bounds - byte_bounds[0]) // values.itemsize)

    @classmethod
    def of_ranges(
        cls, values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Self:
        """Build by copying ranges of `values`, which may overlap."""
        bounds = _lengths_to_bounds(lengths)
        return cls(
            values[np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)],
            bounds,
        )

    @classmethod
    def joined(cls, arrays: Sequence[Self]) -> Self:
        """Concatenate ragged arrays in order. Requires at least one array."""
        values = np.concatenate([array.values for array in arrays])
        offsets = _lengths_to_bounds([len(array.values) for array in arrays])
        ends = [array.bounds[1:] + offset for array, offset in zip(arrays, offsets)]
        return cls(values, np.concatenate([[0], *ends]))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    @property
    def lengths(self) -> np.ndarray:
        """The length of each sequence."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the sequence that each value belongs to."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def places(self) -> np.ndarray:
        """Return each value's position within its sequence."""
        return np.arange(len(self.values)) - np.repeat(self.bounds[:-1], self.lengths)

    def holding(self, values: np.ndarray) -> Self:
        """Return a ragged array with the same bounds and the given values."""
        return type(self)(values, self.bounds)

    def sums(self) -> np.ndarray:
        """Sum each sequence independently of the others."""
        non_empty = self.lengths > 0
        non_empty_sums = np.add.reduceat(self.values, self.bounds[:-1][non_empty])
        sums = np.zeros(len(self), non_empty_sums.dtype)
        sums[non_empty] = non_empty_sums
        return sums

    def where(self, mask: np.ndarray) -> Self:
        """Filter the values within each sequence by a boolean mask."""
        return self.of_lengths(self.values[mask], self.holding(mask).sums())

    def take(self, indices: np.ndarray) -> Self:
        """Return the sequences at the given indices, in that order."""
        starts = self.bounds[indices]
        return self.of_ranges(self.values, starts, self.bounds[indices + 1] - starts)

    def expand(self, table: Self) -> Self:
        """Replace each value with the entire sequence at that index in `table`."""
        offsets = _lengths_to_bounds(table.lengths[self.values])
        values = np.empty(offsets[-1], table.values.dtype)
        for start in range(0, len(self.values), LOOKUP_BATCH_SIZE):
            batch = table.take(self.values[start : start + LOOKUP_BATCH_SIZE]).values
            values[offsets[start] : offsets[start] + len(batch)] = batch
        return type(self)(values, offsets[self.bounds])

    def cut(self, size: int) -> Self:
        """Split each sequence into chunks of `size` plus any remainder, dropping empty sequences."""
        chunk_counts = -(-self.lengths // size)
        sequence_starts = self.of_lengths(
            np.repeat(self.bounds[:-1], chunk_counts), chunk_counts
        )
        chunk_starts = sequence_starts.values + size * sequence_starts.places()
        return type(self)(self.values, np.append(chunk_starts, len(self.values)))

    def to_lists(self) -> pa.ListArray:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)

    def to_binaries(self) -> pa.BinaryArray:
        """Convert to an Arrow binary array containing the raw bytes of each sequence."""
        offsets = pa.array(self.bounds * self.values.itemsize, pa.int32()).buffers()[1]
        buffers = [None, offsets, pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)
