"""NumPy utilities shared by tasks: ragged arrays, run detection, lookups and hashing."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows. Row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> Self:
        return cls(values, np.append(0, np.cumsum(sizes, dtype=np.int64)))

    @classmethod
    def from_arrow(
        cls, column: pa.Array | pa.ChunkedArray, dtype: DTypeLike = np.uint8
    ) -> Self:
        """Build from an Arrow string or binary column, reinterpreting its bytes as ``dtype``."""
        column = column.cast(pa.large_binary())
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
        values = np.frombuffer(memoryview(data or b"")[bounds[0] : bounds[-1]], dtype)
        return cls(values, (bounds - bounds[0]) // np.dtype(dtype).itemsize)

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array with one value per row."""
        values = np.ascontiguousarray(self.values)
        width = values.itemsize * int(np.prod(values.shape[1:]))
        buffers = [
            None,
            pa.py_buffer(self.bounds * width),
            pa.py_buffer(values.ravel()),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), self.values)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return self.spread(np.arange(len(self)))

    @property
    def positions(self) -> np.ndarray:
        """The index of each value within its row."""
        return np.arange(len(self.values)) - self.spread(self.bounds[:-1])

    def spread(self, per_row: np.ndarray) -> np.ndarray:
        """Repeat each entry of ``per_row`` once for every value in that row."""
        return np.repeat(per_row, self.sizes, axis=0)

    def sum(self, per_value: np.ndarray) -> np.ndarray:
        """Sum ``per_value`` within each row."""
        non_empty = self.sizes > 0
        sums = np.add.reduceat(per_value, self.bounds[:-1][non_empty])
        totals = np.zeros((len(self), *sums.shape[1:]), sums.dtype)
        totals[non_empty] = sums
        return totals

    def where(self, mask: np.ndarray) -> Self:
        """Filter values by ``mask``, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return type(self)(self.values[indices], np.searchsorted(indices, self.bounds))

    def take(self, rows: np.ndarray) -> Self:
        starts = self.bounds[:-1][rows]
        sizes = self.bounds[1:][rows] - starts
        return self.of_sizes(self.values[concat_ranges(starts, sizes)], sizes)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    ends = np.cumsum(lengths, dtype=np.int64)
    offsets = np.repeat(starts - (ends - lengths), lengths)
    return offsets + np.arange(len(offsets))


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Flag the first entry and every entry that differs from the previous one in any column."""
    is_start = np.zeros(len(columns[0]), dtype=bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def runs(*columns: np.ndarray) -> RaggedArray:
    """Split the first column into one row per run of consecutive entries equal in all columns."""
    return RaggedArray(
        columns[0], np.append(np.flatnonzero(is_run_start(*columns)), len(columns[0]))
    )


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. On integers, sorting is far faster than ``np.unique``."""
    sorted_values = np.sort(values)
    return sorted_values[is_run_start(sorted_values)]


def find_sorted(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in the sorted ``table``, or ``len(table)`` if it is missing."""
    # Searching in key order improves CPU cache locality on large tables.
    order = np.argsort(keys)
    sorted_keys = keys[order]
    positions = np.searchsorted(table, sorted_keys)
    if len(table):
        positions[table.take(positions, mode="clip") != sorted_keys] = len(table)
    indices = np.empty_like(positions)
    indices[order] = positions
    return indices


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers to 64-bit hashes with the bijective SplitMix64 mixing function."""
    hashes = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= np.uint64(multiplier)
    hashes ^= hashes >> np.uint64(31)
    return hashes


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.append(data, np.zeros(8, np.uint8))
    return np.ndarray(len(data), "<u8", padded, strides=1)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
