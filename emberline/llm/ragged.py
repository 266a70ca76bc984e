"""Flat NumPy representations of Arrow string and list columns, for vectorised processing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def joined_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = offsets_of(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def chunks(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of consecutive rows whose total size, excluding the last, is below `limit`."""
    starts = np.flatnonzero(np.diff(offsets_of(sizes)[:-1] // limit, prepend=-1))
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)]))


def in_one_piece(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


class Ragged(NamedTuple):
    """An array of variable-length rows, where row n is `values[offsets[n]:offsets[n + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lists(cls, column: pa.Array | pa.ChunkedArray) -> Ragged:
        lists = in_one_piece(column)
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        return cls(lists.flatten().to_numpy(), offsets_of(lengths))

    @classmethod
    def from_bytes(cls, column: pa.Array | pa.ChunkedArray, dtype: type) -> Ragged:
        """Reinterpret each string or binary value as a row of `dtype` elements."""
        array = in_one_piece(column).cast(pa.large_binary())
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.offsets, self.values)

    def to_bytes(self) -> pa.Array:
        """Pack each row into a binary value, which Spark copies in bulk rather than per element."""
        buffers = pa.py_buffer(self.offsets * self.values.itemsize), pa.py_buffer(
            self.values
        )
        array = pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, [None, *buffers]
        )
        return array.cast(pa.binary())

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def where(self, mask: np.ndarray) -> Ragged:
        """Filter values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return self._make(
            (self.values[indices], np.searchsorted(indices, self.offsets))
        )
