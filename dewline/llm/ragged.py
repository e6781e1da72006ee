"""Ragged arrays stored as flat values and offsets, with conversion to and from Arrow."""

from collections.abc import Iterator, Sequence
from itertools import chain, pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def slice_by_size(
    sizes: Sequence[int] | np.ndarray, target_size: int
) -> Iterator[slice]:
    """Split rows into consecutive slices that exceed ``target_size`` by less than their last row."""
    batch_ids = lengths_to_offsets(sizes)[:-1] // target_size
    bounds = [*np.flatnonzero(np.diff(batch_ids, prepend=-1)).tolist(), len(batch_ids)]
    return (slice(start, end) for start, end in pairwise(bounds))


def rebatch_by_bytes(
    batches: Iterator[pa.RecordBatch], target_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches by the size of ``column``, using ``target_bytes`` as a soft limit."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch[column]).to_numpy(), target_bytes
        ):
            yield batch[row_slice]


class RaggedArray(NamedTuple):
    """Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``. Every value belongs to a row."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lists(cls, rows: Sequence[Sequence[int]], dtype: type) -> Self:
        return cls(
            np.fromiter(chain.from_iterable(rows), dtype),
            lengths_to_offsets([*map(len, rows)]),
        )

    @classmethod
    def of_arrays(cls, rows: Sequence[np.ndarray], dtype: type) -> Self:
        return cls(
            np.concatenate([np.empty(0, dtype), *rows]),
            lengths_to_offsets([*map(len, rows)]),
        )

    @classmethod
    def of_bytes(
        cls, column: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
    ) -> Self:
        """Reinterpret a string or binary column as ``dtype`` values. It must not contain nulls."""
        column = column.cast(pa.large_binary())
        column = (
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def stack(cls, arrays: Sequence[Self]) -> Self:
        lengths = np.concatenate([array.lengths for array in arrays])
        return cls(
            np.concatenate([array.values for array in arrays]),
            lengths_to_offsets(lengths),
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rows(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def take(self, row_indices: np.ndarray) -> Self:
        """Select rows by index, in the given order. Indices may repeat."""
        starts = self.offsets[row_indices]
        lengths = self.offsets[row_indices + 1] - starts
        offsets = lengths_to_offsets(lengths)
        value_indices = np.repeat(starts - offsets[:-1], lengths)
        value_indices += np.arange(offsets[-1])
        return type(self)(self.values[value_indices], offsets)

    def joined(self, bounds: np.ndarray) -> Self:
        """Concatenate the rows between each pair of consecutive ``bounds`` into a single row."""
        return type(self)(self.values, self.offsets[bounds])

    def ended_by(self, value: int) -> Self:
        """Return a copy with ``value`` appended to each row."""
        values = np.insert(self.values, self.offsets[1:], value)
        return type(self)(values, self.offsets + np.arange(len(self.offsets)))

    def sums(self) -> np.ndarray:
        sums = np.zeros(len(self.offsets) - 1)
        is_nonempty = self.lengths > 0
        sums[is_nonempty] = np.add.reduceat(
            self.values, self.offsets[:-1][is_nonempty], dtype=np.float64
        )
        return sums

    def as_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def as_bytes(self, arrow_type: pa.DataType = pa.binary()) -> pa.Array:
        """Convert to an Arrow binary or string array holding the raw bytes of each row."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(
            arrow_type, len(self.offsets) - 1, [None, offsets, data]
        )
