"""Ragged arrays: variable-length lists stored in one flat NumPy array, for vectorized processing of row batches."""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


class RaggedArray(NamedTuple):
    """An array of variable-length rows, where row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> Self:
        """Build one row of bytes per string or binary value. Nulls become empty rows."""
        binary = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = binary.buffers()
        offsets = np.frombuffer(offsets, np.int64)[binary.offset :][: len(binary) + 1]
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def grouped(cls, values: np.ndarray, row_ids: np.ndarray, num_rows: int) -> Self:
        """Group values by row index, preserving their order within each row."""
        return cls(
            values[np.argsort(row_ids, kind="stable")],
            lengths_to_offsets(np.bincount(row_ids, minlength=num_rows)),
        )

    def lengths(self) -> np.ndarray:
        """Return the length of each row."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths())

    def row(self, index: int) -> np.ndarray:
        """Return the row at `index`."""
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def take(self, indices: np.ndarray) -> Self:
        """Select the rows at `indices`, in the order given."""
        lengths = self.lengths()[indices]
        return RaggedArray(
            self.values[concat_ranges(self.offsets[indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Convert rows of bytes to an Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int64)),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)
