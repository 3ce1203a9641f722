"""Rows of unequal length in two flat NumPy arrays, the form in which tasks hold texts and token ids."""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Operators return token ids as one binary value of this type per row: ``np.frombuffer(value, TOKEN_ID)``.
TOKEN_ID = np.dtype("<u4")


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where each of the rows with these ``lengths`` starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The numbers ``start, start + 1, ..., start + length - 1`` of each range in turn."""
    offsets = lengths_to_offsets(lengths)
    numbers = np.repeat(starts - offsets[:-1], lengths)
    numbers += np.arange(offsets[-1])
    return numbers


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Where each run of equal ``values`` starts, followed by where the last one ends."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all ``texts``, parted by ASCII white space, and the offsets of each text's words."""
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten()
    offsets = parts.offsets.to_numpy().astype(np.int64)
    sizes = pc.binary_length(words).to_numpy()
    return words.filter(sizes > 0), offsets - np.searchsorted(
        np.flatnonzero(sizes == 0), offsets
    )


@dataclass(frozen=True)
class Ragged:
    """Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``. The rows cover all of ``values``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lists(cls, rows: Iterable[Iterable[int]], dtype: np.dtype) -> Ragged:
        values = array(np.dtype(dtype).char)
        offsets = array("q", [0])
        for row in rows:
            values.extend(row)
            offsets.append(len(values))
        return cls(np.array(values, dtype), np.array(offsets, np.int64))

    @classmethod
    def from_arrow(cls, column: pa.Array, dtype: np.dtype = np.uint8) -> Ragged:
        """View each value of a string or binary ``column`` without nulls as a row of numbers."""
        column = column.cast(pa.large_binary())
        _, bounds, data = column.buffers()
        offsets = np.frombuffer(bounds, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def concatenate(cls, upper: Ragged, lower: Ragged) -> Ragged:
        offsets = np.concatenate(
            [upper.offsets[:-1], lower.offsets + len(upper.values)]
        )
        return cls(np.concatenate([upper.values, lower.values]), offsets)

    def to_arrow(self, dtype: np.dtype | None = None) -> pa.Array:
        """One binary value per row."""
        values = np.ascontiguousarray(self.values, dtype)
        buffers = [
            None,
            pa.py_buffer(self.offsets * values.itemsize),
            pa.py_buffer(values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, rows: np.ndarray | pa.Array) -> Ragged:
        """The given ``rows``, which may repeat."""
        return Ragged.from_arrow(self.to_arrow().take(rows), self.values.dtype)

    def joined(self, row_offsets: np.ndarray) -> Ragged:
        """Join the rows between each two ``row_offsets`` into one."""
        return Ragged(self.values, self.offsets[row_offsets])

    def ending_with(self, value: int) -> Ragged:
        """Append ``value`` to every row."""
        return Ragged(
            np.insert(self.values, self.offsets[1:], value),
            self.offsets + np.arange(len(self.offsets)),
        )
