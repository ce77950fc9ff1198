"""How texts reach NumPy inside a task: in batches of bounded size, as one buffer of UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 1 << 20
_WORD_BYTES = 8


@dataclass(frozen=True)
class TextBuffer:
    """Texts in one buffer, each followed by a line feed. Text i begins at `bounds[i]`."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TextBuffer:
        """The values of a string or binary column. A null counts as an empty text."""
        texts = pc.fill_null(column.cast(pa.large_binary()), b"").to_pylist()
        return cls(
            b"\n".join([*texts, b""]),
            lengths_to_bounds([len(text) + 1 for text in texts]),
        )

    @classmethod
    def single(cls, text: bytes) -> TextBuffer:
        """One text."""
        return cls(text + b"\n", lengths_to_bounds([len(text) + 1]))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def translated(self, table: bytes) -> TextBuffer:
        """The texts with each byte replaced by its entry in a table of 256."""
        return TextBuffer(self.data.translate(table), self.bounds)

    def ascii_lower(self) -> TextBuffer:
        """The texts with A-Z in lower case."""
        return TextBuffer(self.data.lower(), self.bounds)

    def as_bytes(self) -> np.ndarray:
        """The buffer as a read-only array."""
        return np.frombuffer(self.data, np.uint8)

    def eight_bytes(self) -> np.ndarray:
        """For each position, the eight bytes from there on as one little-endian number."""
        return np.ndarray(
            len(self.data), "<u8", self.data + bytes(_WORD_BYTES), strides=(1,)
        )


def lengths_to_bounds(lengths) -> np.ndarray:
    """Where each of a row of pieces begins, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """For each element of a row of pieces, the number of its piece."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, one range after the other."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def find_run_bounds(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins, and where the last one ends."""
    is_bound = np.ones(len(values) + 1, bool)
    is_bound[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_bound)


def to_list_array(values, bounds: np.ndarray) -> pa.ListArray:
    """An array column whose rows are the pieces of `values`."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary column whose rows are the bytes of the pieces of `values`."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])


def flatten_binary_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column without nulls, one row after the other, and their bounds."""
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(
        offsets, np.int32, len(column) + 1, 4 * column.offset
    ).astype(np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def iter_row_slices(column: pa.Array, n_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Cuts a text column into runs of rows of at most `n_bytes` plus one text. No text is cut."""
    lengths = pc.fill_null(pc.binary_length(column), 0).to_numpy()
    for start, end in pairwise(
        find_run_bounds(lengths_to_bounds(lengths + 1)[:-1] // n_bytes).tolist()
    ):
        yield slice(start, end)


def iter_text_batches(
    batches: Iterable[pa.RecordBatch], n_bytes: int = BATCH_BYTES
) -> Iterator[tuple[pa.RecordBatch, TextBuffer]]:
    """The rows of a task in runs of about `n_bytes` of their `text`, each with those texts."""
    for batch in batches:
        for rows in iter_row_slices(batch["text"], n_bytes):
            yield batch[rows], TextBuffer.of(batch["text"][rows])
