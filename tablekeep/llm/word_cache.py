"""Per-worker cache mapping words to token ids, with vectorized batch lookups."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablekeep.llm.batches import TextBuffer, flatten_binary_column
from tablekeep.llm.words import Words

_MAX_WORD_BYTES = 32
_MEAN_BYTES, _MEAN_IDS = 16, 8
_WORD_BATCH_SIZE = 1 << 16


class WordCache:
    """A cache of up to `capacity` words that adapts as the corpus vocabulary changes.

    When full, it retains only words hit since the last eviction, up to half of all entries. Hashes
    only locate a candidate entry: a cache hit requires a byte-for-byte match. Words and their token
    ids are both binary columns.
    """

    def __init__(self, capacity: int, id_type: np.dtype) -> None:
        self._words = _BinaryBuffer(capacity, capacity * _MEAN_BYTES)
        self._ids = _BinaryBuffer(capacity, capacity * _MEAN_IDS * id_type.itemsize)
        self._tags = np.zeros(capacity, np.uint32)
        self._was_found = np.zeros(capacity, bool)
        self._slots = np.full(1 << (2 * capacity - 1).bit_length(), -1, np.int32)

    def find(self, words: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return a cache-hit mask for `words` and the token ids of the hits."""
        tags = _compute_hash_tags(words)
        entries = np.full(len(words), -1)
        pending = np.arange(len(words))
        step = 0
        while len(pending):
            entries[pending] = probed = self._slots[self._slot(tags[pending], step)]
            pending = pending[(probed >= 0) & (self._tags[probed] != tags[pending])]
            step = step + 1
        is_hit = entries >= 0
        is_equal = pc.equal(self._words.take(entries[is_hit]), words.filter(is_hit))
        is_hit[entries >= 0] = is_equal.to_numpy(zero_copy_only=False)
        self._was_found[entries[is_hit]] = True
        return is_hit, self._ids.take(entries[is_hit])

    def remember(self, words: pa.Array, ids: pa.Array) -> None:
        """Cache distinct words that `find` missed, skipping any longer than `_MAX_WORD_BYTES`."""
        is_cacheable = pc.less_equal(pc.binary_length(words), _MAX_WORD_BYTES)
        words = words.filter(is_cacheable)
        ids = ids.filter(is_cacheable)
        if self._room_for(words, ids) < len(words):
            self._make_room()
        n_to_add = self._room_for(words, ids)
        self._add(words[:n_to_add], ids[:n_to_add])

    def _room_for(self, words: pa.Array, ids: pa.Array) -> int:
        return min(self._words.room_for(words), self._ids.room_for(ids))

    def _make_room(self) -> None:
        retained = np.flatnonzero(self._was_found)[: self._words.count // 2]
        words = self._words.take(retained)
        ids = self._ids.take(retained)
        self._words.count = self._ids.count = 0
        self._slots.fill(-1)
        self._was_found.fill(False)
        for start in range(0, len(retained), _WORD_BATCH_SIZE):
            self._add(
                words.slice(start, _WORD_BATCH_SIZE), ids.slice(start, _WORD_BATCH_SIZE)
            )

    def _add(self, words: pa.Array, ids: pa.Array) -> None:
        pending = self._words.count + np.arange(len(words))
        step = 0
        self._tags[pending] = _compute_hash_tags(words)
        self._words.extend(words)
        self._ids.extend(ids)
        while len(pending):
            slots = self._slot(self._tags[pending], step)
            is_free = self._slots[slots] < 0
            self._slots[slots[is_free]] = pending[is_free]
            pending = pending[self._slots[slots] != pending]
            step = step + 1

    def _slot(self, tags: np.ndarray, step: int) -> np.ndarray:
        return (tags.astype(np.int64) + step * (step + 1) // 2) & (len(self._slots) - 1)


class _BinaryBuffer:
    """An appendable binary column backed by preallocated, fixed-size arrays."""

    def __init__(self, n_values: int, n_bytes: int) -> None:
        self._data = np.empty(n_bytes, np.uint8)
        self._bounds = np.zeros(n_values + 1, np.int32)
        self.count = 0

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), self.count, buffers).take(indices)

    def room_for(self, column: pa.Array) -> int:
        n_free_bytes = len(self._data) - self._bounds[self.count]
        n_bounds = int(
            np.searchsorted(flatten_binary_column(column)[1], n_free_bytes, "right")
        )
        return min(n_bounds, len(self._bounds) - self.count) - 1

    def extend(self, column: pa.Array) -> None:
        data, bounds = flatten_binary_column(column)
        bounds += self._bounds[self.count]
        self._data[bounds[0] : bounds[-1]] = data
        self._bounds[self.count : self.count + len(bounds)] = bounds
        self.count += len(column)


def _compute_hash_tags(words: pa.Array) -> np.ndarray:
    data, bounds = flatten_binary_column(words)
    buffer = TextBuffer.single(data.tobytes())
    hashes = Words(
        buffer, bounds[:-1], np.diff(bounds), np.array([0, len(words)])
    ).hashes()
    return hashes.astype(np.uint32)
