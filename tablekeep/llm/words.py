"""Vectorized word splitting and hashing for batches of texts."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tablekeep.llm.batches import TextBuffer, lengths_to_bounds, ranges

# Odd 64-bit multipliers: the golden ratio and the two SplitMix64 finalizer constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_GOLDEN_GAMMA_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

_GAP, _LETTER, _DIGIT = range(3)
_WHITESPACE_TABLE = bytes(_GAP if bytes([b]).isspace() else _LETTER for b in range(256))
_CHAR_CLASS_TABLE = bytes(
    (
        _DIGIT
        if bytes([b]).isdigit()
        else _LETTER if b >= 0x80 or bytes([b]).isalpha() else _GAP
    )
    for b in range(256)
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def window_hashes(hashes: np.ndarray, width: int, step: int = 1) -> np.ndarray:
    """Hash the sliding window of `width` values, `step` apart, starting at each position.

    Windows that extend past the end are zero-padded.
    """
    combined = hashes.copy()
    for offset in range(step, width * step, step):
        combined *= GOLDEN_GAMMA
        combined[: max(len(hashes) - offset, 0)] += hashes[offset:]
    return combined


def make_span_hasher(
    hashes: np.ndarray,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a function that hashes [start, end) spans of `hashes` in constant time per span."""
    powers = np.cumprod(np.full(len(hashes), GOLDEN_GAMMA))
    inverses = np.cumprod(np.full(len(hashes), _GOLDEN_GAMMA_INVERSE))
    prefix_sums = np.insert(np.cumsum(hashes * powers), 0, 0)
    return (
        lambda starts, ends: (prefix_sums[ends] - prefix_sums[starts])
        * inverses[starts]
    )


@dataclass(frozen=True)
class Words:
    """Byte ranges of words. The words of text i are at indices `bounds[i]:bounds[i + 1]`."""

    texts: TextBuffer
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def between_spaces(cls, texts: TextBuffer) -> Words:
        """Split texts on ASCII whitespace."""
        return cls._runs(texts, texts.translated(_WHITESPACE_TABLE).as_bytes())

    @classmethod
    def alphanumeric(cls, texts: TextBuffer) -> Words:
        """Split texts into runs of letters and runs of digits.

        Non-ASCII characters count as letters, except for Latin-1, general and CJK punctuation and
        currency symbols. Scripts written without spaces yield one word per clause.
        """
        data = texts.as_bytes()
        char_classes = texts.translated(_CHAR_CLASS_TABLE).as_bytes().copy()
        latin1 = np.flatnonzero(data == 0xC2)
        three_byte = np.flatnonzero((data | 1) == 0xE3)
        prefixes = data[three_byte].astype(np.int32) << 8 | data[three_byte + 1]
        three_byte = three_byte[np.isin(prefixes, (0xE280, 0xE281, 0xE282, 0xE380))]
        char_classes[
            np.concatenate(
                [latin1, latin1 + 1, three_byte, three_byte + 1, three_byte + 2]
            )
        ] = _GAP
        return cls._runs(texts, char_classes)

    @classmethod
    def _runs(cls, texts: TextBuffer, char_classes: np.ndarray) -> Words:
        prev_classes = np.concatenate([np.zeros(1, np.uint8), char_classes])[:-1]
        is_boundary = char_classes != prev_classes
        starts = np.flatnonzero(is_boundary & (char_classes != _GAP))
        ends = np.flatnonzero(is_boundary & (prev_classes != _GAP))
        return cls(texts, starts, ends - starts, np.searchsorted(starts, texts.bounds))

    @cached_property
    def _eight_bytes(self) -> np.ndarray:
        return self.texts.eight_bytes()

    def heads(self, n_bytes: int | np.ndarray, indices=slice(None)) -> np.ndarray:
        """Return the first `n_bytes` (at most eight) of each selected word as an integer."""
        n_bytes = np.minimum(self.lengths[indices], n_bytes)
        return self._eight_bytes[self.starts[indices]] & _BYTE_PREFIX_MASKS[n_bytes]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes."""
        hashes = mix64(self.heads(8) + self.lengths.astype(np.uint64) * GOLDEN_GAMMA)
        long_word_idx = np.flatnonzero(self.lengths > 8)
        n_chunks = (self.lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, n_chunks)
        offset = 8 * ranges(np.ones_like(n_chunks), n_chunks)
        chunks = self._eight_bytes[self.starts[word_idx] + offset]
        chunks &= _BYTE_PREFIX_MASKS[np.minimum(self.lengths[word_idx] - offset, 8)]
        chunks = mix64(mix64(chunks) + offset.astype(np.uint64))
        hashes[long_word_idx] += np.add.reduceat(
            chunks, lengths_to_bounds(n_chunks)[:-1]
        )
        return hashes

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return `width`-word shingle hashes and their bounds. A shorter text is one shingle."""
        hashes = self.hashes()
        n_words = np.diff(self.bounds)
        n_shingles = np.maximum(n_words - width + 1, n_words > 0)
        padding = np.maximum(width - n_words, 0)
        padded = np.insert(hashes, np.repeat(self.bounds[1:], padding), 0)
        shingle_starts = ranges(lengths_to_bounds(n_words + padding)[:-1], n_shingles)
        return window_hashes(padded, width)[shingle_starts], lengths_to_bounds(
            n_shingles
        )
