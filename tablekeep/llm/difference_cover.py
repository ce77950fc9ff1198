"""Suffix array construction for one text shard, using the difference cover {1, 2} modulo 3 (DC3).

See Kärkkäinen, Sanders and Burkhardt, "Linear work suffix array construction". Every step is a
vectorised sort or merge.
"""

import numpy as np

# Three symbols or ranks are packed into one 63-bit sort key.
_SYMBOL_BITS = 21
MAX_SYMBOLS = (1 << _SYMBOL_BITS) - 2


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start offsets of the sorted suffixes. Symbols range from 1 to `MAX_SYMBOLS`."""
    n = len(symbols)
    if n > MAX_SYMBOLS:
        raise ValueError(f"a shard holds at most {MAX_SYMBOLS} symbols, not {n}")
    if n < 2:
        return np.arange(n)
    padded = np.concatenate([symbols, np.zeros(3, np.int64)])
    return _merge_remaining(padded, _sort_sample(padded))


def compare_adjacent_prefixes(
    data: bytes, starts: np.ndarray, n_bytes: int
) -> np.ndarray:
    """Return a mask of suffixes whose first `n_bytes` (at least 8) match the previous suffix."""
    uint64_view = np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))
    candidates = np.arange(1, len(starts))
    for offset in [*range(0, n_bytes - 8, 8), n_bytes - 8]:
        current, previous = (
            uint64_view[starts[candidates - lag] + offset] for lag in (0, 1)
        )
        candidates = candidates[current == previous]
    is_equal = np.zeros(len(starts), bool)
    is_equal[candidates] = True
    return is_equal


def _sort_sample(padded: np.ndarray) -> np.ndarray:
    """Sort the suffixes at 1 and 2 modulo 3 by leading triple, recursing on ranks to break ties."""
    n = len(padded) - 3
    # The first half must end in a padded triple so that comparisons never cross into the second.
    sample = np.concatenate([np.arange(1, n + 1, 3), np.arange(2, n, 3)])
    triples = _pack_triple(padded[sample], padded[sample + 1], padded[sample + 2])
    order = np.argsort(triples)
    sorted_ranks = np.cumsum(np.diff(triples[order], prepend=-1) != 0)
    if sorted_ranks[-1] < len(sample):
        ranks = np.empty_like(sample)
        ranks[order] = sorted_ranks
        order = build_suffix_array(ranks)
    sorted_sample = sample[order]
    return sorted_sample[sorted_sample < n]


def _merge_remaining(padded: np.ndarray, sample: np.ndarray) -> np.ndarray:
    """Sort the suffixes at 0 modulo 3 and merge them into the sorted sample.

    Advancing any two suffixes by one or two symbols puts both in the sample, so the sample ranks
    break ties.
    """
    n = len(padded) - 3
    ranks = np.zeros_like(padded)
    ranks[sample] = np.arange(1, len(sample) + 1)

    def pair_key(starts: np.ndarray) -> np.ndarray:
        return _pack_triple(0, padded[starts], ranks[starts + 1])

    def triple_key(starts: np.ndarray) -> np.ndarray:
        return _pack_triple(padded[starts], padded[starts + 1], ranks[starts + 2])

    remaining = 3 * np.argsort(pair_key(np.arange(0, n, 3)))
    is_mod1 = sample % 3 == 1
    positions = (
        np.arange(len(remaining))
        + np.searchsorted(pair_key(sample[is_mod1]), pair_key(remaining))
        + np.searchsorted(triple_key(sample[~is_mod1]), triple_key(remaining))
    )
    merged = np.full(n, -1)
    merged[positions] = remaining
    merged[merged < 0] = sample
    return merged


def _pack_triple(
    first: np.ndarray | int, second: np.ndarray, third: np.ndarray
) -> np.ndarray:
    return (first << _SYMBOL_BITS | second) << _SYMBOL_BITS | third
