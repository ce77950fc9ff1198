"""N-dimensional Hilbert curve encoding (Skilling, "Programming the Hilbert curve")."""

import numpy as np


def compute_hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of `cells`, using `bits` bits per coordinate."""
    if cells.shape[1] * bits > 63:
        raise ValueError("a key must fit into 63 bits")
    axes = cells.T.astype(np.int64)
    levels = [1 << bit for bit in range(bits - 1, 0, -1)]
    for level in levels:
        for axis in axes:
            # Each sub-cube reflects or rotates the curve; undo that transform for the lower bits.
            is_upper = (axis & level) != 0
            swap_mask = np.where(is_upper, 0, (axes[0] ^ axis) & (level - 1))
            axes[0] ^= np.where(is_upper, level - 1, swap_mask)
            axis ^= swap_mask
    axes = np.bitwise_xor.accumulate(axes)
    flip_mask = np.zeros(len(cells), np.int64)
    for level in levels:
        flip_mask ^= np.where(axes[-1] & level, level - 1, 0)
    axes ^= flip_mask
    keys = np.zeros(len(cells), np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | axis >> bit & 1
    return keys
