"""Hilbert curve indexing: points with nearby indices are also close in space."""

import numpy as np


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of integer coordinates below ``2 ** bits``.

    Keys are limited to 63 bits in total. This is a vectorised version of Skilling's transform
    ("Programming the Hilbert curve", 2004).
    """
    axes = points.T.astype(np.int64, order="C")
    if len(axes) * bits > 63:
        raise ValueError("The keys would not fit into a signed 64-bit integer")
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask
    keys = np.zeros(len(points), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            # The interleaved bits form a Gray code: XOR each with the previously decoded bit.
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys
