"""Hilbert curve indexing, which orders grid cells so that consecutive cells are adjacent."""

from __future__ import annotations

import numpy as np


def hilbert_keys(coordinates: np.ndarray, bits_per_axis: int) -> np.ndarray:
    """Return the Hilbert index of each row of `coordinates`, with `bits_per_axis` bits per axis and at most 63 total.

    Undoes the curve's rotations from the coarsest level down, then decodes the interleaved bits as a
    Gray code (Skilling, "Programming the Hilbert curve", 2004).
    """
    axes = np.array(coordinates.T, np.int64)
    for level in range(bits_per_axis - 1, 0, -1):
        low_bits_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = axis >> level & 1
            swap_mask = (axes[0] ^ axis) & low_bits_mask * (1 - is_bit_set)
            axes[0] ^= low_bits_mask * is_bit_set | swap_mask
            axis ^= swap_mask

    keys = np.zeros(len(coordinates), np.int64)
    for level in reversed(range(bits_per_axis)):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys
