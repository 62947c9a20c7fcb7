"""Places on a Hilbert curve."""

from __future__ import annotations

import numpy as np


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """The distance along the Hilbert curve of each row of whole coordinates below 2^bits, as unsigned 64-bit numbers.

    Works on all points at once: from the highest bit down, the coordinates are
    reflected and exchanged into the frame of their cell, then Gray-decoded and
    interleaved (Skilling, "Programming the Hilbert curve", 2004).
    """
    axes = points.astype(np.uint64).T.copy()
    for b in range(bits - 1, 0, -1):
        low = np.uint64((1 << b) - 1)
        for axis in axes:
            high = (axis >> np.uint64(b)) & np.uint64(1) == 1
            swap = np.where(high, np.uint64(0), (axes[0] ^ axis) & low)
            axes[0] ^= np.where(high, low, swap)
            axis ^= swap
    for before, axis in zip(axes[:-1], axes[1:], strict=True):
        axis ^= before
    flips = np.zeros(axes.shape[1], np.uint64)
    for b in range(bits - 1, 0, -1):
        flips ^= np.where((axes[-1] >> np.uint64(b)) & np.uint64(1) == 1, np.uint64((1 << b) - 1), np.uint64(0))
    axes ^= flips
    keys = np.zeros(axes.shape[1], np.uint64)
    for b in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << np.uint64(1) | (axis >> np.uint64(b)) & np.uint64(1)
    return keys
