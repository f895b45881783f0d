"""Hilbert curve index of points on a grid, for whole arrays at once."""

from __future__ import annotations

import numpy as np


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """The place of each point along the Hilbert curve.

    ``points`` has one row per point and one column per dimension, each value in
    ``[0, 2**bits)``; dimensions times bits must be under 64. Neighbouring places
    are neighbouring grid cells.
    """
    x = [column.astype(np.int64) for column in np.asarray(points).T]
    n = len(x)
    if n * bits > 63:
        raise ValueError("dimensions times bits must be under 64")
    # Undo the curve's rotations and reflections from the coarsest level down.
    for level in range(bits - 1, 0, -1):
        q = 1 << level
        for i in range(n):
            flip = (x[i] & q) != 0
            swap = np.where(flip, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] = np.where(flip, x[0] ^ (q - 1), x[0] ^ swap)
            if i:
                x[i] = x[i] ^ swap
    # Gray-decode across dimensions.
    for i in range(1, n):
        x[i] = x[i] ^ x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        q = 1 << level
        turn = np.where((x[n - 1] & q) != 0, turn ^ (q - 1), turn)
    index = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for value in x:
            index = (index << 1) | (((value ^ turn) >> level) & 1)
    return index
