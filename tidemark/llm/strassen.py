"""Compute exact inner products between two tiles of integer vectors using Strassen's algorithm."""

from __future__ import annotations

import numpy as np

# Below this many rows or columns, the 18 matrix additions cost more than the multiplication they save.
_LEAF_SIZE = 16


def inner_products(
    left: np.ndarray, right: np.ndarray, leaf: int = _LEAF_SIZE
) -> np.ndarray:
    """Compute `left @ right.T` for int64 matrices, zero-padding the narrower one.

    Intermediate sums may overflow, but the wraparound cancels out: any result that fits in 64 bits is exact.
    """
    width = max(left.shape[1], right.shape[1])
    levels = max((min(len(left), len(right), width) // leaf).bit_length() - 1, 0)

    def pad_tile(tile: np.ndarray) -> np.ndarray:
        pad_rows = -len(tile) % 2**levels
        pad_cols = width + -width % 2**levels - tile.shape[1]
        return np.pad(tile, ((0, pad_rows), (0, pad_cols)))

    return _strassen_multiply(pad_tile(left), pad_tile(right).T, levels)[
        : len(left), : len(right)
    ]


def _strassen_multiply(a: np.ndarray, b: np.ndarray, levels: int) -> np.ndarray:
    if not levels:
        return a @ b
    (a11, a12), (a21, a22) = (np.hsplit(half, 2) for half in np.vsplit(a, 2))
    (b11, b12), (b21, b22) = (np.hsplit(half, 2) for half in np.vsplit(b, 2))
    factors = (
        (a11 + a22, b11 + b22),
        (a21 + a22, b11),
        (a11, b12 - b22),
        (a22, b21 - b11),
        (a11 + a12, b22),
        (a21 - a11, b11 + b12),
        (a12 - a22, b21 + b22),
    )
    m1, m2, m3, m4, m5, m6, m7 = (
        _strassen_multiply(left, right, levels - 1) for left, right in factors
    )
    return np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])
