"""Order points along a Hilbert curve, so that neighbours in the order are neighbours in space."""

from __future__ import annotations

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the curve of each row of whole coordinates, all below ``2**bits``; columns times bits must stay under 64.

    The usual transposed form: undo the turns of the nested cubes from the
    largest to the smallest, take the Gray code, and read the bits across.
    """
    axes = list(cells.T.astype(np.int64))
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(len(axes)):
            upper = (axes[i] >> level) & 1 == 1
            turned = np.where(upper, low, (axes[0] ^ axes[i]) & low)
            axes[0] = axes[0] ^ turned
            if i:
                axes[i] = axes[i] ^ np.where(upper, 0, turned)
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    flips = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, 0, -1):
        flips ^= np.where((axes[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    keys = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | ((axis ^ flips) >> level & 1)
    return keys
