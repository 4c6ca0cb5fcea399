"""Column-wise Burrows-Wheeler order of many aligned strings, with common prefixes.

Strings are read from their last column to the first.  Each round inserts
one symbol per string: sorting the current order stably by that symbol gives
the order of the suffixes that start there, and the common prefix of two
neighbours is one more than the least between them before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Stands where a string has no symbol; never equal to anything.
NOTHING = 256


def suffix_columns(symbols: np.ndarray, group: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(column, order, common)`` from the last column to the first.

    ``symbols`` has one row per string; rows must be sorted by ``group``, and
    only strings of one group are compared.  ``common[i]`` is the common
    prefix of the suffixes of ``order[i - 1]`` and ``order[i]``.
    """
    n, width = symbols.shape
    order, common = np.arange(n), np.zeros(n, np.int32)
    base = np.unique(group, return_inverse=True)[1].astype(np.int64) * (NOTHING + 1)
    for column in range(width - 1, -1, -1):
        keys = base[order] + symbols[order, column]
        moved = np.argsort(keys, kind="stable")
        keys = keys[moved]
        # The least common prefix between the old places of new neighbours.
        alike = np.flatnonzero((keys[1:] == keys[:-1]) & (keys[1:] % (NOTHING + 1) != NOTHING)) + 1
        longer = np.zeros(n, np.int32)
        if len(alike):
            if column == width - 1:
                longer[alike] = 1
            else:
                edges = np.column_stack([moved[alike - 1] + 1, moved[alike] + 1]).ravel()
                longer[alike] = np.minimum.reduceat(np.append(common, 0), edges)[::2] + 1
        order, common = order[moved], longer
        yield column, order, common


def repeated_starts(symbols: np.ndarray, group: np.ndarray, length: int) -> np.ndarray:
    """For each string and column, whether ``length`` symbols from there also stand at that column of another string of its group."""
    found = np.zeros(symbols.shape, bool)
    for column, order, common in suffix_columns(symbols, group):
        alike = np.flatnonzero(common >= length)
        found[order[alike], column] = found[order[alike - 1], column] = True
    return found
