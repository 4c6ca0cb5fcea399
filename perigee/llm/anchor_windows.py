"""Assign every fixed-length window of a text to an anchor that depends on its bytes alone."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from perigee.llm.worker import worker_store

#: Bytes of an anchor; a window's anchor is its piece of this length with the least hash, the first if tied.
ANCHOR = 64
#: Longest stretch looked at once; positions in it fit the low bits of a key.
STRETCH = 1 << 17
_PLACE = np.uint64(STRETCH - 1)
_FACTOR = 0x9E3779B97F4A7C15


def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash factor and of its inverse."""
    def row(factor: int) -> np.ndarray:
        steps = np.full(STRETCH + 1, factor, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    store = worker_store()
    if "powers" not in store:
        store["powers"] = row(_FACTOR), row(pow(_FACTOR, -1, 1 << 64))
    return store["powers"]


def _mix(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(32))


class Territories(NamedTuple):
    """Runs of windows with one anchor: first window, number of windows, distance to the anchor, and hashes."""

    first: np.ndarray
    windows: np.ndarray
    lead: np.ndarray
    anchor: np.ndarray
    context: np.ndarray


class HashedText:
    """Hashes of any range of a stretch of bytes."""

    def __init__(self, data: np.ndarray):
        up, self.down = _powers()
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=self.sums[1:])

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mix((self.sums[ends] - self.sums[starts]) * self.down[starts])


def _stretch(data: np.ndarray, length: int) -> Territories:
    text = HashedText(data)
    places = np.arange(len(data) - ANCHOR + 1)
    hashes = text.ranges(places, places + ANCHOR)
    least = (hashes & ~_PLACE) | places.astype(np.uint64)
    span, reach = length - ANCHOR + 1, 1
    while reach < span:
        step = min(reach, span - reach)
        least, reach = np.minimum(least[:-step], least[step:]), reach + step
    at = (least & _PLACE).astype(np.int64)
    first = np.append(0, np.flatnonzero(np.diff(at)) + 1)
    windows = np.diff(np.append(first, len(at)))
    context = text.ranges(first, first + windows - 1 + length)
    return Territories(first, windows, at[first] - first, hashes[at[first]], context)


def territories(data: np.ndarray, length: int) -> Territories:
    """All windows of ``length`` bytes in ``data``, by anchor."""
    parts = []
    for start in range(0, len(data) - length + 1, STRETCH - length + 1):
        own = _stretch(data[start : start + STRETCH], length)
        parts.append(own._replace(first=own.first + start))
    if not parts:
        return Territories(*(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64)))
    return Territories(*map(np.concatenate, zip(*parts)))
