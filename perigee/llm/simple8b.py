"""Simple-8b coding of numbers into 64-bit words.

The top four bits of a word select how many numbers its other 60 bits hold
and how wide each is.  Numbers too wide for a word leave an escape selector
there and are kept aside, in order.  Numbers are coded in blocks; each block
starts at a known word, so all words of many blocks decode at once.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1024
#: Numbers per word by selector; each is 60 // count bits wide.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1], np.int64)
ESCAPE = len(COUNTS)
_HELD = np.append(COUNTS, 1)
_PAYLOAD = np.uint64(60)


def _widths(values: np.ndarray) -> np.ndarray:
    """Bits of each number."""
    bits = np.zeros(len(values), np.uint8)
    rest = values.copy()
    for step in (32, 16, 8, 4, 2, 1):
        high = rest >= np.uint64(1 << step)
        bits[high] += step
        rest[high] >>= np.uint64(step)
    return bits + (rest > 0)


def block_bounds(starts: np.ndarray) -> np.ndarray:
    """Cut ranges ``starts[i]:starts[i + 1]`` into blocks; returns all block starts and the last end."""
    sizes = np.diff(starts)
    blocks = -(-sizes // BLOCK)
    first = np.repeat(starts[:-1], blocks)
    number = np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    return np.append(first + number * BLOCK, starts[-1])


def encode(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode each block ``bounds[i]:bounds[i + 1]`` greedily, most numbers per word first.

    Returns the words, the word at which each block starts (and the end),
    and the escaped numbers.
    """
    sizes = np.diff(bounds)
    # Room for one widest selector behind each block: its last word is filled up with zeros.
    gap = int(COUNTS[0])
    begins = bounds[:-1] - bounds[0] + gap * np.arange(len(sizes))
    padded = np.zeros(int(sizes.sum()) + gap * (len(sizes) + 1), np.uint64)
    padded[np.repeat(begins - (bounds[:-1] - bounds[0]), sizes) + np.arange(int(sizes.sum()))] = values[bounds[0] : bounds[-1]]
    widths = _widths(padded)
    selector = np.full(len(padded), ESCAPE, np.int8)
    widest, reach = widths, 1  # of the ``reach`` numbers from each place on
    for s in range(ESCAPE - 1, -1, -1):
        count = int(COUNTS[s])
        while reach < count:
            step = min(reach, count - reach)
            moved = np.zeros_like(widest)
            moved[:-step] = widest[step:]
            widest, reach = np.maximum(widest, moved), reach + step
        selector[widest <= 60 // count] = s
    at, ends = begins.copy(), begins + sizes
    live = np.arange(len(sizes))
    taken, owner = [], []
    while len(live):  # one word of every unfinished block at a time
        here = at[live]
        taken.append(here)
        owner.append(live)
        at[live] = here + _HELD[selector[here]]
        live = live[at[live] < ends[live]]
    places = np.concatenate(taken) if taken else np.zeros(0, np.int64)
    places.sort()
    chosen = selector[places]
    words = chosen.astype(np.uint64) << _PAYLOAD
    for s, count in enumerate(COUNTS.tolist()):
        rows = np.flatnonzero(chosen == s)
        for i in range(count if len(rows) else 0):
            words[rows] |= padded[places[rows] + i] << np.uint64(i * (60 // count))
    return words, np.searchsorted(places, np.append(begins, len(padded))), padded[places[chosen == ESCAPE]]


def decode(words: np.ndarray, word_starts: np.ndarray, sizes: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """All numbers of the blocks that start at ``word_starts`` and hold ``sizes`` numbers."""
    chosen = (words >> _PAYLOAD).astype(np.int64)
    held = _HELD[chosen]
    ends = np.cumsum(held)
    out = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint64)
    begins = ends - held
    for s, count in enumerate(COUNTS.tolist()):
        rows = np.flatnonzero(chosen == s)
        mask = np.uint64((1 << (60 // count)) - 1)
        for i in range(count if len(rows) else 0):
            out[begins[rows] + i] = (words[rows] >> np.uint64(i * (60 // count))) & mask
    out[begins[chosen == ESCAPE]] = escapes
    # Drop what fills up the last word of each block.
    block_begins = np.append(begins, len(out))[word_starts[:-1]]
    return out[np.repeat(block_begins - (np.cumsum(sizes) - sizes), sizes) + np.arange(int(sizes.sum()))]
