"""Word, line and symbol counts of whole texts."""

from __future__ import annotations

from typing import NamedTuple

BLANKS = "\x20\x09\x0a\x0b\x0c\x0d"
SYMBOLS = "#*$%&|<>"


class Counts(NamedTuple):
    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int


def repeated_words(words: list, window: int = 3) -> int:
    """Words inside windows that occur twice or more, the first occurrence included."""
    grams = list(zip(*(words[i:] for i in range(window))))
    distinct = set(grams)
    if len(distinct) == len(grams):
        return 0
    # What remains after taking each window out once has occurred before.
    seen: set = set()
    twice = {g for g in grams if g in seen or seen.add(g)}
    total, covered = 0, 0
    for i, gram in enumerate(grams):
        if gram in twice:
            total += i + window - max(i, covered)
            covered = i + window
    return total


def count_text(text: str | None) -> tuple[Counts, list[bytes]]:
    """Counts of one text, and its words as UTF-8."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()  # bytes split at exactly the six ASCII blanks
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    return (
        Counts(
            len(words),
            len(text) - sum(map(text.count, BLANKS)),
            sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)),
            repeated_words(words),
        ),
        words,
    )
