"""64-bit SimHash fingerprints of whole texts over hashed word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

_BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 4, seed: int = 42) -> int:
    """SimHash of one text, as an unsigned 64-bit number.

    Words are runs of non-blank characters with A-Z lower-cased; a shingle is
    ``shingle_words`` words joined by spaces and counts as often as it occurs.
    A bit is set when more than half of the shingle hashes have it set.  A
    text with fewer words is one shingle; one without words is 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), seed)
    digest, join = xxhash.xxh64_intdigest, b" ".join
    grams = zip(*(words[i:] for i in range(shingle_words)))
    hashes = np.fromiter((digest(join(g), seed) for g in grams), np.uint64)
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _BLOCK):
        part = hashes[at : at + _BLOCK].astype("<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(votes * 2 > len(hashes), bitorder="little")
    return int.from_bytes(bits.tobytes(), "little")


def fingerprint_batches(shingle_words: int, seed: int):
    """An Arrow-batch function from (doc_id, text) to (doc_id, fingerprint as a signed long)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter(
                (fingerprint(t.as_py(), shingle_words, seed) for t in batch.column(1)), np.uint64, len(batch)
            )
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    return run
