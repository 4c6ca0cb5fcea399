"""Mine collocations: phrases whose words occur together more often than apart.

Texts are read twice.  The first time, every task sums up the word sequences
it meets by hash, and the sums go to hash partitions, where they merge into
Misra-Gries summaries.  A summary that keeps more counters than its mass
divided by the least wanted count never loses a sequence with that count.
The second time, only sequences that survived in the summaries are counted,
exactly and by their text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from perigee.sources.tables import materialize, read_table

#: Most words of a phrase.
LONGEST = 5
#: Text handled at a time, and hashed sequences summed up before they are handed on.
CHUNK_BYTES = 4 << 20
HELD_SEQUENCES = 4 << 20
#: Distinct counted sequences that a task holds.
HELD_ROWS = 500_000
#: Text per hash partition; about 13 million sequences.
PARTITION_BYTES = 16 << 20
#: Bits of the map of surviving hashes that every task gets, whatever the size of the corpus: 16 MB.
MAP_BITS = 27

_BREAKS = b".,;:!?\x0a\x0b\x0c\x0d"
_BREAK, _APART = np.zeros(256, bool), np.zeros(256, bool)
_BREAK[list(_BREAKS)] = True
_APART[list(_BREAKS + b"\x20\x09")] = True
_NEXT_BREAK = re.compile(b"[" + re.escape(_BREAKS) + b"]")
_LOWER = bytes(b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))


class Words(NamedTuple):
    """Words of a chunk in order: their place in ``distinct``, and how many are left in their piece, themselves included."""

    codes: np.ndarray
    left: np.ndarray
    distinct: pa.Array


def split_words(data: bytes) -> Words:
    """Words of lower-cased text; a piece ends at each punctuation mark or line end."""
    raw = np.frombuffer(data, np.uint8)
    inside = ~_APART[raw]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]])))
    starts, ends = edges[::2], edges[1::2]
    offsets = np.append(0, np.cumsum(ends - starts)).astype(np.int64)
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(raw[inside]))
    coded = words.dictionary_encode()
    piece = np.cumsum(_BREAK[raw])[starts]
    left = np.searchsorted(piece, piece, side="right") - np.arange(len(piece))
    return Words(coded.indices.to_numpy().astype(np.int64), left, coded.dictionary)


def _cut(data: bytes) -> Iterator[bytes]:
    """Cut long text at breaks into parts of about ``CHUNK_BYTES``."""
    start = 0
    while len(data) - start > CHUNK_BYTES:
        found = _NEXT_BREAK.search(data, start + CHUNK_BYTES)
        if not found:
            break
        yield data[start : found.start()]
        start = found.start()
    yield data[start:]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Words]]:
    """Words of ``lang, text`` batches, language by language, in chunks of bounded size."""
    held: dict[str, list[bytes]] = defaultdict(list)
    size = 0

    def release() -> Iterator[tuple[str, Words]]:
        for lang, parts in held.items():
            yield lang, split_words(b"\n".join(parts))
        held.clear()

    for batch in batches:
        for lang, text in zip(batch.column(0), batch.column(1)):
            for part in _cut((text.as_py() or "").encode("utf-8", "surrogatepass").translate(_LOWER)):
                held[lang.as_py()].append(part)
                size += len(part)
                if size >= CHUNK_BYTES:
                    yield from release()
                    size = 0
    yield from release()


class _Hashes:
    """Hashes of the sequences that start at each word, grown by a word at a time."""

    def __init__(self, lang: str, words: Words):
        own = np.fromiter(map(xxhash.xxh3_64_intdigest, words.distinct.to_pylist()), np.uint64, len(words.distinct))
        self.own = own[words.codes]
        self.state = self.own ^ np.uint64(xxhash.xxh3_64_intdigest(lang))

    def grow(self, starts: np.ndarray, kept: np.ndarray, length: int) -> None:
        """Go on with the states at ``kept``, whose sequences start at ``starts``, and add word number ``length``."""
        self.state = self.state[kept] * np.uint64(0x9E3779B97F4A7C15) + self.own[starts + length - 1]

    def keys(self, bits: int) -> np.ndarray:
        mixed = (self.state ^ self.state >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
        mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0x94D049BB133111EB)
        return mixed >> np.uint64(64 - bits)


def _packed(numbers: np.ndarray) -> bytes:
    """Compress whole numbers byte plane by byte plane."""
    return zstandard.compress(np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T), 1)


def _unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their counts."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))[: len(keys)]
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts


class Summary:
    """A Misra-Gries summary: at most ``capacity`` counters, each too low by at most ``error``."""

    def __init__(self, capacity: int):
        self.capacity, self.error = capacity, 0
        self.keys, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def merge(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.keys, self.counts = _summed(np.concatenate([self.keys, keys]), np.concatenate([self.counts, counts]))
        if len(self.keys) > self.capacity:
            least = int(np.partition(self.counts, -self.capacity - 1)[-self.capacity - 1])
            kept = self.counts > least
            self.keys, self.counts, self.error = self.keys[kept], self.counts[kept] - least, self.error + least

    def at_least(self, count: int) -> np.ndarray:
        """Every key that may have occurred ``count`` times."""
        return self.keys[self.counts + self.error >= count]


def surviving_hashes(texts: DataFrame, min_count: int, total_bytes: int) -> tuple[np.ndarray, int]:
    """A map of 2**27 bits with the hashes of all sequences that may occur ``min_count`` times, and the bits of a hash."""
    spread = min(max(0, (total_bytes // PARTITION_BYTES).bit_length()), MAP_BITS - 3)
    bits = min(max(MAP_BITS, total_bytes.bit_length() + 10), 62)
    width = bits - spread

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def release() -> pa.RecordBatch:
            keys, counts = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            part = (keys >> np.uint64(width)).astype(np.int64)
            edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
            rows = [
                (int(part[a]), int(counts[a:b].sum()), _packed(np.diff(keys[a:b], prepend=part[a].astype(np.uint64) << np.uint64(width))), _packed(counts[a:b]))
                for a, b in zip(edges, edges[1:])
            ]
            types = (pa.int64(), pa.int64(), pa.binary(), pa.binary())
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["part", "mass", "steps", "counts"])

        for lang, words in _chunks(batches):
            if not len(words.codes):
                continue
            hashes, starts = _Hashes(lang, words), np.arange(len(words.codes))
            for length in range(1, LONGEST + 1):
                if length > 1:
                    kept = np.flatnonzero(words.left[starts] >= length)
                    starts = starts[kept]
                    hashes.grow(starts, kept, length)
                if len(starts):
                    held.append(hashes.keys(bits))
            if sum(map(len, held)) >= HELD_SEQUENCES:
                yield release()
        if held:
            yield release()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[dict] = []

        def finish() -> pa.RecordBatch:
            part = rows[0]["part"]
            summary = Summary(sum(r["mass"] for r in rows) // min_count + 1)
            keys, counts = [], []
            for i, row in enumerate(rows):
                keys.append(np.cumsum(_unpacked(row["steps"])) + (np.uint64(part) << np.uint64(width)))
                counts.append(_unpacked(row["counts"]).astype(np.int64))
                if sum(map(len, keys)) >= HELD_SEQUENCES // 2 or i == len(rows) - 1:
                    summary.merge(np.concatenate(keys), np.concatenate(counts))
                    keys, counts = [], []
            room = 1 << (MAP_BITS - spread)
            slots = (summary.at_least(min_count) >> np.uint64(bits - MAP_BITS)).astype(np.int64) % room
            flags = np.zeros(room, bool)
            flags[slots] = True
            return pa.RecordBatch.from_arrays([pa.array([part]), pa.array([np.packbits(flags).tobytes()], pa.binary())], ["part", "bits"])

        for batch in batches:
            for row in batch.to_pylist():
                if rows and rows[0]["part"] != row["part"]:
                    yield finish()
                    rows.clear()
                rows.append(row)
        if rows:
            yield finish()

    sums = texts.mapInArrow(sum_up, "part long, mass long, steps binary, counts binary")
    merged = sums.repartition(1 << spread, "part").sortWithinPartitions("part").mapInArrow(merge, "part long, bits binary")
    found = np.zeros((1 << spread, 1 << (MAP_BITS - spread - 3)), np.uint8)
    for row in merged.toLocalIterator():  # 16 MB in all
        found[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return found.ravel(), bits


def _combined(batches: Iterator[pa.RecordBatch], most: int = HELD_ROWS) -> Iterator[pa.RecordBatch]:
    """Add up counts of equal sequences across a task's chunks; over ``most`` distinct ones are handed on early."""
    held: list[pa.RecordBatch] = []

    def add_up() -> pa.Table:
        summed = pa.Table.from_batches(held).group_by(["lang", "length", "phrase"]).aggregate([("f", "sum")])
        return summed.select(["lang", "length", "phrase", "f_sum"]).rename_columns(["lang", "length", "phrase", "f"])

    rows = 0
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows >= 2 * most:
            summed = add_up().to_batches()
            rows = sum(map(len, summed))
            if rows > most:
                yield from summed
                summed, rows = [], 0
            held = summed
    if held:
        yield from add_up().to_batches(max_chunksize=100_000)


def count_sequences(texts: DataFrame, min_count: int) -> DataFrame:
    """``lang, length, phrase, f`` of every sequence of up to five words with ``min_count`` or more occurrences.

    A row of length 0 holds the number of all words of its language.
    """
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    found, bits = surviving_hashes(texts, min_count, int(total))
    shared = texts.sparkSession.sparkContext.broadcast(found)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _combined(chunk_counts(batches))

    def chunk_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        survivors = shared.value

        def rows(lang: str, length: int, phrases: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
            own = [pa.array([lang] * len(phrases), pa.string()), pa.array(np.full(len(phrases), length, np.int32))]
            return pa.RecordBatch.from_arrays([*own, phrases.cast(pa.string()), pa.array(counts.astype(np.int64))], ["lang", "length", "phrase", "f"])

        for lang, words in _chunks(batches):
            yield rows(lang, 0, pa.array([""]), np.array([len(words.codes)]))
            hashes, starts = _Hashes(lang, words), np.arange(len(words.codes))
            # Numbers that tell sequences of the current length apart: first the words, then pairs of a number and the next word.
            numbers = words.codes
            alive = np.ones(len(starts) + 1, bool)
            for length in range(1, LONGEST + 1):
                if length > 1:
                    # Both shorter sequences within a frequent one are frequent.
                    kept = np.flatnonzero((words.left[starts] >= length) & alive[starts + 1])
                    starts = starts[kept]
                    hashes.grow(starts, kept, length)
                    numbers = numbers[kept] << 32 | words.codes[starts + length - 1]
                slots = hashes.keys(bits) >> np.uint64(bits - MAP_BITS)
                kept = np.flatnonzero(survivors[slots >> np.uint64(3)] >> (7 - (slots & np.uint64(7))).astype(np.uint8) & 1)
                starts, hashes.state = starts[kept], hashes.state[kept]
                if not len(starts):
                    break
                _, first, numbers, counts = np.unique(numbers[kept], return_index=True, return_inverse=True, return_counts=True)
                alive = np.zeros(len(words.codes) + 1, bool)
                alive[starts] = True
                parts = [words.distinct.take(pa.array(words.codes[starts[first] + i])) for i in range(length)]
                yield rows(lang, length, pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string())), counts)

    counted = texts.mapInArrow(count, "lang string, length int, phrase string, f long")
    return counted.groupBy("lang", "length", "phrase").agg(F.sum("f").alias("f")).where((F.col("f") >= min_count) | (F.col("length") == 0))


def _least_cut(phrases: DataFrame, counts: DataFrame, words: DataFrame) -> DataFrame:
    """Score every phrase at the cut where its parts go together least."""
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k"))
    sides = cuts.select(
        "*", F.explode(F.array(*[
            F.struct(F.lit(first).alias("first"), F.expr(f"substring_index(phrase, ' ', {words_kept})").alias("part"))
            for first, words_kept in ((True, "k"), (False, "k - length"))
        ])).alias("side")
    ).select("lang", "phrase", "length", "a", "k", "side.first", "side.part")
    known = counts.select("lang", F.col("phrase").alias("part"), F.col("f").alias("g"))
    parted = sides.join(known, ["lang", "part"]).groupBy("lang", "phrase", "length", "a", "k").agg(
        F.max(F.when(F.col("first"), F.col("g"))).alias("l"), F.max(F.when(~F.col("first"), F.col("g"))).alias("r")
    )

    def whole(c: str) -> str:
        return f"cast({c} as decimal(19, 0))"

    score = F.expr(f"({whole('1000 * a')} * {whole('n')}) div ({whole('l')} * {whole('r')})")
    scored = parted.join(words, "lang").withColumn("score", score)
    best = scored.groupBy("lang", "phrase", "length", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    return best.select("lang", "phrase", "length", "a", "cut.l", "cut.r", "n", "cut.score")


def mine_phrases(docs: DataFrame, min_count: int = 100, most: int = 2000, slices: int = 32) -> DataFrame:
    """The ``most`` strongest collocations of two to five words in each language.

    Reads ``lang, text``; a null language is ``und``, a null or empty text has
    no words, and repeated rows count each time.  Words are cut at blanks and
    lower-cased (A to Z); no phrase goes over a punctuation mark or line end.

    A phrase with ``a`` >= ``min_count`` occurrences is scored by ``floor(1000
    * a * n / (l * r))`` at its weakest cut, where ``l`` and ``r`` count the
    parts and ``n`` all words of the language.  It is dropped where a longer
    phrase that contains it is as frequent.  Returns ``lang, rank, phrase, a,
    l, r, n, score``; ties go to the higher ``a``, then by phrase.  An empty
    table gives an empty result.  Other columns are ignored.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    counts = materialize(count_sequences(texts, min_count), "phrase-counts")
    words = counts.where("length = 0").select("lang", F.col("f").alias("n"))
    phrases = counts.where("length > 1").withColumnRenamed("f", "a")
    # It is enough to look one word further: what lies between a phrase and a longer one as frequent is as frequent too.
    within = phrases.where("length > 2").select(
        "lang", "a", F.explode(F.array(F.expr("substring_index(phrase, ' ', length - 1)"), F.expr("substring_index(phrase, ' ', 1 - length)"))).alias("phrase")
    ).groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = phrases.join(within, ["lang", "phrase"], "left").where("longer is null or longer < a").drop("longer")
    scored = _least_cut(kept, counts.where("length > 0"), words).withColumn("slice", F.pmod(F.xxhash64("phrase"), F.lit(slices)))
    order = [F.col("score").desc(), F.col("a").desc(), "phrase"]
    # The best of each slice first, so that no task ranks a whole language.
    best = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "slice").orderBy(*order))).where(F.col("rank") <= most)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= most)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language in all documents."""
    return mine_phrases(read_table(spark, data_dir, "documents"))
