"""Pack tokenized documents into sequences by vector best-fit.

Each piece asks for tokens, a document slot and attention work (its length
squared); each sequence has a capacity of each.  Pieces go from large to
small into the open sequence that fits best under every limit: by weighted
dot product of what is asked and what is left, or by the norm of what would
remain.  Pieces are dealt at random over tasks of bounded size, which pack
on their own; each leaves at most a few sequences partly filled.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perigee.llm.token_ids import checksum_ids, encode_slices
from perigee.sources.tables import materialize, read_table

#: Ids are kept as their low and high 16 bits: with usual vocabularies the high ones are all zero and take no room.
PIECES = "doc_id long, piece int, start long, length long, low binary, high binary"
PACKED = "doc_id long, piece int, start long, length long, ids array<int>, sequence_id long, offset long"
#: Pieces handed on at a time.
PIECE_ROWS = 1000


@dataclass(frozen=True)
class Capacity:
    """What one sequence holds; ``None`` sets no limit of its own."""

    tokens: int = 2048
    documents: int | None = None
    attention: int | None = None

    def vector(self) -> np.ndarray:
        return np.array([self.tokens, self.documents or self.tokens, self.attention or self.tokens**2], float)


def pieces_of(length: int, most: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: all full but the first, which holds the rest."""
    first = length % most or min(length, most)
    return [(0, first), *((at, most) for at in range(first, length, most))]


def tokenize_pieces(docs: DataFrame, vocabulary: str, end_id: int, most: int) -> DataFrame:
    """Tokenize each text, end it with ``end_id`` and cut what is longer than ``most`` ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, ids, starts in encode_slices(batches, vocabulary):
            ids = np.insert(ids, starts[1:], end_id)
            sizes = np.diff(starts) + 1
            rows = [
                (doc_id, i, start, length)
                for doc_id, size in zip(doc_ids.to_pylist(), sizes.tolist())
                for i, (start, length) in enumerate(pieces_of(size, most))
            ]
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64())
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
            # Pieces follow each other as the ids do.
            edges = pa.py_buffer(np.append(0, 2 * np.cumsum(columns[3].to_numpy())).astype(np.int32))
            halves = [
                pa.Array.from_buffers(pa.binary(), len(rows), [None, edges, pa.py_buffer(half.astype("<u2"))])
                for half in (ids & 0xFFFF, ids >> 16)
            ]
            yield pa.RecordBatch.from_arrays([*columns, *halves], ["doc_id", "piece", "start", "length", "low", "high"])

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(run, PIECES)


def _joined_ids(low: pa.Array, high: pa.Array) -> pa.Array:
    """Lists of ids from their halves."""
    flat = [np.frombuffer(b"".join(half.to_pylist()), "<u2").astype(np.int32) for half in (low, high)]
    edges = np.append(0, np.cumsum(pc.binary_length(low).to_numpy()) // 2).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(edges), pa.array(flat[0] | flat[1] << 16))


def best_fit(lengths: np.ndarray, capacity: Capacity, rule: str = "dot") -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece.

    ``rule`` is ``dot`` (largest weighted dot product of demand and what is
    left, relative to capacity; least left wins ties) or ``norm`` (smallest
    norm of what would be left).  A piece that alone exceeds a limit other
    than tokens gets a sequence to itself.
    """
    room = capacity.vector()
    # What is left of each open sequence, one row per limit, and the sequence's number.
    left, open_bins = np.empty((3, max(len(lengths), 1))), np.empty(max(len(lengths), 1), np.int64)
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    smallest = lengths.min() / capacity.tokens if len(lengths) else 0.0
    used, made = 0, 0
    for step, i in enumerate(np.argsort(-lengths, kind="stable").tolist()):
        size = float(lengths[i])
        need = np.array([size, 1.0, size * size]) / room
        if size >= capacity.tokens:
            bins[i], made = made, made + 1
            continue
        if step % 256 == 0:
            # Sequences that not even the smallest piece fits into are done.
            going = np.flatnonzero(left[0, :used] >= smallest - 1e-12)
            left[:, : len(going)], open_bins[: len(going)] = left[:, going], open_bins[going]
            used = len(going)
        rest = left[:, :used] - need[:, None]
        fits = np.flatnonzero(rest.min(axis=0) >= -1e-12)
        if len(fits):
            # What is left shrinks as sequences fill, so the tightest fit has the smallest dot product
            # with the demand for fullness: weigh what is left against it.
            score = -(need @ rest[:, fits]) if rule == "dot" else -(rest[:, fits] ** 2).sum(axis=0)
            chosen = int(fits[np.argmax(score)])
        else:
            chosen = used
            left[:, used], open_bins[used] = 1.0, made
            used, made = used + 1, made + 1
        bins[i] = open_bins[chosen]
        offsets[i] = round((1.0 - left[0, chosen]) * capacity.tokens)
        left[:, chosen] -= need
    return bins, offsets


def pack_pieces(pieces: DataFrame, capacity: Capacity, rule: str = "dot", per_task: int = 20_000) -> DataFrame:
    """Give tokenized pieces their ``ids`` as lists, ``sequence_id`` and ``offset``.

    ``per_task`` bounds the pieces packed together, so memory and time of a
    task do not grow with the corpus.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        held = [b for b in batches if len(b)]
        if held:
            rows = pa.Table.from_batches(held)
            bins, offsets = best_fit(rows["length"].to_numpy(), capacity, rule)
            rows = rows.append_column("sequence_id", pa.array((task << 32) + bins)).append_column("offset", pa.array(offsets))
            for batch in rows.to_batches(max_chunksize=PIECE_ROWS):
                *own, low, high, sequence_id, offset = batch.columns
                yield pa.RecordBatch.from_arrays(
                    [*own, _joined_ids(low, high), sequence_id, offset], ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"]
                )

    tasks = max(1, -(-pieces.count() // per_task))
    return pieces.repartition(tasks).mapInArrow(run, PACKED)


def pack_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int = 0, capacity: Capacity = Capacity(), rule: str = "dot"
) -> DataFrame:
    """Tokenize documents and pack them into sequences.

    Reads ``doc_id, text``; returns one row per piece: ``doc_id, piece,
    start`` (ids of the document before it), ``length, ids`` (its token
    ids), ``sequence_id`` and ``offset`` (its gapless place there).  The ids
    of a sequence's pieces by ``offset`` are the sequence.

    A null or empty text is its end id alone.  Only documents longer than a
    sequence are cut.  Repeated rows are packed each on its own; a null
    doc_id stays null.  An empty table gives an empty result.  Other columns
    are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        vocabulary = f.read()
    pieces = materialize(tokenize_pieces(docs, vocabulary, end_id, capacity.tokens), "pack-pieces")
    return pack_pieces(pieces, capacity, rule)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How all documents pack into sequences of 2048 tokens, with a checksum for the ids of each piece."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return checksum_ids(pack_documents(read_table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json")))
