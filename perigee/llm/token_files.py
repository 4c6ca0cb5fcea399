"""Write token ids of documents as Simple-8b files in document order, and read them back.

A token file is a Parquet file with one row per document, in ascending
``doc_id``; later files hold later documents.  A row holds ``file`` and
``file_start`` (the file's number, and ids in it before this document),
``n_tokens``, ``words`` (little-endian 64-bit Simple-8b words),
``block_words`` (the word at which each block of 1024 ids starts) and
``escapes`` (numbers of over 60 bits, as 64-bit words).  Spark's file
commit keeps the folder whole when tasks are repeated.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from perigee.llm import simple8b
from perigee.llm.token_ids import checksum_ids, encode_slices, slices
from perigee.sources.tables import ensure_checkpoint_dir, read_table

ROW = "doc_id long, file int, file_start long, n_tokens long, words binary, block_words array<int>, escapes binary"


def _encode_batch(doc_ids: pa.Array, ids: np.ndarray, starts: np.ndarray, file: int, before: int) -> pa.RecordBatch:
    bounds = simple8b.block_bounds(starts)
    words, at, escapes = simple8b.encode(ids, bounds)
    first = np.searchsorted(bounds, starts)  # block of each document; documents are never empty
    word_at = at[first]
    escaped = np.concatenate([[0], np.cumsum((words >> np.uint64(60)) == simple8b.ESCAPE)])[word_at]

    def binary(values: np.ndarray, edges: np.ndarray) -> pa.Array:
        data = pa.py_buffer(values.astype("<u8").tobytes())
        return pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer((edges * 8).astype(np.int32)), data])

    blocks = pa.ListArray.from_arrays(
        pa.array(first, pa.int32()), pa.array(at[: first[-1]] - np.repeat(word_at[:-1], np.diff(first)), pa.int32())
    )
    return pa.RecordBatch.from_arrays(
        [
            doc_ids, pa.array(np.full(len(doc_ids), file), pa.int32()), pa.array(before + starts[:-1], pa.int64()),
            pa.array(np.diff(starts), pa.int64()), binary(words, word_at), blocks, binary(escapes, escaped),
        ],
        ["doc_id", "file", "file_start", "n_tokens", "words", "block_words", "escapes"],
    )


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Tokenize ``doc_id, text``, end each document with ``end_id`` and write token files to the new folder ``path``.

    A null text is the end id alone; a null doc_id comes first.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        vocabulary = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, before = TaskContext.get().partitionId(), 0
        for doc_ids, ids, starts in encode_slices(batches, vocabulary):
            ids = np.insert(ids.astype(np.uint64), starts[1:], end_id)
            starts = starts + np.arange(len(starts))
            yield _encode_batch(doc_ids, ids, starts, file, before)
            before += len(ids)

    ordered = docs.select("doc_id", F.col("text").cast("string").alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, ROW).write.parquet(path)


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in slices(whole, whole.schema.get_field_index("words"))):
        sizes = batch.column("n_tokens").to_numpy()
        words = np.frombuffer(b"".join(batch.column("words").to_pylist()), "<u8")
        escapes = np.frombuffer(b"".join(batch.column("escapes").to_pylist()), "<u8")
        lengths = np.asarray(pa.compute.binary_length(batch.column("words")), np.int64) // 8
        blocks = np.asarray(pa.compute.list_value_length(batch.column("block_words")), np.int64)
        inner = batch.column("block_words").flatten().to_numpy()
        at = np.append(inner + np.repeat(np.cumsum(lengths) - lengths, blocks), len(words))
        edges = np.append(0, np.cumsum(sizes))
        ids = simple8b.decode(words, at, np.diff(simple8b.block_bounds(edges)), escapes).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [
                *(batch.column(c) for c in ("doc_id", "file", "file_start", "n_tokens")),
                pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(ids)),
            ],
            ["doc_id", "file", "file_start", "n_tokens", "ids"],
        )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode token files into one row per document.

    Columns: ``doc_id, start`` (ids of all documents before it), ``n_tokens``
    and ``ids``.
    """
    stored = spark.read.parquet(path)
    # One row per file: a small table.
    files = stored.groupBy("file").agg(F.sum("n_tokens").alias("held"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before"))
    decoded = stored.mapInArrow(_decode_batches, "doc_id long, file int, file_start long, n_tokens long, ids array<int>")
    return decoded.join(F.broadcast(files), "file").select(
        "doc_id", (F.col("before") + F.col("file_start")).alias("start"), "n_tokens", "ids"
    )


def token_file_digest(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files and report what they hold when read back, with a checksum for the ids."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/token-files-{uuid.uuid4().hex}"
    write_token_files(read_table(spark, data_dir, "documents"), path, os.path.join(folder, "word_bpe_49k.json"), end_id=2)
    return checksum_ids(read_token_files(spark, path))
