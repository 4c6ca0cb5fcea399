"""Remove passages that stand elsewhere in the corpus, byte for byte.

Equal windows of text have equal anchors, so windows only need comparing
with those of the same anchor.  Stretches around an anchor that are equal as
a whole are repeated as a whole.  Where they differ, one copy of each goes
into a collection whose column-wise Burrows-Wheeler order, with common
prefixes, shows which windows have a twin.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perigee.llm.anchor_windows import ANCHOR, HashedText, territories
from perigee.llm.column_bwt import NOTHING, repeated_starts
from perigee.sources.tables import materialize, read_table

#: Stretches sorted together in one task, and different stretches of one anchor above which windows are counted singly.
COLLECTION = 8192
CROWDED = 1024

_SPOTS = "row long, first long, windows int, lead int, anchor long, context long"
_TWINS = "anchor long, context long, start int, n int"


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _runs(flags: np.ndarray) -> list[tuple[int, int]]:
    """(start, length) of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return [(int(a), int(b - a)) for a, b in zip(edges[::2], edges[1::2])]


def _anchor_batches(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [territories(np.frombuffer(_bytes(t.as_py()), np.uint8), length) for t in batch.column(1)]
            sizes = [len(f.first) for f in found]
            first, windows, lead, anchor, context = (np.concatenate(x) for x in zip(*found))
            columns = [
                np.repeat(batch.column(0).to_numpy(), sizes), first, windows.astype(np.int32), lead.astype(np.int32),
                anchor.view(np.int64), context.view(np.int64),
            ]
            for at in range(0, len(first), 100_000):
                part = [pa.array(c[at : at + 100_000]) for c in columns]
                yield pa.RecordBatch.from_arrays(part, ["row", "first", "windows", "lead", "anchor", "context"])

    return run


def _stretches(texts: DataFrame, spots: DataFrame, length: int) -> DataFrame:
    """Cut the bytes around each wanted spot out of its text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, wanted in zip(batch.column("text"), batch.column("wanted").to_pylist()):
                data = _bytes(text.as_py())
                for w in wanted:
                    rows.append((w["anchor"], w["context"], w["lead"], w["windows"], data[w["first"] : w["first"] + w["windows"] - 1 + length]))
            if rows:
                types = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary())
                names = ["anchor", "context", "lead", "windows", "bytes"]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    wanted = spots.groupBy("row").agg(F.collect_list(F.struct("first", "windows", "lead", "anchor", "context")).alias("wanted"))
    # Copies of a row hold the same bytes; reading them twice does no harm, as stretches are compared once each.
    return texts.join(wanted, "row").mapInArrow(run, "anchor long, context long, lead int, windows int, bytes binary")


def _twins_in_collections(stretches: DataFrame, length: int) -> DataFrame:
    """Windows with a twin in another stretch of the anchor, from the column-wise order of each collection."""
    most_lead = length - ANCHOR

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates(["anchor", "context"]).sort_values("anchor", kind="stable").reset_index(drop=True)
        symbols = np.full((len(rows), most_lead + length), NOTHING, np.int16)
        begins = most_lead - rows["lead"].to_numpy()  # anchors stand in one column
        for i, (at, data) in enumerate(zip(begins.tolist(), rows["bytes"])):
            symbols[i, at : at + len(data)] = np.frombuffer(data, np.uint8)
        found = repeated_starts(symbols, rows["anchor"].to_numpy(), length)
        out = [
            (a, c, start, n)
            for a, c, at, w, own in zip(rows["anchor"], rows["context"], begins.tolist(), rows["windows"], found)
            if own.any()
            for start, n in _runs(own[at : at + w])
        ]
        return pd.DataFrame(out, columns=["anchor", "context", "start", "n"])

    parts = max(1, -(-stretches.count() // COLLECTION))
    return stretches.groupBy(F.pmod("anchor", F.lit(parts)).alias("part")).applyInPandas(
        lambda rows: run(rows), _TWINS
    )


def _twins_by_count(stretches: DataFrame, length: int) -> DataFrame:
    """The same for anchors with very many different stretches: count each window by its hash, spread over all tasks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchor, context, windows, data in zip(*(batch.column(c).to_pylist() for c in ("anchor", "context", "windows", "bytes"))):
                starts = np.arange(windows)
                hashes = HashedText(np.frombuffer(data, np.uint8)).ranges(starts, starts + length).view(np.int64)
                same = [pa.array(np.full(windows, v, np.int64)) for v in (anchor, context)]
                yield pa.RecordBatch.from_arrays([*same, pa.array(starts.astype(np.int32)), pa.array(hashes)], ["anchor", "context", "start", "window"])

    windows = materialize(
        stretches.dropDuplicates(["anchor", "context"]).mapInArrow(run, "anchor long, context long, start int, window long"), "passage-windows"
    )
    twice = materialize(windows.groupBy("anchor", "window").count().where("count > 1").drop("count"), "passage-twice")
    return windows.join(twice, ["anchor", "window"]).select("anchor", "context", "start", F.lit(1).alias("n"))


def repeated_ranges(texts: DataFrame, length: int, crowded: int = CROWDED) -> DataFrame:
    """Byte ranges ``row, start, stop`` covered by windows that stand elsewhere; ``texts`` has ``row, text``."""
    spots = materialize(texts.select("row", "text").mapInArrow(_anchor_batches(length), _SPOTS), "passage-anchors")
    met = materialize(spots.groupBy("anchor").count().where("count > 1").select("anchor"), "passage-shared")
    spots = materialize(spots.join(met, "anchor").select("row", "first", "windows", "lead", "anchor", "context"), "passage-spots")
    contexts = materialize(
        spots.groupBy("anchor", "context").agg(
            F.count(F.lit(1)).alias("n"), F.min(F.struct("row", "first", "windows", "lead")).alias("at")
        ),
        "passage-contexts",
    )
    mixed = contexts.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"), F.min("n").alias("rarest")).where("kinds > 1 and rarest = 1")
    samples = contexts.join(mixed.select("anchor", "kinds"), "anchor").select("at.*", "anchor", "context", "kinds")
    samples = materialize(samples, "passage-samples")
    few = materialize(_stretches(texts, samples.where(F.col("kinds") <= crowded), length), "passage-stretches")
    many = materialize(_stretches(texts, samples.where(F.col("kinds") > crowded), length), "passage-crowded")
    twins = _twins_in_collections(few, length).union(_twins_by_count(many, length))
    single = contexts.where("n = 1").select(F.col("at.row").alias("row"), F.col("at.first").alias("first"), "anchor", "context")
    partly = single.join(materialize(twins, "passage-twins"), ["anchor", "context"]).select("row", (F.col("first") + F.col("start")).alias("start"), "n")
    whole = spots.join(contexts.where("n > 1").select("anchor", "context"), ["anchor", "context"]).select(
        "row", F.col("first").alias("start"), F.col("windows").alias("n")
    )
    return partly.union(whole).select("row", "start", (F.col("start") + F.col("n") - 1 + length).alias("stop"))


def _cut_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, ranges in zip(batch.column("text"), batch.column("ranges")):
            data = _bytes(text.as_py())
            change = np.zeros(len(data) + 1, np.int32)
            if ranges.is_valid:
                starts, stops = (ranges.values.field(i).to_numpy() for i in range(2))
                np.add.at(change, starts, 1)
                np.subtract.at(change, stops, 1)
            gone = np.cumsum(change[:-1]) > 0
            kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
            rows.append((len(data), int(gone.sum()), len(_runs(gone)), hashlib.sha256(kept).hexdigest(), kept))
        types = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
        names = ["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
        columns = zip(*rows) if rows else [[]] * len(names)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, types))], ["doc_id", *names])


def remove_repeated_passages(docs: DataFrame, length: int = 200, crowded: int = CROWDED) -> DataFrame:
    """Cut every byte that lies in a ``length``-byte string which also starts elsewhere.

    Reads ``doc_id, text``, as UTF-8.  Returns one row per input row:
    ``doc_id, n_bytes, n_removed, n_spans`` (runs removed), ``kept_sha256``
    and ``kept`` (the remaining bytes; a cut may split a character).

    All copies of a passage go, also within one document; matches never
    cross documents and are judged on the input.  A null text is empty;
    texts shorter than ``length`` stay whole.  Repeated rows are copies of
    each other.  An empty table gives an empty result.  Other columns are
    ignored.
    """
    text: Column = F.col("text").cast("string")
    texts = docs.select("doc_id", text.alias("text"), F.xxhash64("doc_id", text).alias("row"))
    ranges = repeated_ranges(texts, length, crowded).groupBy("row").agg(F.collect_list(F.struct("start", "stop")).alias("ranges"))
    return texts.join(materialize(ranges, "passage-ranges"), "row", "left").select("doc_id", "text", "ranges").mapInArrow(
        _cut_batches, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    )


def document_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of all documents without the 200-byte strings that stand elsewhere."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).drop("kept")
