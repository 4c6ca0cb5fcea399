"""Mine hard negatives: rows of another label that score close behind an anchor's positives.

All rows are stored once in Parquet blocks, per label along a Hilbert curve,
so that a block holds near neighbours.  A zone map keeps the least and
greatest value of every dimension of a block.  Interval arithmetic on it
bounds every score within the block, and only blocks whose bounds reach a
search's window of scores are read for it.  Rows in them are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from perigee.llm.bit_sliced_search import whole_numbers
from perigee.llm.hilbert import hilbert_keys
from perigee.sources.tables import materialize, read_table

BLOCK_ROWS = 1024
#: Searches handled together, and zone maps that one task holds against them.
SEARCH_ROWS = 256
ZONE_ROWS = 512
#: The curve runs through the dimensions that vary most, each cut into 64 cells.
CURVE_DIMENSIONS, CURVE_BITS = 8, 6
_LEAST, _GREATEST = -(1 << 62), 1 << 62

SEARCH = "anchor_id long, tag long, low long, high long"


def _matrix(batch: pa.RecordBatch, column: str) -> np.ndarray:
    rows = batch.column(column)
    return rows.flatten().to_numpy().reshape(len(rows), -1)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number rows; sums must fit 64 bits."""
    bound = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if bound < 2**53:  # whole numbers stay whole in floating point
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    return a @ b.T


def along_curve(vectors: DataFrame) -> DataFrame:
    """Add ``curve``, the place of ``v`` on a Hilbert curve through the dimensions with the largest spread."""
    spread = vectors.select("size", F.posexplode("v").alias("dimension", "x")).groupBy("size", "dimension").agg(
        F.avg("x").alias("mean"), F.stddev_pop("x").alias("deviation")
    )
    order = Window.partitionBy("size").orderBy(F.col("deviation").desc(), "dimension")
    # At most eight dimensions per vector length.
    chosen = spread.withColumn("n", F.row_number().over(order)).where(F.col("n") <= CURVE_DIMENSIONS).orderBy("size", "n").collect()
    axes: dict[int, list] = {}
    for row in chosen:
        axes.setdefault(row["size"], []).append((row["dimension"], row["mean"], row["deviation"] or 1.0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = 1 << CURVE_BITS
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            keys = np.zeros(len(batch), np.int64)
            for size in np.unique(sizes).tolist():
                own = np.flatnonzero(sizes == size)
                dimension, mean, deviation = map(np.array, zip(*axes[size]))
                points = _matrix(batch.take(pa.array(own)), "v")[:, dimension]
                cut = np.floor(((points - mean) / deviation + 3) * cells / 6).clip(0, cells - 1)
                keys[own] = hilbert_keys(cut, CURVE_BITS)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys)], [*batch.schema.names, "curve"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema)
    return vectors.mapInArrow(run, f"{fields}, curve long")


def _runs(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Cut sorted rows wherever size or label changes, and after ``most`` rows."""
    for batch in batches:
        size, label = (batch.column(c).to_numpy() for c in ("size", "label"))
        edges = [0, *(np.flatnonzero((np.diff(size) != 0) | (np.diff(label) != 0)) + 1).tolist(), len(batch)]
        for start, end in zip(edges, edges[1:]):
            for at in range(start, end, most):
                yield batch.slice(at, min(most, end - at))


def store_blocks(vectors: DataFrame) -> DataFrame:
    """Write ``vec_id, label, size, v`` as blocks of near neighbours with their zone maps (``least``, ``greatest``)."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for i, run in enumerate(_runs(batches, BLOCK_ROWS)):
            rows = _matrix(run, "v")
            values = [(task << 32) + i, run.column("size")[0].as_py(), run.column("label")[0].as_py(), len(run)]
            lists = [run.column("vec_id"), rows.min(axis=0), rows.max(axis=0), rows.ravel()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([v], t) for v, t in zip(values, (pa.int64(), pa.int32(), pa.int64(), pa.int32()))]
                + [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), pa.array(x)) for x in lists],
                ["block", "size", "label", "n", "vec_ids", "least", "greatest", "rows"],
            )

    place = ["size", "label", "curve", "vec_id"]
    ordered = along_curve(vectors).repartitionByRange(*place).sortWithinPartitions(*place).select("vec_id", "label", "size", "v")
    lists = ", ".join(f"{c} array<long>" for c in ("vec_ids", "least", "greatest", "rows"))
    return materialize(ordered.mapInArrow(pack, f"block long, size int, label long, n int, {lists}"), "vector-blocks")


def _pack_searches(searches: DataFrame) -> DataFrame:
    """Put searches with equal size and label together, ``SEARCH_ROWS`` to a row."""
    columns = ["anchor_id", "tag", "low", "high"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for i, run in enumerate(_runs(batches, SEARCH_ROWS)):
            lists = [*(run.column(c) for c in columns), run.column("v").flatten()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([(task << 32) + i]), run.column("size").slice(0, 1), run.column("label").slice(0, 1)]
                + [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in lists],
                ["search", "size", "label", *columns, "asked"],
            )

    place = ["size", "label", "anchor_id", "tag"]
    ordered = searches.repartitionByRange(*place).sortWithinPartitions(*place).select("size", "label", *columns, "v")
    lists = ", ".join(f"{c} array<long>" for c in (*columns, "asked"))
    return materialize(ordered.mapInArrow(pack, f"search long, size int, label long, {lists}"), "vector-searches")


def _reached(asked: np.ndarray, low: np.ndarray, high: np.ndarray, least: np.ndarray, greatest: np.ndarray, n: np.ndarray, k: int) -> np.ndarray:
    """Which blocks may hold one of the best ``k`` rows of any search's window."""
    up, down = np.maximum(asked, 0), np.minimum(asked, 0)
    above = _products(up, greatest) + _products(down, least)
    below = _products(up, least) + _products(down, greatest)
    low, high = low[:, None], high[:, None]
    # A block that lies in the window whole vouches for k rows (one more, as the anchor itself may be among them).
    vouched = np.where((below >= low) & (above <= high) & (n > k), below, _LEAST).max(axis=1, initial=_LEAST)
    return ((above >= np.maximum(low, vouched[:, None])) & (below <= high)).any(axis=0)


def choose_blocks(searches: DataFrame, blocks: DataFrame, same_label: bool, k: int) -> DataFrame:
    """Pairs of ``search`` and ``block`` that the zone maps can't rule out."""
    zones = blocks.select("block", "size", "label", "n", "least", "greatest")
    pages = max(1, -(-zones.count() // ZONE_ROWS))
    paged = zones.groupBy("size", F.pmod(F.xxhash64("block"), F.lit(pages)).alias("page")).agg(
        F.collect_list(F.struct("block", "label", "n", "least", "greatest")).alias("zones")
    )
    asking = searches.withColumn("page", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(pages - 1).cast("long"))))
    met = asking.join(paged, ["size", "page"]).select("search", "label", "low", "high", "asked", "zones")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                search, label, low, high, asked = (batch.column(c)[i] for c in ("search", "label", "low", "high", "asked"))
                page = pa.RecordBatch.from_struct_array(batch.column("zones")[i].values)
                page = page.filter(pa.array((page.column("label").to_numpy() == label.as_py()) == same_label))
                if len(page):
                    low, high = low.values.to_numpy(), high.values.to_numpy()
                    reached = _reached(
                        asked.values.to_numpy().reshape(len(low), -1), low, high,
                        _matrix(page, "least"), _matrix(page, "greatest"), page.column("n").to_numpy(), k,
                    )
                    chosen = page.column("block").filter(pa.array(reached))
                    yield pa.RecordBatch.from_arrays([pa.array([search.as_py()] * len(chosen), pa.int64()), chosen], ["search", "block"])

    return met.mapInArrow(run, "search long, block long")


def _best(scores: np.ndarray, inside: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the ``k`` highest scores inside each row's window, ties to the smaller id."""
    held = np.where(inside, scores, _LEAST)
    last = np.partition(held, -k, axis=1)[:, -k] if held.shape[1] > k else np.full(len(held), _LEAST)
    row, column = np.nonzero(inside & (held >= last[:, None]))
    order = np.lexsort([ids[column], -scores[row, column], row])
    row, column = row[order], column[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[kept], column[kept]


def best_in_windows(searches: DataFrame, blocks: DataFrame, same_label: bool, k: int) -> DataFrame:
    """The ``k`` highest scores inside each search's window, among rows of the same or of other labels.

    ``searches`` has ``anchor_id, tag, low, high, size, label, v``; returns
    ``anchor_id, tag, rank, vec_id, score``.  An anchor never finds itself.
    """
    packed = _pack_searches(searches)
    reads = choose_blocks(packed, blocks, same_label, k)
    met = reads.join(packed.drop("size", "label"), "search").join(blocks.select("block", "vec_ids", "rows"), "block").drop("search", "block")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                value = {c: batch.column(c)[i].values.to_numpy() for c in batch.schema.names}
                anchors, ids = value["anchor_id"], value["vec_ids"]
                scores = _products(value["asked"].reshape(len(anchors), -1), value["rows"].reshape(len(ids), -1))
                inside = (scores >= value["low"][:, None]) & (scores <= value["high"][:, None]) & (anchors[:, None] != ids)
                row, column = _best(scores, inside, ids, k)
                found = [anchors[row], value["tag"][row], ids[column], scores[row, column]]
                yield pa.RecordBatch.from_arrays([pa.array(f) for f in found], ["anchor_id", "tag", "vec_id", "score"])

    found = met.mapInArrow(run, "anchor_id long, tag long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "tag").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _floored(number: Column, by: int) -> Column:
    """Exact ``floor(number / by)`` of whole numbers."""
    rest = F.pmod(number, F.lit(by))
    return F.call_function("div", number - rest, F.lit(by))


def mine_hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, low_pct: int = 50, high_pct: int = 95, scale: int = 256
) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the nearest rows of other labels that score a little less.

    Reads ``vec_id, embedding, label``; ``anchors`` is a condition on
    ``vec_id``.  Vectors are compared as whole numbers, ``floor(scale * x)``,
    by inner product; ties go to the smaller ``vec_id``.  A negative scores
    ``low_pct`` to ``high_pct`` percent of the positive.  Returns ``anchor_id,
    positive_id, rank`` (from 1), ``negative_id, positive_score,
    negative_score``.

    Rows take no part if the id, the label or the vector is null, the vector
    is empty, or a component is null or not finite; vectors of different
    length are not compared.  Repeated ids count as one, by their largest
    vector.  Anchors without positives, and positives without negatives in
    their window, give no rows, nor does an empty table.  Other columns are
    ignored.
    """
    sound = vectors.select("vec_id", F.col("label").cast("long").alias("label"), whole_numbers("embedding", scale).alias("v"))
    sound = sound.where("vec_id is not null and label is not null and v is not null").groupBy("vec_id").agg(F.max(F.struct("v", "label")).alias("r"))
    sound = materialize(sound.select("vec_id", "r.label", F.size("r.v").alias("size"), "r.v"), "negatives-vectors")
    blocks = store_blocks(sound)
    asked = sound.where(anchors).withColumnRenamed("vec_id", "anchor_id")
    anything = asked.select("*", F.lit(0).cast("long").alias("tag"), F.lit(_LEAST).alias("low"), F.lit(_GREATEST).alias("high"))
    near = materialize(best_in_windows(anything, blocks, True, positives), "negatives-positives")
    near = near.select("anchor_id", F.col("vec_id").alias("tag"), F.col("score").alias("positive_score"))
    # The window's whole-number edges: low_pct * p <= 100 * s <= high_pct * p.
    windows = near.select(
        "anchor_id", "tag",
        (-_floored(-F.col("positive_score") * low_pct, 100)).alias("low"), _floored(F.col("positive_score") * high_pct, 100).alias("high"),
    )
    found = best_in_windows(asked.join(windows, "anchor_id"), blocks, False, negatives)
    return found.join(near, ["anchor_id", "tag"]).select(
        "anchor_id", F.col("tag").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"),
    )


def embedding_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding; the label of every seventh row is moved on by one, so that some labels disagree with the vectors."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(read_table(spark, data_dir, "embeddings").withColumn("label", moved), F.col("vec_id") % 50 == 0)
