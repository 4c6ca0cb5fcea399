"""Exact top-k inner-product search over a bit-sliced index.

Vectors are whole numbers.  An index block keeps, for every attribute, one
bitmap per high bit over its rows.  A query adds the slices of all
attributes with carry-save adders, once for every bit of its own rounded
components, which gives rough scores as slices again.  The best rows are
picked from the most significant slice downward; every row within the
rounding error of the last of them is scored exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from perigee.sources.tables import materialize, read_table

#: Slices kept per attribute, and bits of a query's components.
SLICES = 8
INDEX_ROWS = 1 << 16
QUERY_ROWS = 64
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def _bitmaps(flags: np.ndarray) -> np.ndarray:
    """Pack rows (last axis) into 64-bit words."""
    room = -flags.shape[-1] % 64
    return np.packbits(np.pad(flags, [(0, 0)] * (flags.ndim - 1) + [(0, room)]), axis=-1, bitorder="little").view(np.uint64)


def _rows(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def add_slices(levels: list[list[np.ndarray]], width: int) -> list[np.ndarray]:
    """Add bitmaps of ``width`` words as one-bit numbers; ``levels[i]`` count 2**i each.  Returns the slices of the sums, lowest first."""
    out = []
    carried: list[np.ndarray] = []
    i = 0
    while i < len(levels) or carried:
        parts = [p for p in (levels[i] if i < len(levels) else []) + carried if len(p)]
        column, carried, i = np.concatenate(parts) if parts else None, [], i + 1
        if column is None:
            out.append(None)
            continue
        while len(column) > 2:  # full adders on three bitmaps at a time
            a, b, c = (column[k : len(column) // 3 * 3 : 3] for k in range(3))
            half = a ^ b
            carried.append((a & b) | (half & c))
            column = np.concatenate([half ^ c, column[len(column) // 3 * 3 :]])
        if len(column) == 2:
            carried.append(column[:1] & column[1:])
            column = column[:1] ^ column[1:]
        out.append(column[0])
    return [np.zeros(width, np.uint64) if s is None else s for s in out]


def best_rows(slices: list[np.ndarray], live: np.ndarray, k: int) -> int:
    """The k-th highest sum among live rows, found from the most significant slice downward."""
    sure, tied, value = 0, live, 0
    for i in range(len(slices) - 1, -1, -1):
        high = tied & slices[i]
        count = int(np.bitwise_count(high).sum())
        if sure + count >= k:
            tied, value = high, value | 1 << i
        else:
            sure, tied = sure + count, tied & ~slices[i]
    return value


def at_least(slices: list[np.ndarray], live: np.ndarray, value: int) -> np.ndarray:
    """Bitmap of the live rows whose sum is ``value`` or more."""
    if value <= 0:
        return live
    above, tied = np.zeros_like(live), live
    for i in range(max(len(slices), value.bit_length()) - 1, -1, -1):
        own = slices[i] if i < len(slices) else np.zeros_like(live)
        if value >> i & 1:
            tied = tied & own
        else:
            above, tied = above | (tied & own), tied & ~own
    return above | tied


class BitSlicedIndex:
    """High-bit slices of a block of whole-number vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        offset = vectors - vectors.min(axis=0)
        self.shift = max(int(offset.max()).bit_length() - SLICES, 0)
        kept = (offset >> self.shift).T
        self.slices = _bitmaps(np.stack([(kept >> k & 1).astype(np.uint8) for k in range(SLICES)], axis=1))
        self.live = _bitmaps(np.ones(len(ids), np.uint8))

    def top(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids, scores) of the k best rows other than the query's own, ties to the smaller id."""
        unit = max(int(np.abs(query).max()) / (2**SLICES - 1), 1e-9)
        weights = np.rint(query / unit).astype(np.int64)
        levels: list[list[np.ndarray]] = [[] for _ in range(2 * SLICES)]
        for bit in range(SLICES):
            used = np.abs(weights) >> bit & 1 == 1
            plus, minus = self.slices[used & (weights > 0)], self.slices[used & (weights < 0)]
            for s in range(SLICES):  # a negative weight adds the complement
                levels[bit + s] += [plus[:, s], minus[:, s] ^ _ALL]
        sums = add_slices(levels, len(self.live))
        live = self.live.copy()
        for own in np.flatnonzero(self.ids == query_id).tolist():
            live[own // 64] &= _ALL ^ np.uint64(1 << own % 64)
        # How far a rough score can be off, in its own unit: dropped low bits, and rounding of the query.
        error = (np.abs(query).sum() + (2**SLICES - 1) * np.abs(query - weights * unit).sum()) / unit
        threshold = best_rows(sums, live, k) - int(np.ceil(error)) - 1
        rows = _rows(at_least(sums, live, threshold))
        # Exact: whole numbers below 2**53 stay whole in floating point.
        scores = (self.vectors[rows].astype(float) @ query.astype(float)).astype(np.int64)
        order = np.lexsort([self.ids[rows], -scores])[:k]
        return self.ids[rows][order], scores[order]


def whole_numbers(vector: str, scale: int) -> Column:
    """``floor(scale * x)`` of every component; null unless all are finite."""
    values = F.transform(F.col(vector), lambda x: x.cast("double"))
    sound = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(sound & (F.size(values) > 0), F.transform(values, lambda x: F.floor(x * scale).cast("long")))


def search(vectors: DataFrame, queries: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """The ``k`` highest inner products of each query among all other vectors.

    Reads ``vec_id, embedding``; ``queries`` is a condition on ``vec_id``
    that picks the query rows.  Returns ``query_id, rank`` (from 1),
    ``vec_id, score``; ties go to the smaller ``vec_id``.  Vectors are
    compared as whole numbers, ``floor(scale * x)``.

    Rows take no part if the id or the vector is null or empty or a
    component is null or not finite; vectors of different length are not
    compared.  Repeated ids count as one, by their largest vector.  An empty
    table gives an empty result.  Other columns are ignored.
    """
    sound = vectors.select("vec_id", whole_numbers("embedding", scale).alias("v")).where("vec_id is not null and v is not null")
    sound = materialize(sound.groupBy("vec_id").agg(F.max("v").alias("v")).withColumn("size", F.size("v")), "search-vectors")
    asked = sound.where(queries)
    n, m = sound.count(), asked.count()
    index_blocks, query_blocks = max(1, -(-n // INDEX_ROWS)), max(1, -(-m // QUERY_ROWS))
    # Every block of queries meets every block of the index.
    spot = F.xxhash64("vec_id")
    index = sound.withColumn("i", F.pmod(spot, F.lit(index_blocks))).withColumn("q", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
    asking = asked.withColumn("q", F.pmod(spot, F.lit(query_blocks))).withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(index_blocks - 1))))
    key = [F.col("size"), F.col("i").cast("long").alias("i"), F.col("q").cast("long").alias("q")]

    def run(rows: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(wanted):
            block = BitSlicedIndex(rows["vec_id"].to_numpy(), np.stack(rows["v"].to_numpy()))
            for query_id, query in zip(wanted["vec_id"], wanted["v"]):
                ids, scores = block.top(query_id, np.asarray(query), k)
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    near = (
        index.select(*key, "vec_id", "v").groupBy("size", "i", "q")
        .cogroup(asking.select(*key, "vec_id", "v").groupBy("size", "i", "q"))
        .applyInPandas(run, "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    ranked = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest of all embeddings for every hundredth one."""
    return search(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
