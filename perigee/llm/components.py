"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perigee.sources.tables import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node that has an edge with the smallest node of its component.

    ``edges`` has two long columns ``a, b``; the result ``node, component``.
    Alternating star contraction: each step hangs a node's larger (then its
    smaller) neighbours on the least one, until nothing moves.  Steps grow
    with the logarithm of the component size, and each is a few aggregates
    and joins over the edges, both sides shuffled: nodes are never broadcast.
    """
    edges = materialize(
        edges.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "edges"
    )
    before = None
    while True:
        edges = materialize(_small_star(_large_star(edges)), "edges")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select("v", "v").distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("v", "u"))
    least = both.groupBy("u").agg(F.min("v").alias("w")).select("u", F.least("u", "w").alias("w"))
    return both.where("v > u").join(least.hint("merge"), "u").select(F.col("v").alias("u"), F.col("w").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("u").agg(F.min("v").alias("w"))
    moved = edges.join(least.hint("merge"), "u").where("v != w").select(F.col("v").alias("u"), F.col("w").alias("v"))
    return moved.union(least.select("u", "w")).distinct()
