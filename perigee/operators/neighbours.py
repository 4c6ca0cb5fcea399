"""Outliers by the distance to their k-th nearest neighbour, over all points and exactly.

Comparing every pair is out of the question, so space is cut into cells of
about equally many points by a k-d tree.  A point's k-th nearest neighbour
within its own cell bounds the true distance; only the cells that this radius
reaches are then searched too, most often a few next to its own.

Points at the same place are counted first and searched for once, so a place
that many approaches share neither fills a cell nor a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perigee.config import DEFAULT
from perigee.operators.anomaly import FEATURES
from perigee.operators.ranking import exact_quantiles
from perigee.sources.tables import materialize

PLACES_PER_CELL = 2000
#: Places per cell that the tree is built from; the driver holds these, under 1 % of all places.
SAMPLE_PER_CELL = 16
#: Distances worked out at a time, to bound a task's memory.
_BLOCK = 2_000_000

#: A leaf's number, or (axis, cut, tree up to the cut, tree above it).
Tree = int | tuple


def build_tree(sample: np.ndarray, leaf_size: int) -> Tree:
    """Halve the sample along its widest axis until at most ``leaf_size`` points are left."""
    leaves = iter(range(2 * len(sample) + 1))

    def grow(points: np.ndarray) -> Tree:
        if len(points) > leaf_size:
            axis = int(np.argmax(np.ptp(points, axis=0)))
            cut = float(np.median(points[:, axis]))
            low = points[:, axis] <= cut
            if not low.all():
                return axis, cut, grow(points[low]), grow(points[~low])
        return next(leaves)

    return grow(sample)


def cells_reached(tree: Tree, points: np.ndarray, radius: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each cell with the numbers of the points whose ``radius`` reaches it; radius 0 gives every point its own cell."""
    waiting = [(tree, np.arange(len(points)))]
    while waiting:
        node, rows = waiting.pop()
        if not len(rows):
            continue
        if isinstance(node, int):
            yield node, rows
            continue
        axis, cut, low, high = node
        at, reach = points[rows, axis], radius[rows]
        waiting += [(low, rows[at - reach <= cut]), (high, rows[at + reach > cut])]


def nearest(points: np.ndarray, others: np.ndarray, counts: np.ndarray, wanted: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each point the ``wanted`` nearest of the other places, nearest first: distances and how many points lie there."""
    step = max(1, _BLOCK // max(len(others), 1))
    for start in range(0, len(points), step):
        gaps = points[start : start + step, None, :] - others[None, :, :]
        distance = np.sqrt((gaps**2).sum(axis=2))
        if wanted < len(others):
            picked = np.argpartition(distance, wanted - 1, axis=1)[:, :wanted]
        else:
            picked = np.broadcast_to(np.arange(len(others)), distance.shape)
        found = np.take_along_axis(distance, picked, axis=1)
        order = np.argsort(found, axis=1, kind="stable")
        yield from zip(np.take_along_axis(found, order, axis=1), counts[np.take_along_axis(picked, order, axis=1)])


def neighbour_distances(points: DataFrame, columns: list[str], k: int, places_per_cell: int = PLACES_PER_CELL) -> DataFrame:
    """One row per distinct place with the distance from a point there to its k-th nearest other point.

    The distance is NULL when there are fewer than ``k`` other points.
    """
    # A point is its own nearest neighbour at distance 0, so one more is wanted.
    wanted = k + 1
    counted = points.groupBy(*columns).agg(F.count(F.lit(1)).alias("points"))
    places = materialize(counted.withColumn("place", F.monotonically_increasing_id()), "places")
    share = min(1.0, SAMPLE_PER_CELL / places_per_cell)
    sample = places.select(*columns).sample(share, seed=1).toPandas().to_numpy(dtype=float).reshape(-1, len(columns))
    tree = build_tree(sample, SAMPLE_PER_CELL)

    @F.pandas_udf("int")
    def own_cell(*values: pd.Series) -> pd.Series:
        at = np.column_stack(values)
        cell = np.zeros(len(at), dtype=np.int32)
        for leaf, rows in cells_reached(tree, at, np.zeros(len(at))):
            cell[rows] = leaf
        return pd.Series(cell)

    def within_cell(members: pd.DataFrame) -> pd.DataFrame:
        at, counts = members[columns].to_numpy(), members["points"].to_numpy()
        near = list(nearest(at, at, counts, wanted))
        radius = np.array([next(iter(d[np.cumsum(c) >= wanted]), np.inf) for d, c in near])
        own, visits = members["cell"].iloc[0], [[] for _ in near]
        for leaf, rows in cells_reached(tree, at, radius):
            if leaf != own:
                for row in rows:
                    visits[row].append(leaf)
        return members[["place", *columns]].assign(
            radius=radius, visits=visits, distances=[d for d, _ in near], counts=[c for _, c in near]
        )

    def in_other_cell(visitors: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(visitors) and len(members):
            near = nearest(visitors[columns].to_numpy(), members[columns].to_numpy(), members["points"].to_numpy(), wanted)
            for place, radius, (distances, counts) in zip(visitors["place"], visitors["radius"], near):
                closer = distances < radius
                if closer.any():
                    found.append((place, distances[closer], counts[closer]))
        return pd.DataFrame(found, columns=["place", "distances", "counts"])

    near_schema = "place long, distances array<double>, counts array<long>"
    placed = materialize(places.withColumn("cell", own_cell(*columns)), "cells")
    typed = ", ".join(f"{c} double" for c in columns)
    own = materialize(
        placed.groupBy("cell").applyInPandas(within_cell, f"{near_schema}, {typed}, radius double, visits array<int>"), "near"
    )
    visitors = own.select("place", *columns, "radius", F.explode("visits").alias("cell"))
    other = visitors.groupBy("cell").cogroup(placed.groupBy("cell")).applyInPandas(in_other_cell, near_schema)
    pairs = F.arrays_zip("distances", "counts")
    merged = (
        own.select("place", pairs.alias("near")).unionByName(other.select("place", pairs.alias("near")))
        .groupBy("place").agg(F.array_sort(F.flatten(F.collect_list("near"))).alias("near"))
    )
    # Go outwards until the wanted number of points is passed.
    start = F.struct(F.lit(0).cast("long").alias("passed"), F.lit(None).cast("double").alias("distance"))
    outwards = F.aggregate(
        "near",
        start,
        lambda so_far, x: F.when(so_far["passed"] >= wanted, so_far).otherwise(
            F.struct((so_far["passed"] + x["counts"]).alias("passed"), x["distances"].alias("distance"))
        ),
    )
    reached = merged.select("place", outwards.alias("last"))
    distance = F.when(F.col("last.passed") >= wanted, F.col("last.distance"))
    return places.join(reached, "place").select(*columns, distance.alias("neighbour_distance"))


def distance_outliers(features: DataFrame, k: int = 10, contamination: float = DEFAULT.contamination) -> DataFrame:
    """Each approach's distance to its k-th nearest neighbour, and whether it is among the largest.

    Approaches that lack a feature are left out.  Distances above the
    ``1 - contamination`` quantile make an outlier.
    """
    columns = list(FEATURES)
    points = features.select("approach_id", *columns).dropna(subset=columns)
    scored = materialize(
        points.join(neighbour_distances(points, columns, k), columns).select("approach_id", "neighbour_distance"), "distances"
    )
    limit = exact_quantiles(scored, "neighbour_distance", [1 - contamination]).first()
    above = F.col("neighbour_distance") > F.lit(limit["quantile"] if limit else None).cast("double")
    return scored.withColumn("is_outlier", F.coalesce(above, F.lit(False)))
