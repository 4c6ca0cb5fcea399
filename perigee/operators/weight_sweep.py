"""Which approaches lead the risk ranking whatever the weights."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from perigee.functions.columns import round_even

FACTORS = ["size_factor", "proximity_factor", "velocity_factor", "hazard_factor"]


def weightings(steps: int = 10) -> list[tuple[float, ...]]:
    """All weights of the four factors in multiples of ``1 / steps`` that sum to 1."""
    spans = range(steps + 1)
    whole = [(a, b, c, steps - a - b - c) for a in spans for b in spans for c in spans if a + b + c <= steps]
    return [tuple(w / steps for w in ws) for ws in whole]


def _leading_rows(weights: list[tuple[float, ...]], n: int):
    """Keep the rows of a partition that are among its first ``n`` under any weighting."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept, least = None, np.full(len(weights), -np.inf)
        for batch in batches:
            rows = batch if kept is None else pd.concat([kept, batch])
            rows = rows.sort_values("approach_id", ignore_index=True)
            a, b, c, d = (rows[f].to_numpy(float)[:, None] for f in FACTORS)
            p, q, r, s = np.array(weights).T
            scores = np.rint((p * a + q * b + r * c + s * d) * 100.0 * 100.0) / 100.0
            scores = np.where(np.isnan(scores), -np.inf, scores)
            live = np.flatnonzero((scores >= least).any(axis=1))
            first = np.argsort(-scores[live], axis=0, kind="stable")[:n]
            if len(first) == n:
                least = np.take_along_axis(scores[live], first, axis=0)[-1]
            kept = rows.iloc[live[np.unique(first)]]
        if kept is not None:
            yield kept

    return run


def risk_weight_sweep(risk: DataFrame, n: int = 100, steps: int = 10) -> DataFrame:
    """How often, and how high, each approach ranks in the first ``n``.

    Every approach is scored under every weighting.  A partition passes on
    only rows that lead it under some weighting, at most ``n`` for each, so
    the rankings sort a small part of the table.
    """
    weights = weightings(steps)
    columns = ["approach_id", "neo_id", "name", *FACTORS]
    table = risk.select(*columns)
    leading = table.mapInPandas(_leading_rows(weights, n), table.schema)
    every = F.explode(F.array(*[F.array(*map(F.lit, w)) for w in weights])).alias("w")
    total = sum((F.col("w")[i] * F.col(f) for i, f in enumerate(FACTORS[1:], 1)), F.col("w")[0] * F.col(FACTORS[0]))
    scored = leading.select("*", every).select("approach_id", "neo_id", "name", "w", round_even(total * 100.0, 2).alias("score"))
    order = Window.partitionBy("w").orderBy(F.col("score").desc_nulls_last(), "approach_id")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return ranked.groupBy("approach_id", "neo_id", "name").agg(
        F.count(F.lit(1)).cast("int").alias("weightings_in_top"),
        F.min("rank").alias("best_rank"),
        F.max("rank").alias("worst_top_rank"),
    )
