"""Logistic regression of the hazard flag on the standardized features.

Newton's method: each step is one aggregate over the rows that returns the
log likelihood, its slope and its curvature, fifteen numbers in all.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perigee.operators.anomaly import FEATURES

_MOST_STEPS = 30


def _likelihood(rows: DataFrame, beta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Log likelihood at ``beta``, its gradient and its negative second derivatives."""
    x = [F.lit(1.0), *map(F.col, FEATURES)]
    log_odds = reduce(add, [F.lit(float(b)) * c for b, c in zip(beta, x)])
    # Written in the odds against the observed flag, which keeps tiny values exact.
    sign = F.when(F.col("is_potentially_hazardous"), 1.0).otherwise(-1.0)
    against = -sign * F.col("_odds")
    small = F.exp(-F.abs(against))
    missed = F.when(against > 0, 1.0).otherwise(small) / (1.0 + small)
    weight = small / ((1.0 + small) * (1.0 + small))
    pairs = [(i, j) for i in range(len(x)) for j in range(i, len(x))]
    sums = rows.withColumn("_odds", log_odds).agg(
        F.sum(-F.greatest(against, F.lit(0.0)) - F.log1p(small)),
        *[F.sum(sign * missed * c) for c in x],
        *[F.sum(weight * x[i] * x[j]) for i, j in pairs],
    ).first()
    curve = np.zeros((len(x), len(x)))
    for (i, j), value in zip(pairs, sums[1 + len(x) :]):
        curve[i, j] = curve[j, i] = value
    return sums[0], np.array(sums[1 : 1 + len(x)]), curve


def _fit(rows: DataFrame) -> tuple[np.ndarray, np.ndarray] | None:
    """Coefficients and standard errors, or None without a single finite maximum."""
    beta, step, best = np.zeros(1 + len(FEATURES)), None, -math.inf
    for _ in range(_MOST_STEPS):
        value, slope, curve = _likelihood(rows, beta)
        if step is None:
            scale = np.sqrt(np.diag(curve))
            if not scale.all() or np.linalg.eigvalsh(curve / np.outer(scale, scale))[0] < 1e-10:
                return None  # a feature depends on the others
        elif value < best - 1e-9 * abs(best):
            step = step / 2
            beta = beta - step
            continue
        best = value
        try:
            step = np.linalg.solve(curve, slope)
        except np.linalg.LinAlgError:
            return None
        beta = beta + step
        if np.abs(step).max() <= 1e-9 * (1 + np.abs(beta).max()):
            return beta, np.sqrt(np.diag(np.linalg.inv(curve)))
    return None  # separated flags: the coefficients grow without end


def hazard_model(features: DataFrame) -> DataFrame:
    """What each feature adds to the log odds of the hazard flag, the others known.

    Reads the standardized features and ``is_potentially_hazardous``; rows
    with a NULL feature are left out.  Returns the intercept and one row per
    feature; the estimates are NULL when the flag is constant, the features
    depend on each other or they separate the flags.
    """
    spark = features.sparkSession
    rows = features.dropna(subset=list(FEATURES))
    n, hazardous = rows.agg(F.count(F.lit(1)), F.count_if("is_potentially_hazardous")).first()
    found = _fit(rows) if 0 < hazardous < n else None
    out = []
    for i, term in enumerate(("intercept", *FEATURES)):
        b, error = (float(found[0][i]), float(found[1][i])) if found else (None, None)
        out.append((term, b, error, None if b is None else math.exp(b), n))
    return spark.createDataFrame(out, "term string, coefficient double, std_error double, odds_ratio double, n bigint")
