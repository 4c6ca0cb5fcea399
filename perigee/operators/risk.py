"""Composite risk score, rankings and risk bands.

The scaling bounds are one aggregate over the whole table: six numbers that
come back to the driver and enter the scoring plan as literals.  No join or
window over the whole table is needed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perigee.config import DEFAULT, RiskWeights
from perigee.functions.columns import log10_or_minus_inf, round_even
from perigee.operators.ranking import exact_median

RISK_COLUMNS = [
    "approach_id",
    "neo_id",
    "name",
    "close_approach_date",
    "est_diameter_mean_m",
    "miss_distance_km",
    "miss_distance_lunar",
    "relative_velocity_kmh",
    "is_potentially_hazardous",
    "size_factor",
    "proximity_factor",
    "velocity_factor",
    "hazard_factor",
    "risk_score",
]


def _size_term() -> Column:
    return log10_or_minus_inf("est_diameter_mean_m")


def _proximity_term() -> Column:
    return -log10_or_minus_inf(F.col("miss_distance_lunar") + 0.1)


def _velocity_term() -> Column:
    return F.col("relative_velocity_kmh").cast("double")


def scaling_bounds(df: DataFrame, terms: dict[str, Column]) -> dict[str, tuple[float | None, float | None]]:
    """Least and greatest defined value of each term, in one pass."""
    aggs = []
    for name, term in terms.items():
        aggs += [F.min(term).alias(f"{name}_lo"), F.max(term).alias(f"{name}_hi")]
    row = df.agg(*aggs).first()
    return {name: (row[f"{name}_lo"], row[f"{name}_hi"]) for name in terms}


def minmax_scale(term: Column, lo: float | None, hi: float | None) -> Column:
    """(x - min) / (max - min); every row 0 when the bounds are unusable.

    The bounds are unusable when no value is defined, when they are equal
    or when the least value is minus infinity.  Otherwise an undefined
    value scales to NULL.
    """
    if lo is None or hi is None or not math.isfinite(lo) or hi == lo:
        return F.lit(0.0)
    return (term - F.lit(lo)) / F.lit(hi - lo)


def score_risk(named: DataFrame, weights: RiskWeights = DEFAULT.weights) -> DataFrame:
    """Risk factors and the 0-100 score for every named approach."""
    terms = {"size": _size_term(), "proximity": _proximity_term(), "velocity": _velocity_term()}
    bounds = scaling_bounds(named, terms)
    size = minmax_scale(terms["size"], *bounds["size"])
    proximity = minmax_scale(terms["proximity"], *bounds["proximity"])
    velocity = minmax_scale(terms["velocity"], *bounds["velocity"])
    hazard = F.when(F.col("is_potentially_hazardous"), 1.0).otherwise(0.0)
    scored = named.select(
        *[c for c in RISK_COLUMNS[:9]],
        size.alias("size_factor"),
        proximity.alias("proximity_factor"),
        velocity.alias("velocity_factor"),
        hazard.alias("hazard_factor"),
    )
    raw = (
        F.lit(weights.size) * F.col("size_factor")
        + F.lit(weights.proximity) * F.col("proximity_factor")
        + F.lit(weights.velocity) * F.col("velocity_factor")
        + F.lit(weights.hazard) * F.col("hazard_factor")
    ) * 100.0
    return scored.withColumn("risk_score", round_even(raw, 2))


def risk_ranking(risk: DataFrame, n: int = DEFAULT.ranking_length) -> DataFrame:
    """The n highest scores, ties to the lower id, NULL scores last.

    Planned as a top-k (TakeOrderedAndProject): each partition keeps its
    own n best rows and only those are merged.
    """
    return risk.orderBy(F.col("risk_score").desc_nulls_last(), F.col("approach_id").asc()).limit(n)


def risk_summary(risk: DataFrame) -> DataFrame:
    """Rows scored, highest and median non-NULL score."""
    counts = risk.agg(
        F.lit(1).alias("_k"), F.count(F.lit(1)).cast("long").alias("scored"), F.max("risk_score").alias("max_risk")
    )
    median = exact_median(risk, "risk_score").select(F.lit(1).alias("_k"), F.col("median").alias("median_risk"))
    return counts.join(median, "_k", "left").select("scored", "max_risk", "median_risk")


def _banded(risk: DataFrame, cuts: tuple[float, float, float], *columns: str) -> DataFrame:
    a, b, c = cuts
    s = F.col("risk_score")
    sort = F.when(s < a, 1).when(s < b, 2).when(s < c, 3).when(s.isNotNull(), 4)
    labels = F.create_map(
        F.lit(1), F.lit(f"low (<{a:g})"),
        F.lit(2), F.lit(f"moderate ({a:g}-{b:g})"),
        F.lit(3), F.lit(f"elevated ({b:g}-{c:g})"),
        F.lit(4), F.lit(f"high (>={c:g})"),
    )
    return risk.select(*columns, sort.cast("int").alias("band_sort")).withColumn("band_label", labels[F.col("band_sort")])


def risk_band(risk: DataFrame, cuts: tuple[float, float, float] = DEFAULT.risk_band_cuts) -> DataFrame:
    """Band of each score: 1 below the first cut, up to 4 from the last."""
    return _banded(risk, cuts, "approach_id", "risk_score")


def risk_band_counts(risk: DataFrame, cuts: tuple[float, float, float] = DEFAULT.risk_band_cuts) -> DataFrame:
    """Approaches and hazardous approaches per risk band."""
    return (
        _banded(risk, cuts, "is_potentially_hazardous")
        .where(F.col("band_sort").isNotNull())
        .groupBy("band_sort", "band_label")
        .agg(
            F.count(F.lit(1)).cast("long").alias("approaches"),
            F.count_if("is_potentially_hazardous").cast("long").alias("hazardous_count"),
        )
    )


def monthly_risk_leaders(risk: DataFrame, k: int = 5, salt_buckets: int = 64) -> DataFrame:
    """The k highest-scoring approaches of each calendar month.

    Two rounds of top-k: first within (month, salt) slices, which spreads a
    month over many tasks, then over the at most k * salt_buckets survivors
    of each month.  The result is the same as a single ranking per month.
    """
    rows = risk.where(F.col("risk_score").isNotNull()).select(
        F.year("close_approach_date").alias("year"),
        F.month("close_approach_date").alias("month"),
        "approach_id",
        "neo_id",
        "name",
        "risk_score",
    )
    order = [F.col("risk_score").desc(), F.col("approach_id").asc()]
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64("approach_id"), F.lit(salt_buckets)))
    first = salted.withColumn(
        "_r", F.row_number().over(Window.partitionBy("year", "month", "_salt").orderBy(*order))
    ).where(F.col("_r") <= k)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("year", "month").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select(
        "year", "month", F.col("rank").cast("int"), "approach_id", "neo_id", "name", "risk_score"
    )


def approx_risk_percentiles(risk: DataFrame, probs=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate score percentiles from a bounded quantile sketch.

    Rank error is at most n / accuracy (0.01%), inside the 0.5% allowed.
    """
    scored = risk.where(F.col("risk_score").isNotNull())
    est = scored.agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.percentile_approx("risk_score", list(probs), accuracy).alias("_q"),
    )
    # Without any score there is still a row for every percentile.
    return est.select("n", "_q", F.posexplode(F.array(*[F.lit(float(p)) for p in probs])).alias("_i", "percentile")).select(
        "percentile", "n", F.get("_q", F.col("_i")).alias("value_est")
    )
