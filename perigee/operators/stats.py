"""Does approach size go with the hazard flag?

Every test aggregates the approach table down to a handful of numbers with
Spark; only those numbers reach the driver, where the p-values are computed
(the regularized incomplete beta comes from Commons Math, which Spark
bundles, through ``reflect``).
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perigee.functions.columns import log10_or_minus_inf, round_even
from perigee.operators.ranking import exact_quantiles, running_counts

_BETA = "org.apache.commons.math3.special.Beta"


def _java_double(spark: SparkSession, cls: str, method: str, *args: float) -> float:
    lits = [F.lit(float(a)) for a in args]
    return float(spark.range(1).select(F.reflect(F.lit(cls), F.lit(method), *lits).cast("double")).first()[0])


def regularized_beta(spark: SparkSession, x: float, a: float, b: float) -> float:
    return _java_double(spark, _BETA, "regularizedBeta", x, a, b)


def _log_size(diameter: str = "est_diameter_mean_m"):
    return log10_or_minus_inf(diameter)


def point_biserial(fact: DataFrame) -> DataFrame:
    """Pearson r of the hazard flag against log10 size, with its two-sided p.

    NULL when a diameter is at or below 0, when n < 3 or when either
    variable is constant.  p = I(1 - r^2; (n - 2) / 2, 1 / 2).
    """
    spark = fact.sparkSession
    h = F.col("is_potentially_hazardous").cast("double")
    x = F.log10("est_diameter_mean_m")
    row = fact.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("est_diameter_mean_m") <= 0).alias("bad"),
        F.covar_pop(h, x).alias("cov"),
        F.stddev_pop(h).alias("sh"),
        F.stddev_pop(x).alias("sx"),
    ).first()
    n = int(row["n"])
    r = p = None
    if row["bad"] == 0 and n >= 3 and row["sh"] and row["sx"]:
        r = max(-1.0, min(1.0, row["cov"] / (row["sh"] * row["sx"])))
        p = 0.0 if abs(r) >= 1.0 else regularized_beta(spark, 1.0 - r * r, (n - 2) / 2.0, 0.5)
    return spark.createDataFrame([(n, r, p)], "n bigint, r double, p_value double")


def _exact_u_sf(n1: int, n2: int, u: float) -> float:
    """P(U >= u) under the null, from whole-number counts of the opposite tail.

    Orders with U <= k are partitions of at most k into m parts of at most n
    each, for m the smaller group.  Their generating function is a product
    of few terms over ``(1 - q) (1 - q) (1 - q**2) ... (1 - q**m)``, whose
    series is a polynomial on every residue of a common period, so the work
    depends on m alone.
    """
    m, n = min(n1, n2), max(n1, n2)
    k = math.floor(n1 * n2 - u + 1e-9)
    if k < 0:
        return 0.0
    period = math.lcm(*range(1, m + 1))
    table = [1]
    for part in (1, *range(1, m + 1)):  # (1 - q**period) / (1 - q**part) is a sum of period / part powers
        longer = [0] * (len(table) + period - part)
        for shift in range(0, period, part):
            for i, c in enumerate(table):
                longer[i + shift] += c
        table = longer

    def partitions(total: int) -> int:
        found = range(total % period, min(total, len(table) - 1) + 1, period)
        return sum(table[i] * math.comb((total - i) // period + m, m) for i in found)

    terms = {0: 1}
    for i in range(1, m + 1):
        for power, c in list(terms.items()):
            terms[power + n + i] = terms.get(power + n + i, 0) - c
    below = sum(c * partitions(k - power) for power, c in terms.items() if power <= k)
    return below / math.comb(n + m, m)


def mann_whitney_u(fact: DataFrame) -> DataFrame:
    """U of log size for hazardous against safe approaches, two-sided p.

    Rows are counted per value first; a value's rows span a run of
    positions, and their midrank is the mean of its ends.
    """
    spark = fact.sparkSession
    x = _log_size()
    rows = fact.select(x.alias("x"), F.col("is_potentially_hazardous").alias("h"))
    head = rows.agg(
        F.count_if("h").alias("n1"),
        F.count_if(~F.col("h")).alias("n2"),
        F.count_if(F.col("x").isNull()).alias("bad"),
    ).first()
    n1, n2 = int(head["n1"]), int(head["n2"])
    u = z = p = None
    if n1 > 0 and n2 > 0 and head["bad"] == 0:
        sizes = rows.groupBy("x").agg(F.count(F.lit(1)).alias("t"), F.count_if("h").cast("double").alias("th"))
        ties = running_counts(sizes, ["x"], "t").select(
            F.col("t").cast("double"), "th", (F.col("_first") + F.col("_last") + 2.0).alias("ends")
        )
        agg = ties.agg(
            F.sum(F.col("th") * F.col("ends") / 2.0).alias("r1"),
            F.sum(F.col("t") * F.col("t") * F.col("t") - F.col("t")).alias("tie"),
            F.max("t").alias("tmax"),
        ).first()
        n = n1 + n2
        u = agg["r1"] - n1 * (n1 + 1) / 2.0
        if min(n1, n2) <= 8 and agg["tmax"] <= 1:
            big = max(u, n1 * n2 - u)
            p = min(1.0, 2.0 * _exact_u_sf(n1, n2, big))
        else:
            var = n1 * n2 / 12.0 * ((n + 1) - agg["tie"] / (n * (n - 1.0)))
            if var > 0:
                z = (abs(u - n1 * n2 / 2.0) - 0.5) / math.sqrt(var)
                p = min(1.0, math.erfc(z / math.sqrt(2.0)))
            else:  # all sizes are equal
                p = 1.0
    return spark.createDataFrame(
        [(n1, n2, u, z, p)], "n_hazardous bigint, n_safe bigint, u double, z double, p_value double"
    )


def group_log_median(fact: DataFrame) -> DataFrame:
    """Ten to the median log10 diameter of each hazard group, 1 decimal.

    A diameter of 0 counts as minus infinity; a negative one makes the
    group's median undefined.  Always two rows.
    """
    spark = fact.sparkSession
    rows = fact.select(F.col("is_potentially_hazardous").alias("g"), "est_diameter_mean_m")
    counts = rows.groupBy("g").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("est_diameter_mean_m") < 0).alias("bad")
    )
    med = exact_quantiles(rows.withColumn("lx", _log_size()), "lx", [0.5], ["g"]).select(
        "g", F.col("quantile").alias("m")
    )
    groups = spark.createDataFrame([(True,), (False,)], "g boolean")
    joined = groups.join(counts, "g", "left").join(med, "g", "left")
    median = F.when((F.coalesce("bad", F.lit(0)) == 0) & F.col("m").isNotNull(), round_even(F.pow(F.lit(10.0), F.col("m")), 1))
    return joined.select(
        F.col("g").alias("is_potentially_hazardous"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        median.alias("median_m"),
    )


HAZARD_STAT_METHODS = (
    ("Point-biserial r (hazard vs log10 size)", "correlation between size and the hazard flag"),
    ("Mann-Whitney U (log size: hazardous vs safe)", "distribution shift in size between groups"),
    ("Median diameter hazardous (m)", "typical size of hazardous approaches"),
    ("Median diameter non-hazardous (m)", "typical size of non-hazardous approaches"),
)


def hazard_stats(fact: DataFrame) -> DataFrame:
    """The four statistics in one table: r, U and the two typical sizes."""
    spark = fact.sparkSession
    pb = point_biserial(fact).first()
    mw = mann_whitney_u(fact).first()
    med = {r["is_potentially_hazardous"]: r["median_m"] for r in group_log_median(fact).collect()}
    r = None if pb["r"] is None else float(np.round(pb["r"], 4))
    values = [(r, pb["p_value"]), (mw["u"], mw["p_value"]), (med.get(True), None), (med.get(False), None)]
    rows = [(m, v, p, d) for (m, d), (v, p) in zip(HAZARD_STAT_METHODS, values)]
    return spark.createDataFrame(rows, "method string, statistic double, p_value double, detail string")
