"""Aggregated marts over the approach fact.

Each mart is a plain group-by with partial aggregation before the shuffle;
groups without rows are absent.  Percentages and means are rounded half
away from zero, means are summed exactly so that partitioning cannot move
them across a rounding boundary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perigee.functions.columns import round_away, share_pct, stable_avg
from perigee.operators.ranking import exact_median

SIZE_BAND_LABELS = ("1. <50 m", "2. 50-140 m", "3. 140-300 m", "4. 300-1000 m", "5. >1000 m")


def size_band(diameter: str = "est_diameter_mean_m") -> Column:
    """Size band label; upper bounds are exclusive and 1000 m is in band 5."""
    d = F.col(diameter)
    b1, b2, b3, b4, b5 = SIZE_BAND_LABELS
    return F.when(d < 50, b1).when(d < 140, b2).when(d < 300, b3).when(d < 1000, b4).otherwise(b5)


def size_bin(diameter: str = "est_diameter_mean_m", width: int = 50, top: int = 1000) -> Column:
    """Lower edge of the 50 m bin; everything from 1000 m up is bin 1000, and what no whole number holds the lowest bin."""
    lowest = -(2**31 // width) * width
    d = F.greatest(F.col(diameter), F.when(F.col(diameter).isNotNull(), F.lit(float(lowest))))
    return F.when(d >= top, F.lit(top)).otherwise(F.floor(d / width) * width).cast("int")


def mart_daily_neo(fact_dated: DataFrame) -> DataFrame:
    """Per day with data: counts, distinct objects, mean and exact median size,
    hazard count and share, closest miss and top speed."""
    daily = fact_dated.groupBy("date", "date_key").agg(
        F.count(F.lit(1)).alias("approaches"),
        F.count_distinct("neo_id").alias("distinct_neos"),
        round_away(stable_avg("est_diameter_mean_m"), 1).alias("avg_diameter_m"),
        F.count_if("is_potentially_hazardous").alias("hazardous_count"),
        share_pct("is_potentially_hazardous").alias("hazardous_share_pct"),
        round_away(F.min("miss_distance_km"), 0).alias("closest_miss_km"),
        round_away(F.max("relative_velocity_kmh"), 0).alias("max_velocity_kmh"),
    )
    medians = exact_median(fact_dated, "est_diameter_mean_m", ["date"]).select(
        "date", round_away("median", 1).alias("median_diameter_m")
    )
    return daily.join(medians, "date", "left").select(
        "date",
        "date_key",
        F.col("approaches").cast("long"),
        F.col("distinct_neos").cast("long"),
        "avg_diameter_m",
        "median_diameter_m",
        F.col("hazardous_count").cast("long"),
        "hazardous_share_pct",
        "closest_miss_km",
        "max_velocity_kmh",
    )


def mart_hazard_summary(fact: DataFrame) -> DataFrame:
    """Hazard rate by size band with mean miss distance and mean speed."""
    return (
        fact.withColumn("size_band", size_band())
        .groupBy("size_band")
        .agg(
            F.count(F.lit(1)).cast("long").alias("approaches"),
            F.count_if("is_potentially_hazardous").cast("long").alias("hazardous_count"),
            share_pct("is_potentially_hazardous").alias("hazardous_share_pct"),
            round_away(stable_avg("miss_distance_lunar"), 2).alias("avg_miss_lunar"),
            round_away(stable_avg("relative_velocity_kmh"), 0).alias("avg_velocity_kmh"),
        )
    )


def mart_size_distribution(fact: DataFrame) -> DataFrame:
    """Size histogram in 50 m bins with hazardous counts."""
    return (
        fact.withColumn("size_bin_m", size_bin())
        .groupBy("size_bin_m")
        .agg(
            F.count(F.lit(1)).cast("long").alias("approaches"),
            F.count_if("is_potentially_hazardous").cast("long").alias("hazardous_count"),
        )
    )


def mart_monthly_neo(fact_dated: DataFrame) -> DataFrame:
    """Per calendar month: counts, hazard count and share, mean size."""
    return fact_dated.groupBy("year", "month", "month_name").agg(
        F.count(F.lit(1)).cast("long").alias("approaches"),
        F.count_if("is_potentially_hazardous").cast("long").alias("hazardous_count"),
        share_pct("is_potentially_hazardous").alias("hazardous_share_pct"),
        round_away(stable_avg("est_diameter_mean_m"), 1).alias("avg_diameter_m"),
    )


def size_band_by_month(fact_dated: DataFrame) -> DataFrame:
    """Hazard rate by size band for each calendar month."""
    return (
        fact_dated.withColumn("size_band", size_band())
        .groupBy("year", "month", "size_band")
        .agg(
            F.count(F.lit(1)).cast("long").alias("approaches"),
            F.count_if("is_potentially_hazardous").cast("long").alias("hazardous_count"),
            share_pct("is_potentially_hazardous").alias("hazardous_share_pct"),
        )
    )


def object_summary(fact: DataFrame) -> DataFrame:
    """Per object: approaches, first and last date, closest miss, top speed."""
    return (
        fact.where(F.col("neo_id").isNotNull())
        .groupBy("neo_id")
        .agg(
            F.count(F.lit(1)).cast("long").alias("approaches"),
            F.min("close_approach_date").alias("first_date"),
            F.max("close_approach_date").alias("last_date"),
            F.min("miss_distance_lunar").alias("closest_lunar"),
            F.max("relative_velocity_kmh").alias("max_velocity_kmh"),
            F.bool_or("is_potentially_hazardous").alias("ever_hazardous"),
        )
    )


def approx_daily_distinct_objects(fact: DataFrame, lg_k: int = 14) -> DataFrame:
    """Distinct objects per day from a DataSketches HLL sketch.

    The sketch is bounded (2^lg_k registers at most) and merges across
    partitions, so days of any size cost the same; lg_k 14 gives about 0.8%
    relative error, and small days stay exact because the sketch keeps an
    exact list of hashed values until it fills.  The estimate is capped by
    the day's row count, which it can never truly exceed.
    """
    return fact.groupBy(F.col("close_approach_date").alias("date")).agg(
        F.count(F.lit(1)).cast("long").alias("approaches"),
        F.hll_sketch_estimate(F.hll_sketch_agg("neo_id", lg_k)).alias("_est"),
    ).select("date", "approaches", F.least(F.col("_est"), F.col("approaches")).cast("double").alias("distinct_neos_est"))


def approx_daily_median_diameter(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median diameter per day from a bounded quantile sketch.

    ``percentile_approx`` returns one of the day's values with rank error at
    most 1/accuracy of the day's rows, here 0.01%, far inside 1%.
    """
    return fact.groupBy(F.col("close_approach_date").alias("date")).agg(
        F.count(F.lit(1)).cast("long").alias("approaches"),
        F.percentile_approx("est_diameter_mean_m", 0.5, accuracy).alias("median_diameter_est"),
    )
