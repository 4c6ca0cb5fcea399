"""Dashboard measures and chart data over the marts and scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from perigee.config import DEFAULT, Window as DateWindow
from perigee.functions.columns import round_away


def chart_scatter_points(risk: DataFrame) -> DataFrame:
    """Size against miss distance points, labelled by hazard, sized by score."""
    label = F.when(F.col("is_potentially_hazardous"), "Potentially hazardous").otherwise("Not hazardous")
    return risk.select(
        "approach_id",
        "name",
        "est_diameter_mean_m",
        "miss_distance_km",
        "relative_velocity_kmh",
        "risk_score",
        label.alias("hazard_label"),
    )


def chart_daily_approaches(fact_dated: DataFrame) -> DataFrame:
    """Daily counts and hazardous counts in date order, for the daily chart."""
    daily = fact_dated.groupBy("date").agg(
        F.count(F.lit(1)).cast("long").alias("approaches"),
        F.count_if("is_potentially_hazardous").cast("long").alias("hazardous_count"),
    )
    return daily.orderBy("date")


def chart_hazard_by_size(summary: DataFrame) -> DataFrame:
    """Hazard share per size band in band order, for the bar chart."""
    return summary.select("size_band", "approaches", "hazardous_share_pct").orderBy("size_band")


def chart_size_distribution(histogram: DataFrame) -> DataFrame:
    """Histogram bins in size order, split into hazardous and other counts."""
    return histogram.select(
        "size_bin_m",
        "hazardous_count",
        (F.col("approaches") - F.col("hazardous_count")).alias("other_count"),
    ).orderBy("size_bin_m")


def kpi_overview(fact: DataFrame, risk: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Headline figures; each input is reduced to one row, then combined."""
    head = fact.agg(
        F.lit(1).alias("_k"),
        F.count(F.lit(1)).cast("long").alias("approaches"),
        F.count_distinct("neo_id").cast("long").alias("distinct_objects"),
        round_away(F.try_divide(F.count_if("is_potentially_hazardous") * 100.0, F.count(F.lit(1))), 1).alias(
            "hazardous_pct"
        ),
        F.min("miss_distance_lunar").alias("closest_miss_lunar"),
    )
    high = risk.agg(F.lit(1).alias("_k"), F.count_if(F.col("risk_score") >= 50).cast("long").alias("high_risk_approaches"))
    flagged = anomalies.agg(F.lit(1).alias("_k"), F.count(F.lit(1)).cast("long").alias("anomalies"))
    return head.join(high, "_k").join(flagged, "_k").drop("_k")


def moving_average_7d(daily_counts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Daily counts over the whole calendar with their trailing 7-day mean.

    Empty days count 0; the first days average over the days available.
    The window runs over the calendar (one row per day of the window), so
    its single ordered partition is bounded by the window length.
    """
    days = calendar.select("date").join(daily_counts, "date", "left")
    days = days.withColumn("approaches", F.coalesce(F.col("approaches"), F.lit(0)).cast("long"))
    trailing = Window.orderBy(F.unix_date("date")).rangeBetween(-6, 0)
    return days.select("date", "approaches", F.avg("approaches").over(trailing).alias("avg_7d"))


def month_over_month(fact: DataFrame, window: DateWindow = DEFAULT.window) -> DataFrame:
    """Percent change in approaches from the previous calendar month."""
    spark = fact.sparkSession
    first = window.start.replace(day=1)
    months = []
    y, m = first.year, first.month
    while (y, m) < (window.end.year, window.end.month) or (
        (y, m) == (window.end.year, window.end.month) and window.end.day > 1
    ):
        months.append((y, m))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    spine = spark.createDataFrame(months, "year int, month int")
    counts = fact.groupBy(
        F.year("close_approach_date").alias("year"), F.month("close_approach_date").alias("month")
    ).agg(F.count(F.lit(1)).alias("approaches"))
    joined = spine.join(counts, ["year", "month"], "left").withColumn(
        "approaches", F.coalesce(F.col("approaches"), F.lit(0)).cast("long")
    )
    prev = F.lag("approaches").over(Window.orderBy("year", "month"))
    out = joined.withColumn("prev_approaches", prev.cast("long"))
    change = F.when(
        F.col("prev_approaches") > 0,
        F.lit(100.0) * (F.col("approaches") - F.col("prev_approaches")) / F.col("prev_approaches"),
    )
    return out.select("year", "month", "approaches", "prev_approaches", change.alias("mom_pct"))


def hazard_share_of_total(summary: DataFrame) -> DataFrame:
    """Per size band: its share, the overall share and its part of all hazards.

    Works on the five-row band summary, so the totals are a window over at
    most five rows.
    """
    everything = Window.partitionBy()
    total = F.sum("approaches").over(everything)
    hazards = F.sum("hazardous_count").over(everything)
    return summary.select(
        "size_band",
        round_away(F.col("hazardous_count") * 100.0 / F.col("approaches"), 2).alias("band_share_pct"),
        round_away(hazards * 100.0 / total, 2).alias("overall_share_pct"),
        F.when(hazards > 0, round_away(F.col("hazardous_count") * 100.0 / hazards, 2)).alias("share_of_hazardous_pct"),
    )


def leaders(named: DataFrame, risk: DataFrame) -> DataFrame:
    """Closest object and riskiest approach; ties go to the lowest id."""
    closest = named.agg(
        F.lit(1).alias("_k"),
        F.min_by(F.struct("name", "miss_distance_lunar"), F.struct("miss_distance_lunar", "approach_id")).alias("c"),
    )
    riskiest = risk.where(F.col("risk_score").isNotNull()).agg(
        F.lit(1).alias("_k"),
        F.min_by(F.struct("name", "risk_score"), F.struct((-F.col("risk_score")).alias("s"), "approach_id")).alias("r"),
    )
    return closest.join(riskiest, "_k").select(
        F.col("c.name").alias("closest_name"),
        F.col("c.miss_distance_lunar").alias("closest_lunar"),
        F.col("r.name").alias("riskiest_name"),
        F.col("r.risk_score").alias("max_risk_score"),
    )
