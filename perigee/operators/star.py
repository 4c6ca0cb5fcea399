"""Star schema: calendar and object dimensions and the approach fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perigee.config import DEFAULT, Window
from perigee.operators.ranking import number_rows
from perigee.operators.staging import FEED_ORDER

FACT_COLUMNS = [
    "approach_id",
    "neo_id",
    "date_key",
    "close_approach_date",
    "approach_datetime",
    "relative_velocity_kmh",
    "relative_velocity_kps",
    "miss_distance_km",
    "miss_distance_lunar",
    "miss_distance_au",
    "est_diameter_mean_m",
    "is_potentially_hazardous",
    "is_sentry_object",
    "orbiting_body",
]


def date_key(d) -> F.Column:
    """``yyyyMMdd`` of a date as an integer."""
    c = F.col(d) if isinstance(d, str) else d
    return F.date_format(c, "yyyyMMdd").cast("int")


def dim_date(spark: SparkSession, window: Window = DEFAULT.window) -> DataFrame:
    """One row per day of ``[start, end)``; weekday counts Monday as 0."""
    days = spark.range(window.days).select(
        F.date_add(F.lit(window.start).cast("date"), F.col("id").cast("int")).alias("date")
    )
    return days.select(
        date_key("date").alias("date_key"),
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.date_format("date", "MMMM").alias("month_name"),
        F.weekday("date").alias("weekday"),
        F.date_format("date", "EEEE").alias("weekday_name"),
    )


def dim_neo(staged: DataFrame) -> DataFrame:
    """One row per object id (NULL ids form one group).

    Name and URL are the least non-NULL text; magnitude and each diameter
    the greatest value, taken independently; flags are true when any row is.
    """
    return staged.groupBy("neo_id").agg(
        F.min("name").alias("name"),
        F.max("absolute_magnitude_h").alias("absolute_magnitude_h"),
        F.max("est_diameter_min_m").alias("est_diameter_min_m"),
        F.max("est_diameter_max_m").alias("est_diameter_max_m"),
        F.max("est_diameter_mean_m").alias("est_diameter_mean_m"),
        F.bool_or("is_sentry_object").alias("is_sentry_object"),
        F.bool_or("is_potentially_hazardous").alias("is_potentially_hazardous"),
        F.min("nasa_jpl_url").alias("nasa_jpl_url"),
        F.count(F.lit(1)).alias("approach_count"),
    )


def fact_close_approach(staged_ordered: DataFrame) -> DataFrame:
    """One row per staged approach with a gapless id and an integer date key.

    Ids follow (date, miss km, feed order of the kept row), a total order,
    so they do not depend on partitioning.  ``staged_ordered`` must carry
    the feed-order columns of the kept rows.
    """
    # Numbering sorts and writes its rows, so it gets no column that the fact lacks.
    needed = staged_ordered.select(*[c for c in staged_ordered.columns if c in (*FACT_COLUMNS, *FEED_ORDER)])
    numbered = number_rows(needed, ["close_approach_date", "miss_distance_km", *FEED_ORDER], "approach_id")
    return numbered.withColumn("date_key", date_key("close_approach_date")).select(*FACT_COLUMNS)


def fact_rows(staged: DataFrame) -> DataFrame:
    """The fact's rows without the surrogate id: one per staged approach.

    Aggregates that never look at ``approach_id`` read these, so they do not
    pay for numbering the rows.
    """
    return staged.withColumn("date_key", date_key("close_approach_date")).select(
        *[c for c in FACT_COLUMNS if c != "approach_id"]
    )


def fact_with_date(fact: DataFrame, calendar: DataFrame, window: Window = DEFAULT.window) -> DataFrame:
    """Fact rows with calendar attributes; days outside the calendar drop out."""
    leading = [c for c in ("approach_id", "neo_id", "date_key") if c in fact.columns]
    return fact.join(calendar.drop("date"), "date_key", "inner").select(
        *leading,
        F.col("close_approach_date").alias("date"),
        "year",
        "month",
        "month_name",
        "weekday",
        "weekday_name",
        *[c for c in fact.columns if c not in ("approach_id", "neo_id", "date_key", "close_approach_date")],
    )


FACT_WITH_DATE_COLUMNS = [
    "approach_id",
    "neo_id",
    "date_key",
    "date",
    "year",
    "month",
    "month_name",
    "weekday",
    "weekday_name",
]

FACT_WITH_NAME_COLUMNS = [
    "approach_id",
    "neo_id",
    "name",
    "close_approach_date",
    "est_diameter_mean_m",
    "miss_distance_km",
    "miss_distance_lunar",
    "relative_velocity_kmh",
    "is_potentially_hazardous",
]


def fact_with_name(fact: DataFrame, objects: DataFrame) -> DataFrame:
    """Fact rows with the object's name; rows without an object id drop out.

    The object dimension grows with the data, so this is a shuffle join on
    neo_id; AQE may still turn it into a broadcast when it is small at run
    time.  Pass a written dimension: AQE splits the rows of a frequent
    object only where no aggregation feeds the join.
    """
    names = objects.where(F.col("neo_id").isNotNull()).select("neo_id", "name")
    return fact.where(F.col("neo_id").isNotNull()).join(names, "neo_id", "inner").select(*FACT_WITH_NAME_COLUMNS)
