"""Every revision of an approach's measures, with the time it was current."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

APPROACH = ["neo_id", "approach_datetime"]
MEASURES = [
    "close_approach_date",
    "absolute_magnitude_h",
    "est_diameter_mean_m",
    "is_potentially_hazardous",
    "relative_velocity_kmh",
    "miss_distance_km",
    "miss_distance_lunar",
]
_POSITION = ["page_id", "day_pos", "listing_pos", "approach_pos"]


def approach_history(filtered: DataFrame) -> DataFrame:
    """One row per version of an approach, ``version_no`` from 1.

    A version is current from ``valid_from`` until ``valid_to``, which is
    NULL for the latest.  It starts where the measures differ from those of
    the landing before; of several rows landed at once the last in feed order
    counts.  Rows without an object id or an approach time are left out.

    Repeats are combined before the shuffle, so a task orders only an
    approach's distinct landing times, not all its rows.
    """
    named = filtered.where(F.col("neo_id").isNotNull() & F.col("approach_datetime").isNotNull())
    last = F.max(F.struct(*_POSITION, F.struct(*MEASURES).alias("measures"))).alias("last")
    landings = named.groupBy(*APPROACH, "fetched_at").agg(last).select(*APPROACH, "fetched_at", "last.measures")
    in_time = Window.partitionBy(*APPROACH).orderBy("fetched_at")
    before = F.lag("measures").over(in_time)
    starts = landings.withColumn("_before", before).where(F.col("_before").isNull() | ~F.col("_before").eqNullSafe(F.col("measures")))
    return starts.select(
        *APPROACH,
        F.row_number().over(in_time).alias("version_no"),
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(in_time).alias("valid_to"),
        "measures.*",
    )
