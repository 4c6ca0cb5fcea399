"""Headline figures for any range of weeks and any size band, from a small stored summary.

The summary has one row per day and size band, so its size depends on the
calendar and not on the number of approaches.  Counts and minima add up
exactly.  Distinct objects and medians don't, so each row also holds a
HyperLogLog sketch of its object ids and a KLL sketch of its diameters;
sketches of several rows merge into the sketch of all their approaches, and
an object seen on many days counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from perigee.config import DEFAULT, Window as DateWindow
from perigee.operators.marts import SIZE_BAND_LABELS, size_band

#: 2**14 registers: a standard error of about 0.7 % in the number of objects.
OBJECT_SKETCH_SIZE = 14
#: A rank error of about 0.3 % in the median.
DIAMETER_SKETCH_SIZE = 1000
ALL_BANDS = "all"


def slice_summary(fact: DataFrame) -> DataFrame:
    """One row per day and size band with approaches, in a form that adds up."""
    return fact.groupBy(F.col("close_approach_date").alias("date"), size_band().alias("size_band")).agg(
        F.count(F.lit(1)).alias("approaches"),
        F.count_if("is_potentially_hazardous").alias("hazardous_count"),
        F.min("miss_distance_lunar").alias("closest_lunar"),
        F.hll_sketch_agg("neo_id", OBJECT_SKETCH_SIZE).alias("objects"),
        F.kll_sketch_agg_double("est_diameter_mean_m", DIAMETER_SKETCH_SIZE).alias("diameters"),
    )


def _merged(over: Window | None = None) -> list[F.Column]:
    """Summary columns of several rows put together, by grouping or over a window."""
    merged = {
        "approaches": F.sum("approaches"),
        "hazardous_count": F.sum("hazardous_count"),
        "closest_lunar": F.min("closest_lunar"),
        "objects": F.hll_union_agg("objects"),
        "diameters": F.kll_merge_agg_double("diameters", DIAMETER_SKETCH_SIZE),
    }
    return [(c.over(over) if over is not None else c).alias(name) for name, c in merged.items()]


def slice_figures(summary: DataFrame, window: DateWindow = DEFAULT.window, step_days: int = 7) -> DataFrame:
    """Figures of every range of consecutive steps, per size band and for all bands together.

    Steps count from the window's first day; the last one ends with the
    window.  Slices without approaches are absent.  Each first step is
    followed by running totals over the steps after it, so a slice adds one
    step to the slice before instead of merging all its days again.
    """
    first, last = F.lit(window.start), F.date_sub(F.lit(window.end), 1)
    steps = -(-window.days // step_days)
    by_step = (
        summary.where(F.col("date").between(first, last))
        .withColumn("step", F.floor(F.date_diff("date", first) / step_days).cast("int"))
        .withColumn("size_band", F.explode(F.array("size_band", F.lit(ALL_BANDS))))
        .groupBy("step", "size_band")
        .agg(*_merged())
    )
    # Every slice by its first and last step; bands are few and steps are bounded by the calendar.
    slices = (
        summary.sparkSession.range(steps)
        .select(F.col("id").cast("int").alias("step"))
        .withColumn("from_step", F.explode(F.sequence(F.lit(0), F.col("step"))))
        .withColumn("size_band", F.explode(F.array(*[F.lit(b) for b in (*SIZE_BAND_LABELS, ALL_BANDS)])))
    )
    so_far = Window.partitionBy("size_band", "from_step").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    totals = slices.join(by_step, ["step", "size_band"], "left").select("from_step", "step", "size_band", *_merged(so_far))
    return totals.where(F.col("approaches") > 0).select(
        F.date_add(first, F.col("from_step") * step_days).alias("from_date"),
        F.least(F.date_add(first, (F.col("step") + 1) * step_days - 1), last).alias("to_date"),
        "size_band",
        "approaches",
        "hazardous_count",
        "closest_lunar",
        F.least(F.hll_sketch_estimate("objects"), F.col("approaches")).cast("double").alias("distinct_neos_est"),
        F.kll_sketch_get_quantile_double("diameters", F.lit(0.5).cast("double")).alias("median_diameter_est"),
    )
