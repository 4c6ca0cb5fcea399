"""Data contract and quality metrics of the staged approaches.

The contract (columns not listed are not checked; extra columns are allowed):

| columns | check |
| --- | --- |
| neo_id, name, is_potentially_hazardous, is_sentry_object, close_approach_date | not_nullable |
| absolute_magnitude_h (nullable) | in_range(5, 40) |
| est_diameter_min_m, est_diameter_max_m, est_diameter_mean_m, relative_velocity_kmh, miss_distance_km | not_nullable, greater_than(0) |
| miss_distance_lunar | not_nullable, greater_than_or_equal_to(0) |

Every check is a column expression, so validating is one pass that emits a
row per failing value; failures never stop a job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perigee.functions.columns import round_even

PROFILED = (
    "est_diameter_mean_m",
    "relative_velocity_kmh",
    "miss_distance_km",
    "miss_distance_lunar",
    "absolute_magnitude_h",
)

NOT_NULL_ONLY = ("neo_id", "name", "is_potentially_hazardous", "is_sentry_object", "close_approach_date")
POSITIVE = ("est_diameter_min_m", "est_diameter_max_m", "est_diameter_mean_m", "relative_velocity_kmh", "miss_distance_km")
ROW_ID = ("neo_id", "approach_datetime", "miss_distance_km")


def _profile_aggregates(columns) -> list[Column]:
    aggs = [F.count(F.lit(1)).alias("_n")]
    for c in columns:
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"),
            F.min(c).cast("double").alias(f"{c}__min"),
            F.max(c).cast("double").alias(f"{c}__max"),
        ]
    return aggs


def column_profile(staged: DataFrame, columns=PROFILED) -> DataFrame:
    """Null rate (4 decimals, half to even), least and greatest value per column."""
    return _profile_rows(staged.agg(*_profile_aggregates(columns)), columns)


def _profile_rows(row: DataFrame, columns=PROFILED) -> DataFrame:
    """Turn the one-row profile aggregate into a row per column."""

    def rate(c: str) -> Column:
        return F.when(F.col("_n") > 0, round_even(F.col(f"{c}__nulls") / F.col("_n"), 4)).otherwise(0.0)

    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                rate(c).alias("null_rate"),
                F.col(f"{c}__min").alias("min_value"),
                F.col(f"{c}__max").alias("max_value"),
            )
            for c in columns
        ]
    )
    return row.select(F.inline(entries))


def _metric_aggregates() -> list[Column]:
    n = F.count(F.lit(1))
    share = F.when(n > 0, round_even(F.count_if("is_potentially_hazardous") / n, 4))
    return [
        n.cast("long").alias("row_count"),
        F.count_distinct("neo_id").cast("long").alias("distinct_neos"),
        share.alias("hazardous_share"),
        F.min("close_approach_date").alias("date_min"),
        F.max("close_approach_date").alias("date_max"),
    ]


METRIC_COLUMNS = ("row_count", "distinct_neos", "hazardous_share", "date_min", "date_max")


def table_metrics(staged: DataFrame) -> DataFrame:
    """Row count, distinct objects, hazardous share and date range."""
    return staged.agg(*_metric_aggregates())


def metrics_and_profile(staged: DataFrame, columns=PROFILED) -> tuple[dict, list[dict]]:
    """Table metrics and the column profile from one pass over the table."""
    aggregated = staged.agg(*_metric_aggregates(), *_profile_aggregates(columns))
    row = aggregated.first()
    metrics = {c: row[c] for c in METRIC_COLUMNS}
    one = staged.sparkSession.createDataFrame([row], aggregated.schema)
    profile = [r.asDict() for r in _profile_rows(one, columns).collect()]
    return metrics, profile


def _failure(column: str, check: str, failed: Column, numeric: bool) -> Column:
    value = F.col(column).cast("double") if numeric else F.lit(None).cast("double")
    return F.when(
        failed,
        F.struct(F.lit(column).alias("column_name"), F.lit(check).alias("check"), value.alias("failure_value")),
    )


def contract_checks() -> list[Column]:
    """One possibly-NULL failure struct per (column, check)."""
    checks = [_failure(c, "not_nullable", F.col(c).isNull(), False) for c in NOT_NULL_ONLY]
    mag = F.col("absolute_magnitude_h")
    checks.append(_failure("absolute_magnitude_h", "in_range(5, 40)", mag.isNotNull() & ((mag < 5) | (mag > 40)), True))
    for c in POSITIVE:
        checks.append(_failure(c, "not_nullable", F.col(c).isNull(), False))
        checks.append(_failure(c, "greater_than(0)", F.col(c) <= 0, True))
    lunar = F.col("miss_distance_lunar")
    checks.append(_failure("miss_distance_lunar", "not_nullable", lunar.isNull(), False))
    checks.append(_failure("miss_distance_lunar", "greater_than_or_equal_to(0)", lunar < 0, True))
    return checks


def contract_violations(staged: DataFrame) -> DataFrame:
    """Every failing value with its row key, column and check."""
    failures = F.array_compact(F.array(*contract_checks()))
    return staged.select(*ROW_ID, F.explode(failures).alias("f")).select(
        *ROW_ID, "f.column_name", "f.check", "f.failure_value"
    )


def quality_report(violations: DataFrame) -> DataFrame:
    """Failures per check name with status 'fail', or one 'pass' row.

    Columns sharing a check name share one count.  The counts table has one
    row per check name, so turning an empty result into the pass row is a
    union with a one-row frame filtered by the (tiny) count.
    """
    spark = violations.sparkSession
    per_check = violations.groupBy("check").agg(F.count(F.lit(1)).cast("long").alias("failures"))
    failing = per_check.select(F.lit("fail").alias("status"), "check", "failures")
    passed = spark.createDataFrame([("pass", None, 0)], "status string, check string, failures bigint")
    none_failed = failing.agg(F.count(F.lit(1)).alias("k")).where("k = 0").select(F.lit(1).alias("_k"))
    pass_row = passed.withColumn("_k", F.lit(1)).join(none_failed, "_k").drop("_k")
    return failing.unionByName(pass_row)
