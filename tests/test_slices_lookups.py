"""Slices answered from the summary, range lookups and differences between table versions."""

import datetime as dt
import glob
import math
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from perigee.config import Window
from perigee.operators.changes import table_changes
from perigee.operators.lookups import EXAMPLE_LOOKUPS, Lookup, in_lookup_order, lookup_approaches
from perigee.operators.slices import slice_figures, slice_summary
from perigee.plans import jobs, landing, sinks

BANDS = ((50, "1. <50 m"), (140, "2. 50-140 m"), (300, "3. 140-300 m"), (1000, "4. 300-1000 m"), (math.inf, "5. >1000 m"))
FACT = (
    "close_approach_date date, neo_id string, est_diameter_mean_m double, miss_distance_lunar double,"
    " is_potentially_hazardous boolean"
)


def _check_slices(figures, rows, window):
    """Every slice against the rows it covers: exact counts, and estimates within their errors."""
    by_step = defaultdict(list)
    for r in rows:
        band = next(label for bound, label in BANDS if r["est_diameter_mean_m"] < bound)
        for name in (band, "all"):
            by_step[(r["close_approach_date"] - window.start).days // 7, name].append(r)
    got = {(r["from_date"], r["to_date"], r["size_band"]): r for r in figures.collect()}
    steps = math.ceil(window.days / 7)
    seen = 0
    for name in [label for _, label in BANDS] + ["all"]:
        for first in range(steps):
            covered = []
            for last in range(first, steps):
                covered += by_step.get((last, name), [])
                if not covered:
                    continue
                end = min(window.start + dt.timedelta(7 * last + 6), window.end - dt.timedelta(1))
                r, n = got[window.start + dt.timedelta(7 * first), end, name], len(covered)
                seen += 1
                assert r["approaches"] == n
                assert r["hazardous_count"] == sum(c["is_potentially_hazardous"] for c in covered)
                assert r["closest_lunar"] == min(c["miss_distance_lunar"] for c in covered)
                distinct = len({c["neo_id"] for c in covered} - {None})
                assert abs(r["distinct_neos_est"] - distinct) <= 0.05 * distinct
                sizes, median = [c["est_diameter_mean_m"] for c in covered], r["median_diameter_est"]
                assert sum(s < median for s in sizes) <= 0.51 * n and sum(s > median for s in sizes) <= 0.51 * n
    assert seen == len(got)


def test_slices_of_the_landing(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    _check_slices(jobs.slice_figures(spark, folder), landing.Landing(spark, folder).rows.collect(), Window())
    summary = sinks.read_written(spark, spark.conf.get("spark.perigee.output.dir"), "slice_summary")
    assert summary.count() == summary.select("date", "size_band").distinct().count() <= 182 * len(BANDS)


def test_slices_with_gaps_missing_ids_and_a_short_last_week(spark):
    day = dt.date(2024, 1, 1)
    rows = [
        (day, "a", 10.0, 3.0, True), (day, None, 49.0, 2.0, False), (day, None, 1000.0, 9.0, False),
        (day + dt.timedelta(15), "a", 20.0, 1.0, False), (day + dt.timedelta(16), "b", 50.0, 4.0, True),
    ]
    fact = spark.createDataFrame(rows, FACT)
    window = Window(day, day + dt.timedelta(17))
    _check_slices(slice_figures(slice_summary(fact), window), fact.collect(), window)
    assert slice_figures(slice_summary(fact.limit(0)), window).count() == 0


def _in_range(value, low, high):
    return (low is None or value >= low) and (high is None or value < high)


def test_lookups_find_exactly_the_matching_rows(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    wanted = [*EXAMPLE_LOOKUPS, Lookup(), Lookup(size_from=1e9), Lookup(date_to=dt.date(2024, 1, 2), size_to=100.0)]
    found = jobs.lookup_approaches(spark, folder, wanted)
    staged = landing.Landing(spark, folder).staged.select(*found.columns[1:]).collect()
    expected = [
        (i, *r) for i, w in enumerate(wanted, 1) for r in staged
        if _in_range(r["close_approach_date"], w.date_from, w.date_to) and _in_range(r["est_diameter_mean_m"], w.size_from, w.size_to)
    ]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("column,low,high", [
    ("close_approach_date", dt.date(2024, 3, 4), dt.date(2024, 3, 11)), ("est_diameter_mean_m", 1000.0, None),
])
def test_a_lookup_by_either_measure_skips_most_of_the_table(spark, data_root, tmp_path, column, low, high):
    staged = landing.Landing(spark, os.path.join(data_root, "sf0.01")).staged
    in_lookup_order(staged).write.parquet(f"{tmp_path}/stored")
    read = total = 0
    for path in glob.glob(f"{tmp_path}/stored/*.parquet"):
        footer = pq.ParquetFile(path).metadata
        for group in (footer.row_group(i) for i in range(footer.num_row_groups)):
            chunks = [group.column(i) for i in range(group.num_columns)]
            limits = next(c.statistics for c in chunks if c.path_in_schema == column)
            total += group.num_rows
            read += group.num_rows * (limits.max >= low and (high is None or limits.min < high))
    assert total == staged.count()
    assert read < 0.3 * total


def test_lookup_order_keeps_every_row(spark):
    schema = "neo_id string, approach_datetime string, miss_distance_km double, close_approach_date date, est_diameter_mean_m double"
    day = dt.date(2024, 1, 1)
    rows = [(None, None, 1.0, None, None), ("1", "x", 1.0, day, None), ("1", "x", 1.0, None, 5.0)] + [("2", "y", 2.0, day, 7.0)] * 50
    table = spark.createDataFrame(rows, schema)
    assert sorted(map(tuple, in_lookup_order(table, 5, 2).collect()), key=repr) == sorted(rows, key=repr)
    assert in_lookup_order(table.limit(0)).count() == 0


def test_changes_by_key(spark):
    schema = "k string, n int, v double"
    old = [("same", 1, None), ("value", 1, 1.0), ("to null", 1, 1.0), ("gone", 1, None), (None, 1, 2.0), (None, None, 5.0)]
    new = [("same", 1, None), ("value", 1, 1.5), ("to null", 1, None), ("fresh", 1, None), (None, 1, 3.0), (None, None, 5.0)]
    found = table_changes(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema), ["k", "n"])
    got = {(r["k"], r["change"], r["old"] and r["old"]["v"], r["new"] and r["new"]["v"]) for r in found.collect()}
    assert got == {
        ("value", "changed", 1.0, 1.5), ("to null", "changed", 1.0, None), ("gone", "removed", None, None),
        ("fresh", "added", None, None), (None, "changed", 2.0, 3.0),
    }


def test_warehouse_changes_add_up(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    root = spark.conf.get("spark.perigee.output.dir")
    published = {name: sinks.table_versions(spark, root, name) for name in jobs.WAREHOUSE_TABLES}
    found = {r["table_name"]: r for r in jobs.compare_warehouse(spark, folder).collect()}
    assert published == {name: sinks.table_versions(spark, root, name) for name in jobs.WAREHOUSE_TABLES}
    assert list(found) == list(jobs.WAREHOUSE_TABLES)
    assert all(r["rows_new"] == r["rows_old"] + r["added"] - r["removed"] for r in found.values())
    # Staging keeps the first landing of an approach, so later pages only add to the fact.
    fact = found["fact_close_approach"]
    assert fact["added"] > 0 and fact["removed"] == fact["changed"] == 0
    assert found["mart_hazard_summary"]["changed"] > 0 and found["dim_date"]["rows_new"] == 182
    written = sinks.read_written(spark, root, "changes/fact_close_approach")
    assert written.where(F.col("old").isNull() & F.col("new").isNotNull()).count() == fact["added"]
    later = jobs.compare_warehouse(spark, folder, "2030-01-01 00:00:00").collect()
    assert all(r["rows_old"] == r["rows_new"] and r["added"] == r["removed"] == r["changed"] == 0 for r in later)
