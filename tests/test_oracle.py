"""Every job that has reference SQL returns what that SQL returns."""

import math
import os
import statistics
from collections import defaultdict

import duckdb
import pytest

from perigee.plans import jobs, landing
from perigee.sql import oracle_queries

ORACLE = oracle_queries()


def _job(name):
    return getattr(landing, name, None) or getattr(jobs, name)


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def _compare(spark, folder, name):
    con = duckdb.connect()
    for t in ("feed_pages", "fetch_attempts", "ingest_runs"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.execute(ORACLE[name])
    cols = [d[0] for d in rel.description]
    want = _rows(rel.fetchall())
    got = _rows(_job(name)(spark, folder).select(*cols).collect())
    assert got == want


@pytest.mark.parametrize("name", sorted(ORACLE))
def test_matches_reference_sql(spark, data_root, name):
    _compare(spark, os.path.join(data_root, "sf0.001"), name)


@pytest.mark.parametrize(
    "name", ["flatten_feed", "clean_approaches", "fact_close_approach", "duplicate_conflicts",
             "quarantine_pages", "fetch_health", "chunks_to_fetch", "mart_close_approach_risk", "contract_violations"]
)
def test_matches_reference_sql_on_odd_rows(spark, data_root, name):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd-row tables")
    _compare(spark, folder, name)


def test_daily_mart_on_odd_rows(spark, data_root):
    folder = os.path.join(data_root, "odd")
    days = defaultdict(list)
    for r in landing.clean_approaches(spark, folder).collect():
        days[r["close_approach_date"]].append(r)
    mart = {r["date"]: r for r in landing.mart_daily_neo(spark, folder).collect()}
    assert set(mart) == set(days)
    for day, rows in days.items():
        got, sizes = mart[day], [r["est_diameter_mean_m"] for r in rows]
        assert got["date_key"] == int(day.strftime("%Y%m%d"))
        assert got["approaches"] == len(rows)
        assert got["distinct_neos"] == len({r["neo_id"] for r in rows} - {None})
        assert got["hazardous_count"] == sum(r["is_potentially_hazardous"] for r in rows)
        assert got["hazardous_share_pct"] == pytest.approx(100 * got["hazardous_count"] / len(rows), abs=0.00501)
        assert got["avg_diameter_m"] == pytest.approx(statistics.fmean(sizes), abs=0.0501)
        assert got["median_diameter_m"] == pytest.approx(statistics.median(sizes), abs=0.0501)
        assert got["closest_miss_km"] == pytest.approx(min(r["miss_distance_km"] for r in rows), abs=0.501)
        assert got["max_velocity_kmh"] == pytest.approx(max(r["relative_velocity_kmh"] for r in rows), abs=0.501)
