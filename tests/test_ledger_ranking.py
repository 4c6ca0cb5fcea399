"""Chunk planning, restarts, ledger redaction, global numbering and quantiles."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from perigee.operators.ranking import exact_quantiles, number_rows
from perigee.sources import ledger

RUN_SCHEMA = (
    "run_id bigint, started_at timestamp, window_start string, window_end string, chunk_days int, force boolean,"
    " api_base string"
)
T0 = dt.datetime(2024, 7, 1, 12, 0)


def runs(spark, rows):
    return spark.createDataFrame([(*r, "https://example.invalid/feed") for r in rows], RUN_SCHEMA)


def test_run_chunks_split_and_dirty_windows(spark):
    df = runs(
        spark,
        [
            (1, T0, "2024-01-01", "2024-01-10", 7, False),
            (2, T0, "2024-01-05", "2024-01-05", 7, False),
            (3, T0, "2024-01-10", "2024-01-01", 7, False),
            (4, T0, "2024/01/01", "2024-01-10", 7, False),
            (5, T0, "2024-01-01", "2024-01-10", 0, False),
            (6, T0, "2024-01-01", "2024-01-03", None, False),
            (7, T0, "2024-01-01", "2024-01-21", 10, False),
        ],
    )
    got = sorted(tuple(r) for r in ledger.run_chunks(df).collect())
    d = dt.date
    assert got == [
        (1, 0, d(2024, 1, 1), d(2024, 1, 7)),
        (1, 1, d(2024, 1, 8), d(2024, 1, 9)),
        (6, 0, d(2024, 1, 1), d(2024, 1, 2)),
        (7, 0, d(2024, 1, 1), d(2024, 1, 10)),
        (7, 1, d(2024, 1, 11), d(2024, 1, 20)),
    ]


PAGE_SCHEMA = (
    "page_id bigint, attempt_id bigint, start_date string, end_date string, page int, page_count int,"
    " fetched_at timestamp, body string"
)
OK_BODY = '{"element_count": 0, "near_earth_objects": {}}'


def test_chunks_to_fetch_skips_landed_and_resumes(spark):
    plan = runs(
        spark,
        [
            (1, T0, "2024-01-01", "2024-01-15", 7, False),
            (2, T0, "2024-01-01", "2024-01-15", 7, True),
            (3, T0 - dt.timedelta(days=1), "2024-01-01", "2024-01-15", 7, False),
        ],
    )
    landed = [
        (1, 1, "2024-01-01", "2024-01-07", 0, 2, T0 - dt.timedelta(hours=2), OK_BODY),
        (2, 2, "2024-01-01", "2024-01-07", 1, 2, T0 - dt.timedelta(hours=1), OK_BODY),
        (3, 3, "2024-01-08", "2024-01-14", 0, 2, T0 - dt.timedelta(hours=1), OK_BODY),
        (4, 4, "2024-01-08", "2024-01-14", 1, 2, T0 - dt.timedelta(hours=1), "<html>"),
    ]
    pages = spark.createDataFrame(landed, PAGE_SCHEMA)
    got = sorted((r["run_id"], r["chunk_no"]) for r in ledger.chunks_to_fetch(plan, pages).collect())
    assert got == [(1, 1), (2, 0), (2, 1), (3, 0), (3, 1)]
    more = pages.unionByName(
        spark.createDataFrame([(5, 5, "2024-01-08", "2024-01-14", 1, 2, T0 - dt.timedelta(minutes=5), OK_BODY)], PAGE_SCHEMA)
    )
    fewer = sorted((r["run_id"], r["chunk_no"]) for r in ledger.chunks_to_fetch(plan, more).collect())
    assert set(fewer) <= set(got)
    assert (1, 1) not in fewer


def test_redact_fetch_log(spark):
    # Made-up ledger rows with fake keys.
    rows = [
        (1, 1, T0, 200, "https://example.invalid/feed?api_key=SECRET1&page=0", None),
        (2, 1, T0, None, "https://example.invalid/feed?API_KEY=kept&api_key=SECRET2", 'timeout for "api_key=SECRET2"'),
    ]
    df = spark.createDataFrame(rows, "attempt_id bigint, run_id bigint, requested_at timestamp, http_status int,"
                                     " request_url string, error_text string")
    out = {r["attempt_id"]: r for r in ledger.redact_fetch_log(df).collect()}
    assert out[1]["request_url"] == "https://example.invalid/feed?api_key=REDACTED&page=0"
    assert out[1]["error_text"] is None
    assert out[2]["request_url"] == "https://example.invalid/feed?API_KEY=kept&api_key=REDACTED"
    assert out[2]["error_text"] == 'timeout for "api_key=REDACTED"'
    again = ledger.redact_fetch_log(ledger.redact_fetch_log(df)).collect()
    assert sorted(tuple(r) for r in again) == sorted(tuple(r) for r in out.values())


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_number_rows_is_gapless_under_any_partitioning(spark, parts):
    values = [(i, (i * 7919) % 101) for i in range(500)]
    df = spark.createDataFrame(values, "id bigint, v bigint").repartition(parts)
    got = number_rows(df, ["v", "id"], "pos").collect()
    expected = {row[0]: k + 1 for k, row in enumerate(sorted(values, key=lambda r: (r[1], r[0])))}
    assert {r["id"]: r["pos"] for r in got} == expected


def test_exact_quantiles_match_numpy(spark):
    rnd = random.Random(5)
    rows = [(g, float(rnd.choice([rnd.randint(0, 20), rnd.random()]))) for g in range(4) for _ in range(rnd.randint(1, 60))]
    rows.append((9, float("-inf")))
    rows.append((9, 3.0))
    df = spark.createDataFrame(rows, "g int, v double")
    got = {(r["g"], r["p"]): r["quantile"] for r in exact_quantiles(df, "v", [0.5, 0.98], ["g"]).collect()}
    for g in {r[0] for r in rows}:
        vals = np.array([v for k, v in rows if k == g])
        for p in (0.5, 0.98):
            want = float(np.percentile(vals, p * 100)) if np.isfinite(vals).all() else None
            if want is not None:
                assert got[(g, p)] == pytest.approx(want)
    assert got[(9, 0.5)] == float("-inf")


def test_a_chunk_longer_than_any_window_covers_it_once(spark):
    runs = spark.createDataFrame([(1, "2024-01-01", "2024-07-01", 2147483647)], "run_id long, window_start string, window_end string, chunk_days int")
    assert [tuple(r) for r in ledger.run_chunks(runs).collect()] == [(1, 0, dt.date(2024, 1, 1), dt.date(2024, 6, 30))]


def test_one_huge_value_does_not_stop_a_mean(spark):
    from perigee.functions.columns import stable_avg

    rows = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("b", 1e27), ("b", 3e27), ("c", None)], "k string, x double")
    assert {r[0]: r[1] for r in rows.groupBy("k").agg(stable_avg("x")).collect()} == {"a": 1.5, "b": 2e27, "c": None}
