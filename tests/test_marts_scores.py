"""Marts, risk scores, statistics and rules on a five-approach star schema."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from perigee.config import Window
from perigee.operators import anomaly, marts, reports, risk, staging, star, stats

FACT_ROWS = [
    (0, "P", 20240101, 45.0, False, 9_000_000.0, 23.4, 21_000.0),
    (1, "Q", 20240101, 160.0, True, 1_250_000.0, 3.2, 64_000.0),
    (2, "R", 20240102, 1240.0, True, 350_000.0, 0.9, 111_000.0),
    (3, "P", 20240102, 45.0, False, 7_700_000.0, 20.1, 23_500.0),
    (4, "S", 20240102, 410.0, False, 2_000_000.0, 5.2, 52_500.0),
]


@pytest.fixture()
def fact(spark):
    df = spark.createDataFrame(
        FACT_ROWS,
        "approach_id bigint, neo_id string, date_key int, est_diameter_mean_m double,"
        " is_potentially_hazardous boolean, miss_distance_km double, miss_distance_lunar double,"
        " relative_velocity_kmh double",
    )
    return df.withColumn("close_approach_date", F.to_date(F.col("date_key").cast("string"), "yyyyMMdd"))


@pytest.fixture()
def named(spark, fact):
    objects = spark.createDataFrame([(x, f"({x})") for x in "PQRS"], "neo_id string, name string")
    return star.fact_with_name(fact, objects)


def test_numbering_writes_no_column_that_the_fact_lacks(spark):
    others = [c for c in (*staging.STAGED_COLUMNS, *staging.FEED_ORDER) if c != "close_approach_date"]
    day = F.lit("2024-01-02").cast("date").alias("close_approach_date")
    written = star.fact_close_approach(spark.range(3).select(day, *[F.col("id").alias(c) for c in others])).inputFiles()
    assert written and "nasa_jpl_url" not in spark.read.parquet(*written).columns


@pytest.fixture()
def dated(spark, fact):
    return star.fact_with_date(fact, star.dim_date(spark, Window(dt.date(2024, 1, 1), dt.date(2024, 1, 3))))


def test_daily_mart(dated):
    got = sorted(tuple(r) for r in marts.mart_daily_neo(dated).collect())
    assert got == [
        (dt.date(2024, 1, 1), 20240101, 2, 2, 102.5, 102.5, 1, 50.0, 1250000.0, 64000.0),
        (dt.date(2024, 1, 2), 20240102, 3, 3, 565.0, 410.0, 1, 33.33, 350000.0, 111000.0),
    ]


def test_hazard_summary_size_distribution_and_monthly(fact, dated):
    assert sorted(tuple(r) for r in marts.mart_hazard_summary(fact).collect()) == [
        ("1. <50 m", 2, 0, 0.0, 21.75, 22250.0),
        ("3. 140-300 m", 1, 1, 100.0, 3.2, 64000.0),
        ("4. 300-1000 m", 1, 0, 0.0, 5.2, 52500.0),
        ("5. >1000 m", 1, 1, 100.0, 0.9, 111000.0),
    ]
    assert sorted(tuple(r) for r in marts.mart_size_distribution(fact).collect()) == [(0, 2, 0), (150, 1, 1), (400, 1, 0), (1000, 1, 1)]
    assert [tuple(r) for r in marts.mart_monthly_neo(dated).collect()] == [(2024, 1, "January", 5, 2, 40.0, 380.0)]


def test_size_band_edges(spark):
    df = spark.createDataFrame([(1000.0,), (999.99,), (0.0,), (-5.0,), (50.0,)], "est_diameter_mean_m double")
    got = [(r[0], r[1]) for r in df.select(marts.size_band(), marts.size_bin()).collect()]
    assert got == [("5. >1000 m", 1000), ("4. 300-1000 m", 950), ("1. <50 m", 0), ("1. <50 m", -50), ("2. 50-140 m", 50)]


def test_risk_scores(named):
    scores = {r["approach_id"]: r["risk_score"] for r in risk.score_risk(named).collect()}
    assert scores == {0: 0.0, 1: 54.23, 2: 100.0, 3: 2.09, 4: 48.41}
    top = [r["approach_id"] for r in risk.risk_ranking(risk.score_risk(named), 2).collect()]
    assert top == [2, 1]


def test_minmax_values(spark):
    df = spark.createDataFrame([(2.0,), (4.0,), (12.0,)], "x double")
    assert [r[0] for r in df.select(risk.minmax_scale(F.col("x"), 2.0, 12.0)).collect()] == [0.0, 0.2, 1.0]
    const = spark.createDataFrame([(7.0,), (7.0,)], "x double")
    assert [r[0] for r in const.select(risk.minmax_scale(F.col("x"), 7.0, 7.0)).collect()] == [0.0, 0.0]
    assert [r[0] for r in df.select(risk.minmax_scale(F.col("x"), float("-inf"), 10.0)).collect()] == [0.0] * 3


def test_zero_diameter_zeroes_size_factor(spark, named):
    zero = named.withColumn("est_diameter_mean_m", F.when(F.col("approach_id") == 0, 0.0).otherwise(F.col("est_diameter_mean_m")))
    assert {r["size_factor"] for r in risk.score_risk(zero).collect()} == {0.0}


def test_point_biserial(fact):
    row = stats.point_biserial(fact).first()
    assert row["r"] == pytest.approx(0.593168, abs=1e-6)
    assert row["p_value"] == pytest.approx(0.291738, abs=1e-6)


def test_mann_whitney_with_ties_uses_normal_approximation(fact):
    row = stats.mann_whitney_u(fact).first()
    assert row["u"] == 5.0
    assert row["p_value"] == pytest.approx(0.374259, abs=1e-6)


def test_mann_whitney_exact_small_sample(spark):
    df = spark.createDataFrame(
        [(3.0, True), (4.0, True), (1.0, False), (2.0, False)], "est_diameter_mean_m double, is_potentially_hazardous boolean"
    )
    row = stats.mann_whitney_u(df).first()
    assert row["u"] == 4.0
    assert row["z"] is None
    assert row["p_value"] == pytest.approx(1 / 3)


def test_mann_whitney_u_matches_pair_count(spark):
    values = [(float((i * 37) % 23 + 1), i % 3 == 0) for i in range(300)]
    df = spark.createDataFrame(values, "est_diameter_mean_m double, is_potentially_hazardous boolean")
    haz = [v for v, h in values if h]
    safe = [v for v, h in values if not h]
    pairs = sum((a > b) + 0.5 * (a == b) for a in haz for b in safe)
    assert stats.mann_whitney_u(df).first()["u"] == pytest.approx(pairs)


def test_statistics_without_hazardous_rows(spark):
    df = spark.createDataFrame([(10.0, False), (20.0, False), (30.0, False)], "est_diameter_mean_m double, is_potentially_hazardous boolean")
    pb = stats.point_biserial(df).first()
    mw = stats.mann_whitney_u(df).first()
    med = {r[0]: r[2] for r in stats.group_log_median(df).collect()}
    assert pb["r"] is None and pb["p_value"] is None
    assert mw["u"] is None and mw["p_value"] is None
    assert med == {True: None, False: 20.0}


def test_group_log_median_uses_geometric_middle(fact):
    med = {r["is_potentially_hazardous"]: (r["n"], r["median_m"]) for r in stats.group_log_median(fact).collect()}
    assert med == {True: (2, 445.4), False: (3, 45.0)}


def test_hazard_stats_four_rows(fact):
    rows = stats.hazard_stats(fact).collect()
    assert [r["method"] for r in rows] == [m for m, _ in stats.HAZARD_STAT_METHODS]
    assert rows[0]["statistic"] == 0.5932
    assert rows[2]["p_value"] is None


def test_rules(spark):
    df = spark.createDataFrame(
        [(1, 640.0, 4.0, 88_000.0), (2, 1000.5, 31.0, 12_000.0), (3, 75.0, 0.99, 9_000.0), (4, 90.0, 2.5, 120_000.5),
         (5, 1000.0, 1.0, 120_000.0)],
        "approach_id bigint, est_diameter_mean_m double, miss_distance_lunar double, relative_velocity_kmh double",
    )
    got = {r["approach_id"]: r["rules"] for r in anomaly.anomaly_rules(df).collect()}
    assert got == {1: "", 2: "very_large", 3: "very_close", 4: "very_fast", 5: ""}
    counts = {r["rule"]: r["approaches"] for r in anomaly.anomaly_rule_counts(df).collect()}
    assert counts == {"very_large": 1, "very_close": 1, "very_fast": 1}


def test_rules_on_fixture(named):
    got = {r["approach_id"]: r["rules"] for r in anomaly.anomaly_rules(named).collect()}
    assert got == {0: "", 1: "", 2: "very_large,very_close", 3: "", 4: ""}


def test_moving_average_counts_empty_days(spark):
    calendar = star.dim_date(spark, Window(dt.date(2024, 1, 1), dt.date(2024, 1, 10)))
    daily = spark.createDataFrame(
        [(dt.date(2024, 1, 1), 2), (dt.date(2024, 1, 2), 4), (dt.date(2024, 1, 8), 9)], "date date, approaches bigint"
    )
    got = {r["date"]: r["avg_7d"] for r in reports.moving_average_7d(daily, calendar).collect()}
    assert got[dt.date(2024, 1, 1)] == 2.0
    assert got[dt.date(2024, 1, 8)] == pytest.approx(13 / 7)
    assert len(got) == 9


def test_month_over_month(fact):
    rows = reports.month_over_month(fact, Window(dt.date(2024, 1, 1), dt.date(2024, 3, 1))).collect()
    assert [(r["month"], r["approaches"], r["prev_approaches"], r["mom_pct"]) for r in rows] == [
        (1, 5, None, None),
        (2, 0, 5, -100.0),
    ]


def test_leaders_and_share_of_total(spark, named, fact):
    scored = risk.score_risk(named)
    row = reports.leaders(named, scored).first()
    assert (row["closest_name"], row["closest_lunar"], row["riskiest_name"], row["max_risk_score"]) == ("(R)", 0.9, "(R)", 100.0)
    shares = {r["size_band"]: tuple(r)[1:] for r in reports.hazard_share_of_total(marts.mart_hazard_summary(fact)).collect()}
    assert shares["3. 140-300 m"] == (100.0, 40.0, 50.0)
    assert math.isclose(sum(v[2] for v in shares.values()), 100.0)


def test_risk_bands(named):
    scored = risk.score_risk(named)
    bands = {r["approach_id"]: r["band_sort"] for r in risk.risk_band(scored).collect()}
    assert bands == {0: 1, 1: 3, 2: 4, 3: 1, 4: 2}
    labels = {r["band_sort"]: r["band_label"] for r in risk.risk_band(scored).collect()}
    assert len(set(labels.values())) == len(labels)
    counts = {r["band_sort"]: (r["approaches"], r["hazardous_count"]) for r in risk.risk_band_counts(scored).collect()}
    assert counts == {1: (2, 0), 2: (1, 0), 3: (1, 1), 4: (1, 1)}


def test_equal_scores_are_never_outliers(spark):
    scores = spark.createDataFrame([(i, 0.1 + 0.2) for i in range(162)], "approach_id bigint, anomaly_score double")
    assert anomaly.contamination_outliers(scores).where("iso_outlier").count() == 0


def test_exact_tail_of_separated_groups():
    assert stats._exact_u_sf(8, 1000, 8000) == pytest.approx(1 / math.comb(1008, 8), rel=1e-12)
    assert stats._exact_u_sf(2, 2, 4) == pytest.approx(1 / 6)


def test_equal_sizes_give_no_evidence(spark):
    rows = spark.createDataFrame([(5.0, i % 2 == 0) for i in range(30)], "est_diameter_mean_m double, is_potentially_hazardous boolean")
    assert stats.mann_whitney_u(rows).first()["p_value"] == 1.0


def test_object_dimension(spark):
    staged = spark.createDataFrame(
        [("7", "Beta", 18.5, 10.0, 30.0, 20.0, False, True, None), ("7", "BETA", 19.0, 12.0, 28.0, 20.5, True, False, "u"),
         ("8", None, None, None, None, None, False, False, None)],
        "neo_id string, name string, absolute_magnitude_h double, est_diameter_min_m double, est_diameter_max_m double,"
        " est_diameter_mean_m double, is_sentry_object boolean, is_potentially_hazardous boolean, nasa_jpl_url string",
    )
    found = {r["neo_id"]: r for r in star.dim_neo(staged).collect()}
    assert (found["7"]["name"], found["7"]["absolute_magnitude_h"], found["7"]["est_diameter_max_m"]) == ("BETA", 19.0, 30.0)
    assert found["7"]["is_sentry_object"] and found["7"]["is_potentially_hazardous"] and found["7"]["approach_count"] == 2
    assert found["8"]["name"] is None


def test_sizes_beyond_whole_numbers_have_a_bin(spark):
    sizes = spark.createDataFrame([(-1e12,), (-1e300,), (-10.0,), (1e300,), (999.9,), (None,)], "est_diameter_mean_m double")
    bins = [r[0] for r in sizes.select(marts.size_bin()).collect()]
    assert bins == [-2147483600, -2147483600, -50, 1000, 950, None]


def test_percentiles_without_scores(spark):
    nothing = spark.createDataFrame([(None,)], "risk_score double")
    assert [tuple(r) for r in risk.approx_risk_percentiles(nothing).collect()] == [(0.5, 0, None), (0.9, 0, None), (0.99, 0, None)]
