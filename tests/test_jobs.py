"""Jobs over a landing folder: merge law, exports, quality and sketches."""

import os

import pytest
from pyspark.sql import functions as F

from perigee.operators import marts, quality, risk
from perigee.plans import jobs, landing, sinks


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("cutoff", ["2024-07-01 02:00:00", "2024-07-01 12:00:00", "2024-08-10 00:00:00"])
def test_merge_equals_staging_everything(spark, folder, cutoff):
    assert _rows(jobs.merge_staged(spark, folder, cutoff)) == _rows(landing.clean_approaches(spark, folder))


def test_staging_twice_gives_the_same_table(spark, folder):
    first = jobs.stage_feed(spark, folder).first()
    staged_once = _rows(jobs.staged_landing(spark, folder).staged)
    second = jobs.stage_feed(spark, folder).first()
    assert first == second
    assert _rows(jobs.staged_landing(spark, folder).staged) == staged_once
    assert first["rows_raw"] - first["rows_clean"] == first["rows_removed"]


def test_readers_keep_the_finished_version(spark, tmp_path):
    root = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        sinks.read_written(spark, root, "numbers")
    open_read = sinks.write_table(spark.range(10), root, "numbers")
    broken = spark.range(0, 1000, 1, 4).withColumn("id", F.when(F.col("id") == 999, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).cast("long"))
    with pytest.raises(Exception, match="stopped"):
        sinks.write_table(broken, root, "numbers")
    sinks.write_part(spark.range(500), root, "numbers")
    assert sinks.read_written(spark, root, "numbers").count() == 10
    sinks.write_table(spark.range(20), root, "numbers")
    assert sinks.read_written(spark, root, "numbers").count() == 20 and open_read.count() == 10


def test_staging_again_after_a_stop_leaves_the_same_rows(spark, folder):
    rows = jobs.stage_feed_rerun(spark, folder)
    copies = rows.select("copies_first", "copies_again", "copies_recovered").distinct().collect()
    assert [tuple(r) for r in copies] == [(1, 1, 1)]
    assert _rows(rows.drop("copies_first", "copies_again", "copies_recovered")) == _rows(landing.clean_approaches(spark, folder))


def test_marts_follow_the_landing(spark, folder, tmp_path):
    pages = spark.read.parquet(f"{folder}/feed_pages.parquet")
    week = F.col("start_date") == "2024-03-04"
    pages.where(~week).write.parquet(f"{tmp_path}/feed_pages.parquet")
    before = landing.mart_hazard_summary(spark, str(tmp_path))
    assert _rows(landing.mart_hazard_summary(spark, str(tmp_path))) == _rows(before)
    pages.where(week).write.mode("append").parquet(f"{tmp_path}/feed_pages.parquet")
    after = _rows(landing.mart_hazard_summary(spark, str(tmp_path)))
    assert after == _rows(landing.mart_hazard_summary(spark, folder)) != _rows(before)


def test_csv_only_within_the_limit(spark, tmp_path):
    df = spark.createDataFrame([(i, f' text "{i}" ') for i in range(5)], "id int, label string")
    folder = str(tmp_path / "export")
    assert sinks.export_table(df, folder, "at_limit", 5) == (5, ["parquet", "csv"])
    assert sinks.export_table(df, folder, "over_limit", 4) == (5, ["parquet"])
    csv_dir = tmp_path / "export" / "csv" / "at_limit"
    text = "".join(p.read_text() for p in csv_dir.glob("*.csv"))
    assert text.splitlines()[0] == "id,label"
    assert '" text ""0"" "' in text
    assert not (tmp_path / "export" / "csv" / "over_limit").exists()


def test_contract_fails_on_bad_diameters_and_report_does_not_raise(spark, folder):
    staged = landing.clean_approaches(spark, folder)
    clean = staged.where("est_diameter_min_m > 0 AND est_diameter_max_m > 0 AND name IS NOT NULL"
                         " AND (absolute_magnitude_h IS NULL OR absolute_magnitude_h BETWEEN 5 AND 40)")
    assert quality.contract_violations(clean).count() == 0
    assert [tuple(r) for r in quality.quality_report(quality.contract_violations(clean)).collect()] == [("pass", None, 0)]
    bad = clean.withColumn("est_diameter_mean_m", F.lit(-1.0))
    report = {r["check"]: r["failures"] for r in quality.quality_report(quality.contract_violations(bad)).collect()}
    assert report == {"greater_than(0)": clean.count()}


def test_daily_distinct_estimate_within_bounds(spark, data_root):
    land = landing.Landing(spark, os.path.join(data_root, "sf0.01"))
    est = marts.approx_daily_distinct_objects(land.fact)
    exact = land.fact.groupBy(F.col("close_approach_date").alias("date")).agg(F.count_distinct("neo_id").alias("n"))
    rows = est.join(exact, "date").collect()
    errors = [abs(r["distinct_neos_est"] - r["n"]) / r["n"] for r in rows]
    assert max(errors) <= 0.05 and sum(errors) / len(errors) <= 0.02
    assert all(r["distinct_neos_est"] <= r["approaches"] for r in rows)


def test_daily_median_estimate_rank_error(spark, data_root):
    land = landing.Landing(spark, os.path.join(data_root, "sf0.01"))
    est = {r["date"]: (r["approaches"], r["median_diameter_est"]) for r in marts.approx_daily_median_diameter(land.fact).collect()}
    values = {}
    for r in land.fact.select("close_approach_date", "est_diameter_mean_m").collect():
        values.setdefault(r[0], []).append(r[1])
    for day, (n, v) in est.items():
        vals = values[day]
        assert v in vals
        assert sum(x < v for x in vals) <= n / 2 + 0.01 * n
        assert sum(x > v for x in vals) <= n / 2 + 0.01 * n


def test_risk_percentile_estimates(spark, folder):
    land = landing.Landing(spark, folder)
    scores = [r[0] for r in land.risk.where("risk_score IS NOT NULL").select("risk_score").collect()]
    n = len(scores)
    for r in risk.approx_risk_percentiles(land.risk).collect():
        p, v = r["percentile"], r["value_est"]
        assert r["n"] == n and v in scores
        assert sum(x < v for x in scores) <= p * n + 0.005 * n
        assert sum(x > v for x in scores) <= (1 - p) * n + 0.005 * n


def test_full_run_writes_every_table(spark, folder):
    counts = {r["table_name"]: r["rows"] for r in jobs.run_all(spark, folder).collect()}
    assert set(counts) == {"stg_approaches", *jobs.EXPORTED_TABLES}
    assert counts["stg_approaches"] == landing.clean_approaches(spark, folder).count()
    assert counts["fact_close_approach"] == counts["stg_approaches"]
    assert counts["dim_date"] == 182
    assert counts["mart_hazard_stats"] == 4
    assert counts["mart_risk_ranking"] == min(100, counts["mart_close_approach_risk"])
    root = spark.conf.get("spark.perigee.output.dir")
    written = {name: sinks.read_written(spark, root, name) for name in jobs.EXPORTED_TABLES}
    manifest = {r["table_name"]: r for r in jobs.export_tables(spark, folder, 182, frames=written).collect()}
    assert manifest["dim_date"]["formats"] == ["parquet", "csv"]
    assert manifest["fact_close_approach"]["formats"] == ["parquet"]
    assert manifest["fact_close_approach"]["columns"][0] == "approach_id"
    assert {n: r["rows"] for n, r in manifest.items()} == {n: counts[n] for n in jobs.EXPORTED_TABLES}
