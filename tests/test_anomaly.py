"""The isolation forest finds planted outliers, whatever the partitioning."""

import random

import pytest

from perigee.operators import anomaly


def _features(spark, parts):
    rnd = random.Random(11)
    rows = [(i, rnd.gauss(0, 1), rnd.gauss(0, 1), rnd.gauss(0, 1)) for i in range(3000)]
    planted = [(100000 + k, 8.0 + k, -9.0, 7.5) for k in range(5)]
    df = spark.createDataFrame(rows + planted, "approach_id bigint, z_log_diameter double, z_log_miss_lunar double,"
                                               " z_velocity double")
    return df.repartition(parts)


@pytest.mark.parametrize("parts", [2, 5])
def test_planted_outliers_score_highest(spark, parts):
    scores = anomaly.isolation_forest_score(_features(spark, parts), n_trees=50)
    top = [r["approach_id"] for r in scores.orderBy("anomaly_score", ascending=False).limit(5).collect()]
    assert sorted(top) == [100000 + k for k in range(5)]
    values = [r["anomaly_score"] for r in scores.collect()]
    assert all(0.0 < v <= 1.0 for v in values)


def test_scores_do_not_depend_on_partitioning(spark):
    a = {r[0]: r[1] for r in anomaly.isolation_forest_score(_features(spark, 2), n_trees=20).collect()}
    b = {r[0]: r[1] for r in anomaly.isolation_forest_score(_features(spark, 7), n_trees=20).collect()}
    assert a == pytest.approx(b)


def test_contamination_share(spark):
    scores = anomaly.isolation_forest_score(_features(spark, 3), n_trees=30)
    flagged = anomaly.contamination_outliers(scores, 0.02).where("iso_outlier").count()
    assert abs(flagged - 0.02 * 3005) <= 2


def test_standardize_uses_population_deviation(spark):
    df = spark.createDataFrame(
        [(1, 10.0, 0.9, 1.0), (2, 1000.0, 9.9, 3.0), (3, 0.0, 0.9, 5.0)],
        "approach_id bigint, est_diameter_mean_m double, miss_distance_lunar double, relative_velocity_kmh double",
    )
    z = {r["approach_id"]: r for r in anomaly.standardize_features(df).collect()}
    assert z[1]["z_log_diameter"] == pytest.approx(-1.0)
    assert z[2]["z_log_diameter"] == pytest.approx(1.0)
    assert z[3]["z_log_diameter"] is None
    assert z[1]["z_velocity"] == pytest.approx(-1.224744871)


def test_smallest_hashes_keeps_the_exact_bottom_k(spark):
    from pyspark.sql import functions as F

    df = spark.range(20000).withColumnRenamed("id", "approach_id").withColumn("_h", F.xxhash64(F.lit(7), "approach_id"))
    kept = anomaly.smallest_hashes(df, "_h", 500, 20000)
    assert kept.count() < 20000
    bottom = [r[0] for r in df.orderBy("_h").limit(500).select("approach_id").collect()]
    assert [r[0] for r in kept.orderBy("_h").limit(500).select("approach_id").collect()] == bottom
