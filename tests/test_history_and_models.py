"""Revision history, the weight sweep, the hazard model and ranks over frequent values."""

import datetime as dt
import math
import random

import numpy as np
import pytest

from perigee.operators.hazard_model import hazard_model
from perigee.operators.history import MEASURES, approach_history
from perigee.operators.ranking import exact_median
from perigee.operators.stats import mann_whitney_u
from perigee.operators.weight_sweep import FACTORS, risk_weight_sweep, weightings


def _at(hour):
    return dt.datetime(2024, 7, 1, hour)


def test_history_starts_a_version_at_each_change(spark):
    def row(hour, page, speed, magnitude=20.0, neo="7", when="2024-Mar-05 17:41", pos=0):
        return (neo, when, _at(hour), page, 0, 0, pos, dt.date(2024, 3, 5), magnitude, 90.0, False, speed, 5e6, 13.0)

    rows = [
        row(1, 1, 10.0), row(1, 1, 10.0),  # landed twice
        row(2, 2, 10.0),  # unchanged
        row(3, 3, 12.0), row(3, 3, 11.0, pos=1),  # the later entry counts
        row(4, 4, 10.0),  # back to an earlier state
        row(5, 5, 10.0, None), row(6, 6, 10.0, None),
        row(1, 1, 3.0, neo="8"), row(1, 1, 3.0, neo=None), row(1, 1, 3.0, when=None),
    ]
    schema = (
        "neo_id string, approach_datetime string, fetched_at timestamp, page_id long, day_pos int, listing_pos int, approach_pos int,"
        " close_approach_date date, absolute_magnitude_h double, est_diameter_mean_m double, is_potentially_hazardous boolean,"
        " relative_velocity_kmh double, miss_distance_km double, miss_distance_lunar double"
    )
    out = approach_history(spark.createDataFrame(rows, schema))
    assert out.columns == ["neo_id", "approach_datetime", "version_no", "valid_from", "valid_to", *MEASURES]
    got = [tuple(r) for r in out.orderBy("neo_id", "version_no").select(
        "neo_id", "version_no", "valid_from", "valid_to", "relative_velocity_kmh", "absolute_magnitude_h").collect()]
    assert got == [
        ("7", 1, _at(1), _at(3), 10.0, 20.0),
        ("7", 2, _at(3), _at(4), 11.0, 20.0),
        ("7", 3, _at(4), _at(5), 10.0, 20.0),
        ("7", 4, _at(5), None, 10.0, None),
        ("8", 1, _at(1), None, 3.0, 20.0),
    ]


@pytest.mark.parametrize("count", [3, 240])
def test_weight_sweep_matches_ranking_every_weighting(spark, count):
    rnd = random.Random(count)
    rows = [
        (i, str(i % 9), f"({i % 9})", *(None if rnd.random() < 0.03 else rnd.choice([0.0, 0.5, round(rnd.random(), 2)]) for _ in FACTORS))
        for i in range(count)
    ]
    table = spark.createDataFrame(rows, "approach_id long, neo_id string, name string, " + ", ".join(f"{f} double" for f in FACTORS))
    ranks = {}
    assert len(weightings()) == 286
    for w in weightings():
        def score(row, w=w):
            if None in row[3:]:
                return -math.inf
            return round(float(np.rint((w[0] * row[3] + w[1] * row[4] + w[2] * row[5] + w[3] * row[6]) * 100 * 100)))
        for place, row in enumerate(sorted(rows, key=lambda r: (-score(r), r[0]))[:7], 1):
            ranks.setdefault(row[0], []).append(place)
    got = {r[0]: tuple(r[3:]) for r in risk_weight_sweep(table.repartition(5), 7).collect()}
    assert got == {i: (len(p), min(p), max(p)) for i, p in ranks.items()}


def _model(spark, rows):
    schema = "approach_id long, is_potentially_hazardous boolean, z_log_diameter double, z_log_miss_lunar double, z_velocity double"
    return {r["term"]: r for r in hazard_model(spark.createDataFrame(rows, schema)).collect()}


def test_hazard_model_solves_the_likelihood_equations(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(400):
        z = [rnd.gauss(0, 1) for _ in range(3)]
        rows.append((i, rnd.random() < 1 / (1 + math.exp(1.5 - 1.2 * z[0] + 0.4 * z[1])), *z))
    got = _model(spark, rows + [(400, True, None, 0.0, 0.0)])
    terms = ["intercept", "z_log_diameter", "z_log_miss_lunar", "z_velocity"]
    x = np.array([[1.0, *r[2:]] for r in rows])
    p = 1 / (1 + np.exp(-x @ np.array([got[t]["coefficient"] for t in terms])))
    assert np.abs(x.T @ (np.array([r[1] for r in rows]) - p)).max() < 1e-8
    errors = np.sqrt(np.diag(np.linalg.inv((x * (p * (1 - p))[:, None]).T @ x)))
    assert [got[t]["std_error"] for t in terms] == pytest.approx(errors.tolist())
    assert got["z_velocity"]["odds_ratio"] == pytest.approx(math.exp(got["z_velocity"]["coefficient"]))
    assert {r["n"] for r in got.values()} == {400}


@pytest.mark.parametrize("case", ["constant", "dependent", "separated", "partly separated", "empty"])
def test_hazard_model_without_a_single_maximum_is_null(spark, case):
    rnd = random.Random(4)
    rows = []
    for i in range(0 if case == "empty" else 60):
        a, b, c = (rnd.gauss(0, 1) for _ in range(3))
        flag = rnd.random() < 0.5
        if case == "constant":
            flag = True
        elif case == "dependent":
            c = a - b
        elif case == "separated":
            flag = a > 0
        elif case == "partly separated":
            a = max(a, 0.0)
            flag = flag or a > 0
        rows.append((i, flag, a, b, c))
    got = _model(spark, rows)
    assert len(got) == 4
    assert all((r["coefficient"], r["std_error"], r["odds_ratio"], r["n"]) == (None, None, None, len(rows)) for r in got.values())


def test_ranks_with_one_value_in_most_rows(spark):
    rows = [(i % 10 == 0, 50.0 if i % 10 else float(i + 1)) for i in range(400)]
    table = spark.createDataFrame(rows, "is_potentially_hazardous boolean, est_diameter_mean_m double")
    assert [tuple(r) for r in exact_median(table, "est_diameter_mean_m").collect()] == [(400, 50.0)]
    few, many = [v for h, v in rows if h], [v for h, v in rows if not h]
    assert mann_whitney_u(table).first()["u"] == sum((a > b) + (a == b) / 2 for a in few for b in many)
