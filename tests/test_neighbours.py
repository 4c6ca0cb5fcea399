"""Neighbour distances against the full table of distances."""

import numpy as np
import pytest

from perigee.operators.anomaly import FEATURES
from perigee.operators.neighbours import distance_outliers, neighbour_distances

SCHEMA = "approach_id long, " + ", ".join(f"{f} double" for f in FEATURES)


def _expected(points, k):
    gaps = np.sqrt(((points[:, None] - points[None]) ** 2).sum(axis=2))
    np.fill_diagonal(gaps, np.inf)
    return np.sort(gaps, axis=1)[:, k - 1]


@pytest.mark.parametrize("places_per_cell", [20, 150, 2000])
def test_distances_and_outliers(spark, places_per_cell, monkeypatch):
    rnd = np.random.default_rng(places_per_cell)
    points = np.vstack([
        rnd.normal(size=(500, 3)),
        rnd.normal(size=(40, 3)) * 20,  # sparse surroundings
        np.repeat([[0.5, 0.5, 0.5]], 300, axis=0),  # one crowded place
        np.repeat([[9.0, 9.0, 9.0]], 4, axis=0),  # fewer than k at a far place
        np.column_stack([np.full(60, 3.0), np.full(60, -3.0), np.arange(60.0)]),  # equal in two measures, with ties
    ])
    monkeypatch.setattr("perigee.operators.neighbours.neighbour_distances",
                        lambda *given: neighbour_distances(*given, places_per_cell=places_per_cell))
    rows = [(i, *map(float, p)) for i, p in enumerate(points)] + [(-1, None, 0.0, 0.0)]
    got = {r[0]: r for r in distance_outliers(spark.createDataFrame(rows, SCHEMA)).collect()}
    want = _expected(points, 10)
    assert set(got) == set(range(len(points)))
    assert [got[i]["neighbour_distance"] for i in range(len(points))] == pytest.approx(list(want), abs=1e-9)
    assert [got[i]["is_outlier"] for i in range(len(points))] == list(want > np.quantile(want, 0.98))


@pytest.mark.parametrize("count", [0, 1, 10, 11])
def test_too_few_points(spark, count):
    got = distance_outliers(spark.createDataFrame([(i, float(i), 0.0, 0.0) for i in range(count)], SCHEMA)).collect()
    assert len(got) == count
    assert all((r["neighbour_distance"] is None) == (count < 11) for r in got)
    if count < 11:
        assert not any(r["is_outlier"] for r in got)
