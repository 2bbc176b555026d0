"""Nearest neighbours and the clustering of values over them, against all pairs."""

import os

import numpy as np
import pytest

from gridstats.operators.nearest import nearest_neighbours
from gridstats.plans.severity import clustering_of_values, severity_clustering


def _nearest(ids, x, y, k):
    apart = (x[:, None] - x) ** 2 + (y[:, None] - y) ** 2
    out = set()
    for i in range(len(ids)):
        order = [j for j in np.lexsort((ids, apart[i])) if j != i][:k]
        out |= {(int(ids[i]), int(ids[j]), float(np.sqrt(apart[i, j]))) for j in order}
    return out


@pytest.mark.parametrize("direct", [10**9, 2000, 0, None])
def test_neighbours_equal_all_pairs(spark, direct):
    rng = np.random.default_rng(3)
    # A lattice with many ties, a dense place, a hot position and a few points far away.
    x = np.concatenate([rng.integers(0, 12, 150), rng.integers(5000, 5040, 150), [7000] * 60, [90000, 90001, -40000]]).astype(float)
    y = np.concatenate([rng.integers(0, 12, 150), rng.integers(5000, 5040, 150), [100] * 60, [3, 70000, 5]]).astype(float)
    ids = rng.permutation(len(x))
    points = spark.createDataFrame([(int(i), float(a), float(b)) for i, a, b in zip(ids, x, y)], "id long, x double, y double")
    got = [tuple(r) for r in nearest_neighbours(points, 4, direct=direct).collect()]
    assert len(got) == len(set(got)) and set(got) == _nearest(ids, x, y, 4)


def test_few_points_have_all_others_as_neighbours(spark):
    points = spark.createDataFrame([(1, 0.0, 0.0), (2, 0.0, 0.0), (3, 3.0, 4.0)], "id long, x double, y double")
    got = {tuple(r) for r in nearest_neighbours(points, 8, direct=0).collect()}
    assert got == {(1, 2, 0.0), (1, 3, 5.0), (2, 1, 0.0), (2, 3, 5.0), (3, 1, 5.0), (3, 2, 5.0)}
    assert nearest_neighbours(points.limit(0), 8).count() == 0
    row = clustering_of_values(points, points.selectExpr("id AS cell_id", "id AS value")).first()
    assert tuple(row) == (3, None, None, None, None, None, None)
