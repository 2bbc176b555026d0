"""Density clusters against all distances."""

import os

import numpy as np
import pytest
from gridstats.operators.density import density_clusters


def _clusters(ids, x, y, km, least):
    near = np.sqrt((x[:, None] - x) ** 2 + (y[:, None] - y) ** 2) * 111.139 <= km
    core = near.sum(1) >= least
    name = np.where(core, ids, np.iinfo(np.int64).max)
    while True:
        new = np.where(core, np.where(near & core, name, np.iinfo(np.int64).max).min(1), name)
        if (new == name).all():
            break
        name = new
    joined = np.where(near & core, name, np.iinfo(np.int64).max).min(1)
    return {int(i): (bool(c), None if n == np.iinfo(np.int64).max else int(n)) for i, c, n in zip(ids, core, joined)}


def test_chains_borders_and_a_hot_place(spark):
    rng = np.random.default_rng(2)
    step = 0.9 / 111.139
    chain = [(0.3 + i * step, 0.5) for i in range(40)]
    hot = [(0.2 + rng.random() * 1e-4, 0.2) for _ in range(200)]
    spread = rng.uniform(0, 0.6, (300, 2)).tolist()
    xy = np.array(chain + hot + spread + chain[:3])
    ids = rng.permutation(len(xy)) + 10
    points = spark.createDataFrame([(int(i), float(a), float(b)) for i, (a, b) in zip(ids, xy)], "id long, x double, y double")
    got = {r.id: (r.core, r.cluster) for r in density_clusters(points, near_km=1.0, min_points=3).collect()}
    assert got == _clusters(ids, xy[:, 0], xy[:, 1], 1.0, 3)
    assert density_clusters(points.limit(0), near_km=1.0, min_points=3).isEmpty()
