"""Hot-spot trends and the first analysis's formulas, recomputed with NumPy."""

import os

import numpy as np
import pytest

from queries import query

from gridstats.plans.trends import mann_kendall


def _trend(z):
    s = sum(np.sign(b - a) for i, a in enumerate(z) for b in z[i + 1 :])
    spread = [k * (k - 1) * (2 * k + 5) for k in [len(z), *np.unique(z, return_counts=True)[1]]]
    variance = (spread[0] - sum(spread[1:])) / 18
    return (s - np.sign(s)) / variance**0.5 if variance else None


def test_trend_of_short_series(spark):
    series = {1: [1.0, 2.0, 3.0, 4.0], 2: [3.0, 1.0, 1.0, 0.0, 2.0], 3: [5.0, 5.0], 4: [7.0]}
    rows = [(k, t, v) for k, values in series.items() for t, v in enumerate(values)]
    got = {r.k: r.trend_z for r in mann_kendall(spark.createDataFrame(rows, "k int, t int, v double"), "k", "t", "v").collect()}
    assert got[1] == pytest.approx(5 / (156 / 18) ** 0.5) and got[3] is None and got[4] is None
    assert got[2] == pytest.approx(_trend(series[2]))


def test_emerging_hot_spots_equal_recomputation(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    daily = query("cell_daily_counts")(spark, folder).toPandas()
    entered = spark.read.parquet(f"{folder}/cards.parquet").selectExpr("min(createddatetime)", "max(createddatetime)").first()
    first, last = (t.year * 12 + t.month - 1 for t in entered)
    counts = np.zeros((last - first + 1, 100))
    for cell, day, n in daily[["cell_id", "day", "count"]].itertuples(index=False):
        if 0 <= (month := day.year * 12 + day.month - 1 - first) < len(counts):
            counts[month, cell] += n
    near = np.eye(100)
    for src, dst in query("cell_neighbours")(spark, folder).select("src", "dst").collect():
        near[src, dst] = 1
    counts = counts[counts.max(1) > counts.min(1)]
    k = near.sum(1)
    z = (counts @ near.T - counts.mean(1, keepdims=True) * k) / (counts.std(1, keepdims=True) * np.sqrt((100 * k - k * k) / 99))
    rows = query("emerging_hot_spots")(spark, folder).orderBy("cell_id").collect()
    assert [r.cell_id for r in rows] == list(range(100)) and {r.months for r in rows} == {len(z)}
    for r in rows:
        own = z[:, r.cell_id]
        assert r.hot_months == (own > 1.96).sum() and r.last_gi_star_z == pytest.approx(own[-1])
        assert r.trend_z == pytest.approx(_trend(own.round(9)))


def test_clustering_as_written_on_the_city_grid(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    rows = {r.grid: r for r in query("clustering_as_written")(spark, folder).collect()}
    assert rows["region"].k_pairs == 0 and rows["region"].morans_i_pairwise is None
    counts = query("points_in_cells_closed")(spark, folder).groupBy("cell_id").count().collect()
    x = dict(map(tuple, counts))
    at = {r.cell_id: (r.cx_as_written, r.cy_as_written) for r in query("cell_centres")(spark, folder).collect() if getattr(r, "grid", "city") == "city"}
    pairs = [tuple(r) for r in query("cell_neighbours_circle")(spark, folder).select("src", "dst").collect()]
    kept = [(x[a], x[b]) for a, b in pairs if a in x and b in x and np.hypot(*np.subtract(at[a], at[b])) * 111.139 <= 5]
    d = np.array(kept, float) - np.mean([a for a, _ in kept])
    city = rows["city"]
    assert (city.n, city.c_pairs, city.k_pairs) == (100, len(pairs), len(kept))
    assert city.morans_i_pairwise == pytest.approx(100 / len(pairs) * (d[:, 0] * d[:, 1]).sum() / (d[:, 0] ** 2).sum())
