"""The scan for outbreaks against all windows, and the lag model against plain least squares."""

import datetime as dt
import os

import numpy as np
import pytest

from gridstats.operators.outbreaks import outbreaks, shuffled_counts
from gridstats.operators.regression import spatial_lag_model
from gridstats.plans.severity import accident_lag_model


def _best(days, members, width):
    """Per zone the strongest window by trying all of them; ``days`` is a cells by days array of counts."""
    n, out = days.sum(), []
    for cell, zones in members.items():
        found = []
        for zone in zones:
            z = days[zone].sum(0)
            for length in range(1, width + 1):
                o = np.convolve(z, np.ones(length))[length - 1 : len(z)]
                e = z.sum() * np.convolve(days.sum(0), np.ones(length))[length - 1 : len(z)] / n
                with np.errstate(all="ignore"):
                    llr = o * np.log(o / e) + np.where(o < n, (n - o) * np.log((n - o) / (n - e)), 0)
                for start in np.flatnonzero(o > e):
                    found.append((-round(llr[start], 9), length, int(start), len(zone), int(o[start]), e[start]))
        out.append((cell, min(found, default=None)))
    return dict(out)


def test_a_planted_outbreak_stands_out(spark):
    rng = np.random.default_rng(2)
    # Made-up incidents: 600 at random, 25 in one cell within three days.
    rows = [(int(c), int(t)) for c, t in zip(rng.integers(0, 9, 600), rng.integers(0, 200, 600))] + [(4, 100 + i % 3) for i in range(25)]
    cell, day = (np.array(c) for c in zip(*rows))
    arranged = [(0, int(c), int(t)) for c, t in rows] + [(r, int(c), int(t)) for r in range(1, 20) for c, t in zip(cell, rng.permutation(day))]
    cells = spark.range(9).withColumnRenamed("id", "cell_id")
    found = outbreaks(spark.createDataFrame(arranged, "run int, cell_id long, t int"), cells, spark.createDataFrame([(0, 1), (1, 0)], "src long, dst long")).collect()
    top = max(found, key=lambda r: r.llr)
    assert (top.cell_id, top.zone_cells, top.p_value) == (4, 1, 0.05) and top.observed >= 25
    assert str(top.start_day) <= "1970-04-11" and str(top.end_day) >= "1970-04-13"
    none = outbreaks(spark.createDataFrame([], "run int, cell_id long, t int"), cells, spark.createDataFrame([], "src long, dst long"))
    assert {(r.llr, r.p_value, r.observed) for r in none.collect()} == {(0.0, 1.0, None)}


def test_shuffled_days_keep_the_totals_of_cells_and_days(spark):
    rng = np.random.default_rng(5)
    # Made-up incidents, half of them in one cell.
    rows = [(int(c), int(t)) for c, t in zip(rng.integers(0, 8, 4000) // 4 * rng.integers(1, 4, 4000), rng.integers(0, 30, 4000))]
    placed = spark.createDataFrame(rows, "cell_id long, t int")
    got = shuffled_counts(placed, 40).toPandas()
    tables = got.pivot_table(index=["run", "cell_id"], columns="t", values="n", fill_value=0)
    real = tables.loc[0]
    assert len(got) == len(got.drop_duplicates(["run", "cell_id", "t"])) and real.to_numpy().sum() == 4000
    for run in range(1, 41):
        dealt = tables.loc[run]
        assert (dealt.sum(axis=1) == real.sum(axis=1)).all() and (dealt.sum() == real.sum()).all() and not dealt.equals(real)
    # Each count is hypergeometric; the mean of 40 lies within five standard errors.
    share, on_day = real.sum(axis=1).to_numpy()[:, None] / 4000, real.sum().to_numpy()
    mean = np.mean([tables.loc[run].to_numpy() for run in range(1, 41)], axis=0)
    assert (abs(mean - share * on_day) <= 5 * np.sqrt(share * (1 - share) * on_day / 40)).all()
    assert shuffled_counts(placed.limit(0), 3).isEmpty()


def test_a_row_can_stand_for_many_incidents(spark):
    # Made-up counts: a million incidents a day in two cells, and half as many again on one day in one of them.
    counts = [(0, c, t, 1_500_000 if (c, t) == (1, 7) else 1_000_000) for c in (0, 1) for t in range(20)]
    cells = spark.range(2).withColumnRenamed("id", "cell_id")
    none = spark.createDataFrame([], "src long, dst long")
    found = outbreaks(spark.createDataFrame(counts, "run int, cell_id long, t int, n long"), cells, none, held="n").collect()
    top = max(found, key=lambda r: r.llr)
    assert (top.cell_id, str(top.start_day), str(top.end_day), top.observed) == (1, "1970-01-08", "1970-01-08", 1_500_000)


def _two_stages(w, y, x):
    one = np.ones(len(y))
    z = np.column_stack([one, x, w @ x, w @ w @ x])
    fit = z @ np.linalg.lstsq(z, w @ y, rcond=None)[0]
    m = np.column_stack([fit, one, x])
    b = np.linalg.lstsq(m, y, rcond=None)[0]
    s2 = ((y - np.column_stack([w @ y, one, x]) @ b) ** 2).mean()
    return b, np.sqrt(s2 * np.diag(np.linalg.inv(m.T @ m)))


def test_lag_model_recovers_its_coefficients(spark):
    side, rng = 40, np.random.default_rng(1)
    n = side * side
    pairs = [(i * side + j, a * side + b) for i in range(side) for j in range(side) for a, b in ((i + 1, j), (i - 1, j), (i, j + 1), (i, j - 1)) if 0 <= a < side and 0 <= b < side]
    w = np.zeros((n, n))
    w[tuple(np.array(pairs).T)] = 1
    w /= w.sum(1, keepdims=True)
    x = rng.normal(3, 2, n)
    y = np.linalg.solve(np.eye(n) - 0.5 * w, 2 + 1.5 * x + rng.normal(0, 0.5, n))
    values = spark.createDataFrame([(i, float(a), float(b), 0.0) for i, (a, b) in enumerate(zip(y, x))], "cell_id long, y double, x double, zero double")
    weights = spark.createDataFrame(pairs, "src long, dst long")
    got = spatial_lag_model(values, weights, "y", ["x"]).collect()
    b, error = _two_stages(w, y, x)
    assert [r.term for r in got] == ["rho", "intercept", "x"]
    assert [r.estimate for r in got] == pytest.approx(b, rel=1e-6) and [r.std_error for r in got] == pytest.approx(error, rel=1e-6)
    assert [r.estimate for r in got] == pytest.approx([0.5, 2, 1.5], rel=0.1)
    assert {tuple(r)[1:] for r in spatial_lag_model(values, weights, "y", ["zero"]).collect()} == {(None, None, None)}


def test_lag_model_of_accidents_has_all_terms(spark, data_dir):
    rows = accident_lag_model(spark, os.path.join(data_dir, "sf0.001")).collect()
    assert [r.term for r in rows] == ["rho", "intercept", "criminals"] and all(r.std_error > 0 for r in rows)
