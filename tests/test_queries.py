"""Every query with result SQL equals that SQL run by DuckDB over the same tables."""

import os

import pytest

from compare import assert_same, run_sql
from queries import ORDERED, query

from gridstats.plans.expected_sql import QUERIES

# DuckDB needs long for this one on the fine grid; it runs on the smallest tables only.
HEAVY = {"incident_clustering"}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_sql_smallest(spark, data_dir, name):
    folder = os.path.join(data_dir, "sf0.001")
    got = query(name)(spark, folder).toPandas()
    assert_same(got, run_sql(folder, QUERIES[name]), ordered=name in ORDERED)


@pytest.mark.parametrize("name", sorted(set(QUERIES) - HEAVY))
def test_query_matches_sql_odd_rows(spark, data_dir, name):
    folder = os.path.join(data_dir, "odd")
    if not os.path.exists(folder):
        pytest.skip("no odd tables")
    got = query(name)(spark, folder).toPandas()
    assert_same(got, run_sql(folder, QUERIES[name]), ordered=name in ORDERED)


def test_flagship_has_stable_schema(spark, data_dir):
    df = query("morans_i")(spark, os.path.join(data_dir, "sf0.001"))
    assert [f.name for f in df.schema.fields] == ["n", "s0", "morans_i", "expected_i"]
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["bigint", "double", "double", "double"]


def test_forecast_covers_history_and_horizon(spark, data_dir):
    df = query("daily_counts_forecast")(spark, os.path.join(data_dir, "sf0.001")).toPandas()
    hist = df[df.kind == "history"]
    fut = df[df.kind == "forecast"]
    assert len(fut) == 28 and fut["count"].isna().all()
    assert hist["count"].notna().all() and (df.lower <= df.fitted).all() and (df.fitted <= df.upper).all()
    assert abs(hist.fitted.mean() - hist["count"].mean()) < 1e-6


def test_permutation_test_on_city_grid(spark, data_dir):
    row = query("morans_permutation_test")(spark, os.path.join(data_dir, "sf0.001")).first()
    mi = query("morans_i")(spark, os.path.join(data_dir, "sf0.001")).first().morans_i
    assert row.morans_i == pytest.approx(mi, rel=1e-6)
    assert row.permutations == 999 and 0.001 <= row.p_value <= 1


def test_permutation_p_value_near_exact_tail(spark, data_dir):
    import numpy as np

    folder = os.path.join(data_dir, "sf0.001")
    row = query("morans_permutation_test")(spark, folder).first()
    counts = query("cell_counts")(spark, folder).toPandas().sort_values("cell_id")["count"].to_numpy(float)
    pairs = query("cell_neighbours")(spark, folder).toPandas()
    w = np.zeros((100, 100))
    w[pairs.src.to_numpy(), pairs.dst.to_numpy()] = 1.0
    rng = np.random.default_rng(7)
    perms = np.array([rng.permutation(counts) for _ in range(20000)])
    z = perms - counts.mean()
    stat = 100 / w.sum() * np.einsum("ij,jk,ik->i", z, w, z) / (z * z).sum(axis=1)
    share = (stat >= row.morans_i - 1e-12).mean()
    assert abs(row.p_value - (1 + 999 * share) / 1000) <= 0.03


def test_report_rerun_replaces_output(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    first = query("clustering_report")(spark, folder).count()
    second = query("clustering_report")(spark, folder)
    assert first == second.count() == 9
    assert sorted(r.grid for r in second.select("grid").distinct().collect()) == ["city", "fine", "region"]
