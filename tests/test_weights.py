import math

import pytest

from gridstats.operators import weights as wt


def test_totals_count_an_edge_without_reverse(spark):
    w = spark.createDataFrame([(0, 1, 1.0), (1, 0, 1.0), (1, 2, 2.0)], "src long, dst long, weight double")
    r = wt.weight_totals(w).first()
    assert r.s0 == 4.0
    assert r.s1 == pytest.approx(0.5 * ((1 + 1) ** 2 * 2 + 2.0**2 * 2))
    assert r.s2 == pytest.approx((1 + 1) ** 2 + (1 + 1 + 2) ** 2 + 2.0**2)


def test_row_standardise(spark):
    w = spark.createDataFrame([(0, 1, 1.0), (0, 2, 1.0), (1, 0, 1.0)], "src long, dst long, weight double")
    got = sorted(wt.row_standardise(w).collect())
    assert got == [(0, 1, 0.5), (0, 2, 0.5), (1, 0, 1.0)]


def test_adjacency_to_edges(spark):
    rows = spark.createDataFrame([(0, [0.0, 2.0, -1.0, float("nan")]), (1, [3.0, 0.0, 0.0, 0.0])], "row int, values array<double>")
    assert sorted(wt.adjacency_to_edges(rows).collect()) == [(0, 1, 2.0), (1, 0, 3.0)]


def test_adjacency_keeps_positive_diagonal(spark):
    rows = spark.createDataFrame([(0, [1.5, 0.0])], "row int, values array<double>")
    assert wt.adjacency_to_edges(rows).collect() == [(0, 0, 1.5)]


def test_matrix_to_rows(spark):
    entries = spark.createDataFrame([(p, float(p + 1)) for p in range(6)], "position long, value double")
    got = sorted((r.row, r.values) for r in wt.matrix_to_rows(entries, 2).collect())
    assert got == [(0, [1.0, 3.0, 5.0]), (1, [2.0, 4.0, 6.0])]


def test_dense_rows_round_trip(spark):
    w = spark.createDataFrame([(0, 1, 1.0), (1, 0, 1.0), (2, 1, 0.5)], "src long, dst long, weight double")
    cells = spark.range(3).withColumnRenamed("id", "cell_id")
    dense = wt.dense_rows(w, cells, 3)
    back = sorted(wt.adjacency_to_edges(dense).collect())
    assert back == [(0, 1, 1.0), (1, 0, 1.0), (2, 1, 0.5)]


def test_bands_are_half_open_above(spark):
    pairs = spark.createDataFrame([(0, 1, 5.0), (0, 2, 5.0000001), (0, 3, 20.0), (0, 4, 20.5), (0, 5, 0.0)], "src long, dst long, distance_km double")
    got = {r.dst: r.band for r in wt.distance_bands(pairs).collect()}
    assert got == {1: "0-5", 2: "5-10", 3: "10-20"}


def test_edge_summary(spark):
    pairs = spark.createDataFrame([(0, 1, 1.0), (1, 0, 3.0)], "src long, dst long, distance_km double")
    r = wt.edge_summary(pairs).first()
    assert (r.pairs, r.mean_km, r.sum_sq_dev, r.var_km) == (2, 2.0, 2.0, 1.0)
    assert not math.isnan(r.var_km)
