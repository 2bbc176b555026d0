"""Statistics against known answers and their laws."""

import math

import pytest
from pyspark.sql import functions as F

from gridstats.operators import stats


def _weights(spark, nr, nc, queen=False):
    out = []
    for r in range(nr):
        for c in range(nc):
            for dr in (-1, 0, 1):
                for dc in (-1, 0, 1):
                    if (dr, dc) == (0, 0) or (not queen and dr and dc):
                        continue
                    rr, cc = r + dr, c + dc
                    if 0 <= rr < nr and 0 <= cc < nc:
                        out.append((r * nc + c, rr * nc + cc, 1.0))
    return spark.createDataFrame(out, "src long, dst long, weight double")


def _values(spark, xs):
    return spark.createDataFrame([(i, float(x)) for i, x in enumerate(xs)], "cell_id long, value double")


def _size(spark, n):
    return spark.range(1).select(F.lit(n).cast("bigint").alias("n"))


def _global(spark, xs, w, n=None):
    return stats.global_statistics(_values(spark, xs), w, _size(spark, n or len(xs))).first()


GRADIENT = list(range(1, 10))
SPARSE = [9, 7, 0, 6, 3, 0, 1, 0, 0]


@pytest.mark.parametrize(
    "xs,queen,s0,i,var_i,c,g,",
    [
        (GRADIENT, False, 24, 0.5, 0.0596875, 0.333333, 0.390805),
        (GRADIENT, True, 40, 0.3, 0.017375, 0.466667, 0.620690),
        (SPARSE, False, 24, 0.424009, 0.059102, 0.432819, 0.648),
    ],
)
def test_known_answers(spark, xs, queen, s0, i, var_i, c, g):
    r = _global(spark, xs, _weights(spark, 3, 3, queen))
    assert r.s0 == s0
    for got, want in ((r.morans_i, i), (r.variance_i, var_i), (r.gearys_c, c), (r.getis_g, g)):
        assert got == pytest.approx(want, abs=1e-6)


def test_checkerboard(spark):
    xs = [(r + c) % 2 for r in range(4) for c in range(4)]
    r = _global(spark, xs, _weights(spark, 4, 4))
    assert (r.s0, r.morans_i, r.gearys_c, r.getis_g) == (48, pytest.approx(-1), pytest.approx(1.875), 0.0)
    assert r.variance_i == pytest.approx(0.037151, abs=1e-6)


def test_local_gradient_rook(spark):
    w = _weights(spark, 3, 3)
    v = _values(spark, GRADIENT)
    out = stats.local_getis_ord(v, w, v.select("cell_id"), _size(spark, 9)).orderBy("cell_id").collect()
    star = [-2.065591, -2.204541, -1.032796, -0.734847, 0, 0.734847, 1.032796, 2.204541, 2.065591]
    gi = [-1.666667, -1.949359, -0.724931, -0.598062, 0, 0.598062, 0.724931, 1.949359, 1.666667]
    assert [r.gi_star_z for r in out] == pytest.approx(star, abs=1e-6)
    assert [r.gi_z for r in out] == pytest.approx(gi, abs=1e-6)


def test_local_queen_centre_is_null(spark):
    w = _weights(spark, 3, 3, queen=True)
    v = _values(spark, GRADIENT)
    centre = stats.local_getis_ord(v, w, v.select("cell_id"), _size(spark, 9)).where("cell_id = 4").first()
    assert centre.gi_z is None and centre.gi_star_z is None


def test_affine_invariance(spark):
    w = _weights(spark, 4, 5, queen=True)
    xs = [3, 1, 4, 1, 5, 9, 2, 6, 5, 3, 5, 8, 9, 7, 9, 3, 2, 3, 8, 4]
    a = _global(spark, xs, w)
    b = _global(spark, [-2.5 * x + 7 for x in xs], w)
    assert b.morans_i == pytest.approx(a.morans_i, rel=1e-9)
    assert b.gearys_c == pytest.approx(a.gearys_c, rel=1e-9)
    assert b.morans_z == pytest.approx(a.morans_z, rel=1e-9)


def test_constant_values_are_null(spark):
    r = _global(spark, [2] * 9, _weights(spark, 3, 3))
    assert r.morans_i is None and r.gearys_c is None and r.morans_z is None and r.gearys_z is None


def test_fewer_than_four_cells(spark):
    w = spark.createDataFrame([(0, 1, 1.0), (1, 0, 1.0), (1, 2, 1.0), (2, 1, 1.0)], "src long, dst long, weight double")
    r = _global(spark, [1, 2, 4], w)
    assert r.morans_i is not None and r.variance_i is None and r.morans_z is None and r.variance_g is None


def test_no_pairs_gives_null(spark):
    w = spark.createDataFrame([], "src long, dst long, weight double")
    r = _global(spark, [1, 5, 2, 8, 3], w)
    assert r.s0 == 0 and r.morans_i is None and r.morans_z is None and r.gearys_c is None


def test_sparse_values_equal_dense(spark):
    w = _weights(spark, 3, 3)
    sparse = spark.createDataFrame([(i, float(x)) for i, x in enumerate(SPARSE) if x], "cell_id long, value double")
    a = stats.global_statistics(sparse, w, _size(spark, 9)).first()
    b = _global(spark, SPARSE, w)
    for col in ("morans_i", "variance_i", "gearys_c", "variance_c", "getis_g", "variance_g", "sum_z4"):
        assert getattr(a, col) == pytest.approx(getattr(b, col), rel=1e-12)


def test_isolated_cell_counts_in_n_and_mean(spark):
    w = _weights(spark, 3, 3).where("src <> 8 AND dst <> 8")
    r = _global(spark, GRADIENT, w)
    mean = 5.0
    z = [x - mean for x in GRADIENT]
    num = sum(z[s] * z[d] for s, d in [(row.src, row.dst) for row in w.collect()])
    want = 9 / w.count() * num / sum(v * v for v in z)
    assert r.morans_i == pytest.approx(want, rel=1e-12)


def test_groups_equal_separate_runs(spark):
    w = _weights(spark, 3, 3)
    rows = [("a", i, float(x)) for i, x in enumerate(GRADIENT)] + [("b", i, float(x)) for i, x in enumerate(SPARSE) if x]
    vals = spark.createDataFrame(rows, "g string, cell_id long, value double")
    groups = spark.createDataFrame([("a", 9), ("b", 9)], "g string, n long")
    out = {r.g: r for r in stats.global_statistics(vals, w, groups, value_keys=["g"]).collect()}
    assert out["a"].morans_i == pytest.approx(0.5)
    assert out["b"].morans_i == pytest.approx(0.424009, abs=1e-6)


def test_pairwise_formula(spark):
    w = _weights(spark, 3, 3).withColumn("kept", F.lit(True))
    v = _values(spark, SPARSE)
    r = stats.morans_i_pairwise(v, w, _size(spark, 9)).first()
    assert r.morans_i_pairwise == pytest.approx(-0.005435, abs=1e-6)
    cb = _values(spark, [(a + b) % 2 for a in range(4) for b in range(4)])
    assert stats.morans_i_pairwise(cb, _weights(spark, 4, 4).withColumn("kept", F.lit(True)), _size(spark, 16)).first().morans_i_pairwise is None


def test_permutation_p_value(spark):
    w = _weights(spark, 4, 4)
    v = _values(spark, list(range(16)))
    observed = stats.global_statistics(v, w, _size(spark, 16))
    r = stats.permutation_morans(v, w, observed, permutations=199, seed=1).first()
    assert r.permutations == 199 and 0.005 <= r.p_value <= 0.02
    assert not math.isnan(r.morans_i)


def test_symmetric_plan_equals_general(spark):
    w = _weights(spark, 4, 5, queen=True)
    xs = [3, 1, 4, 1, 5, 9, 2, 6, 5, 3, 5, 8, 9, 7, 9, 3, 2, 3, 8, 4]
    a = stats.global_statistics(_values(spark, xs), w, _size(spark, 20)).first()
    b = stats.global_statistics(_values(spark, xs), w, _size(spark, 20), symmetric=True).first()
    for col in ("s0", "s1", "s2", "morans_i", "variance_i", "gearys_c", "variance_c", "getis_g", "variance_g"):
        assert getattr(b, col) == pytest.approx(getattr(a, col), rel=1e-12)


def test_local_morans_moments_by_enumeration(spark):
    import itertools

    import numpy as np

    xs = np.array(SPARSE, dtype=float)
    w_rows = _weights(spark, 3, 3).collect()
    W = np.zeros((9, 9))
    for r in w_rows:
        W[r.src, r.dst] = r.weight
    perms = np.array(list(itertools.permutations(range(9))))
    vals = xs[perms]
    z = vals - vals.mean(axis=1, keepdims=True)
    m2 = (z * z).mean(axis=1, keepdims=True)
    local = z / m2 * (z @ W.T)
    v = _values(spark, SPARSE)
    got = stats.local_morans(v, _weights(spark, 3, 3), v.select("cell_id"), _size(spark, 9)).orderBy("cell_id").collect()
    z0 = xs - xs.mean()
    want = z0 / (z0 * z0).mean() * (W @ z0)
    assert [r.local_i for r in got] == pytest.approx(list(want), rel=1e-9)
    assert [r.expected_i for r in got] == pytest.approx(list(local.mean(axis=0)), rel=1e-9, abs=1e-12)
    assert [r.variance_i for r in got] == pytest.approx(list(local.var(axis=0)), rel=1e-9)


def test_a_large_common_offset_changes_nothing(spark):
    w = _weights(spark, 4, 4)
    xs = [3, 1, 4, 1, 5, 9, 2, 6, 5, 3, 5, 8, 9, 7, 9, 3]
    plain, moved = (_global(spark, [x + by for x in xs], w) for by in (0, 1e9))
    assert moved.morans_i == pytest.approx(plain.morans_i, abs=1e-6)
    assert moved.gearys_c == pytest.approx(plain.gearys_c, abs=1e-6)
