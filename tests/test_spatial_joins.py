"""Bucketed spatial joins against brute force."""

import random

import pytest

from gridstats.operators.containment import CLOSED, HALF_OPEN, OPEN, points_in_cells, points_in_grids
from gridstats.operators.grid import grid_facts
from gridstats.operators.neighbours import centre_pairs_within, circle_neighbours, gap_neighbours, touching_neighbours

CELL_SCHEMA = "cell_id long, min_lon double, max_lon double, min_lat double, max_lat double, cx double, cy double"


def _cells(spark, rects):
    rows = [(i, a, b, c, d, (a + b) / 2, (c + d) / 2) for i, (a, b, c, d) in enumerate(rects)]
    return spark.createDataFrame(rows, CELL_SCHEMA), rows


def _grid(nx, ny, x0=0.0, y0=0.0, w=1.0, h=0.5):
    xs = [x0 + w * j for j in range(nx + 1)]
    ys = [y0 + h * i for i in range(ny + 1)]
    return [(xs[j], xs[j + 1], ys[i], ys[i + 1]) for i in range(ny) for j in range(nx)]


def _brute_inside(rows, pts, boundary):
    gx = max(r[2] for r in rows)
    gy = max(r[4] for r in rows)
    out = []
    for pid, x, y in pts:
        for cid, a, b, c, d, _, _ in rows:
            if boundary == CLOSED:
                ok = a <= x <= b and c <= y <= d
            elif boundary == OPEN:
                ok = a < x < b and c < y < d
            else:
                ok = a <= x and (x < b or (b == gx and x <= b)) and c <= y and (y < d or (d == gy and y <= d))
            if ok:
                out.append((cid, pid))
    return sorted(out)


def _points(spark, pts):
    return spark.createDataFrame(pts, "id long, x double, y double")


@pytest.mark.parametrize("boundary", [HALF_OPEN, CLOSED, OPEN])
def test_irregular_overlapping_rectangles(spark, boundary):
    rnd = random.Random(3)
    rects = []
    for _ in range(40):
        a, c = rnd.uniform(-5, 5), rnd.uniform(-3, 3)
        rects.append((a, a + rnd.uniform(0.1, 2.5), c, c + rnd.uniform(0.1, 1.5)))
    cells, rows = _cells(spark, rects)
    pts = [(i, rnd.uniform(-6, 8), rnd.uniform(-4, 5)) for i in range(600)]
    pts += [(1000 + i, r[1], r[3]) for i, r in enumerate(rows[:10])]
    got = sorted((r.cell_id, r.id) for r in points_in_cells(_points(spark, pts), cells, boundary).collect())
    assert got == _brute_inside(rows, pts, boundary)


def test_bucket_size_and_broadcast_do_not_change_result(spark):
    cells, rows = _cells(spark, _grid(6, 5, -2.0, -1.0))
    rnd = random.Random(5)
    pts = _points(spark, [(i, rnd.uniform(-3, 5), rnd.uniform(-2, 2)) for i in range(500)])
    base = sorted(points_in_cells(pts, cells).collect())
    facts = grid_facts(cells)
    shuffled = points_in_grids(pts, [("g", cells, facts)], broadcast_rows=0).drop("grid")
    assert sorted(shuffled.collect()) == base
    unsalted = points_in_grids(pts, [("g", cells, facts)], broadcast_rows=0, salts=1).drop("grid")
    assert sorted(unsalted.collect()) == base
    plan = shuffled._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" not in plan or "_salt" in plan


def test_hot_bucket_is_split_by_salt(spark):
    cells, rows = _cells(spark, _grid(4, 4))
    # A third of the points share one position, as a hot address would.
    pts = [(i, 1.5, 0.75) for i in range(300)] + [(1000 + i, 0.1 + 0.0037 * i, 0.1 + 0.0019 * i) for i in range(600)]
    df = points_in_grids(_points(spark, pts), [("g", cells, grid_facts(cells))], broadcast_rows=0, salts=8)
    assert sorted((r.cell_id, r.id) for r in df.collect()) == _brute_inside(rows, pts, HALF_OPEN)
    per_salt = _points(spark, pts).where("x = 1.5").selectExpr("pmod(xxhash64(id, x, y), 8) AS s").distinct().count()
    assert per_salt == 8


@pytest.mark.parametrize(
    "point,counts",
    [((1.0, 0.25), (1, 2, 0)), ((1.0, 0.5), (1, 4, 0)), ((6.0, 2.5), (1, 1, 0)), ((0.5, 0.25), (1, 1, 1)), ((-0.1, 0.2), (0, 0, 0))],
)
def test_edges_corners_and_outer_edge(spark, point, counts):
    cells, _ = _cells(spark, _grid(6, 5))
    pts = _points(spark, [(1, *point)])
    got = tuple(points_in_cells(pts, cells, b).count() for b in (HALF_OPEN, CLOSED, OPEN))
    assert got == counts


def test_negative_coordinates_use_floor(spark):
    cells, rows = _cells(spark, _grid(4, 4, -2.0, -2.0))
    pts = [(i, -2 + 0.25 * (i % 17), -2 + 0.125 * (i // 17)) for i in range(17 * 17)]
    got = sorted((r.cell_id, r.id) for r in points_in_cells(_points(spark, pts), cells).collect())
    assert got == _brute_inside(rows, pts, HALF_OPEN)


def test_half_open_counts_sum_to_points_in_grid(spark):
    cells, rows = _cells(spark, _grid(8, 8))
    rnd = random.Random(9)
    pts = [(i, rnd.uniform(0, 8), rnd.uniform(0, 4)) for i in range(1000)]
    assert points_in_cells(_points(spark, pts), cells).count() == 1000


def _brute_gap(rows, r):
    out = []
    for a in rows:
        for b in rows:
            if a[0] == b[0]:
                continue
            gl = max(0.0, a[1] - b[2], b[1] - a[2])
            gt = max(0.0, a[3] - b[4], b[3] - a[4])
            if (gl * gl + gt * gt) ** 0.5 <= r:
                out.append((a[0], b[0]))
    return sorted(out)


@pytest.mark.parametrize("radius", [0.0, 0.3, 1.2])
def test_gap_neighbours_match_brute_force(spark, radius):
    rnd = random.Random(11)
    rects = []
    for _ in range(60):
        a, c = rnd.uniform(-5, 5), rnd.uniform(-5, 5)
        rects.append((a, a + rnd.uniform(0.05, 1.0), c, c + rnd.uniform(0.05, 1.0)))
    cells, rows = _cells(spark, rects)
    tol = 0.0 if radius == 0 else 1e-9
    got = sorted((r.src, r.dst) for r in gap_neighbours(cells, radius=radius, tolerance=tol).collect())
    assert got == _brute_gap(rows, radius + tol)
    assert set(got) == {(b, a) for a, b in got}


def test_touching_grid_pairs(spark):
    cells, _ = _cells(spark, _grid(7, 7))
    assert touching_neighbours(cells).count() == 312


def test_circle_neighbours_match_brute_force(spark):
    cells, rows = _cells(spark, _grid(10, 10, 48.86, 55.69, 0.05, 0.025))
    want = []
    for a in rows:
        r = ((a[2] - a[1]) ** 2 + (a[4] - a[3]) ** 2) ** 0.5 / 2 + 0.01
        for b in rows:
            if a[0] != b[0]:
                dx = max(0.0, b[1] - a[5], a[5] - b[2])
                dy = max(0.0, b[3] - a[6], a[6] - b[4])
                if (dx * dx + dy * dy) ** 0.5 <= r:
                    want.append((a[0], b[0]))
    got = sorted((r.src, r.dst) for r in circle_neighbours(cells, 0.01).collect())
    assert got == sorted(want)


def test_centre_pairs_within_match_brute_force(spark):
    cells, rows = _cells(spark, _grid(10, 10, 48.86, 55.69, 0.05, 0.025))
    want = set()
    for a in rows:
        for b in rows:
            d = ((a[5] - b[5]) ** 2 + (a[6] - b[6]) ** 2) ** 0.5 * 111.139
            if a[0] != b[0] and d <= 12.0:
                want.add((a[0], b[0]))
    got = {(r.src, r.dst) for r in centre_pairs_within(cells, 12.0).collect()}
    assert got == want


def test_gap_neighbours_without_broadcast(spark):
    rnd = random.Random(13)
    rects = []
    for _ in range(50):
        a, c = rnd.uniform(-3, 3), rnd.uniform(-3, 3)
        rects.append((a, a + rnd.uniform(0.05, 0.8), c, c + rnd.uniform(0.05, 0.8)))
    cells, rows = _cells(spark, rects)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = gap_neighbours(cells, radius=0.4, tolerance=0.0, broadcast_rows=0)
        assert sorted((r.src, r.dst) for r in df.collect()) == _brute_gap(rows, 0.4)
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" not in plan and "NestedLoopJoin" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
