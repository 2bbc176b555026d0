"""Density surfaces and adaptive cells against plain recomputation."""

import os

import numpy as np
import pytest

from gridstats.operators import surfaces
from gridstats.plans.cells import all_card_points
from gridstats.plans.common import Tables
from gridstats.plans.surfaces import adaptive_cells, density_surface


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_surface_equals_all_distances(spark, data_dir, name):
    t = Tables(spark, os.path.join(data_dir, name))
    points = all_card_points(t).toPandas()
    cells = t.grid("fine").toPandas().set_index("cell_id")
    total = np.zeros(len(cells))
    for x, y in zip(points.x, points.y):
        left = 1 - ((cells.cx - x) ** 2 + (cells.cy - y) ** 2).to_numpy() / 0.01**2
        total += np.where(left > 0, left, 0) ** 2
    got = density_surface(spark, t.folder).toPandas().set_index("cell_id").density
    want = total * 3 / (np.pi * 1.11139**2)
    assert len(got) == len(cells) and np.allclose(got.reindex(cells.index), want, atol=2e-9)


def test_a_surface_holds_all_its_points(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    box = t.facts("fine")
    middle = spark.createDataFrame([((box.min_lon + box.max_lon) / 2, (box.min_lat + box.max_lat) / 2)] * 3, "x double, y double")
    density = surfaces.kernel_density(middle, t.grid("fine"), box, radius=0.01).toPandas().density
    assert density.sum() * box.max_width * box.max_height * 111.139**2 == pytest.approx(3, rel=0.02)


def _cells(x, y, most, levels):
    out, open_cells = set(), [(0, -180.0, 180.0, -90.0, 90.0, x, y)]
    while open_cells:
        level, x0, x1, y0, y1, x, y = open_cells.pop()
        if len(x) <= most or level == levels:
            out.add((level, x0, x1, y0, y1, len(x)))
            continue
        mx, my = (x0 + x1) / 2, (y0 + y1) / 2
        for a, b, right in ((x0, mx, x < mx), (mx, x1, x >= mx)):
            for c, d, upper in ((y0, my, y < my), (my, y1, y >= my)):
                open_cells.append((level + 1, a, b, c, d, x[right & upper], y[right & upper]))
    return out


@pytest.mark.parametrize("most,levels", [(3, 20), (3, 6), (1000, 20)])
def test_cells_equal_repeated_splitting(spark, most, levels):
    rng = np.random.default_rng(4)
    x, y = rng.normal(49, 0.1, 500), rng.normal(55, 0.1, 500)
    step = 360 / 2**20
    # Corners, borders and values next to them, and one hot position.
    x = np.concatenate([x, [-180, 180, 0, 45, np.nextafter(45, 0), 3 * step, np.nextafter(3 * step, 0)], [49.5] * 50])
    y = np.concatenate([y, [-90, 90, 0, 45, 45, step, np.nextafter(step, 0)], [55.5] * 50])
    beyond = [(180.5, 0.0), (0.0, -91.0)]
    points = spark.createDataFrame([*zip(x.tolist(), y.tolist()), *beyond], "x double, y double")
    got = [tuple(r) for r in surfaces.adaptive_cells(points, most=most, levels=levels).collect()]
    assert len(got) == len(set(got)) and set(got) == _cells(x, y, most, levels)


def test_without_points_the_whole_range_is_one_cell(spark, data_dir):
    none = spark.createDataFrame([], "x double, y double")
    assert [tuple(r) for r in surfaces.adaptive_cells(none).collect()] == [(0, -180.0, 180.0, -90.0, 90.0, 0)]
    folder = os.path.join(data_dir, "odd")
    points = all_card_points(Tables(spark, folder)).toPandas()
    inside = points[points.x.between(-180, 180) & points.y.between(-90, 90)]
    assert {tuple(r) for r in adaptive_cells(spark, folder).collect()} == _cells(inside.x.to_numpy(), inside.y.to_numpy(), 1000, 20)
