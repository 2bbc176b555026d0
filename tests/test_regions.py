"""Regions of similar cells against a plain spanning tree and every possible cut."""

import os

import numpy as np
import pytest

from gridstats.operators.regions import similar_regions
from gridstats.plans.cells import category_cell_profile
from gridstats.plans.graph import cell_neighbours
from gridstats.plans.regions import city_regions


def _parts(nodes, links):
    name = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(name[a], name[b])
            changed |= name[a] != low or name[b] != low
            name[a] = name[b] = low
    return name


def _spread(name, values):
    groups = {}
    for n, part in name.items():
        groups.setdefault(part, []).append(values[n])
    return sum(((np.array(g) - np.mean(g, axis=0)) ** 2).sum() for g in groups.values())


def _regions(values, pairs, count):
    """``values``: cell -> numbers."""
    links = {(min(p), max(p)) for p in pairs if p[0] != p[1]}
    cost = {(a, b): round(float(((np.array(values[a]) - np.array(values[b])) ** 2).sum()), 9) for a, b in links}
    tree = []
    for link in sorted(links, key=lambda x: (cost[x], x)):
        name = _parts(values, tree)
        if name[link[0]] != name[link[1]]:
            tree.append(link)
    while tree and len(set(_parts(values, tree).values())) < count:
        rest = {x: [y for y in tree if y != x] for x in tree}
        tree = rest[min(tree, key=lambda x: (round(_spread(_parts(values, rest[x]), values), 9), x))]
    name = _parts(values, tree)
    sizes = {part: list(name.values()).count(part) for part in name.values()}
    return {n: (part, sizes[part]) for n, part in name.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_city_regions_equal_every_cut_tried(spark, data_dir, folder):
    folder = os.path.join(data_dir, folder)
    values = {}
    for r in sorted(category_cell_profile(spark, folder).collect()):
        values.setdefault(r.cell_id, []).append(np.log1p(r["count"]))
    pairs = [(r.src, r.dst) for r in cell_neighbours(spark, folder).collect()]
    got = {r.cell_id: (r.region, r.cells) for r in city_regions(spark, folder).collect()}
    assert got == _regions(values, pairs, 8)
    assert len({region for region, _ in got.values()}) == 8


def test_ties_islands_and_few_cells(spark):
    rng = np.random.default_rng(5)
    # Small whole values give many ties; 30 to 32 are a part of their own and 40 has no neighbour.
    values = {i: [float(rng.integers(0, 3)), float(rng.integers(0, 2))] for i in [*range(20), 30, 31, 32, 40]}
    pairs = [(i, i + 1) for i in range(19)] + [(i + 5, i) for i in range(15)] + [(30, 31), (31, 30), (31, 32), (3, 3)]
    cells = spark.createDataFrame([(i, *v) for i, v in values.items()], "cell_id long, p double, q double")
    near = spark.createDataFrame(pairs, "src long, dst long")
    got = {r.cell_id: (r.region, r.cells) for r in similar_regions(cells, near, ["p", "q"], 6).collect()}
    assert got == _regions(values, pairs, 6)
    two = similar_regions(cells.where("cell_id < 2"), near.where("src < 1 AND dst = 1"), ["p", "q"], 5)
    assert sorted(map(tuple, two.collect())) == [(0, 0, 1), (1, 1, 1)]
    assert similar_regions(cells.limit(0), near.limit(0), ["p", "q"], 3).isEmpty()
