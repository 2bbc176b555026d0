import random

import pytest

from gridstats.operators.grid import cell_centres, cell_extent, regular_grid
from gridstats.operators.indexing import with_ordered_index
from gridstats.sources.grids import grid_ingest, read_cells_csv


def _text_cells(spark, nx=10, ny=7, shuffle=True):
    rows = []
    lat = [55.69 + 0.025 * i for i in range(ny + 1)]
    lon = [48.86 + 0.05 * j for j in range(nx + 1)]
    for i in range(ny):
        for j in range(nx):
            rows.append((repr(lat[i]), repr(lat[i + 1]), repr(lon[j]), repr(lon[j + 1])))
    expected = list(rows)
    if shuffle:
        random.Random(7).shuffle(rows)
    return spark.createDataFrame(rows, "minx string, maxx string, miny string, maxy string"), expected


def test_ids_follow_latitude_then_longitude_whatever_the_order(spark):
    df, expected = _text_cells(spark)
    for parts in (1, 3, 11):
        cells = grid_ingest(df.repartition(parts)).orderBy("cell_id").collect()
        assert [c.cell_id for c in cells] == list(range(len(expected)))
        assert [(repr(c.min_lat), repr(c.min_lon)) for c in cells] == [(r[0], r[2]) for r in expected]


def test_axes_map_x_to_latitude(spark):
    df = spark.createDataFrame([("55.0", "56.0", "48.0", "50.0")], "minx string, maxx string, miny string, maxy string")
    c = grid_ingest(df).first()
    assert (c.min_lon, c.max_lon, c.min_lat, c.max_lat, c.cx, c.cy) == (48.0, 50.0, 55.0, 56.0, 49.0, 55.5)


def test_rejects_cell_with_min_not_below_max(spark):
    df = spark.createDataFrame([("55.0", "55.0", "48.0", "50.0")], "minx string, maxx string, miny string, maxy string")
    with pytest.raises(Exception, match="not below"):
        grid_ingest(df).collect()


def test_centre_as_written(spark):
    cells = spark.createDataFrame([(0, 2.0, 4.0, 10.0, 20.0)], "cell_id long, min_lon double, max_lon double, min_lat double, max_lat double")
    c = cell_centres(cells).first()
    assert (c.cx, c.cx_as_written, c.cy, c.cy_as_written) == (3.0, 5.0, 15.0, 25.0)


def test_regular_grid_shares_edges(spark):
    df, _ = _text_cells(spark, shuffle=False)
    box = cell_extent(grid_ingest(df), "g")
    g = regular_grid(spark, box, 40, 30).toPandas().set_index("cell_id")
    assert len(g) == 1200
    assert g.loc[0, "min_lon"] == 48.86 and g.loc[1199, "max_lat"] == box.first().max_y
    for cid in range(1199):
        if (cid + 1) % 40:
            assert g.loc[cid, "max_lon"] == g.loc[cid + 1, "min_lon"]
        if cid + 40 < 1200:
            assert g.loc[cid, "max_lat"] == g.loc[cid + 40, "min_lat"]


def test_ordered_index_is_a_rank(spark):
    rows = [(random.Random(i).random(), i) for i in range(2000)]
    df = spark.createDataFrame(rows, "a double, b long").repartition(7)
    got = with_ordered_index(df, ["a", "b"], "rank").orderBy("rank").collect()
    assert [r.rank for r in got] == list(range(2000))
    assert [r.b for r in got] == [b for _, b in sorted(rows)]


def test_csv_grid_reader(spark, scratch):
    path = f"{scratch}/cells.csv"
    with open(path, "w") as f:
        f.write("minX,maxX,minY,maxY\n55.0,55.5,48.0,49.0\n55.0,55.5,49.0,50.0\n")
    cells = grid_ingest(read_cells_csv(spark, path)).orderBy("cell_id").collect()
    assert [(c.cell_id, c.min_lon) for c in cells] == [(0, 48.0), (1, 49.0)]


def test_index_over_thousands_of_ranges(spark):
    df = spark.range(20_000).selectExpr("cast((id * 7919) % 20000 as double) AS v")
    rows = with_ordered_index(df, ["v"], "i", partitions=2000).where("i <> v")
    assert rows.isEmpty()
