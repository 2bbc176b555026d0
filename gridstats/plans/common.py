"""Loading the standard tables once per analysis, and shared steps."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstats.operators.containment import HALF_OPEN, points_in_grids
from gridstats.operators.grid import GridFacts, grid_facts
from gridstats.operators.incidents import categories_points, category_points
from gridstats.operators.neighbours import gap_neighbours, touching_neighbours
from gridstats.session import materialize
from gridstats.sources import tables
from gridstats.sources.geocodes import parse_geocodes
from gridstats.sources.grids import grid_ingest

CITY_NAME = "Казань"
SEARCH_RADIUS = 0.01
MAX_KM = 5.0
GRIDS = ("region", "city", "fine")
CATEGORIES = ("accidents", "criminals", "sufferers")


# Ingested grids, their facts and their neighbour weights, per Spark
# application and content of the grid. Grids do not grow with the incident
# data, so each is ingested once and later analyses reuse the written table;
# a changed grid file has other content and is ingested anew.
_GRID_CACHE: dict[tuple, object] = {}


class Tables:
    """The incident tables of one folder, read lazily and at most once."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._contents: dict[str, tuple] = {}

    def _cached(self, name: str, what: tuple, make):
        """``make()``, or what it returned for the same grid content before."""
        if name not in self._contents:
            text = tables.read_grid_text(self.spark, self.folder, name)
            row = F.xxhash64("minx", "maxx", "miny", "maxy").cast("decimal(38, 0)")
            self._contents[name] = tuple(text.agg(F.count(F.lit(1)), F.sum(row)).first())
        key = (self.spark.sparkContext.applicationId, name, self._contents[name], *what)
        if key not in _GRID_CACHE:
            _GRID_CACHE[key] = make()
        return _GRID_CACHE[key]

    @cached_property
    def cards(self) -> DataFrame:
        return tables.read_cards(self.spark, self.folder)

    @cached_property
    def geocodes(self) -> DataFrame:
        return tables.read_geocode_table(self.spark, self.folder)

    @cached_property
    def points(self) -> DataFrame:
        """Valid geocoder rows: ``id, x, y``."""
        return parse_geocodes(self.geocodes)

    def links(self, category: str) -> DataFrame:
        return tables.read_links(self.spark, self.folder, category)

    def grid(self, name: str) -> DataFrame:
        def make():
            return materialize(grid_ingest(tables.read_grid_text(self.spark, self.folder, name)))

        return self._cached(name, ("grid",), make)

    def facts(self, name: str) -> GridFacts:
        return self._cached(name, ("facts",), lambda: grid_facts(self.grid(name)))

    def gap_weights(self, name: str, radius: float = SEARCH_RADIUS, metric: str = "planar") -> DataFrame:
        """Gap-rule neighbour pairs of a grid, computed once."""

        def make():
            return materialize(gap_neighbours(self.grid(name), radius=radius, facts=self.facts(name), metric=metric))

        return self._cached(name, ("gap", radius, metric), make)

    def touching_weights(self, name: str) -> DataFrame:
        """Pairs of cells of a grid that share an edge or a corner, computed once."""
        return self._cached(name, ("touch",), lambda: materialize(touching_neighbours(self.grid(name), facts=self.facts(name))))

    def layer(self, name: str) -> tuple[str, DataFrame, GridFacts]:
        return name, self.grid(name), self.facts(name)

    def category_points(self, category: str = "accidents") -> DataFrame:
        """Points of one category with the card attributes."""
        return category_points(self.cards, self.links(category), self.points)

    def categories_points(self, categories=CATEGORIES) -> DataFrame:
        """``category, id, x, y`` for several categories in one pass."""
        return categories_points(self.cards, {c: self.links(c) for c in categories}, self.points)


def grid_size(cells: DataFrame) -> DataFrame:
    """One-row ``n``: the number of cells."""
    return cells.agg(F.count(F.lit(1)).alias("n"))


def grid_sizes(t: Tables, grids=GRIDS) -> DataFrame:
    """``grid, n`` for the named grids."""
    out = None
    for g in grids:
        f = grid_size(t.grid(g)).select(F.lit(g).alias("grid"), "n")
        out = f if out is None else out.unionByName(f)
    return out


def counts_in(points: DataFrame, layers, keys=(), boundary: str = HALF_OPEN) -> DataFrame:
    """Sparse counts ``grid, <keys>, cell_id, value`` of points per cell.

    Points are placed by a broadcast join and counted with partial
    aggregation, so a hot cell never gathers its points in one task. The
    counts, at most one row per cell and key, are materialised because the
    statistics read them several times.
    """
    placed = points_in_grids(points, layers, boundary)
    return materialize(placed.groupBy("grid", *keys, "cell_id").agg(F.count(F.lit(1)).alias("value")))


def city_counts(t: Tables, points: DataFrame, keys=()) -> DataFrame:
    """Sparse ``<keys>, cell_id, value`` counts on the city grid."""
    return counts_in(points, [t.layer("city")], keys).drop("grid")


def dense_counts(cells: DataFrame, counts: DataFrame) -> DataFrame:
    """``cell_id, count`` for every cell, 0 where the sparse counts have none."""
    return cells.select("cell_id").join(counts.select("cell_id", "value"), "cell_id", "left").select(
        "cell_id", F.coalesce(F.col("value"), F.lit(0)).cast("bigint").alias("count")
    )


def grid_gap_weights(t: Tables, grid: str, max_km: float | None = None, radius: float = SEARCH_RADIUS, metric="planar"):
    """Gap-rule neighbour pairs of a grid, optionally within ``max_km``."""
    nb = t.gap_weights(grid, radius, metric)
    if max_km is not None:
        nb = nb.where(F.col("distance_km") <= F.lit(float(max_km)))
    return nb


def grid_touching_weights(t: Tables, grid: str) -> DataFrame:
    return t.touching_weights(grid)
