"""Facts about a grid, centres, search regions, extents and regular grids."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class GridFacts:
    """One-row summary of a cell table, used to size buckets and broadcasts."""

    n: int
    min_lon: float
    max_lon: float
    min_lat: float
    max_lat: float
    max_width: float
    max_height: float

    @property
    def max_abs_lat(self) -> float:
        return max(abs(self.min_lat), abs(self.max_lat))


def grid_facts(cells: DataFrame) -> GridFacts:
    """Count the cells and take their overall bounds and largest extents.

    This is one small aggregate over the cell table; its result bounds the
    size of every cell-side table that is later broadcast.
    """
    row = cells.agg(
        F.count(F.lit(1)).alias("n"),
        F.min("min_lon"),
        F.max("max_lon"),
        F.min("min_lat"),
        F.max("max_lat"),
        F.max(F.col("max_lon") - F.col("min_lon")),
        F.max(F.col("max_lat") - F.col("min_lat")),
    ).first()
    n = int(row[0])
    if n == 0:
        return GridFacts(0, 0.0, 0.0, 0.0, 0.0, 1.0, 1.0)
    return GridFacts(n, *(float(v) for v in row[1:]))


def cell_centres(cells: DataFrame) -> DataFrame:
    """Midpoint centres and the centres of the formula ``max - min / 2 + min``.

    The second form, ``max + min / 2``, reproduces distances computed with
    that formula; it is not a centre of the cell.
    """
    return cells.select(
        "cell_id",
        ((F.col("min_lon") + F.col("max_lon")) / 2).alias("cx"),
        ((F.col("min_lat") + F.col("max_lat")) / 2).alias("cy"),
        (F.col("max_lon") + F.col("min_lon") / 2).alias("cx_as_written"),
        (F.col("max_lat") + F.col("min_lat") / 2).alias("cy_as_written"),
    )


def buffer_cells(cells: DataFrame, radius: float) -> DataFrame:
    """Widen every cell by ``radius`` degrees on each side."""
    r = F.lit(float(radius))
    return cells.select(
        "cell_id",
        (F.col("min_lon") - r).alias("min_lon"),
        (F.col("max_lon") + r).alias("max_lon"),
        (F.col("min_lat") - r).alias("min_lat"),
        (F.col("max_lat") + r).alias("max_lat"),
    )


def point_extent(points: DataFrame, layer: str) -> DataFrame:
    """Bounding box and row count of a point table."""
    return points.agg(
        F.lit(layer).alias("layer"),
        F.min("x").alias("min_x"),
        F.max("x").alias("max_x"),
        F.min("y").alias("min_y"),
        F.max("y").alias("max_y"),
        F.count(F.lit(1)).alias("rows"),
    )


def cell_extent(cells: DataFrame, layer: str) -> DataFrame:
    """Bounding box and row count of a cell table."""
    return cells.agg(
        F.lit(layer).alias("layer"),
        F.min("min_lon").alias("min_x"),
        F.max("max_lon").alias("max_x"),
        F.min("min_lat").alias("min_y"),
        F.max("max_lat").alias("max_y"),
        F.count(F.lit(1)).alias("rows"),
    )


def regular_grid(spark: SparkSession, box: DataFrame, nx: int, ny: int) -> DataFrame:
    """Split a box into ``ny`` latitude bands by ``nx`` longitude bands.

    ``box`` has one row ``min_x, max_x, min_y, max_y`` (longitude, then
    latitude), as :func:`cell_extent` gives. Edge ``k`` on an axis is
    ``lo + k (hi - lo) / n`` and the last edge is exactly ``hi``, so
    neighbouring cells share their bounds exactly. ``cell_id = nx * i + j``
    with ``i`` counting latitude bands from the south and ``j`` longitude
    bands from the west.
    """
    if nx < 1 or ny < 1:
        raise ValueError("a regular grid needs at least one cell on each axis")
    lo_x, hi_x, lo_y, hi_y = (box.select(c).scalar() for c in ("min_x", "max_x", "min_y", "max_y"))
    cell_id = F.col("id")
    i = F.floor(cell_id / nx)
    j = cell_id - i * nx

    def edge(k, lo, hi, n):
        return F.when(k == n, hi).otherwise(lo + k * (hi - lo) / n)

    return spark.range(nx * ny).select(
        cell_id.cast("bigint").alias("cell_id"),
        edge(j, lo_x, hi_x, nx).alias("min_lon"),
        edge(j + 1, lo_x, hi_x, nx).alias("max_lon"),
        edge(i, lo_y, hi_y, ny).alias("min_lat"),
        edge(i + 1, lo_y, hi_y, ny).alias("max_lat"),
    )
