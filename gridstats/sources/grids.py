"""Rectangular analysis grids read from text bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridstats.operators.indexing import with_ordered_index

# Column order of the grid files. The files name latitude X and longitude Y.
CELL_TEXT_SCHEMA = T.StructType(
    [
        T.StructField("minx", T.StringType(), True),
        T.StructField("maxx", T.StringType(), True),
        T.StructField("miny", T.StringType(), True),
        T.StructField("maxy", T.StringType(), True),
    ]
)
CELL_COLUMNS = ["cell_id", "min_lon", "max_lon", "min_lat", "max_lat", "cx", "cy"]


def read_cells_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read grid CSV files with a header in the order minX, maxX, minY, maxY."""
    return (
        spark.read.schema(CELL_TEXT_SCHEMA)
        .option("header", "true")
        .option("enforceSchema", "false")
        .option("nullValue", "")
        .csv(path)
    )


def _bound(name: str) -> F.Column:
    value = F.col(name).cast("string").try_cast("double")
    return F.when(value.isNull(), F.raise_error(F.lit(f"cell bound {name} is not a number"))).otherwise(value)


def grid_ingest(cells_text: DataFrame, grid: str | None = None, swap_axes: bool = True) -> DataFrame:
    """Turn text bounds into cells with stable ids and midpoint centres.

    With ``swap_axes`` (the layout of the grid files) X is latitude and Y is
    longitude. ``cell_id`` is the 0-based rank of the cell in ascending
    ``(min_lat, min_lon)`` order, so it never depends on partitioning or
    read order. A cell whose minimum is not below its maximum on an axis
    fails the job. With ``grid`` the result carries a leading ``grid``
    column.
    """
    lat = ("minx", "maxx") if swap_axes else ("miny", "maxy")
    lon = ("miny", "maxy") if swap_axes else ("minx", "maxx")
    bounds = cells_text.select(
        _bound(lon[0]).alias("min_lon"),
        _bound(lon[1]).alias("max_lon"),
        _bound(lat[0]).alias("min_lat"),
        _bound(lat[1]).alias("max_lat"),
    )
    bad = (F.col("min_lon") >= F.col("max_lon")) | (F.col("min_lat") >= F.col("max_lat"))
    checked = bounds.withColumn(
        "min_lon",
        F.when(bad, F.raise_error(F.lit("cell minimum is not below its maximum"))).otherwise(F.col("min_lon")),
    )
    ranked = with_ordered_index(checked, ["min_lat", "min_lon"], "cell_id")
    cells = ranked.select(
        "cell_id",
        "min_lon",
        "max_lon",
        "min_lat",
        "max_lat",
        ((F.col("min_lon") + F.col("max_lon")) / 2).alias("cx"),
        ((F.col("min_lat") + F.col("max_lat")) / 2).alias("cy"),
    )
    if grid is not None:
        cells = cells.select(F.lit(grid).alias("grid"), *CELL_COLUMNS)
    return cells
