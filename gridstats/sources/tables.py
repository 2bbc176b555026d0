"""Reading the standard tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CATEGORY_TABLES = {
    "accidents": "card_accidents",
    "criminals": "card_criminals",
    "sufferers": "card_sufferers",
}
GRID_TABLES = {"region": "cells_region", "city": "cells_city", "fine": "cells_fine"}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_cards(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "cards")


def read_links(spark: SparkSession, folder: str, category: str) -> DataFrame:
    """The link table of one incident category: ``id, cardid``."""
    try:
        table = CATEGORY_TABLES[category]
    except KeyError:
        raise ValueError(f"unknown category {category!r}; use one of {sorted(CATEGORY_TABLES)}") from None
    return read_table(spark, folder, table)


def read_geocode_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "geocodes")


def read_grid_text(spark: SparkSession, folder: str, grid: str) -> DataFrame:
    """The raw text bounds of one named grid: ``minx, maxx, miny, maxy``."""
    try:
        table = GRID_TABLES[grid]
    except KeyError:
        raise ValueError(f"unknown grid {grid!r}; use one of {sorted(GRID_TABLES)}") from None
    return read_table(spark, folder, table)


def register_views(spark: SparkSession, folder: str, names=None) -> list[str]:
    """Register the folder's tables as temporary views under their names, so
    that they can be queried with ``spark.sql``. Returns the view names."""
    names = list(names or ["cards", *CATEGORY_TABLES.values(), "geocodes", *GRID_TABLES.values()])
    for name in names:
        read_table(spark, folder, name).createOrReplaceTempView(name)
    return names
