"""Ingest and preparation: coordinates, grids, card selections and joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstats.operators import grid as gridops
from gridstats.operators import incidents
from gridstats.plans.common import CITY_NAME, GRIDS, SEARCH_RADIUS, Tables
from gridstats.session import fresh_path
from gridstats.sources.geocodes import geocode_ingest as ingest_rows
from gridstats.sources.geocodes import write_geocode_ingest
from gridstats.sources.sinks import read_written

INGEST_COLUMNS = ["id", "address", "x", "y", "valid"]


def parse_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Valid geocoder rows as numbers: ``id, x, y``."""
    return Tables(spark, folder).points


def ingest_geocodes(spark: SparkSession, geocodes: DataFrame, points_path: str, quarantine_path: str) -> DataFrame:
    """Parse geocoder rows, write usable points and quarantined rows, and
    return both written tables as one: ``id, address, x, y, valid``."""
    write_geocode_ingest(ingest_rows(geocodes), points_path, quarantine_path)
    good = read_written(spark, points_path, ["id", "address", "x", "y"]).withColumn("valid", F.lit(True))
    bad = read_written(spark, quarantine_path, ["id", "address", "x", "y"]).withColumn("valid", F.lit(False))
    return good.unionByName(bad)


def geocode_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the folder's geocoder output into fresh points and quarantine tables."""
    t = Tables(spark, folder)
    return ingest_geocodes(spark, t.geocodes, fresh_path(spark, "points"), fresh_path(spark, "quarantine"))


def grid_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """All three grids with ids, bounds and centres."""
    t = Tables(spark, folder)
    out = None
    for g in GRIDS:
        f = t.grid(g).select(F.lit(g).alias("grid"), "*")
        out = f if out is None else out.unionByName(f)
    return out


def cell_centres(spark: SparkSession, folder: str) -> DataFrame:
    """Midpoint centres and as-written centres of every cell of all grids."""
    t = Tables(spark, folder)
    out = None
    for g in GRIDS:
        f = gridops.cell_centres(t.grid(g)).select(F.lit(g).alias("grid"), "*")
        out = f if out is None else out.unionByName(f)
    return out


def regular_grid(spark: SparkSession, folder: str, nx: int = 40, ny: int = 40) -> DataFrame:
    """A regular ``nx`` by ``ny`` grid over the city grid's bounding box."""
    t = Tables(spark, folder)
    return gridops.regular_grid(spark, gridops.cell_extent(t.grid("city"), "city"), nx, ny)


def buffer_cells(spark: SparkSession, folder: str) -> DataFrame:
    """City cells widened by the neighbour search radius."""
    return gridops.buffer_cells(Tables(spark, folder).grid("city"), SEARCH_RADIUS)


def extent(spark: SparkSession, folder: str) -> DataFrame:
    """Bounding box and rows of the accident points and of each grid."""
    t = Tables(spark, folder)
    out = gridops.point_extent(t.category_points("accidents"), "points")
    for g in GRIDS:
        out = out.unionByName(gridops.cell_extent(t.grid(g), g))
    return out


def city_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Cards whose address contains the city name: ``id, addresstext``."""
    return incidents.in_city(Tables(spark, folder).cards, CITY_NAME).select("id", "addresstext")


def truncate_day(spark: SparkSession, folder: str) -> DataFrame:
    """``id, day`` of every card."""
    return incidents.with_day(Tables(spark, folder).cards)


def join_category(spark: SparkSession, folder: str) -> DataFrame:
    """Accident link rows with their cards."""
    t = Tables(spark, folder)
    return incidents.join_category(t.cards, t.links("accidents")).select(
        "link_id", "id", "createddatetime", "addresstext"
    )


def join_geocodes(spark: SparkSession, folder: str) -> DataFrame:
    """Accident link rows with their raw geocoder rows."""
    t = Tables(spark, folder)
    linked = incidents.join_category(t.cards.select("id"), t.links("accidents"))
    return incidents.join_geocodes(linked, t.geocodes).select("link_id", "id", "longitude", "latitude")


def left_join_geocodes(spark: SparkSession, folder: str) -> DataFrame:
    """Every geocoder row with its card's details when there is a card."""
    t = Tables(spark, folder)
    return incidents.left_join_geocodes(t.geocodes, t.cards)


def semi_join_category(spark: SparkSession, folder: str) -> DataFrame:
    """Cards with at least one sufferer: ``id, datetime``."""
    t = Tables(spark, folder)
    return incidents.semi_join_category(t.cards, t.links("sufferers")).select("id", "datetime")


def accident_points(spark: SparkSession, folder: str) -> DataFrame:
    """Accident points with coordinates and card attributes."""
    return Tables(spark, folder).category_points("accidents").select(
        "id", "x", "y", "createddatetime", "datetime", "addresstext", "applicantlocation"
    )


def preview(spark: SparkSession, folder: str, rows: int = 20) -> DataFrame:
    """The first accident points by ``id, x, y``."""
    pts = Tables(spark, folder).category_points("accidents")
    return pts.orderBy("id", "x", "y").limit(rows).select("id", "x", "y", "addresstext")
