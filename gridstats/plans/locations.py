"""Where each incident card lies on the map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstats.functions.coords import parse_coordinate
from gridstats.plans.common import Tables


def card_locations(spark: SparkSession, folder: str) -> DataFrame:
    """One position per card: ``id, x, y, source``.

    ``source`` is ``geocode`` for a geocoder row inside the region, the one
    with the smallest x, then y, if there are several; else ``caller`` for the
    caller's own ``lat,lon`` text, if that lies inside the region. Cards with
    neither keep null positions.
    """
    t = Tables(spark, folder)
    area = t.facts("region")

    def inside(x: F.Column, y: F.Column) -> F.Column:
        return x.between(area.min_lon, area.max_lon) & y.between(area.min_lat, area.max_lat)

    geocodes = t.points.where(inside(F.col("x"), F.col("y"))).groupBy("id").agg(F.min(F.struct("x", "y")).alias("geocode"))
    parts = F.split("applicantlocation", ",")
    lat, lon = parse_coordinate(F.get(parts, F.lit(0))), parse_coordinate(F.get(parts, F.lit(1)))
    caller = F.when((F.size(parts) == 2) & inside(lon, lat), F.struct(lon.alias("x"), lat.alias("y")))
    placed = t.cards.select("id", caller.alias("caller")).join(geocodes, "id", "left")
    at = F.coalesce("geocode", "caller")
    source = F.when(F.col("geocode").isNotNull(), "geocode").when(F.col("caller").isNotNull(), "caller")
    return placed.select("id", at["x"].alias("x"), at["y"].alias("y"), source.alias("source"))
