"""Density clusters of points: places of any shape where they gather."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstats.functions.distance import KM_PER_DEGREE
from gridstats.operators.pairs import near_totals, smallest_linked
from gridstats.session import materialize


def density_clusters(points: DataFrame, *, near_km: float, min_points: int, min_share: float = 0.0) -> DataFrame:
    """``id, x, y, core, cluster`` for ``points`` (``id, x, y``, ids unique).

    A point is core if at least ``min_points`` and at least ``min_share`` of
    all points, itself included, are at most ``near_km`` from it. Core points
    near each other, directly or through others, form a cluster, named by its
    smallest core id. Another point joins the smallest-named cluster with a
    core point near it, or none.

    Points in a square whose diagonal is the distance are all near each
    other. So the core points of a square are in one cluster, squares are what
    gets linked, and their number depends on the area and not on the points.
    """
    distance = near_km / KM_PER_DEGREE
    side = F.lit(distance * 0.999999 / 2**0.5)
    square = F.struct(F.floor(F.col("x") / side).alias("i"), F.floor(F.col("y") / side).alias("j"))
    points = materialize(points.select("id", "x", "y"))
    places = materialize(points.groupBy("x", "y").agg(F.count("*").alias("n"), F.min("id").alias("first_id")))
    enough = max(min_points, min_share * points.count())
    everything = places.select("x", "y", F.lit(0).alias("label"), "n")
    near = near_totals(places.select("x", "y"), everything, distance)
    judged = materialize(places.join(near.select("x", "y", F.col("n").alias("near")), ["x", "y"]).withColumn("core", F.col("near") >= enough))

    core = judged.where("core").select("x", "y", square.alias("label"), "n", "first_id")
    core = materialize(core)
    met = near_totals(core.select("x", "y"), core.drop("first_id"), distance).select(square.alias("a"), F.col("label").alias("b"))
    squares = smallest_linked(materialize(met.distinct()))
    groups = core.join(squares, F.col("label") == F.col("node")).select("x", "y", "n", "first_id", "first")
    names = groups.groupBy("first").agg(F.min("first_id").alias("cluster"))
    named = materialize(groups.join(names, "first").select("x", "y", F.col("cluster").alias("label"), "n"))

    others = judged.where("NOT core").select("x", "y")
    joined = near_totals(others, named, distance).groupBy("x", "y").agg(F.min("label").alias("cluster"))
    clusters = named.select("x", "y", F.col("label").alias("cluster"), F.lit(True).alias("core"))
    clusters = clusters.unionByName(joined.withColumn("core", F.lit(False)))
    out = points.join(clusters, ["x", "y"], "left")
    return out.select("id", "x", "y", F.coalesce("core", F.lit(False)).alias("core"), "cluster")
