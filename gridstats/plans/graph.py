"""Neighbour graphs of the city grid, their distances and totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstats.functions.distance import HAVERSINE
from gridstats.operators import neighbours as nb
from gridstats.operators import weights as wt
from gridstats.plans.cells import cell_counts
from gridstats.plans.common import MAX_KM, SEARCH_RADIUS, Tables, grid_gap_weights

BAND_LIMIT_KM = 20.0


def cell_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Gap-rule neighbour pairs of the city grid: ``src, dst, weight, distance_km``."""
    return grid_gap_weights(Tables(spark, folder), "city")


def cell_neighbours_circle(spark: SparkSession, folder: str) -> DataFrame:
    """Neighbour pairs of the city grid under the enclosing-circle rule."""
    t = Tables(spark, folder)
    return nb.circle_neighbours(t.grid("city"), radius=SEARCH_RADIUS, facts=t.facts("city"))


def pair_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Centre distance in degrees of each city neighbour pair."""
    t = Tables(spark, folder)
    return nb.pair_distance(grid_gap_weights(t, "city"), t.grid("city"))


def distance_km(spark: SparkSession, folder: str) -> DataFrame:
    """Planar centre distance in km of each city neighbour pair."""
    return grid_gap_weights(Tables(spark, folder), "city").select("src", "dst", "distance_km")


def distance_km_haversine(spark: SparkSession, folder: str) -> DataFrame:
    """Great-circle centre distance in km of each city neighbour pair."""
    t = Tables(spark, folder)
    return grid_gap_weights(t, "city", metric=HAVERSINE).select("src", "dst", "distance_km")


def pairs_within_distance(spark: SparkSession, folder: str) -> DataFrame:
    """City neighbour pairs at most 5 km apart."""
    return wt.within_distance(distance_km(spark, folder), MAX_KM)


def distance_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Every ordered pair of distinct city cells up to 20 km apart, by band."""
    t = Tables(spark, folder)
    pairs = nb.centre_pairs_within(t.grid("city"), BAND_LIMIT_KM, facts=t.facts("city"))
    return wt.distance_bands(pairs).select("src", "dst", "distance_km", "band")


def weight_totals(spark: SparkSession, folder: str) -> DataFrame:
    """``n, s0, s1, s2, n_over_s0`` of the city neighbour weights."""
    t = Tables(spark, folder)
    totals = wt.weight_totals(grid_gap_weights(t, "city"))
    n = t.grid("city").select(F.count(F.lit(1))).scalar()
    return totals.select(
        n.alias("n"),
        F.coalesce("s0", F.lit(0.0)).alias("s0"),
        F.coalesce("s1", F.lit(0.0)).alias("s1"),
        F.coalesce("s2", F.lit(0.0)).alias("s2"),
        F.try_divide(n.cast("double"), F.col("s0")).alias("n_over_s0"),
    )


def edge_weight_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean and spread of the city neighbour pairs' distances."""
    return wt.edge_summary(grid_gap_weights(Tables(spark, folder), "city"))


def pair_values(spark: SparkSession, folder: str) -> DataFrame:
    """Accident counts at both ends of each city neighbour pair; pairs that
    touch an empty cell drop out."""
    t = Tables(spark, folder)
    counts = cell_counts(spark, folder).where(F.col("count") > 0)
    a = counts.select(F.col("cell_id").alias("src"), F.col("count").alias("count_src"))
    b = counts.select(F.col("cell_id").alias("dst"), F.col("count").alias("count_dst"))
    return (
        grid_gap_weights(t, "city")
        .join(a, "src")
        .join(b, "dst")
        .select("src", "dst", "distance_km", "count_src", "count_dst")
    )
