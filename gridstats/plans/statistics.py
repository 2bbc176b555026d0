"""Spatial autocorrelation of accident counts on the grids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstats.functions.text import month_start
from gridstats.operators import stats
from gridstats.operators import weights as wt
from gridstats.operators.neighbours import centre_pairs_within
from gridstats.plans.cells import all_card_points
from gridstats.plans.common import (
    GRIDS,
    MAX_KM,
    Tables,
    city_counts,
    counts_in,
    dense_counts,
    grid_gap_weights,
    grid_size,
    grid_sizes,
    grid_touching_weights,
)
from gridstats.plans.graph import BAND_LIMIT_KM
from gridstats.session import materialize

HOT_Z = 1.96


def _city(spark: SparkSession, folder: str):
    t = Tables(spark, folder)
    values = city_counts(t, t.category_points("accidents").select("id", "x", "y"))
    return t, values


def city_statistics(spark: SparkSession, folder: str, weights: DataFrame | None = None) -> DataFrame:
    """All global statistics of accident counts on the city grid."""
    t, values = _city(spark, folder)
    if weights is None:
        return stats.global_statistics(values, grid_gap_weights(t, "city"), grid_size(t.grid("city")), symmetric=True)
    return stats.global_statistics(values, weights, grid_size(t.grid("city")))


def centre_values(spark: SparkSession, folder: str) -> DataFrame:
    """City cell counts and their deviations from the mean: ``cell_id, count, z``."""
    t, values = _city(spark, folder)
    dense = dense_counts(t.grid("city"), values)
    mean = dense.select(F.avg("count")).scalar()
    return dense.select("cell_id", "count", (F.col("count") - mean).alias("z"))


def moment_sums(spark: SparkSession, folder: str) -> DataFrame:
    """``n, sum_z2, sum_z4, sum_cross`` over the city grid and its neighbours."""
    return city_statistics(spark, folder).select("n", "sum_z2", "sum_z4", "sum_cross")


def morans_i(spark: SparkSession, folder: str) -> DataFrame:
    """Global Moran's I of accident counts on the city grid, no distance limit."""
    return city_statistics(spark, folder).select("n", "s0", "morans_i", "expected_i")


def morans_expected(spark: SparkSession, folder: str) -> DataFrame:
    """``grid, n, expected_i = -1 / (n - 1)`` for each grid."""
    sizes = grid_sizes(Tables(spark, folder))
    return sizes.select(
        "grid", "n", F.when(F.col("n") >= 2, F.lit(-1.0) / (F.col("n") - 1)).alias("expected_i")
    )


def morans_significance(spark: SparkSession, folder: str) -> DataFrame:
    """Moran's I with kurtosis, randomisation variance and z-score."""
    return city_statistics(spark, folder).select(
        "morans_i", "kurtosis", "variance_i", F.col("morans_z").alias("z_score")
    )


def gearys_c(spark: SparkSession, folder: str) -> DataFrame:
    """Geary's C with randomisation variance and z-score."""
    return city_statistics(spark, folder).select("gearys_c", "variance_c", F.col("gearys_z").alias("z_score"))


def getis_ord_g(spark: SparkSession, folder: str) -> DataFrame:
    """Getis-Ord general G with its expectation, variance and z-score."""
    return city_statistics(spark, folder).select(
        F.col("getis_g").alias("g"), "expected_g", "variance_g", F.col("getis_z").alias("z_score")
    )


def getis_ord_local(spark: SparkSession, folder: str) -> DataFrame:
    """Gi and Gi* z-scores of every city cell."""
    t, values = _city(spark, folder)
    cells = t.grid("city")
    return stats.local_getis_ord(values, grid_gap_weights(t, "city"), cells.select("cell_id"), grid_size(cells))


def local_morans_i(spark: SparkSession, folder: str) -> DataFrame:
    """Local Moran's I of accident counts for every city cell, with its
    randomisation z-score and quadrant."""
    t, values = _city(spark, folder)
    cells = t.grid("city")
    return stats.local_morans(values, grid_gap_weights(t, "city"), cells.select("cell_id"), grid_size(cells))


def row_standardised_morans(spark: SparkSession, folder: str) -> DataFrame:
    """Moran's I on the city grid with row-standardised weights."""
    t = Tables(spark, folder)
    w = wt.row_standardise(grid_gap_weights(t, "city").select("src", "dst", "weight"))
    return city_statistics(spark, folder, w).select(
        "s0", "morans_i", "expected_i", "variance_i", F.col("morans_z").alias("z_score")
    )


def morans_i_pairwise(spark: SparkSession, folder: str) -> DataFrame:
    """Moran's I by the first analysis's own formula on the city grid."""
    t, values = _city(spark, folder)
    pairs = grid_gap_weights(t, "city").withColumn("kept", F.col("distance_km") <= F.lit(MAX_KM))
    return stats.morans_i_pairwise(values, pairs, grid_size(t.grid("city")))


def morans_by_band(spark: SparkSession, folder: str) -> DataFrame:
    """Moran's I of accident counts for each distance band of cell pairs."""
    t, values = _city(spark, folder)
    pairs = centre_pairs_within(t.grid("city"), BAND_LIMIT_KM, facts=t.facts("city"))
    weights = wt.band_weights(pairs)
    groups = grid_size(t.grid("city")).select(
        F.explode(F.array(*[F.lit(b[0]) for b in wt.DEFAULT_BANDS])).alias("band"), "n"
    )
    out = stats.global_statistics(values, weights, groups, weight_keys=["band"], symmetric=True)
    return out.select("band", "s0", "morans_i", "expected_i", F.col("morans_z").alias("z_score"))


def morans_permutation_test(spark: SparkSession, folder: str, permutations: int = 999, seed: int = 20170101) -> DataFrame:
    """Pseudo p-value of the city grid's Moran's I from permutations."""
    t, values = _city(spark, folder)
    weights = grid_gap_weights(t, "city")
    observed = stats.global_statistics(values, weights, grid_size(t.grid("city")), symmetric=True)
    dense = dense_counts(t.grid("city"), values).select("cell_id", F.col("count").alias("value"))
    return stats.permutation_morans(dense, weights, observed, permutations, seed)


def spot_class(z: F.Column, threshold: float = HOT_Z) -> F.Column:
    """``hot`` above the threshold, ``cold`` below its negative, else ``none``."""
    return (
        F.when(z.isNull(), F.lit(None).cast("string"))
        .when(z > threshold, F.lit("hot"))
        .when(z < -threshold, F.lit("cold"))
        .otherwise(F.lit("none"))
    )


def hot_spot_map(spark: SparkSession, folder: str) -> DataFrame:
    """Gi* hot and cold spots of all geocoded incidents on the fine grid."""
    t = Tables(spark, folder)
    cells = t.grid("fine")
    values = counts_in(all_card_points(t), [t.layer("fine")]).drop("grid")
    local = stats.local_getis_ord(values, grid_touching_weights(t, "fine"), cells.select("cell_id"), grid_size(cells))
    return local.select("cell_id", "count", "gi_star_z", spot_class(F.col("gi_star_z")).alias("spot"))


def monthly_morans_i(spark: SparkSession, folder: str) -> DataFrame:
    """Moran's I of accident counts for each calendar month of incident time."""
    t = Tables(spark, folder)
    pts = t.category_points("accidents").where(F.col("datetime").isNotNull())
    # Written once: the months come from all points, those outside the grid included.
    pts = materialize(pts.select("id", "x", "y", month_start("datetime").alias("month")))
    values = city_counts(t, pts, keys=["month"])
    n = grid_size(t.grid("city")).select(F.struct("n")).scalar()["n"]
    groups = pts.select("month").distinct().select("month", n.alias("n"))
    out = stats.global_statistics(values, grid_gap_weights(t, "city"), groups, value_keys=["month"], symmetric=True)
    return out.select("month", "points", "morans_i", F.col("morans_z").alias("z_score"))


def multi_grid_morans(spark: SparkSession, folder: str) -> DataFrame:
    """Moran's I of accident counts on the region, city and fine grids."""
    t = Tables(spark, folder)
    pts = t.category_points("accidents").select("id", "x", "y")
    values = counts_in(pts, [t.layer(g) for g in GRIDS])
    weights = None
    for g in GRIDS:
        w = grid_touching_weights(t, g).select(F.lit(g).alias("grid"), "src", "dst", "weight")
        weights = w if weights is None else weights.unionByName(w)
    out = stats.global_statistics(
        values, weights, grid_sizes(t), value_keys=["grid"], weight_keys=["grid"], symmetric=True
    )
    return out.select("grid", "n", "s0", "morans_i", "expected_i", F.col("morans_z").alias("z_score"))
