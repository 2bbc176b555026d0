"""Spatial weights tables: filters, bands, totals and matrix conversions.

A weights table has ``src, dst, weight`` and optional group keys; pairs are
directed and unique, and a cell is never paired with itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Distance bands in kilometres, each (low, high], with their labels.
DEFAULT_BANDS = (("0-5", 0.0, 5.0), ("5-10", 5.0, 10.0), ("10-20", 10.0, 20.0))


def within_distance(pairs: DataFrame, max_km: float) -> DataFrame:
    """Pairs whose ``distance_km`` is at most ``max_km``, inclusive."""
    return pairs.where(F.col("distance_km") <= F.lit(float(max_km)))


def band_label(distance: F.Column, bands=DEFAULT_BANDS) -> F.Column:
    """Label of the ``(low, high]`` band that holds the distance, else null."""
    expr = None
    for label, lo, hi in bands:
        cond = (distance > F.lit(float(lo))) & (distance <= F.lit(float(hi)))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def distance_bands(pairs: DataFrame, bands=DEFAULT_BANDS) -> DataFrame:
    """Label pairs by distance band; pairs in no band are dropped."""
    return pairs.withColumn("band", band_label(F.col("distance_km"), bands)).where(F.col("band").isNotNull())


def band_weights(pairs: DataFrame, bands=DEFAULT_BANDS) -> DataFrame:
    """Binary weights per band: ``band, src, dst, weight``."""
    return distance_bands(pairs, bands).select("band", "src", "dst", F.lit(1.0).alias("weight"))


def binary(pairs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Weight 1 for every pair."""
    return pairs.select(*keys, "src", "dst", F.lit(1.0).alias("weight"))


def row_standardise(weights: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Divide each weight by its row sum, so that every cell's neighbours
    share one unit of weight."""
    k = list(keys)
    sums = weights.groupBy(*k, "src").agg(F.sum("weight").alias("_row"))
    return weights.join(sums, [*k, "src"]).select(
        *k, "src", "dst", F.try_divide(F.col("weight"), F.col("_row")).alias("weight")
    )


def degrees(weights: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per cell, the sum of its outgoing and incoming weights: ``cell_id, degree``."""
    k = list(keys)
    ends = weights.select(*k, F.col("src").alias("cell_id"), "weight").unionByName(
        weights.select(*k, F.col("dst").alias("cell_id"), "weight")
    )
    return ends.groupBy(*k, "cell_id").agg(F.sum("weight").alias("degree"))


def weight_totals(weights: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``s0``, ``s1`` and ``s2`` of a weights table, per group of ``keys``.

    ``s0 = sum w_ij``; ``s1 = 1/2 sum_ij (w_ij + w_ji)^2``, grouped by the
    unordered pair so that an edge whose reverse is missing still counts;
    ``s2 = sum_i (sum_j w_ij + sum_j w_ji)^2``.
    """
    k = list(keys)
    lo, hi = F.least("src", "dst"), F.greatest("src", "dst")
    pair = weights.groupBy(*k, lo.alias("_lo"), hi.alias("_hi")).agg(F.sum("weight").alias("_t"))
    s1_term = F.when(F.col("_lo") == F.col("_hi"), 2 * F.col("_t") * F.col("_t")).otherwise(F.col("_t") * F.col("_t"))
    s1 = pair.groupBy(*k).agg(F.sum(s1_term).alias("s1"))
    s0 = weights.groupBy(*k).agg(F.sum("weight").alias("s0"), F.count(F.lit(1)).alias("pairs"))
    s2 = degrees(weights, k).groupBy(*k).agg(F.sum(F.col("degree") * F.col("degree")).alias("s2"))
    if k:
        return s0.join(s1, k).join(s2, k)
    from gridstats.operators.stats import combine_rows

    return combine_rows([s0, s1, s2])


def edge_summary(pairs: DataFrame) -> DataFrame:
    """Number of pairs, mean distance, summed squared deviation and
    population variance of ``distance_km``."""
    return pairs.agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg("distance_km").alias("mean_km"),
        F.var_pop("distance_km").alias("var_km"),
    ).select(
        "pairs",
        "mean_km",
        (F.col("var_km") * F.col("pairs")).alias("sum_sq_dev"),
        "var_km",
    )


def dense_rows(weights: DataFrame, cells: DataFrame, n: int) -> DataFrame:
    """A dense ``n`` by ``n`` weights matrix as one row per cell:
    ``row int, values array<double>``, with cell ids as indexes."""
    per_row = weights.groupBy("src").agg(F.map_from_entries(F.collect_list(F.struct("dst", "weight"))).alias("_m"))
    rows = cells.select(F.col("cell_id").alias("src")).join(per_row, "src", "left")
    values = F.transform(
        F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint")),
        lambda j: F.coalesce(F.element_at(F.col("_m"), j), F.lit(0.0)),
    )
    return rows.select(F.col("src").cast("int").alias("row"), values.alias("values"))


def adjacency_to_edges(matrix_rows: DataFrame) -> DataFrame:
    """Edges ``v1, v2, weight`` of the positive entries of a dense matrix.

    ``matrix_rows`` has ``row`` and ``values``, an array of doubles; indexes
    are zero-based and a positive diagonal entry is kept. Zero, negative and
    NaN entries are dropped.
    """
    entries = matrix_rows.select(
        F.col("row").cast("int").alias("v1"), F.posexplode("values").alias("v2", "weight")
    )
    return entries.where((F.col("weight") > 0) & ~F.isnan("weight")).select(
        "v1", F.col("v2").cast("int").alias("v2"), "weight"
    )


def matrix_to_rows(entries: DataFrame, n_rows: int) -> DataFrame:
    """One vector per matrix row from column-major ``position, value`` entries.

    ``position = n_rows * column + row``. Each result row ``row, values``
    holds its entries in column order.
    """
    e = entries.select(
        (F.col("position") % n_rows).cast("int").alias("row"),
        F.floor(F.col("position") / n_rows).cast("int").alias("col"),
        F.col("value").cast("double").alias("value"),
    )
    grouped = e.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("col", "value"))).alias("_e"))
    return grouped.select("row", F.transform("_e", lambda s: s["value"]).alias("values"))
