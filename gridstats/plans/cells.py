"""Points placed in grid cells and counted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstats.functions.text import incident_day
from gridstats.operators.containment import CLOSED, HALF_OPEN, OPEN, points_in_grids
from gridstats.plans.common import CATEGORIES, MAX_KM, Tables, counts_in, dense_counts, grid_gap_weights
from gridstats.session import materialize


def _placed(spark: SparkSession, folder: str, boundary: str) -> DataFrame:
    t = Tables(spark, folder)
    pts = t.category_points("accidents").select("id", "x", "y")
    return points_in_grids(pts, [t.layer("city")], boundary).select("cell_id", "id", "x", "y")


def points_in_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Accident points in city cells, half-open: ``cell_id, id, x, y``."""
    return _placed(spark, folder, HALF_OPEN)


def points_in_cells_closed(spark: SparkSession, folder: str) -> DataFrame:
    """Accident points in city cells, closed: edge points in every touching cell."""
    return _placed(spark, folder, CLOSED)


def points_in_cells_open(spark: SparkSession, folder: str) -> DataFrame:
    """Accident points strictly inside city cells."""
    return _placed(spark, folder, OPEN)


def cell_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Accident points per city cell, empty cells as 0: ``cell_id, count``."""
    t = Tables(spark, folder)
    counts = counts_in(t.category_points("accidents").select("id", "x", "y"), [t.layer("city")])
    return dense_counts(t.grid("city"), counts)


def all_card_points(t: Tables) -> DataFrame:
    """Every card with its valid geocode rows, whatever its category."""
    return t.cards.select("id").join(t.points, "id")


def cell_counts_fine(spark: SparkSession, folder: str) -> DataFrame:
    """All geocoded cards per cell of the fine grid, empty cells as 0."""
    t = Tables(spark, folder)
    counts = counts_in(all_card_points(t), [t.layer("fine")])
    return dense_counts(t.grid("fine"), counts)


def daily_cell_counts(t: Tables) -> DataFrame:
    """Accident points per city cell and incident day: ``cell_id, day, count``."""
    pts = t.category_points("accidents").where(F.col("datetime").isNotNull())
    pts = pts.select("id", "x", "y", incident_day("datetime").alias("day"))
    placed = points_in_grids(pts, [t.layer("city")])
    return placed.groupBy("cell_id", "day").agg(F.count(F.lit(1)).alias("count"))


def cell_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Accident points per city cell and incident day: ``cell_id, day, count``."""
    return daily_cell_counts(Tables(spark, folder))


def category_cell_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Counts per city cell for each category side by side, zeros included."""
    t = Tables(spark, folder)
    counts = counts_in(t.categories_points(), [t.layer("city")], keys=["category"]).drop("grid")
    dense = t.grid("city").select("cell_id", F.explode(F.array(*[F.lit(c) for c in CATEGORIES])).alias("category"))
    return dense.join(counts, ["cell_id", "category"], "left").select(
        "cell_id", "category", F.coalesce("value", F.lit(0)).cast("bigint").alias("count")
    )


def row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows at each stage of the accident clustering job on the city grid."""
    t = Tables(spark, folder)
    pts = materialize(t.category_points("accidents").select("id", "x", "y"))
    placed = points_in_grids(pts, [t.layer("city")])
    pairs = grid_gap_weights(t, "city")

    def n(df: DataFrame) -> F.Column:
        return df.select(F.count(F.lit(1))).scalar()

    return spark.range(1).select(
        n(pts).alias("points"),
        n(placed).alias("in_cells"),
        n(pairs).alias("pairs"),
        n(pairs.where(F.col("distance_km") <= F.lit(MAX_KM))).alias("pairs_5km"),
        n(t.grid("city")).alias("cells"),
    )
