"""Whether severe accidents lie near each other, and what explains where accidents happen."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstats.operators.nearest import nearest_neighbours
from gridstats.operators.regression import spatial_lag_model
from gridstats.operators.stats import global_statistics
from gridstats.plans.common import Tables, counts_in
from gridstats.plans.distances import points_in_box
from gridstats.session import materialize

NEIGHBOURS = 8
#: Positions are compared as whole numbers of this part of a degree, so that equal distances are equal.
UNITS = 10_000_000


def clustering_of_values(points: DataFrame, values: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """Moran's I of the ``values`` (``cell_id, value``) of points over their ``k`` nearest neighbours.

    ``points`` has ``id, x, y`` in degrees; a point without a value counts as 0.
    One row: ``n, s0, morans_i, expected_i, variance_i, z_score,
    mean_reach``, the last being the mean distance to the ``k``-th neighbour.
    With ``k`` points or fewer all but ``n`` are null.
    """
    whole = [F.round(F.round(c, 7) * UNITS).alias(c) for c in ("x", "y")]
    points = materialize(points.select("id", *whole))
    pairs = materialize(nearest_neighbours(points, k))
    weights = pairs.select("src", "dst", F.lit(1.0).alias("weight"))
    found = global_statistics(values, weights, points.agg(F.count("*").alias("n")))
    reach = pairs.groupBy("src").agg(F.max("distance").alias("reach")).select(F.avg("reach") / UNITS).scalar()
    enough = F.col("n") > k
    columns = {"s0": F.col("s0"), "morans_i": F.col("morans_i"), "expected_i": F.col("expected_i"), "variance_i": F.col("variance_i"), "z_score": F.col("morans_z"), "mean_reach": reach}
    return found.select("n", *[F.when(enough, c).alias(name) for name, c in columns.items()])


def severity_clustering(spark: SparkSession, folder: str) -> DataFrame:
    """Do accidents with many casualties lie near each other?"""
    t = Tables(spark, folder)
    points = materialize(points_in_box(t, "region"))
    casualties = t.links("sufferers").groupBy(F.col("cardid").alias("id")).agg(F.count("*").alias("value"))
    values = materialize(points.select("id").join(casualties, "id").select(F.col("id").alias("cell_id"), "value"))
    return clustering_of_values(points, values)


def accident_lag_model(spark: SparkSession, folder: str) -> DataFrame:
    """Do offences explain where accidents happen, once the accidents in neighbouring cells are accounted for?"""
    t = Tables(spark, folder)
    names = ("accidents", "criminals")
    counts = counts_in(t.categories_points(names), [t.layer("fine")], keys=["category"])
    counts = counts.groupBy("cell_id").agg(*[F.sum(F.when(F.col("category") == c, F.col("value"))).alias(c) for c in names])
    cells = t.grid("fine").select("cell_id").join(counts, "cell_id", "left").select("cell_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in names])
    return spatial_lag_model(materialize(cells), t.touching_weights("fine"), "accidents", ["criminals"])
