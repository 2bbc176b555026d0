"""The city split into regions for planning and comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstats.operators.regions import similar_regions
from gridstats.plans.cells import category_cell_profile
from gridstats.plans.common import CATEGORIES
from gridstats.plans.graph import cell_neighbours

REGIONS = 8


def city_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Eight connected regions of city cells with similar numbers of accidents, offenders and sufferers.

    Counts are compared by their logarithms, so that a few busy cells don't decide everything.
    """
    counts = category_cell_profile(spark, folder).groupBy("cell_id")
    values = counts.agg(*[F.log1p(F.sum(F.when(F.col("category") == c, F.col("count")))).alias(c) for c in CATEGORIES])
    return similar_regions(values, cell_neighbours(spark, folder), list(CATEGORIES), REGIONS)
