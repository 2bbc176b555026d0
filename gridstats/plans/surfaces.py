"""Where incidents are dense, independent of the given grids' cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridstats.operators import surfaces
from gridstats.plans.cells import all_card_points
from gridstats.plans.common import SEARCH_RADIUS, Tables


def density_surface(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents per square kilometre around the centre of every fine cell."""
    t = Tables(spark, folder)
    return surfaces.kernel_density(all_card_points(t), t.grid("fine"), t.facts("fine"), radius=SEARCH_RADIUS)


def adaptive_cells(spark: SparkSession, folder: str) -> DataFrame:
    """A grid whose cells hold at most 1,000 incidents each."""
    return surfaces.adaptive_cells(all_card_points(Tables(spark, folder)))
