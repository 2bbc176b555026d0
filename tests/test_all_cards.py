"""Clustering of all cards, in any category or none."""

import os

from pyspark.sql import functions as F

from gridstats.plans.cells import cell_counts_fine
from gridstats.plans.clustering import all_cards_clustering


def test_points_are_those_of_the_fine_counts(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    rows = {r.grid: r for r in all_cards_clustering(spark, folder).collect()}
    assert set(rows) == {"region", "city", "fine"}
    assert rows["fine"].points == cell_counts_fine(spark, folder).agg(F.sum("count")).first()[0]
