"""The command-line job end to end: Parquet cards and links, CSV grids."""

import os

import pandas as pd
import pytest

from gridstats.plans import job
from gridstats.plans.clustering import incident_clustering


def test_job_writes_the_clustering_table(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    grid_csv = os.path.join(scratch, "cells_city.csv")
    cells = pd.read_parquet(f"{folder}/cells_city.parquet")
    cells.rename(columns={"minx": "minX", "maxx": "maxX", "miny": "minY", "maxy": "maxY"}).to_csv(grid_csv, index=False)
    out = os.path.join(scratch, "out")
    job.main(
        [
            "--cards", f"{folder}/cards.parquet",
            "--links", f"{folder}/card_accidents.parquet",
            "--geocodes", f"{folder}/geocodes.parquet",
            "--grid", f"city={grid_csv}",
            "--output", out,
        ]
    )
    got = spark.read.parquet(out).first().asDict()
    want = [r.asDict() for r in incident_clustering(spark, folder).collect() if r.grid == "city"][0]
    assert got.keys() == want.keys()
    for key, value in want.items():
        if isinstance(value, float):
            assert got[key] == pytest.approx(value, rel=1e-12)
        else:
            assert got[key] == value
