"""Forecasts against the counts that followed."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridstats.operators.forecasts import forecast_series
from gridstats.plans.cells import daily_cell_counts
from gridstats.plans.common import Tables
from gridstats.plans.daily import cell_daily_forecast

FIRST = dt.date(2020, 1, 1)


def _plain_error(counts, start):
    """The smaller squared error of the mean and of the last week repeated, over 28 days; ``counts`` is days by series."""
    past, then = counts[:start], counts[start : start + 28]
    return min(((then - past.mean(0)) ** 2).sum(), ((then - np.tile(past[-7:], (4, 1))) ** 2).sum())


def _forecast(spark, counts, last):
    rows = [(c, FIRST + dt.timedelta(days=d), int(n)) for (d, c), n in np.ndenumerate(counts) if n]
    series = spark.createDataFrame(rows, "c int, day date, count long")
    out = forecast_series(series, spark.range(counts.shape[1]).select(F.col("id").cast("int").alias("c")), "c", first=FIRST, last=FIRST + dt.timedelta(days=last))
    table = out.toPandas().pivot(index="day", columns="c")
    assert table.shape == (56, 2 * counts.shape[1])
    return table.actual.to_numpy()[:28], table.forecast.to_numpy()


@pytest.mark.parametrize("kind", ["even", "weekly", "step"])
def test_forecasts_follow_the_series(spark, kind):
    rng = np.random.default_rng(7)
    level = np.outer(np.ones(400), rng.uniform(0.5, 9, 12))
    level[:, 3] = 0
    if kind == "weekly":
        level *= np.array([0.1, 0.1, 1, 1, 1, 2, 3])[np.arange(400) % 7][:, None]
    if kind == "step":
        level[250:] *= 5
    counts = rng.poisson(level)
    actual, made = _forecast(spark, counts[:372], 371)
    assert (actual == counts[344:372]).all()
    for start, got in ((344, made[:28]), (372, made[28:])):
        error = ((counts[start : start + 28] - got) ** 2).sum()
        assert error <= 1.05 * _plain_error(counts, start)
        if kind != "even":
            assert error < 0.8 * ((counts[start : start + 28] - counts[:start].mean(0)) ** 2).sum()


def test_cell_forecasts_on_cards_known_earlier(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.01")
    for name in ("card_accidents", "geocodes", "cells_city"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    cut = dt.date(2018, 9, 10)
    cards = spark.read.parquet(f"{folder}/cards.parquet")
    cards.where(F.to_date("createddatetime") <= F.lit(cut)).write.parquet(f"{scratch}/cards.parquet")
    got = cell_daily_forecast(spark, scratch).toPandas()
    assert len(got) == 5600 and got.forecast.ge(0).all() and got.actual.notna().sum() == 2800
    table = got.pivot(index="day", columns="cell_id", values="forecast")
    assert table.index[28] == cut
    found = daily_cell_counts(Tables(spark, folder)).where("day >= '2017-01-01'").toPandas()
    days = [dt.date(2017, 1, 1) + dt.timedelta(days=i) for i in range(730)]
    counts = found.pivot(index="day", columns="cell_id", values="count").reindex(index=days, columns=range(100)).fillna(0).to_numpy()
    start = days.index(cut)
    for at, made in ((start - 28, table[:28]), (start, table[28:])):
        assert ((counts[at : at + 28] - made.to_numpy()) ** 2).sum() <= 1.05 * _plain_error(counts, at)


def test_no_cards_give_no_forecast(spark, data_dir, scratch):
    for name in ("card_accidents", "geocodes", "cells_city", "cards"):
        table = spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet")
        (table.limit(0) if name == "cards" else table).write.parquet(f"{scratch}/{name}.parquet")
    assert cell_daily_forecast(spark, scratch).isEmpty()
