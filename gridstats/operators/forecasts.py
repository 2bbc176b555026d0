"""Forecasts of many daily series at once, each chosen by how it did before."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridstats.session import materialize

#: Days after which a count weighs half as much in a level; None weighs all alike.
HALF_LIVES = (None, 182, 56, 14)


def _level(half_life: int | None, age: Column, days: Column) -> Column:
    """Weighted mean of ``count`` over all ``days`` before the start, those without a row being 0."""
    if half_life is None:
        return F.sum("count") / F.first(days)
    step = 2 ** (-1 / half_life)
    total = step * (1 - F.pow(F.lit(step), F.first(days))) / (1 - step)
    return F.sum(F.col("count") * F.pow(F.lit(step), age)) / total


def candidate_forecasts(series: DataFrame, ids: DataFrame, key: str, first: dt.date, starts: Sequence[dt.date], horizon: int) -> DataFrame:
    """``start, <key>, day, method, forecast`` for ``horizon`` days from each start.

    Only counts from ``first`` to the day before a start are used for it.
    Methods are a level per series, by how fast it forgets, with and without
    the week's shape over all series, and the last week repeated.
    """
    begin = F.explode(F.array(*[F.lit(s) for s in starts])).alias("start")
    known = series.select(key, "day", F.col("count").cast("double").alias("count"), begin).where((F.col("day") >= F.lit(first)) & (F.col("day") < F.col("start")))
    age, days = F.datediff("start", "day"), F.datediff("start", F.lit(first))
    levels = known.groupBy("start", key).agg(*[_level(h, age, days).alias(f"level{i}") for i, h in enumerate(HALF_LIVES)])
    week = known.where(age <= 7).groupBy("start", key, F.dayofweek("day").alias("weekday")).agg(F.sum("count").alias("last_week"))

    spans = ids.sparkSession.range(1).select(begin)
    dates = spans.select("start", F.explode(F.sequence(F.lit(first), F.date_sub("start", 1))).alias("day"))
    shape = dates.join(known.groupBy("start", "day").agg(F.sum("count").alias("count")), ["start", "day"], "left")
    shape = shape.groupBy("start", F.dayofweek("day").alias("weekday")).agg(F.avg(F.coalesce("count", F.lit(0.0))).alias("mean"))
    of_all = F.avg("mean").over(Window.partitionBy("start"))
    shape = shape.select("start", "weekday", F.coalesce(F.try_divide("mean", of_all), F.lit(1.0)).alias("shape"))

    rows = ids.select(key, begin).select("*", F.explode(F.sequence("start", F.date_add("start", horizon - 1))).alias("day"))
    rows = rows.withColumn("weekday", F.dayofweek("day")).join(F.broadcast(shape), ["start", "weekday"], "left")
    rows = rows.join(levels, ["start", key], "left").join(week, ["start", key, "weekday"], "left")
    level = [F.col(f"level{i}") for i in range(len(HALF_LIVES))]
    methods = F.array(*level, *[x * F.coalesce("shape", F.lit(1.0)) for x in level], F.col("last_week"))
    out = rows.select("start", key, "day", F.posexplode(methods).alias("method", "forecast"))
    return out.withColumn("forecast", F.coalesce("forecast", F.lit(0.0)))


def forecast_series(series: DataFrame, ids: DataFrame, key: str, *, first: dt.date, last: dt.date, horizon: int = 28) -> DataFrame:
    """``<key>, day, actual, forecast`` over the last ``horizon`` known days and as many after them.

    ``series`` has ``<key>, day, count``; days without a row count 0, and
    ``ids`` names all series. Known days go from ``first`` to ``last``. Each
    period is forecast from the days before it, by the method with the
    smallest squared error over all series in the period before that. So the
    first half shows how well the second will do. ``actual`` is null there.
    """
    days = [last + dt.timedelta(days=1 - horizon * i) for i in (2, 1, 0)]
    made = materialize(candidate_forecasts(series, ids, key, first, days, horizon))
    actual = series.select(key, "day", "count")
    known = F.when(F.col("day") <= F.lit(last), F.coalesce(F.col("count"), F.lit(0)).cast("long"))
    judged = materialize(made.join(actual, [key, "day"], "left").withColumn("actual", known).drop("count"))
    errors = judged.where("actual IS NOT NULL").groupBy("start", "method").agg(F.sum(F.pow(F.col("actual") - F.col("forecast"), 2)).alias("error"))
    best = errors.groupBy("start").agg(F.min(F.struct("error", "method"))["method"].alias("method"))
    chosen = best.select(F.date_add("start", horizon).alias("start"), "method")
    return judged.join(F.broadcast(chosen), ["start", "method"]).select(key, "day", "actual", "forecast")
