"""Daily series of city incidents with sufferers, and its forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstats.functions.text import incident_day
from gridstats.operators import incidents
from gridstats.operators.forecasts import forecast_series
from gridstats.plans.cells import daily_cell_counts
from gridstats.plans.common import CITY_NAME, Tables
from gridstats.session import materialize

FORECAST_DAYS = 28
#: Days after an incident by which its card is entered.
ENTRY_DAYS = 21


def city_sufferer_cards(cards: DataFrame, sufferers: DataFrame, city: str = CITY_NAME) -> DataFrame:
    """Cards in the city with at least one sufferer row, each card once."""
    return incidents.in_city(incidents.semi_join_category(cards, sufferers), city)


def daily_counts(cards: DataFrame) -> DataFrame:
    """``day, count``: cards per incident day as a double; a null day is a row."""
    return cards.groupBy(incident_day("datetime").alias("day")).agg(F.count("id").cast("double").alias("count"))


def sufferer_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Daily series of city incidents with sufferers."""
    t = Tables(spark, folder)
    return daily_counts(city_sufferer_cards(t.cards, t.links("sufferers")))


def sufferer_incident_listing(spark: SparkSession, folder: str) -> DataFrame:
    """City incident cards with sufferers, in ascending id order."""
    t = Tables(spark, folder)
    cards = city_sufferer_cards(t.cards, t.links("sufferers"))
    return cards.select("id", "addresscode", "addresstext", incident_day("datetime").alias("day")).orderBy("id")


def calendar(series: DataFrame, horizon: int) -> DataFrame:
    """Every day from the first day of the series to ``horizon`` days after
    its last, with the series' count (0 on days without cards, null after
    the last day)."""
    days = series.where(F.col("day").isNotNull())
    span = days.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    lo = span.select(F.struct("lo", "hi")).scalar()
    all_days = span.select(F.explode(F.sequence(F.col("lo"), F.date_add(F.col("hi"), horizon))).alias("day"))
    return all_days.join(days.select("day", "count"), "day", "left").select(
        "day",
        F.when(F.col("day") <= lo["hi"], F.coalesce(F.col("count"), F.lit(0.0))).alias("count"),
        F.datediff(F.col("day"), lo["lo"]).cast("double").alias("t"),
    )


def forecast_daily(series: DataFrame, horizon: int = FORECAST_DAYS) -> DataFrame:
    """Fit trend, weekday and yearly seasonality to a daily series and
    forecast ``horizon`` days ahead.

    The model is a linear regression, fitted by Spark ML on the executors,
    of the count on the day index, weekday indicators and one yearly sine
    and cosine pair. Result: ``day, count`` (null for future days),
    ``fitted``, ``lower`` and ``upper`` (fitted value plus and minus 1.96
    residual standard deviations) and ``kind`` (``history`` or
    ``forecast``).
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    cal = calendar(series, horizon)
    dow = F.dayofweek("day")
    feats = cal.select(
        "day",
        "count",
        "t",
        *[(dow == d).cast("double").alias(f"dow{d}") for d in range(2, 8)],
        F.sin(F.col("t") * F.lit(2 * 3.141592653589793 / 365.25)).alias("ys"),
        F.cos(F.col("t") * F.lit(2 * 3.141592653589793 / 365.25)).alias("yc"),
    )
    cols = ["t", *[f"dow{d}" for d in range(2, 8)], "ys", "yc"]
    data = VectorAssembler(inputCols=cols, outputCol="features").transform(feats)
    history = data.where(F.col("count").isNotNull())
    model = LinearRegression(featuresCol="features", labelCol="count", solver="normal", regParam=0.0).fit(history)
    sigma = float(model.summary.rootMeanSquaredError)
    pred = model.transform(data)
    band = F.lit(1.96 * sigma)
    return pred.select(
        "day",
        "count",
        F.col("prediction").alias("fitted"),
        (F.col("prediction") - band).alias("lower"),
        (F.col("prediction") + band).alias("upper"),
        F.when(F.col("count").isNull(), F.lit("forecast")).otherwise(F.lit("history")).alias("kind"),
    )


def daily_counts_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Four-week forecast of the daily series of city incidents with sufferers."""
    return forecast_daily(sufferer_daily_counts(spark, folder), FORECAST_DAYS)


def cell_daily_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Accidents per city cell and day, four weeks ahead: ``cell_id, day, actual, forecast``.

    The last four known weeks are forecast in the same way and come with
    their actual counts. Days are known up to the one before the latest card
    was entered. Without cards there is no row.
    """
    t = Tables(spark, folder)
    entered = F.to_date("createddatetime")
    first, last = t.cards.agg(F.min(entered), F.date_sub(F.max(entered), 1)).first()
    counts, cells = materialize(daily_cell_counts(t)), t.grid("city").select("cell_id")
    if first is None or last < first:
        return counts.limit(0).select("cell_id", "day", F.col("count").alias("actual"), F.lit(0.0).alias("forecast"))
    return forecast_series(counts, cells, "cell_id", first=first, last=last, horizon=FORECAST_DAYS)


def daily_counts_nowcast(spark: SparkSession, folder: str) -> DataFrame:
    """What the last three weeks' counts will be once all cards are entered: ``day, known, share, expected``.

    ``share`` is the part of a day's cards that are entered after as many
    days as have passed since, taken from all earlier days.
    """
    t = Tables(spark, folder)
    cards = city_sufferer_cards(t.cards, t.links("sufferers")).where(F.col("datetime").isNotNull())
    day, entered = incident_day("datetime"), F.to_date("createddatetime")
    delays = cards.groupBy(day.alias("day"), F.greatest(F.datediff(entered, day), F.lit(0)).alias("delay")).agg(F.count("*").alias("n"))
    delays = materialize(delays)
    latest = t.cards.select(F.max(entered).alias("latest")).where("latest IS NOT NULL")
    recent = latest.select("latest", F.explode(F.sequence(F.date_sub("latest", ENTRY_DAYS - 1), "latest")).alias("day"))
    recent = materialize(recent.withColumn("passed", F.datediff("latest", "day")))
    earlier = delays.where(F.col("day") < F.coalesce(recent.select(F.min("day")).scalar(), F.lit("1970-01-01").cast("date")))
    by_delay = materialize(earlier.groupBy("delay").agg(F.sum("n").alias("n")))
    entered_by = recent.select("passed").join(by_delay, F.col("delay") <= F.col("passed")).groupBy("passed").agg(F.sum("n").alias("entered"))
    known = delays.groupBy("day").agg(F.sum("n").alias("known"))
    share = F.try_divide(F.coalesce("entered", F.lit(0)), by_delay.select(F.sum("n")).scalar())
    out = recent.join(entered_by, "passed", "left").join(known, "day", "left")
    out = out.select("day", F.coalesce("known", F.lit(0)).alias("known"), share.alias("share"))
    return out.withColumn("expected", F.try_divide("known", "share"))
