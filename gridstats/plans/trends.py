"""How hot spots develop over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstats.functions.text import month_start
from gridstats.operators import stats
from gridstats.plans.common import Tables, city_counts, grid_gap_weights, grid_size
from gridstats.plans.statistics import HOT_Z
from gridstats.session import materialize


def mann_kendall(series: DataFrame, key: str, time: str, value: str) -> DataFrame:
    """``<key>, trend_z``: the Mann-Kendall trend statistic of each key's series.

    ``series`` has one row per key and time. Later values are compared with
    all earlier ones of the same key, so use it for short series, such as
    months. ``trend_z`` is null where all values are equal.
    """
    a = series.select(key, F.col(time).alias("t"), F.col(value).alias("z"))
    later = a.select(key, F.col("t").alias("t2"), F.col("z").alias("z2"))
    rises = a.join(later, key).where("t < t2").groupBy(key).agg(F.sum(F.signum(F.col("z2") - F.col("z"))).alias("s"))

    def spread(n: F.Column) -> F.Column:
        return n * (n - 1) * (2 * n + 5)

    ties = a.groupBy(key, "z").agg(F.count("*").alias("n")).groupBy(key).agg(F.sum("n").alias("m"), F.sum(spread(F.col("n"))).alias("tied"))
    variance = (spread(F.col("m")) - F.col("tied")) / 18
    s = F.coalesce("s", F.lit(0.0))
    return ties.join(rises, key, "left").select(key, F.when(variance > 0, (s - F.signum(s)) / F.sqrt(variance)).alias("trend_z"))


def emerging_hot_spots(spark: SparkSession, folder: str) -> DataFrame:
    """Which accident hot spots grow, fade or last: monthly Gi* of each city cell and its trend.

    ``cell_id, months, hot_months, last_gi_star_z, trend_z``. Months run from
    the first to the last in which cards were entered; one in which all cells
    have the same count has no Gi* and is left out.
    """
    t = Tables(spark, folder)
    points = t.category_points("accidents").where(F.col("datetime").isNotNull())
    values = city_counts(t, points.select("id", "x", "y", month_start("datetime").alias("month")), keys=["month"])
    first, last = (t.cards.select(month_start(f("createddatetime"))).scalar() for f in (F.min, F.max))
    months = F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("month")
    cells = t.grid("city").select("cell_id")
    sizes = grid_size(cells).select("n", months)
    local = stats.local_getis_ord(values, grid_gap_weights(t, "city"), cells.select("cell_id", months), sizes, ["month"])
    scores = materialize(local.where("gi_star_z IS NOT NULL").select("cell_id", "month", "gi_star_z"))
    about = scores.groupBy("cell_id").agg(
        F.count("*").alias("months"),
        F.count_if(F.col("gi_star_z") > HOT_Z).alias("hot_months"),
        F.max_by("gi_star_z", "month").alias("last_gi_star_z"),
    )
    trend = mann_kendall(scores.withColumn("z", F.round("gi_star_z", 9)), "cell_id", "month", "z")
    return cells.join(about, "cell_id", "left").join(trend, "cell_id", "left").fillna(0, ["months", "hot_months"])
