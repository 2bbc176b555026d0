"""Windowed hot spot detection over a live stream of incident cards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstats.operators import stats
from gridstats.plans.common import Tables, grid_gap_weights
from gridstats.plans.statistics import spot_class
from gridstats.session import fresh_path, materialize
from gridstats.streaming.cell_counts import card_cells
from gridstats.streaming.common import overwrite_sink, run_available, table_stream

WINDOW_DAYS = 7


def entry_day_counts(cards: DataFrame, located: DataFrame) -> DataFrame:
    """Streaming counts ``day, cell_id, value`` by the day a card was entered.

    ``located`` comes from :func:`card_cells`. There is no watermark: a card
    that arrives late still counts on its entry day. The state has at most
    one row per cell and day.
    """
    timed = cards.select("id", F.to_date("createddatetime").alias("day"))
    return timed.join(located, "id").groupBy("day", "cell_id").agg(F.sum("n").alias("value"))


def start_hot_spots(counts: DataFrame, output: str, checkpoint: str, available_now: bool = True):
    """Rewrite the counts at ``output`` after each batch, revised days included."""
    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(overwrite_sink(output))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def window_hot_spots(daily: DataFrame, weights: DataFrame, n: int, days: int = WINDOW_DAYS) -> DataFrame:
    """Gi* of every cell in every window of ``days`` entry days.

    ``n`` is the number of cells, whose ids run from 0. Windows slide by a day and cover all days with cards, so the first and
    the last ones are partly empty; a later card revises the windows of its
    day. Result: ``window_start, window_end, cell_id, count, gi_star_z, spot``.
    """
    starts = F.sequence(F.date_sub("day", days - 1), F.col("day"))
    counts = daily.select("cell_id", "value", F.explode(starts).alias("start")).groupBy("start", "cell_id").agg(F.sum("value").alias("value"))
    start = F.col("start").cast("timestamp_ntz")
    end = F.date_add("start", days).cast("timestamp_ntz")
    keys = ["window_start", "window_end"]
    counts = materialize(counts.select(start.alias("window_start"), end.alias("window_end"), "cell_id", "value"))
    sizes = counts.select(*keys).distinct().withColumn("n", F.lit(int(n)).cast("bigint"))
    targets = sizes.select(*keys, F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(int(n) - 1).cast("bigint"))).alias("cell_id"))
    local = stats.local_getis_ord(counts, weights, targets, sizes, value_keys=keys)
    return local.select(*keys, "cell_id", "count", "gi_star_z", spot_class(F.col("gi_star_z")).alias("spot"))


def streaming_hot_spots(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the folder's cards and return the Gi* of every cell and window."""
    t = Tables(spark, folder)
    stream = table_stream(spark, folder, "cards", t.cards.schema)
    counts = entry_day_counts(stream, card_cells(t.links("accidents"), t.points, t.layer("city")))
    output = fresh_path(spark, "stream-hot-spots")
    run_available(start_hot_spots(counts, output, fresh_path(spark, "stream-hot-spots-checkpoint")))
    weights = grid_gap_weights(t, "city").select("src", "dst", "weight")
    return window_hot_spots(spark.read.parquet(output), weights, t.facts("city").n)
