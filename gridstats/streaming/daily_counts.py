"""Daily series of city incidents with sufferers, maintained from a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridstats.plans.common import Tables
from gridstats.plans.daily import city_sufferer_cards, daily_counts
from gridstats.session import fresh_path, materialize
from gridstats.streaming.common import overwrite_sink, run_available, table_stream


def daily_stream(cards: DataFrame, sufferers: DataFrame) -> DataFrame:
    """Streaming ``day, count`` of city cards with sufferers per incident day.

    A card entered days after its incident still adds to its incident day,
    so earlier days are revised rather than closed; the state holds one row
    per day.
    """
    return daily_counts(city_sufferer_cards(cards, sufferers))


def start_daily_counts(series: DataFrame, output: str, checkpoint: str, available_now: bool = True):
    """Rewrite the series at ``output`` after each batch, revised days included."""
    writer = (
        series.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(overwrite_sink(output))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def streaming_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the folder's cards through the daily series and return it."""
    t = Tables(spark, folder)
    stream = table_stream(spark, folder, "cards", t.cards.schema)
    # Each card with sufferers once, so that no micro-batch reads the link table.
    sufferers = materialize(t.links("sufferers").select("cardid").distinct())
    output = fresh_path(spark, "stream-daily")
    query = start_daily_counts(daily_stream(stream, sufferers), output, fresh_path(spark, "stream-daily-checkpoint"))
    run_available(query)
    return spark.read.parquet(output).select("day", "count")
