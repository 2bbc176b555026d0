"""Accident counts per city cell kept current while cards stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstats.operators.containment import points_in_grids
from gridstats.operators.grid import GridFacts
from gridstats.plans.common import Tables, dense_counts
from gridstats.session import fresh_path, materialize
from gridstats.streaming.common import overwrite_sink, run_available, table_stream


def card_cells(links: DataFrame, points: DataFrame, layer: tuple[str, DataFrame, GridFacts]) -> DataFrame:
    """``id, cell_id, n``: how many of a card's points lie in each cell.

    ``links`` is a category's link table, ``points`` the parsed geocodes
    ``id, x, y``. The table is computed once, in order of card id, so that no
    micro-batch reads links or geocodes again. It grows with the incidents, so
    batches are joined with it by a shuffle; a broadcast would send all of it
    through the driver for every batch.
    """
    located = links.select(F.col("cardid").alias("id")).join(points, "id").select("id", "x", "y")
    counts = points_in_grids(located, [layer]).groupBy("id", "cell_id").agg(F.count(F.lit(1)).alias("n"))
    return materialize(counts.repartitionByRange("id").sortWithinPartitions("id")).hint("merge")


def count_stream(cards: DataFrame, located: DataFrame) -> DataFrame:
    """Streaming counts ``cell_id, count`` of points per cell.

    ``cards`` is a stream, ``located`` comes from :func:`card_cells`. Late
    cards count like any other, since the counts are not windowed in time.
    """
    return cards.select("id").join(located, "id").groupBy("cell_id").agg(F.sum("n").alias("count"))


def start_cell_counts(counts: DataFrame, output: str, checkpoint: str, available_now: bool = True):
    """Write the running counts to ``output`` after every batch.

    Progress and aggregation state live in ``checkpoint``; a restart resumes
    from the last committed batch without losing or double counting cards.
    The number of groups is bounded by the grid, so the whole table is
    rewritten each batch.
    """
    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(overwrite_sink(output))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_cell_counts(spark: SparkSession, output: str, cells: DataFrame) -> DataFrame:
    """The current counts for every cell, 0 for cells with none yet."""
    counts = spark.read.parquet(output).select("cell_id", F.col("count").alias("value"))
    return dense_counts(cells, counts)


def streaming_cell_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the folder's cards through the counting job and return the
    final counts per city cell."""
    t = Tables(spark, folder)
    stream = table_stream(spark, folder, "cards", t.cards.schema)
    counts = count_stream(stream, card_cells(t.links("accidents"), t.points, t.layer("city")))
    output = fresh_path(spark, "stream-cell-counts")
    run_available(start_cell_counts(counts, output, fresh_path(spark, "stream-cell-counts-checkpoint")))
    return read_cell_counts(spark, output, t.grid("city"))
