"""Geocoder output files ingested as they arrive, exactly once per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstats.session import fresh_path
from gridstats.sources.geocodes import GEOCODE_SCHEMA, geocode_ingest
from gridstats.streaming.common import file_stream, run_available, table_pattern


def ingest_sink(points_path: str, quarantine_path: str):
    """``foreachBatch`` function writing usable points and quarantined rows.

    Each batch goes to its own ``batch=<id>`` folder in both tables, so a
    batch replayed after a failure replaces its own output.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = geocode_ingest(batch).persist()
        try:
            rows.where("valid").select("id", "address", "x", "y").write.mode("overwrite").parquet(
                f"{points_path}/batch={batch_id}"
            )
            rows.where("NOT valid").select("id", "address", "x", "y").write.mode("overwrite").parquet(
                f"{quarantine_path}/batch={batch_id}"
            )
        finally:
            rows.unpersist()

    return write


def start_geocode_ingest(
    spark: SparkSession,
    landing: str,
    points_path: str,
    quarantine_path: str,
    checkpoint: str,
    fmt: str = "csv",
    glob: str | None = None,
    available_now: bool = True,
):
    """Start ingesting geocoder files from ``landing`` with the fixed schema.

    CSV files need a header in schema order; a file with swapped coordinate
    headers fails the batch instead of being misread.
    """
    options = {"header": "true", "enforceSchema": "false", "nullValue": "", "escape": '"'} if fmt == "csv" else {}
    stream = file_stream(spark, landing, GEOCODE_SCHEMA, fmt=fmt, glob=glob, **options)
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        ingest_sink(points_path, quarantine_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_ingested(spark: SparkSession, points_path: str, quarantine_path: str) -> DataFrame:
    """Both ingested tables as one: ``id, address, x, y, valid``."""
    cols = ["id", "address", "x", "y"]
    good = spark.read.parquet(points_path).select(*cols).withColumn("valid", F.lit(True))
    bad = spark.read.parquet(quarantine_path).select(*cols).withColumn("valid", F.lit(False))
    return good.unionByName(bad)


def streaming_geocode_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the folder's geocoder file as a stream and return all rows."""
    points, quarantine = fresh_path(spark, "stream-points"), fresh_path(spark, "stream-quarantine")
    query = start_geocode_ingest(
        spark, table_pattern(folder, "geocodes"), points, quarantine, fresh_path(spark, "stream-geocodes-checkpoint"), fmt="parquet"
    )
    run_available(query)
    return read_ingested(spark, points, quarantine)
