"""Shared pieces of the streaming jobs: file sources, sinks and runs."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from gridstats.sources.tables import read_table

#: Micro-batches that the files of one table are spread over at most.
TABLE_BATCHES = 8


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    fmt: str = "parquet",
    glob: str | None = None,
    files_per_batch: int = 1,
    **options: str,
) -> DataFrame:
    """Files of a landing folder as a stream, oldest first, with a fixed schema.

    The schema is never inferred. ``glob`` restricts the files read; each
    micro-batch takes at most ``files_per_batch`` new files, and the
    checkpoint of the query that reads the stream records which files are
    done, so a restart skips them.
    """
    reader = spark.readStream.schema(schema).format(fmt).option("maxFilesPerTrigger", str(files_per_batch))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load(folder)


def table_stream(spark: SparkSession, folder: str, name: str, schema: T.StructType) -> DataFrame:
    """One table of a folder as a stream, whether it is a single file or a
    folder of part files. ``schema`` is the table's.

    Every micro-batch reads the static tables that the stream is joined with
    and rewrites the result. So a table of many files comes in larger batches
    and not in more of them.
    """
    files = len(read_table(spark, folder, name).inputFiles())
    return file_stream(spark, table_pattern(folder, name), schema, files_per_batch=max(1, math.ceil(files / TABLE_BATCHES)))


def table_pattern(folder: str, name: str) -> str:
    """A path pattern that only matches the table. A stream takes a plain path
    for a folder, but reads files and folders that a pattern finds."""
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def run_available(query: StreamingQuery) -> None:
    """Wait until a query started with ``availableNow`` has processed all input."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")


def overwrite_sink(path: str):
    """A ``foreachBatch`` function that replaces the table at ``path`` with
    the batch: for results whose every batch is complete."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write
