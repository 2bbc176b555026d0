"""Stable, data-derived row numbers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_ordered_index(df: DataFrame, order_by: Sequence[str], name: str, partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 0-based rank of each row in ascending ``order_by``.

    The rank depends only on the values, never on partitioning or read
    order, and is computed without moving the table into one task. Rows are
    split into ranges of the first sort column at approximate quantiles,
    fetched once as a short list of bounds, so a row's range is a function
    of its value alone; rows are numbered within their range and shifted by
    the sizes of all earlier ranges (a table with one row per range). Rows
    must be distinct in ``order_by``.
    """
    spark = df.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "8"))
    cols = list(order_by)
    first = cols[0]
    probs = [i / partitions for i in range(1, partitions)]
    bounds = sorted({b for b in df.approxQuantile(first, probs, 0.001) if b is not None}) if probs else []
    if bounds:
        splits = [float("-inf"), *map(float, bounds), float("inf")]
        parts = Bucketizer(splits=splits, inputCol=first, outputCol="_part").transform(df)
    else:
        parts = df.withColumn("_part", F.lit(0.0))
    local = parts.withColumn("_pos", F.row_number().over(Window.partitionBy("_part").orderBy(*cols)) - 1)
    sizes = parts.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_pos")).cast("bigint"))
        .drop("_part", "_pos", "_offset")
    )
