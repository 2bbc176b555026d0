"""Parallel reads from an operational database over JDBC."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def subquery(sql: str, alias: str = "t") -> str:
    """Wrap a query so that it can stand where the reader expects a table.

    Spark's ``query`` option cannot be split into ranges; an aliased
    subquery in ``dbtable`` can.
    """
    return f"({sql}) {alias}"


#: Rows fetched at a time, since some drivers otherwise hold a whole partition
#: in memory, and wall-clock times without a zone.
DEFAULTS = {"fetchsize": "10000", "preferTimestampNTZ": "true"}


def jdbc_options(url: str, table: str, properties: Mapping[str, str] | None = None) -> dict[str, str]:
    """The reader's options; ``properties`` take precedence over the defaults."""
    return DEFAULTS | dict(properties or {}) | {"url": url, "dbtable": table}


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    *,
    column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a table or aliased subquery, split into id ranges read in parallel.

    With ``column`` and ``num_partitions`` Spark issues one query per range of
    ``column``; the first and last ranges are open, so rows outside the
    bounds are still read once. Without bounds they are fetched from the
    database with one small ``min``/``max`` query.
    """
    reader = spark.read.format("jdbc").options(**jdbc_options(url, table, properties))
    if column is None or not num_partitions or num_partitions <= 1:
        return reader.load()
    if lower_bound is None or upper_bound is None:
        bounds_sql = subquery(f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}", "b")
        row = (
            spark.read.format("jdbc")
            .options(**jdbc_options(url, bounds_sql, properties))
            .load()
            .select(F.col("lo").cast("bigint"), F.col("hi").cast("bigint"))
            .first()
        )
        if row is None or row[0] is None:
            return reader.load()
        lower_bound, upper_bound = int(row[0]), int(row[1])
    if upper_bound <= lower_bound:
        return reader.load()
    return (
        reader.option("partitionColumn", column)
        .option("lowerBound", str(lower_bound))
        .option("upperBound", str(upper_bound + 1))
        .option("numPartitions", str(num_partitions))
        .load()
    )


def read_cards_jdbc(spark: SparkSession, url: str, table: str = "cards", **kwargs) -> DataFrame:
    """Incident cards through a subquery: id, address text, creation time and
    caller location."""
    sql = subquery(f"SELECT id, addresstext, createddatetime, applicantlocation FROM {table}")
    return read_jdbc(spark, url, sql, column="id", **kwargs)


def read_links_jdbc(spark: SparkSession, url: str, table: str, **kwargs) -> DataFrame:
    """A whole category link table ``id, cardid``, split by link id."""
    return read_jdbc(spark, url, table, column="id", **kwargs)
