"""Geocoder output: fixed five-column text schema, parsing and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridstats.functions.coords import parse_coordinate

GEOCODE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), True),
        T.StructField("address", T.StringType(), True),
        T.StructField("translated_address", T.StringType(), True),
        T.StructField("longitude", T.StringType(), True),
        T.StructField("latitude", T.StringType(), True),
    ]
)
GEOCODE_COLUMNS = [f.name for f in GEOCODE_SCHEMA.fields]


def read_geocodes_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read geocoder CSV files with a header, comma separated, empty as null.

    Quotes inside a quoted field are doubled.

    The schema is fixed, never inferred. The header must name the columns in
    schema order: a file whose header lists longitude and latitude in swapped
    positions is rejected when it is read instead of being silently misread.
    """
    return (
        spark.read.schema(GEOCODE_SCHEMA)
        .option("header", "true")
        .option("enforceSchema", "false")
        .option("nullValue", "")
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def check_geocode_columns(df: DataFrame) -> DataFrame:
    """Select the geocode columns by name, failing when any is missing."""
    missing = [c for c in GEOCODE_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"geocode table lacks columns {missing}")
    return df.select(
        F.col("id").cast("bigint").alias("id"),
        *[F.col(c).cast("string").alias(c) for c in GEOCODE_COLUMNS[1:]],
    )


def geocode_ingest(geocodes: DataFrame) -> DataFrame:
    """One row per geocoder row: ``id, address, x, y, valid``.

    ``x`` and ``y`` are the parsed longitude and latitude, null when the text
    is not a finite decimal number; ``valid`` is true when both parse. Bad
    text never fails the job.
    """
    g = check_geocode_columns(geocodes)
    x = parse_coordinate(F.col("longitude"))
    y = parse_coordinate(F.col("latitude"))
    return g.select(
        "id",
        "address",
        x.alias("x"),
        y.alias("y"),
    ).withColumn("valid", F.col("x").isNotNull() & F.col("y").isNotNull())


def parse_geocodes(geocodes: DataFrame) -> DataFrame:
    """Valid geocoder rows as points ``id, x, y``; exact repeats are kept."""
    return geocode_ingest(geocodes).where("valid").select("id", "x", "y")


def write_geocode_ingest(ingested: DataFrame, points_path: str, quarantine_path: str, mode: str = "overwrite") -> None:
    """Write valid rows as the points table and the rest to quarantine."""
    ingested.where("valid").select("id", "address", "x", "y").write.mode(mode).parquet(points_path)
    ingested.where("NOT valid").select("id", "address", "x", "y").write.mode(mode).parquet(quarantine_path)
