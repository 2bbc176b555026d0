"""Command-line entry point of the whole clustering job.

Example::

    python -m gridstats.plans.job \\
        --cards jdbc:postgresql://db/calls --cards-table cards \\
        --links-table card_accidents --geocodes /data/geocodes.csv \\
        --grid city=/data/cells_city.csv --grid fine=/data/cells_fine.csv \\
        --radius 0.01 --max-km 5 --output /data/out/clustering

Cards and category links come from a database (``jdbc:`` URL) or from
Parquet folders; geocoder output and grids are CSV files with their fixed
schemas, or Parquet.
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import DataFrame, SparkSession

from gridstats.plans.clustering import incident_clustering_frames
from gridstats.sources.geocodes import check_geocode_columns, read_geocodes_csv
from gridstats.sources.grids import grid_ingest, read_cells_csv
from gridstats.sources.jdbc import read_cards_jdbc, read_links_jdbc
from gridstats.sources.sinks import write_table


def _read_cards(spark, source: str, table: str, partitions: int, props: dict) -> DataFrame:
    if source.startswith("jdbc:"):
        return read_cards_jdbc(spark, source, table, num_partitions=partitions, properties=props)
    return spark.read.parquet(source)


def _read_links(spark, source: str, table: str, partitions: int, props: dict) -> DataFrame:
    if source.startswith("jdbc:"):
        return read_links_jdbc(spark, source, table, num_partitions=partitions, properties=props)
    return spark.read.parquet(source)


def _is_csv(path: str, files: str | None) -> bool:
    return files == "csv" or files is None and path.rstrip("/").endswith((".csv", "/csv"))


def _read_geocodes(spark, path: str, files: str | None) -> DataFrame:
    if _is_csv(path, files):
        return read_geocodes_csv(spark, path)
    return check_geocode_columns(spark.read.parquet(path))


def _read_grid(spark, path: str, files: str | None) -> DataFrame:
    if _is_csv(path, files):
        return grid_ingest(read_cells_csv(spark, path))
    return grid_ingest(spark.read.parquet(path))


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(description="Do incidents cluster on each grid?")
    ap.add_argument("--cards", required=True, help="jdbc: URL or Parquet path of the cards")
    ap.add_argument("--cards-table", default="cards")
    ap.add_argument("--links", help="jdbc: URL or Parquet path of the links; defaults to --cards")
    ap.add_argument("--links-table", default="card_accidents", help="link table of the category")
    ap.add_argument("--all-cards", action="store_true", help="count all cards, whatever their category")
    ap.add_argument("--geocodes", required=True)
    ap.add_argument("--files", choices=["csv", "parquet"], help="format of geocodes and grids, files or folders; by default CSV if the path ends in csv")
    ap.add_argument("--grid", action="append", required=True, help="name=path; repeat for several grids")
    ap.add_argument("--radius", type=float, default=0.01)
    ap.add_argument("--max-km", type=float, default=5.0)
    ap.add_argument("--metric", default="planar", choices=["planar", "haversine"])
    ap.add_argument("--partitions", type=int, default=64, help="parallel database reads")
    ap.add_argument("--user")
    ap.add_argument("--password-env", help="environment variable holding the database password")
    ap.add_argument("--output", required=True)
    args = ap.parse_args(argv)

    props = {}
    if args.user:
        props["user"] = args.user
    if args.password_env:
        props["password"] = os.environ[args.password_env]
    spark = SparkSession.builder.appName("incident-clustering").getOrCreate()
    cards = _read_cards(spark, args.cards, args.cards_table, args.partitions, props)
    links = None if args.all_cards else _read_links(spark, args.links or args.cards, args.links_table, args.partitions, props)
    geocodes = _read_geocodes(spark, args.geocodes, args.files)
    grids = {}
    for spec in args.grid:
        name, _, path = spec.partition("=")
        grids[name] = _read_grid(spark, path, args.files)
    result = incident_clustering_frames(cards, links, geocodes, grids, args.radius, args.max_km, args.metric)
    write_table(result, args.output)


if __name__ == "__main__":
    main()
