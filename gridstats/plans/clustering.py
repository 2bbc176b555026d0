"""Whole clustering jobs: do incidents cluster in space, per grid and category?"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstats.functions.distance import HAVERSINE, PLANAR
from gridstats.operators import stats
from gridstats.operators.containment import CLOSED, points_in_grids
from gridstats.operators.grid import cell_centres, grid_facts
from gridstats.operators.incidents import category_points, tagged_links
from gridstats.operators.neighbours import circle_neighbours, gap_neighbours, pair_distance_km
from gridstats.operators.weights import binary
from gridstats.plans.common import (
    CATEGORIES,
    GRIDS,
    MAX_KM,
    SEARCH_RADIUS,
    Tables,
    counts_in,
    grid_size,
    grid_sizes,
    grid_touching_weights,
)
from gridstats.session import fresh_path, materialize, shared_dir
from gridstats.sources.geocodes import geocode_ingest as ingest_rows
from gridstats.sources.geocodes import parse_geocodes
from gridstats.sources.sinks import read_written, write_table

CLUSTERING_COLUMNS = [
    "n",
    "points",
    "s0",
    "morans_i",
    "expected_i",
    "variance_i",
    "z_score",
    "morans_i_pairwise",
]
REPORT_COLUMNS = [
    "category",
    "grid",
    "n",
    "points",
    "s0",
    "morans_i",
    "morans_z",
    "gearys_c",
    "gearys_z",
    "getis_g",
    "getis_z",
]


def clustering_statistics(
    values: DataFrame,
    pairs: DataFrame,
    groups: DataFrame,
    max_km: float,
    value_keys: Sequence[str] = (),
    weight_keys: Sequence[str] = (),
) -> DataFrame:
    """Moran's I of the pairs within ``max_km`` with its significance, and
    the pairwise formula with C all pairs and K the kept ones.

    ``pairs`` carries ``<weight keys>, src, dst, distance_km``.
    """
    vk, wk = list(value_keys), list(weight_keys)
    keys = vk + [k for k in wk if k not in vk]
    flagged = pairs.withColumn("kept", F.col("distance_km") <= F.lit(float(max_km)))
    kept = binary(flagged.where("kept"), wk)
    glob = stats.global_statistics(values, kept, groups, vk, wk, symmetric=True)
    pair = stats.morans_i_pairwise(values, flagged, groups, vk, wk).select(*keys, "morans_i_pairwise")
    return stats.attach(glob, pair, keys).select(
        *keys,
        "n",
        "points",
        "s0",
        "morans_i",
        "expected_i",
        "variance_i",
        F.col("morans_z").alias("z_score"),
        "morans_i_pairwise",
    )


def incident_clustering_frames(
    cards: DataFrame,
    links: DataFrame | None,
    geocodes: DataFrame,
    grids: Mapping[str, DataFrame],
    radius: float = SEARCH_RADIUS,
    max_km: float = MAX_KM,
    metric: str = PLANAR,
) -> DataFrame:
    """The whole job on tables: one row of clustering statistics per grid.

    ``cards`` and ``links`` are a card table and one category's link table;
    without links all cards count, whatever their category;
    ``geocodes`` is raw geocoder output; ``grids`` maps names to ingested
    cells. Points go to every grid in one join; neighbours are gap-rule
    pairs within ``radius`` degrees; the weights keep pairs whose centre
    distance by ``metric`` is at most ``max_km``.
    """
    located = parse_geocodes(geocodes)
    if links is None:
        points = cards.select("id").join(located, "id")
    else:
        points = category_points(cards, links, located, attributes=[]).select("id", "x", "y")
    layers = [(name, cells, grid_facts(cells)) for name, cells in grids.items()]
    values = counts_in(points, layers)
    pairs = None
    sizes = None
    for name, cells, facts in layers:
        p = gap_neighbours(cells, radius=radius, facts=facts, metric=metric).select(
            F.lit(name).alias("grid"), "src", "dst", "distance_km"
        )
        s = grid_size(cells).select(F.lit(name).alias("grid"), "n")
        pairs = p if pairs is None else pairs.unionByName(p)
        sizes = s if sizes is None else sizes.unionByName(s)
    out = clustering_statistics(values, materialize(pairs), sizes, max_km, ["grid"], ["grid"])
    return out.select("grid", *CLUSTERING_COLUMNS)


def clustering_as_written(spark: SparkSession, folder: str) -> DataFrame:
    """The accident clustering job with the first analysis's own formulas, per grid.

    Points on a shared edge count in each cell they touch, neighbours come
    from enclosing search circles, and distances from its misplaced centres.
    ``grid, n, c_pairs, k_pairs, morans_i_pairwise, expected_i``; use it to
    reproduce earlier figures, not to judge clustering.
    """
    t = Tables(spark, folder)
    values = counts_in(t.category_points("accidents").select("id", "x", "y"), [t.layer(g) for g in GRIDS], boundary=CLOSED)
    pairs = None
    for g in GRIDS:
        centres = cell_centres(t.grid(g)).select("cell_id", F.col("cx_as_written").alias("cx"), F.col("cy_as_written").alias("cy"))
        near = circle_neighbours(t.grid(g), radius=SEARCH_RADIUS, facts=t.facts(g))
        p = pair_distance_km(near, centres).select(F.lit(g).alias("grid"), "src", "dst", (F.col("distance_km") <= MAX_KM).alias("kept"))
        pairs = p if pairs is None else pairs.unionByName(p)
    out = stats.morans_i_pairwise(values, materialize(pairs), grid_sizes(t), ["grid"], ["grid"])
    return out.withColumn("expected_i", F.when(F.col("n") >= 2, F.lit(-1.0) / (F.col("n") - 1)))


def _stable_path(spark: SparkSession, name: str, folder: str) -> str:
    tag = hashlib.sha1(folder.encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark)}/{name}-{tag}"


def incident_clustering(spark: SparkSession, folder: str) -> DataFrame:
    """Accident clustering on the region, city and fine grids within 5 km,
    written as a table and read back."""
    t = Tables(spark, folder)
    result = incident_clustering_frames(
        t.cards, t.links("accidents"), t.geocodes, {g: t.grid(g) for g in GRIDS}
    )
    path = fresh_path(spark, "incident_clustering")
    write_table(result, path)
    return read_written(spark, path, ["grid", *CLUSTERING_COLUMNS])


def all_cards_clustering(spark: SparkSession, folder: str) -> DataFrame:
    """Clustering of all geocoded cards, in any category or none, on the
    region, city and fine grids within 5 km, written as a table and read back."""
    t = Tables(spark, folder)
    path = fresh_path(spark, "all_cards_clustering")
    write_table(incident_clustering_frames(t.cards, None, t.geocodes, {g: t.grid(g) for g in GRIDS}), path)
    return read_written(spark, path, ["grid", *CLUSTERING_COLUMNS])


def clustering_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """The city clustering job within 5 km for accidents, offences and sufferers."""
    t = Tables(spark, folder)
    values = counts_in(t.categories_points(), [t.layer("city")], keys=["category"]).drop("grid")
    pairs = t.gap_weights("city")
    groups = grid_size(t.grid("city")).select(
        F.explode(F.array(*[F.lit(c) for c in CATEGORIES])).alias("category"), "n"
    )
    out = clustering_statistics(values, pairs, groups, MAX_KM, ["category"])
    return out.select("category", *CLUSTERING_COLUMNS)


def haversine_clustering(spark: SparkSession, folder: str) -> DataFrame:
    """The city clustering job with great-circle distance for the 5 km limit."""
    t = Tables(spark, folder)
    values = counts_in(t.category_points("accidents").select("id", "x", "y"), [t.layer("city")]).drop("grid")
    pairs = t.gap_weights("city", metric=HAVERSINE)
    out = clustering_statistics(values, pairs, grid_size(t.grid("city")), MAX_KM)
    return out.select(*CLUSTERING_COLUMNS)


def clustering_report_frame(t: Tables, categories=CATEGORIES, grids=GRIDS) -> DataFrame:
    """Global statistics for every category and grid with touching weights."""
    values = counts_in(t.categories_points(categories), [t.layer(g) for g in grids], keys=["category"])
    weights = None
    for g in grids:
        w = grid_touching_weights(t, g).select(F.lit(g).alias("grid"), "src", "dst", "weight")
        weights = w if weights is None else weights.unionByName(w)
    groups = grid_sizes(t, grids).select(
        "grid", F.explode(F.array(*[F.lit(c) for c in categories])).alias("category"), "n"
    )
    out = stats.global_statistics(values, weights, groups, ["grid", "category"], ["grid"], symmetric=True)
    return out.select(*REPORT_COLUMNS)


def write_clustering_report(report: DataFrame, path: str) -> None:
    """Write the report partitioned by grid, replacing any earlier report."""
    write_table(report, path, partition_by=["grid"])


def clustering_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clustering report of the folder's tables, replacing the last
    one, and return its rows. They are a copy of their own, so a later run
    leaves them readable."""
    report = materialize(clustering_report_frame(Tables(spark, folder)))
    write_clustering_report(report, _stable_path(spark, "clustering_report", folder))
    return report.select(*REPORT_COLUMNS)


def geocode_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per category: cards linked, geocoded, with valid coordinates, and in
    the city grid, each card counted once per column."""
    t = Tables(spark, folder)
    linked = (
        tagged_links({c: t.links(c) for c in CATEGORIES})
        .withColumnRenamed("cardid", "id")
        .dropDuplicates(["category", "id"])
        .join(t.cards.select("id"), "id", "left_semi")
    )
    rows = ingest_rows(t.geocodes)
    in_city = (
        points_in_grids(rows.where("valid").select("id", "x", "y"), [t.layer("city")])
        .select("id")
        .distinct()
        .withColumn("in_city", F.lit(True))
    )
    flags = rows.groupBy("id").agg(F.max(F.col("valid").cast("int")).alias("valid")).join(in_city, "id", "left")
    joined = linked.join(flags, "id", "left")
    agg = joined.groupBy("category").agg(
        F.count(F.lit(1)).alias("linked"),
        F.count("valid").alias("geocoded"),
        F.sum(F.coalesce(F.col("valid"), F.lit(0))).alias("valid"),
        F.count("in_city").alias("in_city"),
    )
    base = spark.range(1).select(F.explode(F.array(*[F.lit(c) for c in CATEGORIES])).alias("category"))
    return base.join(agg, "category", "left").select(
        "category",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("linked", "geocoded", "valid", "in_city")],
    )
