"""Neighbour graphs of cells: spatial distance self-joins on bucket keys."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridstats.functions.distance import HAVERSINE, KM_PER_DEGREE, PLANAR, distance_km, planar_degrees
from gridstats.operators.containment import DEFAULT_BROADCAST_ROWS
from gridstats.operators.grid import GridFacts, grid_facts

GAP = "gap"
CIRCLE = "circle"
# Allowance for floating-point residue in the stored bounds of a grid.
GAP_TOLERANCE = 1e-9


def _sides(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    cols = ["cell_id", "min_lon", "max_lon", "min_lat", "max_lat", "cx", "cy"]
    a = cells.select(*[F.col(c).alias("src" if c == "cell_id" else f"a_{c}") for c in cols])
    b = cells.select(*[F.col(c).alias("dst" if c == "cell_id" else f"b_{c}") for c in cols])
    return a, b


def box_join(
    left: DataFrame,
    right: DataFrame,
    left_box: tuple[Column, Column, Column, Column],
    right_box: tuple[Column, Column, Column, Column],
    bucket: tuple[float, float],
    broadcast_right: bool,
    partitions: int | None = None,
) -> DataFrame:
    """All pairs of a left and a right row whose closed boxes intersect.

    Boxes are ``(lo_x, hi_x, lo_y, hi_y)``. Both sides are exploded into the
    buckets their boxes overlap and equi-joined on the bucket. A pair whose
    boxes share several buckets is kept only in the first of them, the
    bucket at the greater of the two starting buckets on each axis, so each
    pair appears once. Column names of the two sides must differ.

    A small table of cells can yield many pairs, so the left side is first
    spread over ``partitions`` tasks (default: the shuffle partitions) by
    its first column; the pairs are then generated in parallel.
    """
    if partitions is None:
        partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions", "8"))
    left = left.repartition(partitions, left.columns[0])
    bx, by = F.lit(float(bucket[0])), F.lit(float(bucket[1]))

    def explode(df, box, tag):
        lo_x, hi_x, lo_y, hi_y = box
        return (
            df.withColumn(f"_{tag}x0", F.floor(lo_x / bx))
            .withColumn(f"_{tag}y0", F.floor(lo_y / by))
            .withColumn("_bx", F.explode(F.sequence(F.col(f"_{tag}x0"), F.floor(hi_x / bx))))
            .withColumn("_by", F.explode(F.sequence(F.col(f"_{tag}y0"), F.floor(hi_y / by))))
        )

    lhs = explode(left, left_box, "l")
    rhs = explode(right, right_box, "r")
    if broadcast_right:
        rhs = F.broadcast(rhs)
    first = (F.col("_bx") == F.greatest("_lx0", "_rx0")) & (F.col("_by") == F.greatest("_ly0", "_ry0"))
    return lhs.join(rhs, ["_bx", "_by"]).where(first).drop("_bx", "_by", "_lx0", "_ly0", "_rx0", "_ry0")


def _axis_gap(a_lo, a_hi, b_lo, b_hi) -> Column:
    return F.greatest(F.lit(0.0), a_lo - b_hi, b_lo - a_hi)


def _small(facts: GridFacts, per_cell: float, broadcast_rows: int) -> bool:
    return facts.n * per_cell <= broadcast_rows


def gap_neighbours(
    cells: DataFrame,
    radius: float = 0.01,
    tolerance: float = GAP_TOLERANCE,
    facts: GridFacts | None = None,
    metric: str = PLANAR,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Ordered pairs of distinct cells whose rectangles lie within ``radius``
    degrees of each other, edge to edge.

    The gap on an axis is ``max(0, a.min - b.max, b.min - a.max)`` and a pair
    is kept when the Euclidean gap is at most ``radius + tolerance``. With
    ``radius=0`` and ``tolerance=0`` this links cells that touch, sharing an
    edge or a corner. Result: ``src, dst, weight = 1.0, distance_km``, the
    centre distance by ``metric``.
    """
    facts = facts or grid_facts(cells)
    r = float(radius) + float(tolerance)
    a, b = _sides(cells)
    rr = F.lit(r)
    pairs = box_join(
        a,
        b,
        (F.col("a_min_lon") - rr, F.col("a_max_lon") + rr, F.col("a_min_lat") - rr, F.col("a_max_lat") + rr),
        (F.col("b_min_lon"), F.col("b_max_lon"), F.col("b_min_lat"), F.col("b_max_lat")),
        (facts.max_width + r, facts.max_height + r) if r > 0 else (facts.max_width, facts.max_height),
        _small(facts, 4, broadcast_rows),
    )
    gl = _axis_gap(F.col("a_min_lon"), F.col("a_max_lon"), F.col("b_min_lon"), F.col("b_max_lon"))
    gt = _axis_gap(F.col("a_min_lat"), F.col("a_max_lat"), F.col("b_min_lat"), F.col("b_max_lat"))
    near = F.sqrt(gl * gl + gt * gt) <= rr
    return pairs.where((F.col("src") != F.col("dst")) & near).select(
        "src",
        "dst",
        F.lit(1.0).alias("weight"),
        distance_km(F.col("a_cx"), F.col("a_cy"), F.col("b_cx"), F.col("b_cy"), metric).alias("distance_km"),
    )


def touching_neighbours(cells: DataFrame, facts: GridFacts | None = None, **kwargs) -> DataFrame:
    """Ordered pairs of distinct cells that share an edge or a corner."""
    return gap_neighbours(cells, radius=0.0, tolerance=0.0, facts=facts, **kwargs)


def circle_neighbours(
    cells: DataFrame,
    radius: float = 0.01,
    facts: GridFacts | None = None,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Pairs under the enclosing-circle rule of a search circle.

    Cell ``a`` gets a circle around its centre of half its diagonal plus
    ``radius``; ``(a, b)`` is kept when the shortest distance from ``a``'s
    centre to rectangle ``b`` is within that circle. The relation need not
    be symmetric. Result: ``src, dst, weight = 1.0``.
    """
    facts = facts or grid_facts(cells)
    a, b = _sides(cells)
    a = a.withColumn(
        "a_r",
        F.sqrt(
            F.pow(F.col("a_max_lon") - F.col("a_min_lon"), 2) + F.pow(F.col("a_max_lat") - F.col("a_min_lat"), 2)
        )
        / 2
        + F.lit(float(radius)),
    )
    r_max = math.hypot(facts.max_width, facts.max_height) / 2 + radius
    pairs = box_join(
        a,
        b,
        (F.col("a_cx") - F.col("a_r"), F.col("a_cx") + F.col("a_r"), F.col("a_cy") - F.col("a_r"), F.col("a_cy") + F.col("a_r")),
        (F.col("b_min_lon"), F.col("b_max_lon"), F.col("b_min_lat"), F.col("b_max_lat")),
        (facts.max_width + 2 * r_max, facts.max_height + 2 * r_max),
        _small(facts, 4, broadcast_rows),
    )
    dx = F.greatest(F.lit(0.0), F.col("b_min_lon") - F.col("a_cx"), F.col("a_cx") - F.col("b_max_lon"))
    dy = F.greatest(F.lit(0.0), F.col("b_min_lat") - F.col("a_cy"), F.col("a_cy") - F.col("b_max_lat"))
    return pairs.where((F.col("src") != F.col("dst")) & (F.sqrt(dx * dx + dy * dy) <= F.col("a_r"))).select(
        "src", "dst", F.lit(1.0).alias("weight")
    )


def centre_pairs_within(
    cells: DataFrame,
    max_km: float,
    facts: GridFacts | None = None,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Ordered pairs of distinct cells whose centres are at most ``max_km``
    apart by the planar metric, touching or not: ``src, dst, distance_km``.

    The search box of each centre is converted to degrees first, so the join
    never forms pairs beyond the limit.
    """
    facts = facts or grid_facts(cells)
    d = float(max_km) / KM_PER_DEGREE
    dd = F.lit(d * (1 + 1e-12))
    a, b = _sides(cells)
    pairs = box_join(
        a,
        b,
        (F.col("a_cx") - dd, F.col("a_cx") + dd, F.col("a_cy") - dd, F.col("a_cy") + dd),
        (F.col("b_cx"), F.col("b_cx"), F.col("b_cy"), F.col("b_cy")),
        (max(2 * d, facts.max_width), max(2 * d, facts.max_height)),
        _small(facts, 1, broadcast_rows),
    )
    km = distance_km(F.col("a_cx"), F.col("a_cy"), F.col("b_cx"), F.col("b_cy"), PLANAR)
    return (
        pairs.where(F.col("src") != F.col("dst"))
        .select("src", "dst", km.alias("distance_km"))
        .where(F.col("distance_km") <= F.lit(float(max_km)))
    )


def pair_distance(pairs: DataFrame, cells: DataFrame) -> DataFrame:
    """Euclidean centre distance in degrees of each pair: ``src, dst, distance_deg``."""
    a = cells.select(F.col("cell_id").alias("src"), F.col("cx").alias("a_cx"), F.col("cy").alias("a_cy"))
    b = cells.select(F.col("cell_id").alias("dst"), F.col("cx").alias("b_cx"), F.col("cy").alias("b_cy"))
    return (
        pairs.select("src", "dst")
        .join(a, "src")
        .join(b, "dst")
        .select(
            "src",
            "dst",
            planar_degrees(F.col("a_cx"), F.col("a_cy"), F.col("b_cx"), F.col("b_cy")).alias("distance_deg"),
        )
    )


def pair_distance_km(pairs: DataFrame, cells: DataFrame, metric: str = PLANAR) -> DataFrame:
    """Centre distance in kilometres of each pair: ``src, dst, distance_km``."""
    a = cells.select(F.col("cell_id").alias("src"), F.col("cx").alias("a_cx"), F.col("cy").alias("a_cy"))
    b = cells.select(F.col("cell_id").alias("dst"), F.col("cx").alias("b_cx"), F.col("cy").alias("b_cy"))
    return (
        pairs.select("src", "dst")
        .join(a, "src")
        .join(b, "dst")
        .select(
            "src",
            "dst",
            distance_km(F.col("a_cx"), F.col("a_cy"), F.col("b_cx"), F.col("b_cy"), metric).alias("distance_km"),
        )
    )


def neighbours(
    cells: DataFrame,
    rule: str = GAP,
    radius: float = 0.01,
    facts: GridFacts | None = None,
    metric: str = PLANAR,
) -> DataFrame:
    """Neighbour pairs by rule: ``"gap"`` (edge to edge) or ``"circle"``."""
    if rule == GAP:
        return gap_neighbours(cells, radius=radius, facts=facts, metric=metric)
    if rule == CIRCLE:
        nb = circle_neighbours(cells, radius=radius, facts=facts)
        return nb.join(pair_distance_km(nb, cells, metric), ["src", "dst"])
    raise ValueError(f"unknown rule {rule!r}; use 'gap' or 'circle'")


__all__ = [
    "GAP",
    "CIRCLE",
    "HAVERSINE",
    "PLANAR",
    "box_join",
    "gap_neighbours",
    "touching_neighbours",
    "circle_neighbours",
    "centre_pairs_within",
    "pair_distance",
    "pair_distance_km",
    "neighbours",
]
