"""Spatial containment join of points and rectangular cells."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstats.operators.grid import GridFacts, grid_facts

HALF_OPEN = "half_open"
CLOSED = "closed"
OPEN = "open"

# Largest number of (cell, bucket) rows that is broadcast to every task.
DEFAULT_BROADCAST_ROWS = 2_000_000
# Salts per bucket when the cell side is too large to broadcast.
DEFAULT_SALTS = 16


def _inside(boundary: str) -> F.Column:
    x, y = F.col("x"), F.col("y")
    lo_x, hi_x, lo_y, hi_y = (F.col(c) for c in ("_min_lon", "_max_lon", "_min_lat", "_max_lat"))
    if boundary == CLOSED:
        return x.between(lo_x, hi_x) & y.between(lo_y, hi_y)
    if boundary == OPEN:
        return (x > lo_x) & (x < hi_x) & (y > lo_y) & (y < hi_y)
    if boundary == HALF_OPEN:
        # Upper bounds are exclusive, except on the grid's outer maximum edge.
        upper_x = (x < hi_x) | ((hi_x == F.col("_outer_lon")) & (x <= hi_x))
        upper_y = (y < hi_y) | ((hi_y == F.col("_outer_lat")) & (y <= hi_y))
        return (x >= lo_x) & upper_x & (y >= lo_y) & upper_y
    raise ValueError(f"unknown boundary {boundary!r}; use 'half_open', 'closed' or 'open'")


def _cell_side(name: str, cells: DataFrame, facts: GridFacts, bucket: tuple[float, float]) -> DataFrame:
    bx, by = F.lit(float(bucket[0])), F.lit(float(bucket[1]))
    return cells.select(
        F.lit(name).alias("_grid"),
        F.col("cell_id").alias("_cell_id"),
        F.col("min_lon").alias("_min_lon"),
        F.col("max_lon").alias("_max_lon"),
        F.col("min_lat").alias("_min_lat"),
        F.col("max_lat").alias("_max_lat"),
        F.lit(facts.max_lon).alias("_outer_lon"),
        F.lit(facts.max_lat).alias("_outer_lat"),
        F.explode(F.sequence(F.floor(F.col("min_lon") / bx), F.floor(F.col("max_lon") / bx))).alias("_bx"),
    ).withColumn("_by", F.explode(F.sequence(F.floor(F.col("_min_lat") / by), F.floor(F.col("_max_lat") / by))))


def points_in_grids(
    points: DataFrame,
    grids: Sequence[tuple[str, DataFrame, GridFacts]],
    boundary: str = HALF_OPEN,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    salts: int = DEFAULT_SALTS,
) -> DataFrame:
    """Place points in the cells of several grids with one join.

    ``points`` has ``x`` (longitude), ``y`` (latitude) and any other columns;
    each grid is ``(name, cells, facts)`` with ``cells`` holding ``cell_id``
    and the four bounds. The result is ``grid, cell_id`` and every point
    column, one row per point and containing cell.

    The range predicate runs after an equi-join on a bucket key: a point
    gets one bucket per grid, ``(floor(x / bx), floor(y / by))`` with that
    grid's bucket size, and each cell is exploded into the
    buckets it overlaps. No pair repeats and the plan is a hash join, never a
    nested loop. Buckets are as large as the grid's largest cell, so a cell
    spans at most four of them. The cell side is broadcast when its size,
    counted from ``facts``, is within ``broadcast_rows``; points are then
    never shuffled and a hot cell costs nothing extra. Beyond it both sides
    are shuffled on the bucket key plus a salt: each point takes one of
    ``salts`` values from a hash of its row, and every cell row is repeated
    once per salt, so the points of one hot bucket (one address may hold a
    large share of all cards) spread over ``salts`` tasks.
    """
    live = [(name, cells, facts) for name, cells, facts in grids if facts.n > 0]
    if not live:
        return points.limit(0).select(
            F.lit(None).cast("string").alias("grid"), F.lit(None).cast("bigint").alias("cell_id"), *points.columns
        )
    sides = None
    keys = []
    for name, cells, facts in live:
        bucket = (facts.max_width, facts.max_height)
        side = _cell_side(name, cells, facts, bucket)
        sides = side if sides is None else sides.unionByName(side)
        keys.append(
            F.struct(
                F.lit(name).alias("g"),
                F.floor(F.col("x") / F.lit(float(bucket[0]))).alias("bx"),
                F.floor(F.col("y") / F.lit(float(bucket[1]))).alias("by"),
            )
        )
    broadcast = sum(f.n for _, _, f in live) * 4 <= broadcast_rows
    join_keys = ["_grid", "_bx", "_by"]
    if broadcast:
        sides = F.broadcast(sides)
    elif salts > 1:
        sides = sides.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(int(salts) - 1))))
        join_keys.append("_salt")
    # A point outside a grid gets a bucket that no cell of the grid has, so
    # the join drops it; no separate filter on the coordinates is needed,
    # which keeps the (pushed down) scan filter short.
    if len(keys) == 1:
        point_side = points.withColumn("_k", keys[0])
    else:
        point_side = points.withColumn("_k", F.explode(F.array(*keys)))
    point_side = point_side.select(
        "*", F.col("_k.g").alias("_grid"), F.col("_k.bx").alias("_bx"), F.col("_k.by").alias("_by")
    ).drop("_k")
    if "_salt" in join_keys:
        point_side = point_side.withColumn("_salt", F.pmod(F.xxhash64(*points.columns), F.lit(int(salts))).cast("int"))
    joined = point_side.join(sides, join_keys).where(_inside(boundary))
    return joined.select(F.col("_grid").alias("grid"), F.col("_cell_id").alias("cell_id"), *points.columns)


def points_in_cells(
    points: DataFrame,
    cells: DataFrame,
    boundary: str = HALF_OPEN,
    facts: GridFacts | None = None,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Pair each point with every cell of one grid that contains it.

    ``boundary`` is ``"half_open"`` (lower bounds inclusive, upper bounds
    exclusive except on the grid's outer maximum edge, so a point lies in at
    most one cell of a regular grid), ``"closed"`` (a point on a shared edge
    lies in both cells) or ``"open"`` (a point on any edge lies in none).
    Result: ``cell_id`` and every point column. See :func:`points_in_grids`.
    """
    facts = facts or grid_facts(cells)
    placed = points_in_grids(points, [("_", cells, facts)], boundary, broadcast_rows)
    return placed.drop("grid")
