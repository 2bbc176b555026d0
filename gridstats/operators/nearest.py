"""Nearest neighbours of points, as weights for the spatial statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridstats.session import materialize

#: Cells are split up to this many times, into a quarter of their width each time.
SPLITS = 10
#: Pairs of positions that are compared one by one at the end: in all, or for each position if that is more.
DIRECT_PAIRS, DIRECT_EACH = 1_000_000, 32


def _squared(dx: Column, dy: Column) -> Column:
    return dx * dx + dy * dy


def nearest_neighbours(points: DataFrame, k: int, *, direct: int | None = None) -> DataFrame:
    """``src, dst, distance``: the ``k`` other points nearest to each point.

    ``points`` has ``id, x, y`` with unique ids and no nulls. Equal distances
    are taken by smaller id; coordinates that are whole numbers below 2**26
    compare exactly. With ``k`` points or fewer, each gets all others.

    The search runs once per position and narrows down cells of positions.
    The cells that are surely near enough to hold ``k`` points bound the
    distance, and only cells that begin within the bound are split. So points
    far from a dense place don't read all of it. Parts beyond the bound are
    dropped where they are found, before a position's parts are brought together. Of the points at one position
    only the first ``k + 1`` can be anyone's neighbours, so a position with a
    large part of all points costs no more than another.
    """
    points = materialize(points.select("id", "x", "y"))
    places = points.groupBy("x", "y").agg(F.count("*").alias("n"))
    low_x, high_x, low_y, high_y, n_places = places.agg(F.min("x"), F.max("x"), F.min("y"), F.max("y"), F.count("*")).first()
    if not n_places:
        return points.select(F.col("id").alias("src"), F.col("id").alias("dst"), F.col("x").alias("distance"))
    fine = (max(high_x - low_x, high_y - low_y) or 1.0) / (4**SPLITS - 1)
    places = materialize(places.withColumns({"ix": F.floor((F.col("x") - low_x) / fine), "iy": F.floor((F.col("y") - low_y) / fine)}))

    def cell(level: int) -> Column:
        if level > SPLITS:
            return F.xxhash64("x", "y")
        return F.xxhash64(*[F.shiftright(c, 2 * (SPLITS - level)) for c in ("ix", "iy")], F.lit(level))

    bounds = [f(c).alias(f"{name}_{c}") for c in ("x", "y") for name, f in (("min", F.min), ("max", F.max))]

    def within_reach(rows: DataFrame, parts: DataFrame) -> DataFrame:
        """The ``parts`` of each position's cells that may hold one of its neighbours."""
        gap, reach = [], []
        for c in ("x", "y"):
            gap.append(F.greatest(F.lit(0.0), F.col(f"min_{c}") - F.col(c), F.col(c) - F.col(f"max_{c}")))
            reach.append(F.greatest(F.col(f"max_{c}") - F.col(c), F.col(c) - F.col(f"min_{c}")))
        met = rows.select("x", "y", "parent", F.col("bound").alias("before")).join(parts, "parent")
        met = met.select("x", "y", "before", "cell", "n", "places", _squared(*gap).alias("low"), _squared(*reach).alias("high"))
        met = met.where("before IS NULL OR low <= before")
        place = Window.partitionBy("x", "y")
        met = met.withColumn("held", F.sum("n").over(place.orderBy("high", "cell").rowsBetween(Window.unboundedPreceding, 0)))
        # The point itself is among those counted. Rounding must not put a neighbour beyond the bound.
        met = met.withColumn("bound", F.least("before", F.min(F.when(F.col("held") > k, F.col("high"))).over(place) * (1 + 1e-12)))
        return met.where("bound IS NULL OR low <= bound").select("x", "y", F.col("cell").alias("parent"), "places", "bound")

    rows, level = places.select("x", "y", cell(0).alias("parent"), F.lit(None).cast("double").alias("bound")), 0
    left = n_places * n_places
    direct = max(DIRECT_PAIRS, DIRECT_EACH * n_places) if direct is None else direct
    while left > direct and level < SPLITS:
        parts = places.groupBy(cell(level).alias("parent"), cell(level + 1).alias("cell"))
        parts = materialize(parts.agg(F.sum("n").alias("n"), F.count("*").alias("places"), *bounds))
        rows = materialize(within_reach(rows, parts))
        left = rows.agg(F.sum("places")).first()[0]
        level += 1

    order = F.row_number().over(Window.partitionBy("x", "y").orderBy("id"))
    members = points.withColumn("turn", order).where(F.col("turn") <= k + 1).select("x", "y", "id")
    members = members.join(places, ["x", "y"]).select(cell(level).alias("parent"), F.col("x").alias("to_x"), F.col("y").alias("to_y"), "id")
    apart = _squared(F.col("to_x") - F.col("x"), F.col("to_y") - F.col("y"))
    found = rows.select("x", "y", "parent", "bound").join(members, "parent").select("x", "y", "bound", apart.alias("apart"), "id")
    found = found.where("bound IS NULL OR apart <= bound").drop("bound")
    turn = F.row_number().over(Window.partitionBy("x", "y").orderBy("apart", "id"))
    found = found.withColumn("turn", turn).where(F.col("turn") <= k + 1)
    found = found.groupBy("x", "y").agg(F.sort_array(F.collect_list(F.struct("apart", "id"))).alias("found"))
    others = F.slice(F.filter("found", lambda p: p["id"] != F.col("id")), 1, k)
    pairs = points.join(found, ["x", "y"]).select(F.col("id").alias("src"), F.explode(others).alias("to"))
    return pairs.select("src", F.col("to.id").alias("dst"), F.sqrt("to.apart").alias("distance"))
