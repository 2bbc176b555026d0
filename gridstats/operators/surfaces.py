"""Maps of how dense points are: a smooth surface and cells that follow the points."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridstats.functions.distance import KM_PER_DEGREE
from gridstats.operators.containment import DEFAULT_BROADCAST_ROWS
from gridstats.operators.grid import GridFacts


def kernel_density(points: DataFrame, cells: DataFrame, facts: GridFacts, *, radius: float) -> DataFrame:
    """``cell_id, density``: points per square kilometre around each cell's centre.

    A point counts fully at the centre and less with distance, by the quartic
    kernel, down to nothing at ``radius`` degrees. The kernel's volume is 1, so
    the surface holds as many points as there are. Cells without a point in
    reach have 0.

    Points are first counted per position, which bounds the work by the number
    of different addresses. Positions meet centres in squares as wide as the
    radius and are added up before the shuffle.
    """
    side = F.lit(float(radius))
    around = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in (-1, 0, 1) for j in (-1, 0, 1)]))
    places = points.groupBy("x", "y").agg(F.count("*").alias("n")).withColumn("step", around)
    places = places.select("x", "y", "n", *[(F.floor(F.col(c) / side) + F.col(f"step.{s}")).alias(f"b{c}") for c, s in (("x", "i"), ("y", "j"))])
    centres = cells.select("cell_id", "cx", "cy", F.floor(F.col("cx") / side).alias("bx"), F.floor(F.col("cy") / side).alias("by"))
    if facts.n <= DEFAULT_BROADCAST_ROWS:
        centres = F.broadcast(centres)
    dx, dy = F.col("x") - F.col("cx"), F.col("y") - F.col("cy")
    left = 1 - (dx * dx + dy * dy) / F.lit(radius**2)
    sums = places.join(centres, ["bx", "by"]).where(left > 0).groupBy("cell_id").agg(F.sum(F.col("n") * left * left).alias("total"))
    peak = 3 / (math.pi * (radius * KM_PER_DEGREE) ** 2)
    density = F.round(F.coalesce(F.col("total") * peak, F.lit(0.0)), 9)
    return cells.select("cell_id").join(sums, "cell_id", "left").select("cell_id", density.alias("density"))


def _half_steps(value: Column, low: float, width: float, levels: int) -> Column:
    """Which of the ``2**levels`` equal parts from ``low`` on holds ``value``, with exact borders."""
    parts = 2**levels
    guess = F.floor((value - low) * (parts / width))
    exact = guess - (value < low + guess * (width / parts)).cast("long") + (value >= low + (guess + 1) * (width / parts)).cast("long")
    return F.least(exact, F.lit(parts - 1))


def adaptive_cells(points: DataFrame, *, most: int = 1000, levels: int = 20) -> DataFrame:
    """``level, min_lon, max_lon, min_lat, max_lat, count``: small cells where points are dense, large ones elsewhere.

    The whole range of longitudes and latitudes is one cell. Cells with more
    than ``most`` points are split into four equal ones, ``levels`` times at
    most (up to 20, for which all borders are exact). A point on an inner
    border belongs to the cell with the larger coordinates; points outside the
    range are left out.

    Points are counted once, in cells of the last level, and all larger cells
    are counted from these. Their number depends on the area, not on the points.
    """
    inside = points.where(F.col("x").between(-180, 180) & F.col("y").between(-90, 90))
    smallest = inside.select(_half_steps(F.col("x"), -180.0, 360.0, levels).alias("i"), _half_steps(F.col("y"), -90.0, 180.0, levels).alias("j"))
    smallest = smallest.groupBy("i", "j").agg(F.count("*").alias("n"))
    level = F.explode(F.sequence(F.lit(0), F.lit(levels))).alias("level")
    shift = F.lit(levels) - F.col("level")
    up = [F.call_function("shiftright", F.col(c), shift).alias(c) for c in ("i", "j")]
    counts = smallest.select("i", "j", "n", level).select("level", *up, "n").groupBy("level", "i", "j").agg(F.sum("n").alias("n"))
    split = counts.where((F.col("n") > most) & (F.col("level") < levels))
    quarters = F.explode(F.array(*[F.struct((F.col("i") * 2 + a).alias("i"), (F.col("j") * 2 + b).alias("j")) for a in (0, 1) for b in (0, 1)]))
    parts = split.select((F.col("level") + 1).alias("level"), quarters.alias("q")).select("level", "q.i", "q.j")
    zero = F.lit(0).cast("long")
    whole = points.sparkSession.range(1).select(F.lit(0).alias("level"), zero.alias("i"), zero.alias("j"))
    held = parts.unionByName(whole).join(counts, ["level", "i", "j"], "left").withColumn("n", F.coalesce("n", zero))
    width = F.pow(F.lit(2.0), -F.col("level"))

    def border(place: Column, low: float, size: float) -> Column:
        return place * (width * size) + low

    return held.where((F.col("n") <= most) | (F.col("level") == levels)).select(
        F.col("level").cast("long").alias("level"),
        border(F.col("i"), -180.0, 360.0).alias("min_lon"),
        border(F.col("i") + 1, -180.0, 360.0).alias("max_lon"),
        border(F.col("j"), -90.0, 180.0).alias("min_lat"),
        border(F.col("j") + 1, -90.0, 180.0).alias("max_lat"),
        F.col("n").alias("count"),
    )
