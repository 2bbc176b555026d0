"""Connected regions of similar cells, cut from a minimum spanning tree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridstats.operators.pairs import smallest_linked
from gridstats.session import materialize

#: Differences and spreads are compared after rounding to so many decimals.
DECIMALS = 9


def spanning_tree(links: DataFrame) -> DataFrame:
    """``a, b`` of the minimum spanning tree of ``links`` (``a, b, cost``, ``a < b``, each pair once).

    Equal costs are taken by ``a``, then ``b``. Each pass gives every part its
    cheapest link to another part, so at least half of the parts that still
    have one disappear. Unconnected links give one tree for each part.
    """
    order = F.struct("cost", "a", "b")
    left = materialize(links.select("a", "b", "cost", F.col("a").alias("from"), F.col("b").alias("to")))
    tree = None
    while not left.isEmpty():
        ends = left.select(F.explode(F.array("from", "to")).alias("part"), order.alias("link"))
        best = ends.groupBy("part").agg(F.min("link").alias("link")).select("link.a", "link.b").distinct()
        tree = materialize(best if tree is None else tree.unionByName(best))
        parts = materialize(smallest_linked(tree))
        start = parts.select(F.col("node").alias("a"), F.col("first").alias("from"))
        end = parts.select(F.col("node").alias("b"), F.col("first").alias("to"))
        left = materialize(left.select("a", "b", "cost").join(start, "a").join(end, "b").where("from <> to"))
    return links.select("a", "b").limit(0) if tree is None else tree


def tree_spans(tree: DataFrame) -> DataFrame:
    """``node, above, enter, leave, root`` for every node of ``tree`` but the roots, the smallest node of each.

    A walk around the tree passes each link twice, down and up again, and
    what it enters in between hangs below that link. So ``node`` and all below it
    are the nodes with ``enter`` from its own up to its ``leave``. Steps are
    numbered by doubling how far each looks ahead, not by walking.
    """
    arcs = tree.select("a", "b").unionByName(tree.select(F.col("b").alias("a"), F.col("a").alias("b")))
    roots = smallest_linked(tree).select(F.col("node").alias("a"), F.col("first").alias("root"))
    around = Window.partitionBy("a").orderBy("b")
    # Having come from b, the walk leaves a for the next neighbour after b; at the root it ends after the last.
    onward = F.coalesce(F.lead("b").over(around), F.when(F.col("a") != F.col("root"), F.min("b").over(Window.partitionBy("a"))))
    steps = arcs.join(roots, "a").select(F.col("b").alias("a"), F.col("a").alias("b"), "root", onward.alias("to"))
    steps = steps.withColumns({"next_a": F.when(F.col("to").isNotNull(), F.col("b")), "next_b": F.col("to"), "ahead": F.col("to").isNotNull().cast("long")})
    steps = materialize(steps.drop("to"))
    while not steps.where("next_a IS NOT NULL").isEmpty():
        then = steps.select(F.col("a").alias("next_a"), F.col("b").alias("next_b"), F.struct("next_a", "next_b", "ahead").alias("then"))
        joined = steps.join(then, ["next_a", "next_b"], "left")
        ahead = F.col("ahead") + F.coalesce("then.ahead", F.lit(0))
        steps = materialize(joined.select("a", "b", "root", F.col("then.next_a").alias("next_a"), F.col("then.next_b").alias("next_b"), ahead.alias("ahead")))
    up = steps.select(F.col("a").alias("b"), F.col("b").alias("a"), F.col("ahead").alias("after"))
    down = steps.join(up, ["a", "b"]).where("ahead > after")
    return down.select(F.col("b").alias("node"), F.col("a").alias("above"), (-F.col("ahead")).alias("enter"), (-F.col("after")).alias("leave"), "root")


def similar_regions(cells: DataFrame, pairs: DataFrame, values: list[str], count: int) -> DataFrame:
    """``cell_id, region, cells``: ``count`` connected regions of cells with similar ``values``.

    ``pairs`` (``src, dst``) names the neighbours. Cells differ by the sum of
    their values' squared differences; the minimum spanning tree by that
    difference is cut one link at a time, each time where the squared
    deviations from the regions' means become smallest. Among equals the link
    with the smaller lower cell, then higher cell, comes first. ``region`` is
    the smallest cell of each and ``cells`` its size. Cells without a path
    between them are in different regions from the start, so there can be
    more than ``count``; with fewer cells there are fewer.

    The work of a cut is one pass over the cells, in the order of a walk
    around the tree; its size depends on the grid and not on the incidents.
    """
    cells = materialize(cells.select("cell_id", *[F.col(v).cast("double").alias(f"v{i}") for i, v in enumerate(values)]))
    names = [f"v{i}" for i in range(len(values))]
    near = pairs.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).where("a <> b").distinct()
    a, b = (cells.select(F.col("cell_id").alias(end), F.struct(*names).alias(f"{end}_values")) for end in ("a", "b"))
    cost = sum((F.pow(F.col(f"a_values.{v}") - F.col(f"b_values.{v}"), 2) for v in names), F.lit(0.0))
    tree = spanning_tree(near.join(a, "a").join(b, "b").select("a", "b", F.round(cost, DECIMALS).alias("cost")))
    placed = cells.join(tree_spans(tree), cells.cell_id == F.col("node"), "left").drop("node")
    placed = materialize(placed.withColumns({"enter": F.coalesce("enter", F.lit(-(2**62))), "region": F.coalesce("root", "cell_id")}))

    regions = placed.select("region").distinct().count()
    while regions < count:
        cut = _best_cut(placed, names)
        if cut is None:
            break
        below = (F.col("region") == cut.region) & (F.col("enter") >= cut.enter) & (F.col("enter") < cut.leave)
        placed = materialize(placed.withColumn("region", F.when(below, F.lit(cut.cell_id)).otherwise(F.col("region"))))
        regions += 1
    named = placed.groupBy("region").agg(F.min("cell_id").alias("first"), F.count("*").alias("cells"))
    return placed.join(named, "region").select("cell_id", F.col("first").alias("region"), "cells")


def _best_cut(placed: DataFrame, names: list[str]):
    """The cell above which to cut, with its region and span; None if every region is a single cell."""
    whole = Window.partitionBy("region")
    so_far = whole.orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # A region is named by its topmost cell, which has no link above it any more.
    held = ["cell_id", "above", "region", "enter", "leave"]
    entered = placed.select(*held, F.col("enter").alias("at"), F.lit(1).alias("n"), *names)
    left = placed.where("cell_id <> region").select(*held, F.col("leave").alias("at"), F.lit(0).alias("n"), *[F.lit(0.0).alias(v) for v in names])
    sums = entered.unionByName(left)
    sums = sums.select(*held, "n", *names, *[F.sum(c).over(so_far).alias(f"{c}_so_far") for c in ("n", *names)], *[F.sum(c).over(whole).alias(f"{c}_all") for c in ("n", *names)])
    links = sums.where("cell_id <> region").groupBy(*held, *[f"{c}_all" for c in ("n", *names)])
    # What came between entering and leaving, with the entered cell itself.
    links = links.agg(*[(F.max_by(f"{c}_so_far", -F.col("n")) - F.max_by(f"{c}_so_far", "n") + F.sum(c)).alias(c) for c in ("n", *names)])

    def part(total: Column, n: Column) -> Column:
        return total * total / n

    gain = sum((part(F.col(v), F.col("n")) + part(F.col(f"{v}_all") - F.col(v), F.col("n_all") - F.col("n")) - part(F.col(f"{v}_all"), F.col("n_all")) for v in names), F.lit(0.0))
    best = links.withColumn("gain", F.round(gain, DECIMALS)).orderBy(F.desc("gain"), F.least("cell_id", "above"), F.greatest("cell_id", "above"))
    return best.select("cell_id", "region", "enter", "leave").first()
