"""Placing documents on shards by a weighted hash tree.

A cluster is a tree of regions, racks and shards. A document descends it: at
each level every child draws ``-ln(u) / weight`` with ``u`` hashed from the
document's key and the child's name, and the smallest draw wins, so children
win in proportion to their weights. When a weight changes, draws elsewhere
stay as they were: documents move only into or out of the subtrees on the
path of the change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridstats.llm.columns import uniform

#: Runs that a shard's rows are numbered in; each run is sorted by one task.
RUNS = 512


def cluster(regions: int, racks: int, shards: int, added: int = 0) -> list:
    """``regions`` x ``racks`` x ``shards`` equal shards, numbered from 0, and
    ``added`` later ones.

    Each later shard is a region of its own. Only that region's weight is
    new, so a cluster with one more shard takes documents into that shard and
    moves no others.
    """
    tree, number = [], 0
    for r in range(regions):
        region = []
        for k in range(racks):
            region.append((f"r{r}/k{k}", [(f"r{r}/k{k}/s{s}", 1.0, number + s) for s in range(shards)]))
            number += shards
        tree.append((f"r{r}", region))
    return tree + [(f"a{i}", [(f"a{i}/k0", [(f"a{i}/k0/s0", 1.0, number + i)])]) for i in range(added)]


def _node(name: str, weight: float, below: Column) -> Column:
    return F.struct(F.lit(name).alias("name"), F.lit(float(weight)).alias("weight"), below.alias("below"))


def _tree(regions: list) -> Column:
    """The tree as a literal; a node weighs as much as the shards below it.
    Shards without weight take nothing and are left out."""

    def racks(region):
        for name, shards in region:
            if live := [s for s in shards if s[1] > 0]:
                leaves = F.array(*[_node(n, w, F.lit(int(shard))) for n, w, shard in live])
                yield sum(w for _, w, _ in live), name, leaves

    nodes = []
    for name, region in regions:
        if live := list(racks(region)):
            nodes.append(_node(name, sum(w for w, _, _ in live), F.array(*[_node(n, w, x) for w, n, x in live])))
    if not nodes:
        raise ValueError("the cluster has no shard with a positive weight")
    return F.array(*nodes)


def _descend(key: Column, nodes: Column) -> Column:
    draws = F.transform(
        nodes,
        lambda n: F.struct(
            (-F.log(uniform(key, n["name"])) / n["weight"]).alias("draw"), n["name"].alias("name"), n["below"].alias("below")
        ),
    )
    return F.array_min(draws)["below"]


def shard_of(key: Column, regions: list) -> Column:
    """The shard of each key in a tree such as ``cluster`` returns: a list of
    ``(region, [(rack, [(shard name, weight, shard number)])])``.

    Equal keys share a shard, null keys included.
    """
    key = key.cast("string")
    return _descend(key, _descend(key, _descend(key, _tree(regions))))


def with_slots(placed: DataFrame, shard: str, key: str, slot: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without gaps, in an order hashed
    from ``key``.

    A shard's rows are cut by hash into runs that separate tasks sort; a run
    starts where the earlier ones end. Only the run sizes, at most ``RUNS``
    rows per shard, are broadcast. Rows with the same key get slots next to
    each other.
    """
    order = F.xxhash64(F.col(key), F.lit("slot"))
    run = F.pmod(order, F.lit(RUNS)).cast("int")
    sizes = placed.groupBy(F.col(shard).alias("_shard"), run.alias("_run")).count()
    before = Window.partitionBy("_shard").orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_shard", "_run", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("_in", "_of").orderBy("_order", key)
    rows = placed.withColumns({"_in": F.col(shard), "_of": run, "_order": order}).withColumn("_place", F.row_number().over(within))
    joined = rows.join(F.broadcast(starts), (F.col("_in") == F.col("_shard")) & (F.col("_of") == F.col("_run")))
    return joined.select(*[placed[c] for c in placed.columns], (F.col("_start") + F.col("_place") - 1).cast("long").alias(slot))
