"""Connected groups of linked nodes, found without comparing all of a group."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridstats.session import materialize

#: Leaders that a group of near copies has at most, however many buckets it fills.
LEADERS = 8
#: 64-bit words in the bitmap of rows that are needed again; it is broadcast, so this bounds its size.
BITMAP = 2**20


def _tested(rows: DataFrame, keys: DataFrame, names: list[str], how: str) -> DataFrame:
    """``rows`` with ``maybe``: whether the bitmap of the hashed ``keys`` has the row's own."""
    h = F.xxhash64(*names)
    word, bit = F.pmod(h, F.lit(BITMAP)), F.shiftrightunsigned(h, 58).cast("int")
    one = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    bitmap = keys.groupBy(word.alias("word")).agg(F.bit_or(one).alias("bits"))
    tested = rows.withColumn("word", word).join(F.broadcast(bitmap), "word", how)
    return tested.withColumn("maybe", F.coalesce(F.getbit("bits", bit) == 1, F.lit(False)))


def marked(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """``rows`` without most of those whose ``key`` is not in ``wanted``, and with all others.

    A bitmap of hashed keys is tested where the rows are read, so that the
    texts of the rest are never shuffled.
    """
    return _tested(rows, wanted, [key], "inner").where("maybe").select(rows.columns)


def without(rows: DataFrame, gone: DataFrame, on: dict[str, Column]) -> DataFrame:
    """``rows`` but for those whose values ``on`` are in ``gone``, which has these columns.

    Rows that cannot match by the bitmap stay where they are; only the others
    take part in the join. A null matches nothing.
    """
    packed = rows.select(F.struct("*").alias("_packed"), *[c.alias(name) for name, c in on.items()])
    tested = _tested(packed, gone, list(on), "left")
    unsure = tested.where("maybe").join(gone, list(on), "left_anti")
    return tested.where("NOT maybe").select("_packed.*").unionByName(unsure.select("_packed.*"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node in ``links`` (columns ``a, b``).

    A component is named by its smallest node. Each pass ties every node's
    larger neighbours, then its smaller ones, to the smallest node it knows;
    passes end when all that is left is one star per component. Edges and
    smallest neighbours are written to the shared folder between steps, so
    that a hub's edges can be split over tasks and a lost executor costs no
    more than one step.
    """

    def ties(edges: DataFrame, smallest: DataFrame) -> DataFrame:
        return edges.join(smallest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()

    def stars(edges: DataFrame) -> bool:
        """Whether every node has one smaller neighbour at most, and none if it is one itself."""
        ends = edges.selectExpr("u AS node", "1 AS below", "0 AS above").unionAll(edges.selectExpr("v", "0", "1"))
        nodes = ends.groupBy("node").agg(F.sum("below").alias("below"), F.max("above").alias("above"))
        return nodes.agg(F.count_if(F.expr("below > 1 OR below + above > 1"))).first()[0] == 0

    down = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct()
    down = materialize(down)
    while not stars(down):
        both = down.unionByName(down.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = materialize(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")))
        up = materialize(ties(both.where("v > u"), smallest))
        smallest = materialize(up.groupBy("u").agg(F.min("v").alias("m")))
        own = smallest.select("u", F.col("m").alias("v"))
        down = materialize(ties(up, smallest).unionByName(own).distinct())
    return down.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        down.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )


def linked_groups(entries: DataFrame, may_link: Callable[[str, str], Column], verify: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``node, component`` over all links between nodes that share a bucket.

    ``entries`` has ``bucket, node, typical`` and whatever ``may_link(x, y)``
    needs to rule out a pair of aliases ``x`` and ``y``; ``verify`` gets distinct
    pairs ``a, b`` and returns the linked ones.

    Large groups of near copies fill whole buckets, and only their
    connection matters. So each node is first compared with one leader per
    bucket, the most ``typical`` one. Copies that differ from each other by too
    much still resemble what they were copied from, so a typical leader joins
    nearly all of a group, and the pairs left grow with it and not with its
    square. Among equally typical nodes buckets differ in their leaders, since
    one that is far from the rest would leave the group in pieces. Then all pairs of a bucket whose
    nodes are still in different components are compared, which leaves out no
    link that could join two components. Nodes without a link are not returned.
    """
    entries = materialize(entries)
    fields = [F.col(c) for c in entries.columns if c != "bucket"]
    turn = F.xxhash64("node", F.pmod(F.xxhash64("bucket"), F.lit(LEADERS)))
    leaders = materialize(entries.groupBy("bucket").agg(F.max_by(F.struct(*fields), F.struct("typical", turn)).alias("leader")).select("bucket", "leader.*"))

    def candidates(x: DataFrame, y: DataFrame, differ: Column) -> DataFrame:
        joined = x.alias("x").join(y.alias("y"), (F.col("x.bucket") == F.col("y.bucket")) & differ & may_link("x", "y"))
        return joined.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()

    first = materialize(candidates(entries, leaders, F.col("x.node") != F.col("y.node")))
    links = materialize(verify(first))
    found = materialize(connected_components(links))
    named = entries.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    named = materialize(named)
    sizes = named.groupBy("bucket", "component").count()
    mixed = sizes.groupBy("bucket").agg(F.max_by("component", "count").alias("main"), F.count("*").alias("k"))
    mixed = materialize(mixed.where("k > 1").drop("k"))
    open_buckets = materialize(named.join(mixed, "bucket"))
    others = open_buckets.where("component <> main")
    more = verify(materialize(candidates(open_buckets, others, F.col("x.component") != F.col("y.component"))))
    return connected_components(links.unionByName(more))
