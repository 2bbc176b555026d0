"""Near-duplicate documents by an exact Jaccard join on word n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridstats.llm.components import linked_groups, marked, without
from gridstats.session import materialize, settle

#: Longs in the sketch of a set for the suffix filter.
SKETCH = 4
#: Rows whose sets a task holds at once.
ROWS = 256


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            yield batch.slice(at, ROWS)


def gram_set(text: str | None, n: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct word n-grams of a whole text.

    Letters A to Z are lowered; a text of fewer than ``n`` words is one
    n-gram, a text without words has none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if len(words) < n:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))] if words else [], np.uint64).view(np.int64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    grams = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        grams = (grams ^ h[i : i + len(grams)]) * np.uint64(0x9E3779B97F4A7C15)
        grams ^= grams >> np.uint64(29)
    return np.unique(grams.view(np.int64))


def node_of(grams: np.ndarray) -> int | None:
    """A 64-bit name for a set, the same for equal sets; None for an empty one."""
    return xxhash.xxh3_64_intdigest(grams.tobytes()) - 2**63 if len(grams) else None


def sketch_of(grams: np.ndarray) -> np.ndarray:
    """Per bit, whether an odd number of n-grams hash to it.

    An n-gram in only one of two sets flips one bit between their sketches,
    so sets differ in at least as many n-grams as sketches in bits.
    """
    odd = np.bincount(grams & (64 * SKETCH - 1), minlength=64 * SKETCH) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _prefix(size: Column, percent: int) -> Column:
    """How many of a set's rarest n-grams hold one that every partner shares."""
    return size - F.ceil(size * percent / F.lit(100.0)).cast("int") + 1


def _enough(shared: Column, x: Column, y: Column, percent: int) -> Column:
    """Whether sets of sizes ``x`` and ``y`` with ``shared`` common n-grams are that similar."""
    return shared * (100 + percent) >= (x + y) * percent


def near_duplicates(docs: DataFrame, *, key: str = "doc_id", text: str = "text", n: int = 5, percent: int = 80) -> DataFrame:
    """``<key>, n_shingles, component_id`` for every row of ``docs``.

    Documents are linked when the Jaccard similarity of their sets of word
    n-grams is at least ``percent``; ``component_id`` is the smallest key
    that links lead to, the document's own included. The join is exact:

    1. Equal sets are one node from the start.
    2. A document whose own n-grams, found in no other set, already rule out
       that similarity is done. A part of the hash range, counted over all
       documents, decides that for nearly all.
    3. The others order their n-grams rarest first. Linked sets share one in
       the rarest few (prefix filter), which is what they are joined on, and
       sizes (length filter), what can follow a shared one (positional
       filter) and sketches of what differs (suffix filter) rule out most pairs.
    4. Each remaining pair is compared once on its whole texts.

    Null and empty texts have no n-grams and no links. Rows that repeat a key
    are separate rows with the same key. A row without a key belongs to the
    group of a row with an equal set, if there is one.
    """
    return settle(lambda: _grouped(docs, key, text, n, percent).select(key, "n_shingles", "component_id"))


def _grouped(docs: DataFrame, key: str, text: str, n: int, percent: int) -> DataFrame:
    """The near duplicates with ``_text``, a hash of the row's text, and ``_component``, which only one group has."""
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    share = min(1.0, 2 * (100 - percent) / 100)
    upto = min(2**63 - 1, int(share * 2**64) - 2**63)

    hashed = rows.withColumn("hash", F.xxhash64("text"))

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in small_batches(batches):
            nodes, sizes, counted = [], [], []
            for t in batch.column("text"):
                grams = gram_set(t.as_py(), n)
                node = node_of(grams)
                nodes.append(node)
                sizes.append(len(grams))
                counted.append(None if node is None or node in seen else grams[grams <= upto])
                seen.add(node)
            columns = [batch.column("id"), batch.column("hash"), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int32()), pa.array(counted, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "hash", "node", "size", "grams"])

    kind = rows.schema["id"].dataType.simpleString()
    sets = materialize(hashed.mapInArrow(summarise, f"id {kind}, hash long, node long, size int, grams array<long>"))

    owners = sets.where("grams is not null").select("node", F.explode("grams").alias("gram")).groupBy("gram")
    owners = owners.agg(F.min("node").alias("node"), F.max("node").alias("other")).where("node = other")
    own = owners.groupBy("node").agg(F.count("*").alias("own"))
    nodes = sets.where("node is not null").groupBy("node").agg(F.min("id").alias("id"), F.min("size").alias("size"))
    nodes = materialize(nodes)
    left = nodes.join(own, "node", "left").where(F.coalesce("own", F.lit(0)) < _prefix(F.col("size"), percent))
    left = materialize(left.where("id is not null").select("node", "id", "size"))

    def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = [gram_set(t.as_py(), n) for t in batch.column("text")]
            # A repeated key may stand for other texts too.
            found = [(node, s) for node, s in zip(batch.column("node").to_pylist(), sets) if node_of(s) == node]
            columns = [pa.array([x for x, _ in found], pa.int64()), pa.array([len(s) for _, s in found], pa.int32()), pa.array([s for _, s in found], pa.list_(pa.int64()))]
            sketches = np.array([sketch_of(s) for _, s in found], np.int64).reshape(-1, SKETCH)
            columns += [pa.array(sketches[:, i]) for i in range(SKETCH)]
            yield pa.RecordBatch.from_arrays(columns, ["node", "size", "grams", *bits])

    bits = [f"bits{i}" for i in range(SKETCH)]
    kinds = "node long, size int, grams array<long>, " + ", ".join(f"{b} long" for b in bits)
    texts = materialize(marked(rows, left, "id").join(left, "id").select("node", "text").mapInArrow(whole_sets, kinds))
    groups = linked_groups(_prefix_entries(texts, percent), _may_link(percent), lambda pairs: _verified(pairs, texts, percent))

    labelled = nodes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    labelled = materialize(labelled.select("node", "id", "component"))
    smallest = materialize(labelled.groupBy("component").agg(F.min("id").alias("component_id")))
    names = materialize(labelled.join(smallest, "component").select("node", "component", "component_id"))
    return sets.join(names, "node", "left").select(
        F.col("id").alias(key),
        F.col("size").cast("long").alias("n_shingles"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.col("hash").alias("_text"),
        F.col("component").alias("_component"),
    )


def without_duplicates(docs: DataFrame, *, key: str = "doc_id", text: str = "text", n: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document, the one with the smallest key, of each group.

    Rows that repeat a key are judged each by its own text, and those that
    repeat key and text become one. Rows without a key stay.
    """
    groups = settle(lambda: _grouped(docs, key, text, n, percent))
    dropped = groups.where(F.col(key) != F.col("component_id")).select(F.col(key).alias("_dropped"), "_text")
    repeats = groups.where(F.col(key).isNotNull()).groupBy(key).count().where("count > 1")
    repeats = materialize(repeats.select(F.col(key).alias("_dropped")))
    if not repeats.isEmpty():
        # Near copies under one key: the text with the smallest hash stays.
        same = groups.where(F.col(key) == F.col("component_id")).join(repeats, F.col(key) == F.col("_dropped"), "left_semi")
        first = same.where("_component is not null").groupBy("_component").agg(F.min("_text").alias("_first"))
        dropped = dropped.unionByName(same.join(first, "_component").where("_text <> _first").select(F.col(key).alias("_dropped"), "_text"))
    dropped = materialize(dropped.distinct())
    kept = without(docs, dropped, {"_dropped": F.col(key), "_text": F.xxhash64(text)})
    if repeats.isEmpty():
        return kept
    once = kept.join(repeats, kept[key] == F.col("_dropped"), "left_anti")
    return once.unionByName(kept.join(repeats, kept[key] == F.col("_dropped"), "left_semi").dropDuplicates([key, text]))


def _prefix_entries(texts: DataFrame, percent: int) -> DataFrame:
    """``bucket, node, size, typical, place`` and the sketch: the prefix n-grams that several sets share."""
    about = ["node", "size", *[c for c in texts.columns if c.startswith("bits")]]
    grams = texts.select("node", F.explode("grams").alias("gram"))
    shared = materialize(grams.groupBy("gram").agg(F.count("*").alias("df")).where("df > 1"))
    ranked = grams.join(shared, "gram").groupBy("node")
    ranked = ranked.agg(F.sort_array(F.collect_set(F.struct("df", "gram"))).alias("shared"), F.sum(F.log("df")).alias("common"))
    # The text that others were copied from has the fewest n-grams of its own.
    ranked = ranked.join(texts.select(*about), "node").withColumn("typical", F.col("common") / F.col("size"))
    # N-grams of no other set come first and join nothing, so the shared ones start after them.
    ranked = ranked.withColumn("alone", F.col("size") - F.size("shared"))
    prefix = F.slice("shared", F.lit(1), F.greatest(F.lit(0), _prefix(F.col("size"), percent) - F.col("alone")))
    entries = ranked.select(*about, "typical", "alone", F.posexplode(prefix).alias("at", "g"))
    return entries.select(F.col("g.gram").alias("bucket"), *about, "typical", (F.col("alone") + F.col("at")).alias("place"))


def _may_link(percent: int):
    def test(x: str, y: str) -> Column:
        nx, ny = F.col(f"{x}.size"), F.col(f"{y}.size")
        after = F.least(nx - F.col(f"{x}.place"), ny - F.col(f"{y}.place"))
        apart = sum((F.bit_count(F.col(f"{x}.bits{i}").bitwiseXOR(F.col(f"{y}.bits{i}"))) for i in range(SKETCH)), F.lit(0))
        lengths = F.least(nx, ny) * 100 >= F.greatest(nx, ny) * percent
        return lengths & _enough(after, nx, ny, percent) & _enough((nx + ny - apart) / 2, nx, ny, percent)

    return test


def _verified(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets are similar enough, each compared once."""
    a = texts.select(F.col("node").alias("a"), F.col("grams").alias("x"))
    b = texts.select(F.col("node").alias("b"), F.col("grams").alias("y"))
    shared = F.size(F.array_intersect("x", "y"))
    return pairs.join(a, "a").join(b, "b").where(_enough(shared, F.size("x"), F.size("y"), percent)).select("a", "b")
