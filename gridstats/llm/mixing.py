"""Mixing sources to target weights by repeating or thinning documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridstats.llm.columns import uniform
from gridstats.session import materialize

#: Source tables up to this many rows are broadcast (about 50 bytes a row).
BROADCAST_SOURCES = 200_000
#: Draws that are tried for each source; the one nearest to its target counts.
DRAWS = 32


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_repeats: float = 3.0) -> DataFrame:
    """``source, source_size, target``: the share of the corpus each source gets.

    ``sizes`` has one row per source: ``source, source_size``. Sources in
    code point order, null last, take the weights in turn and divide the
    total size by them. No target exceeds ``max_repeats`` times the source's
    own size; what a full source leaves is shared by weight among the others.

    In order of ``cap / weight`` the full sources come first. The level that
    would fill the rest is compared with each source's own ratio, which
    finds the last full source in one pass over the small table.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(turn - 1, F.lit(len(weights))) + 1).cast("int"))
    every = Window.partitionBy(F.lit(0))
    by_ratio = Window.partitionBy(F.lit(0)).orderBy("ratio", F.col("source").asc_nulls_last())
    s = sizes.select("source", "source_size", weight.alias("weight"))
    s = s.withColumn("cap", F.col("source_size") * F.lit(float(max_repeats))).withColumn("ratio", F.col("cap") / F.col("weight"))
    full = F.coalesce(F.sum("cap").over(by_ratio.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    s = s.withColumn("level", (F.sum("source_size").over(every) - full) / rest)
    level = F.max(F.when(F.col("level") < F.col("ratio"), F.col("level"))).over(every)
    return s.select(
        "source", "source_size", F.when(F.col("level") >= F.col("ratio"), F.col("cap")).otherwise(F.col("weight") * level).alias("target")
    )


def mix_sources(
    docs: DataFrame,
    size: Column,
    *,
    source: str = "source",
    key: str = "doc_id",
    weights: tuple[float, ...] = (5, 2, 1),
    max_repeats: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """``doc`` (all columns of the document), ``size, source_size, target, copies``.

    A source's rate is its target over its size. Each document is taken
    ``floor(rate)`` times, and once more when a number hashed from a seed
    and its key is below the rate's fraction. One long document can move a
    small source far from its target, so each source tries ``DRAWS`` seeds and
    keeps the one that comes nearest. A rerun takes the same
    documents; rows that repeat a key are taken alike. Documents of size 0
    count nothing; a source of such documents only is not taken. A null
    source is a source of its own.
    """
    sized = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), docs[source].alias("source"), size.cast("long").alias("size"))
    totals = materialize(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats))
    rate = F.coalesce(F.try_divide(F.col("target"), F.col("source_size").cast("double")), F.lit(0.0))
    totals = totals.withColumn("rate", F.least(rate, F.lit(float(max_repeats)))).withColumnRenamed("source", "_source")
    fraction = F.col("rate") - F.floor("rate")

    def with_rates(rows: DataFrame, rates: DataFrame) -> DataFrame:
        return rows.join(rates, F.col("source").eqNullSafe(F.col("_source")))

    def drawn(document: Column, draw: Column) -> Column:
        return uniform(document, F.lit(seed), draw) < fraction

    few = totals.count() <= BROADCAST_SOURCES
    keys = with_rates(sized.select(F.col("doc")[key].alias("key"), "source", "size"), F.broadcast(totals) if few else totals)
    taken = [F.sum(F.when(drawn(F.col("key"), F.lit(i)), F.col("size")).otherwise(0)) for i in range(DRAWS)]
    missing = F.first("target") - F.floor(F.first("rate")) * F.first("source_size")
    errors = F.array(*[F.struct(F.abs(t - missing).alias("error"), F.lit(i).alias("draw")) for i, t in enumerate(taken)])
    chosen = keys.groupBy("_source").agg(F.array_min(errors)["draw"].alias("draw"))
    chosen = chosen.withColumnRenamed("_source", "_of")
    totals = materialize(totals.join(chosen, F.col("_source").eqNullSafe(F.col("_of"))).drop("_of"))
    copies = F.floor("rate") + drawn(F.col("doc")[key], F.col("draw")).cast("long")
    return with_rates(sized, F.broadcast(totals) if few else totals).select("doc", "size", "source_size", "target", copies.alias("copies"))


def repeated(mixed: DataFrame) -> DataFrame:
    """The mixed corpus: every document ``copies`` times, with its own columns only."""
    taken = mixed.where("copies > 0").select("doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
    return taken.select("doc.*")
