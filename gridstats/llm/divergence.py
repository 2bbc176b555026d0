"""How the sources of each language differ in their words, by exact integer shares."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridstats.llm.jaccard import small_batches
from gridstats.session import materialize

#: Distinct terms whose counts a task holds before it passes them on.
HELD_TERMS = 400_000
#: A term is a run of letters A to Z, lower-cased, and characters beyond ASCII: all other bytes become spaces.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256)).lower()
#: Shares are parts of this many, and every count is raised by ``SMOOTHING``.
PARTS, SMOOTHING = 1_000_000_000, 5


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs``: partial counts of occurrences and documents.

    ``docs`` has ``text, lang, source`` without nulls. A task counts before
    it emits, so several rows may stand for one term.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n: dict[tuple, Counter] = defaultdict(Counter)
        held: dict[tuple, Counter] = defaultdict(Counter)

        def counted() -> Iterator[pa.RecordBatch]:
            for group, terms in n.items():
                names = list(terms)
                columns = [pa.array([part] * len(names), pa.string()) for part in group]
                columns += [pa.array(names, pa.binary()).cast(pa.string()), pa.array(terms.values(), pa.int64())]
                columns.append(pa.array(map(held[group].__getitem__, names), pa.int64()))
                yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])
            n.clear()
            held.clear()

        for batch in batches:
            for part in small_batches([batch]):
                for text, *group in zip(*(part.column(c).to_pylist() for c in ("text", "lang", "source"))):
                    terms = text.encode("utf-8", "replace").translate(TERM_BYTES).split()
                    n[tuple(group)].update(terms)
                    held[tuple(group)].update(set(terms))
                if sum(map(len, n.values())) > HELD_TERMS:
                    yield from counted()
        yield from counted()

    return docs.select("text", "lang", "source").mapInArrow(count, "lang string, source string, term string, n long, docs long")


def _share(n: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term in ``PARTS``; exact, also where the product exceeds a long."""
    raised = (n + SMOOTHING).cast("decimal(20,0)") * F.lit(PARTS).cast("decimal(10,0)")
    whole = F.nullif(total + SMOOTHING * terms, F.lit(0)).cast("decimal(20,0)")
    return F.call_function("div", raised, whole) + 1


def source_divergence(docs: DataFrame, *, min_docs: int = 30, top: int = 50) -> DataFrame:
    """``lang, source, part, item, value, rank``: what sets each source apart from its language.

    Only terms in at least ``min_docs`` documents of a language count there.
    A term's share in a source is its count over that of all such terms, both
    smoothed, in billionths. Part ``pair`` ranks the other sources of the
    language by the summed difference of all shares. Part ``term`` ranks the
    ``top`` terms that the source uses more than the language does.

    A term's difference depends only on its count in the source and in the
    language. So terms with equal counts form a cell, differences are computed
    and ranked per cell, equal ones are merged, and only the cells that reach
    the first ``top`` ranks are expanded into terms, in UTF-8 order.

    Null text, language and source count as empty ones. A source without any
    such term takes part with zero counts; a language without any gives
    differences of 0. An empty table gives no rows, repeated rows count again
    and other columns are ignored.
    """
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    by_term = Window.partitionBy("lang", "term")
    counts = term_counts(docs).repartition("lang", "term").groupBy("lang", "term", "source")
    counts = counts.agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    counts = counts.select(
        "lang", "source", "term", "n",
        F.sum("n").over(by_term).alias("lang_n"),
        F.sum("docs").over(by_term).alias("lang_docs"),
        (F.col("source") == F.min("source").over(by_term)).alias("first"),
    )
    counts = materialize(counts.where(F.col("lang_docs") >= min_docs).drop("lang_docs"))

    langs = counts.groupBy("lang").agg(F.count_if("first").alias("terms"), F.sum("n").alias("lang_total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = groups.na.fill(0, ["total", "terms", "lang_total"])
    zero = F.coalesce(_share(F.lit(0), F.col("total"), F.col("terms")), F.lit(0))
    groups = materialize(groups.withColumn("zero", zero))

    cells = counts.groupBy("lang", "source", "n", "lang_n").agg(F.count("*").alias("k")).join(groups, ["lang", "source"])
    p, q = _share(F.col("n"), F.col("total"), F.col("terms")), _share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    cells = materialize(cells.select("lang", "source", "n", "lang_n", "k", "zero", p.alias("p"), q.alias("q")))
    parts = [_pair_ranks(counts, groups, cells), _term_ranks(counts, cells, top)]
    return parts[0].unionByName(parts[1])


def _pair_ranks(counts: DataFrame, groups: DataFrame, cells: DataFrame) -> DataFrame:
    """Each source's distance to the others of its language.

    All terms start as absent from both sources. Then the difference is
    corrected for terms in either, from the cells, and for those in both,
    the only ones looked up term by term.
    """
    other = groups.select("lang", F.col("source").alias("item"), F.col("zero").alias("other_zero"))
    absent = F.abs(F.col("zero") - F.col("other_zero"))
    pairs = groups.join(other, "lang").where("source <> item")
    base = pairs.select("lang", "source", "item", (F.col("terms") * absent).alias("value"))

    shares = cells.groupBy("lang", "source", "zero", "p").agg(F.sum("k").alias("k")).join(other, "lang").where("source <> item")
    one = shares.groupBy("lang", "source", "item").agg(F.sum(F.col("k") * (F.abs(F.col("p") - F.col("other_zero")) - absent)).alias("value"))
    one = materialize(one)
    mirrored = one.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")

    placed = counts.join(cells.select("lang", "source", "n", "lang_n", "p", "zero"), ["lang", "source", "n", "lang_n"])
    placed = materialize(placed.select("lang", "term", "source", "p", "zero"))
    partner = placed.select("lang", "term", F.col("source").alias("item"), F.col("p").alias("other_p"), F.col("zero").alias("other_zero"))
    both = placed.join(partner, ["lang", "term"]).where("source <> item")
    gain = F.abs(F.col("p") - F.col("other_p")) - F.abs(F.col("p") - F.col("other_zero")) - F.abs(F.col("zero") - F.col("other_p")) + absent
    both = both.groupBy("lang", "source", "item").agg(F.sum(gain).alias("value"))

    summed = base.unionByName(one).unionByName(mirrored).unionByName(both).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return summed.select("lang", "source", F.lit("pair").alias("part"), "item", "value", rank.alias("rank"))


def _term_ranks(counts: DataFrame, cells: DataFrame, top: int) -> DataFrame:
    group = Window.partitionBy("lang", "source")
    cells = cells.where("p > q").withColumn("value", F.col("p") - F.col("q"))
    values = cells.groupBy("lang", "source", "value").agg(F.sum("k").alias("k"))
    values = values.withColumn("place", F.row_number().over(group.orderBy(F.desc("value")))).where(F.col("place") <= top)
    before = F.coalesce(F.sum("k").over(group.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    values = values.withColumn("before", before).where(F.col("before") < top)
    chosen = materialize(cells.join(values, ["lang", "source", "value"]).select("lang", "source", "n", "lang_n", "value", "before"))
    terms = counts.join(chosen, ["lang", "source", "n", "lang_n"])
    within = F.row_number().over(Window.partitionBy("lang", "source", "value").orderBy("term"))
    terms = terms.withColumn("within", within).where(F.col("within") <= top)
    rank = (F.col("before") + F.col("within")).cast("int")
    return terms.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value", rank.alias("rank")).where(F.col("rank") <= top)
