"""Finding benchmark texts inside training documents by spaced seeds.

A seed is a fixed mask over neighbouring words: marked positions are hashed,
the others are ignored. Where a passage was changed in a few words, some mask
still falls between the changes and the hashes meet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridstats.llm.columns import WORD_OR_SIGN
from gridstats.llm.components import marked
from gridstats.session import materialize

#: Masks over neighbouring words; only positions marked 1 are hashed.
MASKS = ("11011011", "1110010011", "1010110101")
#: Benchmark seeds up to this many are broadcast (24 bytes each).
BROADCAST_SEEDS = 1_000_000


def words(text: Column) -> Column:
    """Lower-case words without punctuation at their ends; none for a null text.

    Each character of a script without spaces between words is a word.
    """
    bare = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\x20\x09-\x0D]+", "")
    return F.coalesce(F.regexp_extract_all(bare, F.lit(WORD_OR_SIGN), F.lit(0)), F.array().cast("array<string>"))


def _seeds(hashes: Column, mask: str) -> Column:
    """``place, seed`` for each position at which the whole mask fits."""
    marked = [i for i, m in enumerate(mask) if m == "1"]
    fits = F.size(hashes) - len(mask)

    def seed(place: Column) -> Column:
        return F.xxhash64(F.lit(mask), *[F.get(hashes, place + i) for i in marked])

    places = F.when(fits >= 0, F.sequence(F.lit(0), fits)).otherwise(F.array().cast("array<int>"))
    return F.transform(places, seed)


def _all_seeds(rows: DataFrame, masks: tuple[str, ...]) -> DataFrame:
    """``id, place, seed`` for rows of ``id, words``."""
    hashed = rows.select("id", F.transform("words", lambda w: F.xxhash64(w)).alias("h"))
    by_mask = hashed.select("id", F.explode(F.array(*[_seeds(F.col("h"), m) for m in masks])).alias("seeds"))
    return by_mask.select("id", F.posexplode("seeds").alias("place", "seed"))


def _stretches(aligned: DataFrame, percent: int) -> DataFrame:
    """``aligned`` with a row for each longest similar stretch ``since, until`` around one of its hits.

    Every common word scores ``100 - percent`` and every other ``-percent``, so
    a stretch is similar enough if the running total is no lower at its end
    than at its start. ``low`` is the lowest total at a possible start up to
    each word and ``high`` the highest at a possible end from there on. Both
    only fall, so one walk over the words finds the two ends farthest apart.
    """
    far = 2**31 - 1

    def running(values: Column, start: Column, step) -> Column:
        return F.aggregate(values, F.array(start), lambda done, x: F.concat(done, F.array(step(F.element_at(done, -1), x))))

    def total(i: Column) -> Column:
        return F.get("total", i)

    places = F.sequence(F.lit(0), F.size("same") - 1)
    starts = F.transform(places, lambda i: F.when(F.get("same", i) == 1, total(i)).otherwise(far))
    ends = F.transform(places, lambda i: F.when(F.get("same", i) == 1, total(i + 1)).otherwise(-far))
    m = aligned.withColumn("total", running(F.col("same"), F.lit(0), lambda t, x: t + 100 * x - percent))
    m = m.withColumn("low", F.slice(running(starts, F.lit(far), F.least), 2, far))
    m = m.withColumn("high", F.reverse(F.slice(running(F.reverse(ends), F.lit(-far), F.greatest), 2, far)))

    def around(place: Column) -> Column:
        def state(i: Column, j: Column, since: Column, until: Column) -> Column:
            return F.struct(i.alias("i"), j.alias("j"), since.alias("since"), until.alias("until"))

        def step(s: Column, _: Column) -> Column:
            fits = F.get("low", s.i) <= F.get("high", s.j)
            longer = fits & (s.j + 1 - s.i > s.until - s.since)
            moved = state(
                F.when(fits, s.i).otherwise(s.i + 1),
                F.when(fits, s.j + 1).otherwise(s.j),
                F.when(longer, s.i).otherwise(s.since),
                F.when(longer, s.j + 1).otherwise(s.until),
            )
            return F.when((s.i <= place) & (s.j < F.size("same")), moved).otherwise(s)

        walked = F.aggregate(F.sequence(F.lit(0), F.size("same")), state(F.lit(0), place, place, place), step)
        return F.struct(walked.since.alias("since"), walked.until.alias("until"))

    def add(found: Column, place: Column) -> Column:
        at = place - F.col("first")
        known = F.exists(found, lambda s: (s.since <= at) & (at < s.until))
        return F.when(known, found).otherwise(F.concat(found, F.array(around(at))))

    none = F.array().cast("array<struct<since: int, until: int>>")
    return m.withColumn("s", F.explode(F.aggregate("places", none, add))).select(*aligned.columns, "s.*")


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    masks: tuple[str, ...] = MASKS,
    min_words: int = 13,
    percent: int = 80,
) -> DataFrame:
    """``<key>, <item>, start, n_words, n_same``: benchmark passages in documents.

    A hit of any mask aligns a document with an item, word by word, as far as
    both reach. Around the hit lies the longest stretch that starts and ends
    with a common word and of which at least ``percent`` is the same. It is a
    leak if it has ``min_words`` words, however long the item is, or if it
    holds at least ``percent`` of a shorter item's words. ``start`` is the
    word at which the stretch starts, from 0. One alignment can hold several.

    Words are compared without case and punctuation. Items too short for
    every mask are never found. Null texts have no words; rows without a key
    or item id are left out; repeated rows give each result once.
    """
    tests = benchmark.select(F.col(item).alias("item"), words(F.col(text)).alias("item_words")).dropna().distinct()
    tests = materialize(tests.withColumn("id", F.xxhash64("item", "item_words")))
    seeds = materialize(_all_seeds(tests.select("id", F.col("item_words").alias("words")), masks).distinct())
    seeds = seeds.select(F.col("id").alias("test"), F.col("place").alias("item_place"), "seed")
    if seeds.count() <= BROADCAST_SEEDS:
        seeds = F.broadcast(seeds)
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).where("id is not null and text is not null")
    found = _all_seeds(rows.select("id", words(F.col("text")).alias("words")), masks).join(seeds, "seed")
    hits = found.groupBy("id", "test", (F.col("place") - F.col("item_place")).alias("shift"))
    hits = materialize(hits.agg(F.sort_array(F.collect_set("item_place")).alias("places")))

    aligned = hits.join(tests.withColumnRenamed("id", "test"), "test")
    aligned = aligned.join(marked(rows, hits, "id"), "id").withColumn("words", words(F.col("text")))
    first = F.greatest(F.lit(0), -F.col("shift"))
    length = F.least(F.size("item_words"), F.size("words") - F.col("shift")) - first
    there = F.slice("words", F.col("shift") + F.col("first") + 1, F.col("length"))
    here = F.slice("item_words", F.col("first") + 1, F.col("length"))
    same = F.zip_with(here, there, lambda a, b: (a == b).cast("int"))
    m = aligned.withColumn("first", first).withColumn("length", length).where("length > 0").withColumn("same", same)
    m = m.select("id", "item", F.size("item_words").alias("item_size"), "shift", "first", "places", "same")
    m = _stretches(m, percent).withColumn("n_words", F.col("until") - F.col("since"))
    m = m.withColumn("n_same", F.aggregate(F.slice("same", F.col("since") + 1, F.col("n_words")), F.lit(0), lambda x, y: x + y))
    leak = (F.col("n_words") >= min_words) | (F.col("n_same") * 100 >= F.col("item_size") * percent)
    start = F.col("shift") + F.col("first") + F.col("since")
    return m.where(leak).select(F.col("id").alias(key), F.col("item").alias(item), start.alias("start"), "n_words", "n_same").distinct()
