"""Corpus operators against plain Python on small tables with odd rows."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gridstats import session
from gridstats.llm import decontamination, jaccard, language, mixing, quality, sharding, tokens, training_order
from gridstats.llm.columns import word_count

SCHEMA = "doc_id long, text string, lang string, source string, size string"


def _text(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: near copies, exact copies, nulls, empty, short and long texts."""
    rng = random.Random(5)
    base = _text(rng, 120).split()
    texts = []
    for edits in range(5):
        for _ in range(8):
            w = list(base)
            for i in rng.sample(range(len(w)), edits):
                w[i] = "x" + _text(rng, 1)
            texts.append(" ".join(w))
    texts += [_text(rng, n) for n in (1, 2, 3, 4, 30, 60, 3000)]
    texts += [None, "", " \n", "A b", "a B", "a b c", "A b C"] + [texts[0], texts[41]]
    return [(i * 3, t, "en", f"s{i % 4}" if i % 7 else None, "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _groups(rows, n, percent):
    sets = {}
    for i, t, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets[i] = {tuple(w[j : j + n]) for j in range(max(1, len(w) - n + 1))} if w else set()
    name = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for i, x in sets.items():
            for j, y in sets.items():
                if name[i] < name[j] and x and y and 100 * len(x & y) >= percent * len(x | y):
                    name[j] = name[i]
                    changed = True
    return {i: (len(sets[i]), name[i]) for i in sets}


@pytest.mark.parametrize("n, percent", [(3, 90), (5, 80)])
def test_near_duplicates_equal_brute_force(docs, rows, n, percent):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.near_duplicates(docs, n=n, percent=percent).collect()}
    assert got == _groups(rows, n, percent)


def test_one_document_of_each_group_stays(spark, docs, rows):
    kept = jaccard.without_duplicates(docs.unionByName(docs.where("doc_id < 15")), n=5, percent=80)
    assert kept.columns == docs.columns
    want = sorted(i for i, (_, name) in _groups(rows, 5, 80).items() if i == name)
    assert sorted(r.doc_id for r in kept.collect()) == want


def test_rows_that_share_an_id_are_judged_by_their_texts(spark):
    rng = random.Random(2)
    a, b, c = (_text(rng, 60) for _ in range(3))
    docs = spark.createDataFrame([(1, a), (5, a), (5, b), (6, c), (6, f"{c} end")], "doc_id long, text string")
    kept = sorted(map(tuple, jaccard.without_duplicates(docs).collect()))
    assert kept[:2] == [(1, a), (5, b)] and [i for i, _ in kept[2:]] == [6]


def test_one_more_shard_takes_rows_only_into_itself(spark):
    ids = spark.range(4000).withColumnRenamed("id", "doc_id")
    now, grown = (sharding.shard_of(F.col("doc_id"), sharding.cluster(2, 4, 5, k)) for k in (0, 1))
    placed = sharding.with_slots(ids.select("doc_id", now.alias("shard"), grown.alias("grown")), "shard", "doc_id").collect()
    slots = defaultdict(list)
    for r in placed:
        slots[r.shard].append(r.slot)
        assert r.grown in (r.shard, 40)
    assert set(slots) == set(range(40)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert 50 < sum(r.grown == 40 for r in placed) < 150


def test_a_changed_weight_moves_rows_only_through_its_region(spark):
    def tree(weight):
        return [("a", [("a/1", [("a/1/x", 1.0, 0), ("a/1/y", weight, 1)])]), ("b", [("b/1", [("b/1/x", 1.0, 2), ("b/1/y", 1.0, 3)])])]

    at = spark.range(3000).select(*[sharding.shard_of(F.col("id"), tree(w)).alias(f"w{w:.0f}") for w in (1.0, 3.0)]).collect()
    assert all(a == b for a, b in map(tuple, at) if a > 1 and b > 1)
    assert Counter(b for _, b in map(tuple, at))[1] == pytest.approx(1500, rel=0.1)


def test_mix_reaches_its_targets(spark):
    rows = [(i, "w " * (i % 5), None, "big" if i < 3000 else f"s{i % 3}" if i % 50 else None, "c") for i in range(6000)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA), word_count(F.col("text")))
    by = mixed.groupBy("doc.source").agg(F.first("target").alias("target"), F.first("source_size").alias("own"), F.sum(F.col("size") * F.col("copies")).alias("taken"))
    found = {r.source: r for r in by.collect()}
    total = sum(i % 5 for i in range(6000))
    assert sum(r.target for r in found.values()) == pytest.approx(total)
    for r in found.values():
        assert r.target <= 3 * r.own + 1e-6 and r.taken == pytest.approx(r.target, rel=0.15)
    # The source without a name has no words, so the others share its part.
    assert found[None].target == 0 and found["s0"].target == pytest.approx(total * 2 / 13)
    copies = mixing.repeated(mixed)
    assert copies.count() == mixed.agg(F.sum("copies")).first()[0] and copies.columns == SCHEMA.replace(",", "").split()[::2]


def test_small_sources_with_long_documents_come_near_their_targets(spark):
    rng = random.Random(13)
    sizes = [int(rng.paretovariate(1.2) * 20) for _ in range(1000)]
    rows = [(i, "w " * n, None, f"s{i % 20}", "c") for i, n in enumerate(sizes)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA), word_count(F.col("text")))
    found = mixed.groupBy("doc.source").agg(F.first("target").alias("target"), F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("size").alias("longest"))
    for r in found.collect():
        assert abs(r.taken - r.target) <= max(0.1 * r.target, r.longest / 2)


def test_quality_counts_and_bands(spark):
    rng = random.Random(1)
    clean, again = _text(rng, 300), "same words here " * 100
    noise = " ".join("".join(rng.choices([chr(c) for c in range(33, 127)], k=12)) for _ in range(200))
    texts = [clean, again, noise, None, "", "a b c a b c\na b\na b\n# |", clean[:200]]
    rows = spark.createDataFrame([(i, t, None, None, "x") for i, t in enumerate(texts)], SCHEMA)
    m = {r.doc_id: r.m for r in rows.select("doc_id", quality.text_measures(F.col("text")).alias("m")).collect()}
    assert (m[5].n_words, m[5].word_chars, m[5].n_symbols, m[5].n_dup_lines, m[5].n_repeat_words) == (12, 12, 2, 1, 8)
    assert m[3].n_words == m[4].n_words == 0
    kept = quality.passing(rows)
    assert [r.doc_id for r in kept.collect()] == [0] and kept.columns == rows.columns


def test_languages_of_held_out_texts(spark):
    words = {"aa": "the and of to in is that for".split(), "bb": "der die und das ist nicht ein zu".split()}
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choices(words[x], k=12)), x, None, None) for i in range(80) for x in ("aa", "bb")]
    profiles = language.learn_profiles(spark.createDataFrame(rows[:120] + [(0, None, "aa", None, None), (1, "x", None, None, None)], SCHEMA))
    odd = [(900, None, None, None, None), (901, "12 3!", None, None, None), (902, "und das " * 200_000, "bb", None, None)]
    out = spark.createDataFrame(rows[120:] + odd, SCHEMA).select("doc_id", "lang", language.predict_language(F.col("text"), profiles).alias("p")).collect()
    assert all(r.p.lang_pred == (r.lang or "und") and 0 <= r.p.score <= 1 for r in out)
    assert spark.range(1).select(language.predict_language(F.lit("a"), {}).alias("p")).first().p.lang_pred == "und"


def test_token_counts_equal_the_library(spark, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [t for _, t, *_ in rows] + ["A<|endoftext|>b it's x\x1cy é 12", "é" * 5000]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i long, text string")
    one = Tokenizer.from_file(path)
    for split in (True, False):
        got = {r.i: r.n for r in df.select("i", tokens.token_count(F.col("text"), path, split_words=split).alias("n")).collect()}
        assert got == {i: len(one.encode(t or "", add_special_tokens=False)) for i, t in enumerate(texts)}


def test_leaks_survive_substitutions(spark):
    rng = random.Random(9)
    item, other = _text(rng, 40).split(), _text(rng, 40)
    changed = [w if i % 9 else "zzz" for i, w in enumerate(item)]
    texts = [_text(rng, 50) + " " + " ".join(item) + ".", " ".join(changed).upper() + " " + _text(rng, 9), " ".join(item[:6]) + " " + _text(rng, 60), _text(rng, 90), None, ""]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], SCHEMA)
    tests = spark.createDataFrame([(7, " ".join(item)), (8, other), (9, None), (7, " ".join(item))], "item_id long, text string")
    got = sorted((r.doc_id, r.item_id, r.start, r.n_same) for r in decontamination.find_leaks(docs, tests).collect())
    assert got == [(0, 7, 50, 40), (1, 7, 1, 35)]
    assert decontamination.find_leaks(docs.limit(0), tests).isEmpty() and decontamination.find_leaks(docs, tests.limit(0)).isEmpty()


def test_long_copied_passages_are_leaks_whatever_their_share(spark):
    rng = random.Random(11)
    item = _text(rng, 250).split()
    item[5] = item[240] = "the"
    part = ["the" if i in (5, 240) else w if 60 <= i < 160 else f"x{i}" for i, w in enumerate(item)]
    two = [w if i < 20 or i >= 220 else f"x{i}" for i, w in enumerate(item)]
    # Twelve equal words make a stretch of 14 only together with the one before the gap.
    short = [w if i == 98 or 100 <= i < 112 else f"x{i}" for i, w in enumerate(item)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate([part, two, short, item[30:42]])], "doc_id long, text string")
    tests = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    got = sorted((r.doc_id, r.start, r.n_words, r.n_same) for r in decontamination.find_leaks(docs, tests).collect())
    assert got == [(0, 60, 100, 100), (1, 0, 20, 20), (1, 220, 30, 30), (2, 98, 14, 13)]


def test_benchmark_passages_go_from_rows_without_an_id(spark, scratch):
    rng = random.Random(6)
    item, clean = _text(rng, 40), _text(rng, 40)
    spark.createDataFrame([(7, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.createDataFrame([(None, item), (None, clean), (1, item), (1, clean), (2, None)], "doc_id long, text string")
    left = corpus_pipeline.decontaminate(spark, docs, scratch)
    assert sorted(map(str, map(tuple, left.collect()))) == sorted(map(str, [(None, clean), (1, clean), (2, None)]))


def test_permutation_hits_every_slot_once():
    for size in (1, 2, 3, 17, 1000, 4097):
        assert sorted(training_order.permuted(np.arange(size), size, 3)) == list(range(size))
    a, b = (training_order.permuted(np.arange(1000), 1000, seed) for seed in (1, 2))
    assert (a != b).any()


def test_training_order_round_trip(spark, docs, rows, scratch):
    def encoder():
        return lambda text: list(text.encode())

    path = f"file://{scratch}/order"
    index = training_order.write_training_order(docs, path, encoder, end_token=999, length=64, per_shard=50).orderBy("slot").collect()
    assert [r.slot for r in index] == list(range(len(index)))
    records = list(training_order.read_slots(path, 0, len(index), length=64, per_shard=50))
    again = next(training_order.read_slots(path, 73, 1, length=64, per_shard=50))
    assert (again == records[73]).all()
    sizes = Counter()
    for r, record in zip(index, records):
        for d in r.docs:
            sizes[d.id] += d.n_tokens
            part = record[d.start : d.start + d.n_tokens]
            assert bytes(part[part != 999].astype(np.uint8)) in next(t for i, t, *_ in rows if i == d.id).encode()
    assert sizes == {i: len(t.encode()) + 1 for i, t, *_ in rows if t}


def test_candidates_grow_with_a_group_of_near_copies(spark, monkeypatch):
    """Copies of one text that mostly differ too much from each other."""
    rng = random.Random(12)
    base = [_text(rng, 1) for _ in range(150)]
    rows = [(0, " ".join(base))]
    for i in range(1, 401):
        w = list(base)
        for at in rng.sample(range(150), 3):
            w[at] = f"x{rng.randrange(10**6)}"
        rows.append((i, " ".join(w)))
    compared = []
    verified = jaccard._verified
    monkeypatch.setattr(jaccard, "_verified", lambda pairs, *rest: compared.append(pairs.count()) or verified(pairs, *rest))
    for n in (200, 400):
        groups = jaccard.near_duplicates(spark.createDataFrame(rows[: n + 1], "doc_id long, text string"))
        assert {r.component_id for r in groups.collect()} == {0}
    assert sum(compared[2:]) < 2.5 * sum(compared[:2]) and sum(compared) < 3000


def test_staged_tables_go_once_a_result_is_written(spark):
    session.settle(lambda: session.materialize(spark.range(3)))
    before = set(os.listdir(session.shared_dir(spark)))
    inner = []
    kept = session.settle(lambda: inner.append(session.materialize(spark.range(5))) or inner[0].where("id > 1"))
    assert len(set(os.listdir(session.shared_dir(spark))) - before) == 1 and kept.count() == 3


def test_columns_named_like_the_ones_a_stage_uses_stay(spark, scratch):
    rng = random.Random(6)
    item, clean = _text(rng, 40), _text(rng, 40)
    spark.createDataFrame([(7, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.createDataFrame([(1, item, "a", 1), (2, clean, "keep", 2)], "doc_id long, text string, _row string, row int")
    assert [tuple(r) for r in corpus_pipeline.decontaminate(spark, docs, scratch).collect()] == [(2, clean, "keep", 2)]
