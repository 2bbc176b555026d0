"""Source audit, periodic runs and address filters against plain Python."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from gridstats.llm.divergence import source_divergence
from gridstats.llm.runs import collapse, periodic_runs, run_digests, text_runs
from gridstats.llm.urls import Rule, judge_urls, page_links

SCHEMA = "doc_id long, text string, lang string, source string, term string, n long"


def _divergence(rows, min_docs, top):
    """All shares of all terms, without cells."""
    groups, langs, held = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = ["".join(c.lower() if c < "\x7f" else c for c in t) for t in found]
        groups[lang, source].update(terms)
        langs[lang].update(terms)
        held[lang].update(set(terms))

    def shares(counts, kept):
        total = sum(counts[t] for t in kept) + 5 * len(kept)
        return {t: 1 + 10**9 * (counts[t] + 5) // total for t in kept}

    out = []
    for (lang, source), counts in groups.items():
        kept = [t for t, k in held[lang].items() if k >= min_docs]
        p, q = shares(counts, kept), shares(langs[lang], kept)
        others = {s: shares(c, kept) for (x, s), c in groups.items() if x == lang and s != source}
        pairs = sorted((-sum(abs(p[t] - r[t]) for t in kept), s.encode(), s) for s, r in others.items())
        terms = sorted((q[t] - p[t], t.encode(), t) for t in kept if counts[t] and p[t] > q[t])[:top]
        for part, ranked in (("pair", pairs), ("term", terms)):
            out += [(lang, source, part, item, -value, i + 1) for i, (value, _, item) in enumerate(ranked)]
    return sorted(out)


@pytest.mark.parametrize("min_docs, top", [(3, 4), (30, 50)])
def test_source_divergence_equals_all_shares(spark, min_docs, top):
    rng = random.Random(4)
    words = ["the", "The", "of", "straße", "ÉCOLE", "école", "日本", "x1y", "it's", *(f"w{chr(97 + i)}" for i in range(20))]
    rows = []
    for i in range(300):
        text = " ".join(rng.choices(words, weights=range(1, len(words) + 1), k=rng.randint(0, 30)))
        rows.append((i, text, rng.choice(["en", "de", None]), rng.choice(["a", "a", "a", "b", "é", None]), "clash", 1))
    rows += [(300, None, "en", "silent", "", None), (301, "once", "xx", "a", "", 0), (302, "", "xx", "b", "", 0), rows[5], rows[5]]
    got = source_divergence(spark.createDataFrame(rows, SCHEMA).repartition(5), min_docs=min_docs, top=top)
    assert sorted(map(tuple, got.collect())) == _divergence(rows, min_docs, top)


def test_source_divergence_of_no_documents(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).isEmpty()


def _runs(words, min_length):
    """Every period on its own, over the whole text."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                if i + period - start >= max(min_length, 2 * period):
                    found.setdefault((start, i + period), period)
                start = i + 1
    return sorted((start, stop - start, period) for (start, stop), period in found.items())


@pytest.mark.parametrize("min_length", [2, 7, 12])
def test_runs_equal_brute_force(min_length):
    rng = random.Random(min_length)
    for _ in range(1500):
        letters, words = "ab" if rng.random() < 0.5 else "abcdef", []
        while len(words) < rng.randint(0, 90):
            words += rng.choices(letters, k=rng.randint(1, 9)) * rng.randint(1, 5)
            if rng.random() < 0.3:
                at = rng.randrange(len(words))
                words += words[at : at + 25]
        runs = periodic_runs(words, min_length)
        assert runs == _runs(words, min_length)
        covered = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert collapse(words, runs) == [w for i, w in enumerate(words) if i not in covered]


def test_runs_of_odd_texts(spark):
    line = " ".join(f"w{i}" for i in range(10))
    texts = [None, "", " \n\t", "one two", "no\x1fbreak " * 3, f"{line}\n" * 3, "a " * 300_000]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    found = df.select("i", text_runs(F.col("text")).alias("r"))
    got = {r.i: r for r in found.select("i", "r.*", *[c.alias(n) for n, c in run_digests(F.col("r")).items()]).collect()}
    assert [got[i].collapsed for i in range(7)] == ["", "", "", "one two", "no\x1fbreak no\x1fbreak no\x1fbreak", line, "a"]
    assert [got[i].n_runs for i in range(7)] == [0, 0, 0, 0, 0, 1, 1]
    assert (got[5].start, got[5].length, got[5].period, got[5].exponent_milli) == (0, 30, 10, 3000)
    assert got[6].runs == [(0, 300_000, 1)] and got[0].start is None


#: Made-up sites.
RULES = [Rule("org", "/", "allow"), Rule("bad.org", "/", "block"), Rule("ok.bad.org", "/a/", "allow"), Rule("net", "/x", "block")]


def test_blocks_reach_other_addresses_of_a_page(spark):
    want = {
        "http://BAD.org/1": ("bad.org", "/1", "bad.org/", "block"),
        "http://sub.ok.bad.org/a/b?c": ("sub.ok.bad.org", "/a/b", "ok.bad.org/a/", "allow"),
        "http://notbad.org/": ("notbad.org", "/", "org/", "allow"),
        "https://new.com/1#top": ("new.com", "/1", None, "block"),
        "http://far.com/2?q=1": ("far.com", "/2", None, "block"),
        "http://far.com/2?q=2": ("far.com", "/2", None, "allow"),
        "ftp://a.net/xy": ("a.net", "/xy", "net/x", "block"),
        "a.net/xy": ("", "", None, "allow"),
        "http://org": ("org", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate([*want, "http://BAD.org/1"])], "page_id int, url string, host string")
    chain = ["http://bad.org/1", "http://new.com/1", "http://unseen.com/", "https://far.com/2?q=1", "http://notbad.org/"]
    links = spark.createDataFrame([*zip(chain, chain[1:]), (None, "http://bad.org/1"), ("x", "http://bad.org/1")], "url string, target string")
    got = judge_urls(pages, links, RULES).orderBy("page_id").collect()
    assert [(r.url, (r.host, r.path, r.rule, r.verdict)) for r in got] == [*want.items(), ("http://BAD.org/1", want["http://BAD.org/1"])]
    assert judge_urls(pages, links.limit(0), RULES).where("url = 'https://new.com/1#top'").first().verdict == "allow"
    assert judge_urls(pages.limit(0), links, RULES).isEmpty()


def test_page_links_are_absolute(spark):
    pages = [
        ("http://a.com/d/p", "<LINK href='/c' rel=canonical>"),
        ("http://a.com/d/p", '<link rel="canonical" href="q"><meta http-equiv="refresh" content="0; url=//b.com/">'),
        ("http://a.com", "<link rel=canonical href=q>"),
        ("http://a.com/", "<link rel=stylesheet href=/s><a href=x>"),
        (None, None),
    ]
    got = page_links(spark.createDataFrame(pages, "url string, html string")).collect()
    assert sorted(r.target for r in got) == ["http://a.com/c", "http://a.com/d/q", "http://a.com/q", "http://b.com/"]
