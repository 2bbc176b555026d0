"""Language identification by rank-order profiles of character n-grams.

A language's profile lists its most frequent n-grams in order. A document
gets the language whose profile its own list is nearest to, by the
out-of-place distance: the sum over the document's n-grams of how far each
one's rank is from its rank in the profile.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: N-grams in a profile and in a document's list, longest n-gram, and
#: characters that are counted at once.
PROFILE, LONGEST, PIECE = 400, 3, 1 << 18
#: Stands for everything between two words.
BREAK = 1


@cache
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def _piece_grams(text: str) -> np.ndarray:
    """All n-grams of letters and word ends, each packed in one integer."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    codes[~_letters()[codes]] = BREAK
    codes = codes[np.append(True, (codes[1:] != BREAK) | (codes[:-1] != BREAK))]
    grams = [codes[codes != BREAK]]
    packed = codes
    for n in range(2, LONGEST + 1):
        packed = (packed[:-1] << 21) | codes[n - 1 :]
        grams.append(packed)
    return np.concatenate(grams)


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of the whole text and how often each occurs.

    Long texts are counted in pieces, cut at a space where there is one.
    """
    grams, counts, at = [], [], 0
    while at < len(text):
        end = at + PIECE
        if end < len(text) and (space := text.rfind(" ", at + 1, end)) > 0:
            end = space
        g, n = np.unique(_piece_grams(text[at:end]), return_counts=True)
        grams.append(g)
        counts.append(n)
        at = end
    return _merged(grams, counts)


def _merged(grams: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    if not grams:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    if len(grams) == 1:
        return grams[0], counts[0]
    g, at = np.unique(np.concatenate(grams), return_inverse=True)
    return g, np.bincount(at, np.concatenate(counts)).astype(np.int64)


def _top(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The most frequent n-grams, ties in the n-grams' own order."""
    return grams[np.lexsort((grams, -counts))[:PROFILE]]


def learn_profiles(labelled: DataFrame, *, text: str = "text", lang: str = "lang") -> dict[str, list[int]]:
    """The ranked n-grams of each language over all ``labelled`` rows.

    Rows without text or language teach nothing. Tasks add up their own
    counts before the shuffle. What reaches the driver has at most
    ``PROFILE`` rows per language.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for name, texts in rows.groupby("lang")["text"]:
                kept: tuple[list, list] = ([], [])
                for t in texts:
                    g, n = gram_counts(t)
                    kept[0].append(g)
                    kept[1].append(n)
                    if len(kept[0]) == 500:
                        g, n = _merged(*kept)
                        kept = ([g], [n])
                g, n = _merged(*kept)
                yield pd.DataFrame({"lang": name, "gram": g, "n": n})

    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    counts = rows.mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    profiles: dict[str, list[int]] = {}
    for row in counts.withColumn("place", place).where(F.col("place") <= PROFILE).orderBy("lang", "place").collect():
        profiles.setdefault(row.lang, []).append(row.gram)
    return profiles


def predict_language(text: Column, profiles: dict[str, list[int]]) -> Column:
    """``lang_pred, score`` of each whole text.

    ``score`` is 1 for a text that ranks its n-grams as the profile does and
    0 for one that shares none. Equal distances go to the first language by
    name. A text that is null or has no letter is ``und`` with score 0, and
    so is every text when there are no profiles.
    """
    names = sorted(profiles)
    known = np.unique(np.concatenate([np.empty(0, np.int64), *[np.array(profiles[x], np.int64) for x in names]]))
    ranks = np.full((len(known) + 1, len(names)), -1, np.int64)
    for k, name in enumerate(names):
        ranks[np.searchsorted(known, profiles[name]), k] = np.arange(len(profiles[name]))

    def one(t: str | None) -> tuple[str, float]:
        top = _top(*gram_counts(t)) if t and names else ()
        if not len(top):
            return "und", 0.0
        at = np.searchsorted(known, top)
        at[known[np.minimum(at, len(known) - 1)] != top] = len(known)
        found = ranks[at]
        away = np.where(found < 0, PROFILE, np.abs(found - np.arange(len(top))[:, None])).sum(0)
        best = int(away.argmin())
        return names[best], 1.0 - float(away[best]) / (PROFILE * len(top))

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([one(t) for t in texts], columns=["lang_pred", "score"])

    return predict(text)
