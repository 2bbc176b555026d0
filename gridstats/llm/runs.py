"""Stretches of text that repeat themselves with a fixed period."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

RUNS_TYPE = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"


def gram_ids(ids: np.ndarray, size: int) -> np.ndarray:
    """One number per window of ``size`` ids, equal exactly for equal windows."""
    out, have = None, 0
    block, width = ids.astype(np.int64), 1
    while True:
        if size & width:
            if out is None:
                out = block
            else:
                n = len(block) - have
                pairs = out[:n] * (block.max() + 1) + block[have:]
                out = np.unique(pairs, return_inverse=True)[1].astype(np.int64)
            have += width
        if have == size:
            return out[: len(ids) - size + 1]
        block = np.unique(block[:-width] * (block.max() + 1) + block[width:], return_inverse=True)[1].astype(np.int64)
        width *= 2


def periodic_runs(words: list, min_length: int = 12) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run in ``words``, by start and period.

    A run is a stretch of at least ``min_length`` words and two periods in
    which words one period apart are equal, as long as possible. Its period
    is the smallest that fits.

    The words are read once. Each one's earlier occurrences lengthen the match
    at their distance, and a match that ends long enough is a run. In a run,
    half of ``min_length`` words in a row recur one period later, so only
    words that begin such a recurring window are looked at. Texts without any
    are done at once. Within a run, multiples of its period tell nothing new
    and are passed over, so one word or line repeated for a whole text costs
    no more than its length.
    """
    size = (min_length + 1) // 2
    if len(words) < min_length:
        return []
    number = {w: i for i, w in enumerate(dict.fromkeys(words))}
    if len(number) + size > len(words):
        return []
    ids = list(map(number.__getitem__, words))
    grams = gram_ids(np.array(ids), size)
    again = np.bincount(grams)[grams] > 1
    where = np.flatnonzero(again)
    found: dict[tuple[int, int], int] = {}
    active: dict[int, int] = {}  # distance: first window of the match
    seen: dict[int, list[list[int]]] = {}  # window: its places as [first, last, step]

    def end(period: int, first: int, last: int) -> None:
        start, stop = first - period, last + size
        if stop - start < max(min_length, 2 * period):
            return
        # A match at a multiple of a run's period may have been followed for a part of the run only.
        longer = start > 0 and ids[start - 1] == ids[start - 1 + period] or stop < len(ids) and ids[stop] == ids[stop - period]
        if not longer:
            found[start, stop] = min(period, found.get((start, stop), period))

    before = -2
    for at, gram in zip(where.tolist(), grams[where].tolist()):
        if at != before + 1:
            for period, first in active.items():
                end(period, first, before)
            active = {}
        now = {}
        places = seen.get(gram)
        if places is None:
            seen[gram] = [[at, at, 0]]
        else:
            latest = places[-1]
            nearest = at - latest[1]
            now[nearest] = active.get(nearest, at)
            inside = now[nearest] - nearest
            for first, last, step in places:
                stop = min(last, inside - 1) if step == nearest and last == latest[1] else last
                for place in range(first, stop + 1, step or 1):
                    now[at - place] = active.get(at - place, at)
            if latest[2] in (0, nearest):
                latest[1:] = at, nearest
            else:
                places.append([at, at, 0])
        for period, first in active.items():
            if period not in now:
                end(period, first, before)
        active, before = now, at
    for period, first in active.items():
        end(period, first, before)
    return sorted((start, stop - start, period) for (start, stop), period in found.items())


def collapse(words: list, runs: list[tuple[int, int, int]]) -> list:
    """The words without those that a run only repeats: all after its first period."""
    if not runs:
        return words
    step = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        step[start + period] += 1
        step[start + length] -= 1
    return [w for w, covered in zip(words, np.cumsum(step).tolist()) if not covered]


def text_runs(text: Column, min_length: int = 12) -> Column:
    """``runs`` of a whole text, numbered in words from 0, and its ``collapsed`` words joined by spaces.

    A null or empty text has no runs and collapses to an empty one.
    """

    @F.arrow_udf(RUNS_TYPE)
    def find(texts: pa.Array) -> pa.Array:
        starts, parts, collapsed = [0], [], []
        for t in texts:
            words = (t.as_py() or "").encode("utf-8", "replace").split()
            runs = periodic_runs(words, min_length)
            parts += runs
            starts.append(len(parts))
            collapsed.append(b" ".join(collapse(words, runs)))
        numbers = np.array(parts, np.int64).reshape(-1, 3)
        spans = pa.StructArray.from_arrays([pa.array(numbers[:, i]) for i in range(3)], ["start", "length", "period"])
        runs = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), spans)
        return pa.StructArray.from_arrays([runs, pa.array(collapsed, pa.binary()).cast(pa.string())], ["runs", "collapsed"])

    return find(text)


def run_digests(found: Column) -> dict[str, Column]:
    """The longest run of a text and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the smaller
    period. ``exponent_milli`` is its length in thousandths of a period.
    """
    runs = found["runs"]
    order = F.transform(runs, lambda r: F.struct(r["length"], -r["start"], -r["period"], r["start"].alias("start"), r["period"].alias("period")))
    longest = F.array_max(order)
    length, period = longest["length"], longest["period"]
    lines = F.transform(runs, lambda r: F.concat_ws("", F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return {
        "n_runs": F.size(runs).cast("long"),
        "start": longest["start"],
        "length": length,
        "period": period,
        "exponent_milli": F.floor(F.lit(1000) * length / period).cast("long"),
        "runs_sha256": F.sha2(F.array_join(lines, ""), 256),
        "collapsed_sha256": F.sha2(found["collapsed"], 256),
    }
