"""Quality rules from word statistics and compression ratios."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of text from which each band holds, and the lowest and highest
#: compressed size as a share of the text's own. Short texts compress less.
#: Below the band a text repeats itself; above it, it is close to random.
BANDS = [
    (0, 0.00, 9.99),
    (256, 0.30, 0.90),
    (1024, 0.25, 0.76),
    (4096, 0.20, 0.72),
    (32768, 0.15, 0.70),
]
#: Bytes in a chunk, the band of a full chunk, and the share of chunks that may lie outside.
CHUNK, CHUNK_BAND, CHUNK_SHARE = 4096, (0.20, 0.76), 0.25
LEVEL = 3
SPACES, SYMBOLS = " \t\n\v\f\r", "#*$%&|<>"

_FIELDS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, ratio double, odd_chunks double"


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a 3-word window which the text holds at least twice."""
    if len(words) < 4:
        return 0
    h = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = h[:-2] * np.uint64(0x9E3779B97F4A7C15) + h[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + h[2:]
    _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
    again = times[which] > 1
    marked = np.zeros(len(words), bool)
    for i in range(3):
        marked[i : i + len(again)] |= again
    return int(marked.sum())


def _measures(text: str | None, zstd: zstandard.ZstdCompressor) -> tuple:
    text = text or ""
    data = text.encode("utf-8", "replace")
    words = data.split()
    lines = [x for x in data.split(b"\n") if x.strip()]
    chunks = [len(zstd.compress(data[i : i + CHUNK])) / CHUNK for i in range(0, len(data) - CHUNK + 1, CHUNK)]
    low, high = CHUNK_BAND
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(zstd.compress(data)) / max(1, len(data)),
        sum(not low <= x <= high for x in chunks) / max(1, len(chunks)),
    )


def text_measures(text: Column) -> Column:
    """Counts and compression ratios of whole texts; a null text counts as empty.

    ``ratio`` is the zstandard size over the UTF-8 size, ``odd_chunks`` the
    share of full 4 KiB chunks whose own ratio lies outside the chunk band.
    """

    @F.pandas_udf(_FIELDS)
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        zstd = zstandard.ZstdCompressor(level=LEVEL)
        names = [x.split()[0] for x in _FIELDS.split(", ")]
        for texts in batches:
            yield pd.DataFrame([_measures(x, zstd) for x in texts], columns=names)

    return measure(text)


def base_failed(m: Column) -> Column:
    """Under 50 words, or over half of the words in repeated 3-word windows."""
    return (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])


def in_bands(m: Column, n_bytes: Column) -> Column:
    """Whether the text's compression ratio lies in the band of its length,
    and no more than a quarter of its chunks lie outside theirs."""
    ok = F.lit(False)
    for start, low, high in BANDS:
        ok = F.when(n_bytes >= start, m["ratio"].between(low, high)).otherwise(ok)
    return ok & (m["odd_chunks"] <= CHUNK_SHARE)


def passing(docs: DataFrame, *, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass both the word rules and the bands. Null texts don't."""
    row = F.struct(*[docs[c] for c in docs.columns]).alias("row")
    judged = docs.select(row, text_measures(docs[text]).alias("m"), F.coalesce(F.octet_length(docs[text]), F.lit(0)).alias("n_bytes"))
    return judged.where(~base_failed(F.col("m")) & in_bands(F.col("m"), F.col("n_bytes"))).select("row.*")
