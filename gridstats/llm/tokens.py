"""Token counts of whole texts with a tokenizer file."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Text that goes to the tokenizer at once, and pieces whose counts a task remembers.
BATCH_BYTES, REMEMBERED = 1 << 20, 300_000


def _batches(pieces: list[bytes], most: int) -> Iterator[list[bytes]]:
    """The pieces in lists of about ``most`` bytes."""
    batch, held = [], 0
    for piece in pieces:
        batch.append(piece)
        held += len(piece)
        if held >= most:
            yield batch
            batch, held = [], 0
    if batch:
        yield batch


def token_count(text: Column, tokenizer_file: str, *, split_words: bool) -> Column:
    """Number of tokens in each whole text, without added special tokens.

    ``tokenizer_file`` is a ``tokenizers`` JSON file that every executor can
    open. With ``split_words``, texts are split at ASCII white space and the
    tokenizer sees each distinct piece of a batch once. That is exact for
    vocabularies that drop white space and treat it as a boundary, and keeps
    memory even however long a text is. For all others leave it off: whole
    texts are then encoded as they are. A null text has no tokens.
    """

    @F.pandas_udf("long")
    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(tokenizer_file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        known: dict[bytes, int] = {}

        def learn(pieces: list[bytes]) -> None:
            for batch in _batches(pieces, BATCH_BYTES):
                encoded = tokenizer.encode_batch_fast([x.decode() for x in batch], add_special_tokens=False)
                known.update(zip(batch, map(len, encoded)))

        for texts in batches:
            out = []
            for part in _batches([(x or "").encode("utf-8", "replace") for x in texts], 4 * BATCH_BYTES):
                split = [x.split() if split_words else [x] for x in part]
                if len(known) > REMEMBERED:
                    known.clear()
                learn(list({piece for pieces in split for piece in pieces if piece not in known}))
                out += [sum(map(known.__getitem__, pieces)) for pieces in split]
                if not split_words:
                    known.clear()
            yield pd.Series(out, dtype="int64")

    return counts(text)
