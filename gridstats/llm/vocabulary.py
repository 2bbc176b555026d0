"""Byte-level BPE vocabularies from rank files."""

from __future__ import annotations

import base64
from collections.abc import Callable

#: How these vocabularies split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def rank_encoder(rank_file: str) -> Callable:
    """The encoder of a rank file: from a text to its token ids, special strings taken as plain text."""
    import tiktoken

    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


def rank_counter(rank_file: str) -> Callable[[str], int]:
    """From a text to its number of tokens."""
    encode = rank_encoder(rank_file)
    return lambda text: len(encode(text))
