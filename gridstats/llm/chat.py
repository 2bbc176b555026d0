"""Conversations as training text: marked turns in windows of a token budget.

Every turn is written as ``<|turn|>role``, a line break, the text and
``<|end|>``. Control strings inside roles and texts are escaped with a
backslash, so that only the template itself can open or close a turn, and
``parse`` gives back what went in.
"""

from __future__ import annotations

import hashlib
import re
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Rows that a task hands back at a time.
BATCH = 256
OPEN, CLOSE = "<|turn|>", "<|end|>"
#: Strings that chat templates in common use take for markup.
CONTROL = [OPEN, CLOSE, "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]
_CONTROL = re.compile("|".join(map(re.escape, CONTROL)))
_TURN = re.compile(rf"{re.escape(OPEN)}((?:\\.|[^\\\n])*)\n(.*?){re.escape(CLOSE)}", re.S)

_WINDOW = "window int, formatted string, repeated int, loss array<struct<start: int, end: int>>"
_DIGEST = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

T = TypeVar("T")


def escape(text: str) -> str:
    """``text`` without any control string: backslashes are doubled, and one
    follows the first character of each control string."""
    return _CONTROL.sub(lambda m: f"{m[0][0]}\\{m[0][1:]}", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def parse(formatted: str) -> list[tuple[str, str]]:
    """The ``(role, text)`` pairs of a formatted window."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def windows(turns: Iterable[tuple[int, bool, T]], budget: int, history: int) -> Iterator[tuple[list[T], int]]:
    """The turns of each window, and how many of them earlier windows hold.

    ``turns`` gives each turn's tokens, whether it is a system turn, and the
    turn. Every turn is new in exactly one window. Once the first system turn
    is past, each window begins with it. Then come the latest turns since, as
    far as they fit in ``history`` tokens, then new turns up to ``budget``.
    History gives way to the first new turn. A turn over the budget stands
    whole, in a window with no new turn beside it. No more than a window and
    the history are held at a time.
    """
    system: list[tuple[int, T]] = []
    recent: deque[tuple[int, T]] = deque()
    repeated, new, used = [], [], 0
    for cost, is_system, turn in turns:
        if new and used + cost > budget:
            yield repeated + new, len(repeated)
            new = []
        if not new:
            used = sum(c for c, _ in system)
            room, back = min(history, budget - used - cost), []
            for c, earlier in reversed(recent):
                room -= c
                if room < 0:
                    break
                used += c
                back.append(earlier)
            repeated = [t for _, t in system] + back[::-1]
        new.append(turn)
        used += cost
        if is_system and not system:
            system.append((cost, turn))
            recent.clear()
        else:
            recent.append((cost, turn))
            while sum(c for c, _ in recent) > history:
                recent.popleft()
    if new:
        yield repeated + new, len(repeated)


def _write(turns: list[tuple[str, str]], repeated: int) -> tuple[str, int, list[tuple[int, int]]]:
    out, at, loss = [], 0, []
    for i, (role, text) in enumerate(turns):
        head, body = f"{OPEN}{escape(role)}\n".replace("\n", "\\\n", role.count("\n")), escape(text)
        if role == "assistant" and i >= repeated:
            loss.append((at + len(head), at + len(head) + len(body)))
        out += [head, body, CLOSE]
        at += len(head) + len(body) + len(CLOSE)
    return "".join(out), repeated, loss


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple]]]:
    """The rows of each conversation, one after the other, from batches in which its rows follow each other."""
    rows = (row for batch in batches for row in zip(*[column.to_pylist() for column in batch.columns]))
    return groupby(rows, key=itemgetter(0))


def _mapped(rows: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]], columns: str) -> DataFrame:
    """What ``function`` yields for each partition: ``conv_id`` and the ``columns``."""
    schema = StructType([rows.schema["conv_id"], *StructType.fromDDL(columns)])
    arrow = to_arrow_schema(schema)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = function(batches)
        while some := list(islice(found, BATCH)):
            yield pa.RecordBatch.from_pylist([dict(zip(arrow.names, row)) for row in some], schema=arrow)

    return rows.mapInArrow(write, schema)


def format_conversations(turns: DataFrame, token_counter: Callable[[], Callable[[str], int]], *, budget: int = 2048, history: int = 512) -> DataFrame:
    """``conv_id, window, formatted, repeated, loss``: training windows of all conversations.

    ``turns`` has ``conv_id, turn, role, text``; rows follow each other by
    turn, then role and text, nulls first, and repeated rows stay. Null roles
    and texts count as empty. ``token_counter`` is called once per task and
    returns the function that counts a text's tokens.

    Sorted turns stream through a task, which holds one window at a time, so
    a conversation may be of any length.

    ``repeated`` is the number of leading turns that an earlier window holds
    already. ``loss`` lists the character spans to train on: each assistant
    text in the one window where it is new.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        count = token_counter()
        for conv_id, rows in _conversations(batches):
            said = ((role or "", text or "") for _, role, text in rows)
            costed = ((count(_write([x], 1)[0]), x[0] == "system", x) for x in said)
            for at, (span, n) in enumerate(windows(costed, budget, history)):
                formatted, repeated, loss = _write(span, n)
                yield conv_id, at, formatted, repeated, [{"start": a, "end": b} for a, b in loss]

    ordered = turns.select("conv_id", "role", "text", "turn").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return _mapped(ordered.drop("turn"), write, _WINDOW)


def conversation_digests(formatted: DataFrame, *, in_order: bool = False) -> DataFrame:
    """What the windows of each conversation hold, read back from their text.

    ``n_turns`` and ``turns_sha256`` cover each turn once (role, line break,
    text, line break). ``loss_chars`` and ``loss_sha256`` cover all text
    under the loss mask, unescaped. ``formatted_chars`` adds up the windows.

    With ``in_order``, ``formatted`` comes straight from
    ``format_conversations``, which leaves each conversation's windows in one
    partition and in order, so they are not shuffled again.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, rows in _conversations(batches):
            said, loss = hashlib.sha256(), hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            for _, formatted, repeated, spans in rows:
                for role, text in parse(formatted)[repeated:]:
                    said.update(f"{role}\n{text}\n".encode())
                    n_turns += 1
                for s in spans:
                    text = unescape(formatted[s["start"] : s["end"]])
                    loss.update(text.encode())
                    loss_chars += len(text)
                formatted_chars += len(formatted)
            yield conv_id, n_turns, said.hexdigest(), loss_chars, loss.hexdigest(), formatted_chars

    if not in_order:
        formatted = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "window")
    return _mapped(formatted.select("conv_id", "formatted", "repeated", "loss"), digest, _DIGEST)
