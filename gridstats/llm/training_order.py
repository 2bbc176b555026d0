"""Writing a tokenised corpus in the order in which training reads it.

Texts become token sequences of one length. A keyed permutation gives every
sequence a slot in the training order, and each range of slots is written as
one file of equally long records. A reader finds slot ``s`` without an index,
reads on from there, and needs no more than a slot number to resume.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridstats.session import fresh_path

#: Rounds of the permutation. Token ids are written as unsigned 16-bit numbers.
ROUNDS, TOKEN = 4, np.dtype("<u2")
#: Compression level of what is kept or sent before the final files.
LEVEL = 6

_DOCS = pa.list_(pa.struct([("id", pa.int64()), ("start", pa.int32()), ("n_tokens", pa.int32())]))
_PACKED = pa.schema([("part", pa.int32()), ("place", pa.int64()), ("tokens", pa.binary()), ("docs", _DOCS)])
_INDEX = pa.schema([("slot", pa.int64()), ("shard", pa.int32()), ("offset", pa.int64()), ("crc32", pa.int64()), ("docs", _DOCS)])
_DOCS_SQL = "docs array<struct<id: long, start: int, n_tokens: int>>"


def permuted(index: np.ndarray, size: int, seed: int) -> np.ndarray:
    """Each index below ``size`` at its place in a permutation keyed by ``seed``.

    A Feistel network permutes the smallest range of an even number of bits
    that holds ``size``. An image outside goes through it again until it
    falls inside (cycle-walking).
    """
    half = np.uint64(max(1, -(-max(1, size - 1).bit_length() // 2)))
    mask = (np.uint64(1) << half) - np.uint64(1)
    x = index.astype(np.uint64)
    todo = np.arange(len(x))
    while len(todo):
        left, right = x[todo] >> half, x[todo] & mask
        for r in range(ROUNDS):
            h = right * np.uint64(0x9E3779B97F4A7C15) + np.uint64((seed * ROUNDS + r) * 0xD1342543DE82EF95 % 2**64)
            h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ ((h ^ (h >> np.uint64(32))) & mask)
        x[todo] = (left << half) | right
        todo = todo[x[todo] >= size]
    return x.astype(np.int64)


def _pack(docs: DataFrame, encoder: Callable[[], Callable], end_token: int, length: int) -> DataFrame:
    """``part, place, tokens, docs``: the texts of each task as one stream, cut every ``length`` tokens."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, place = encoder(), TaskContext.get().partitionId(), 0
        held, filled, spans, rows = [], 0, [], []

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist(rows, schema=_PACKED)

        for documents in batches:
            for key, text in zip(documents.column("id").to_pylist(), documents.column("text")):
                tokens = np.array([*encode(text.as_py()), end_token], TOKEN)
                while len(tokens):
                    take, tokens = tokens[: length - filled], tokens[length - filled :]
                    spans.append({"id": key, "start": filled, "n_tokens": len(take)})
                    held.append(take)
                    filled += len(take)
                    if filled == length:
                        rows.append({"part": part, "place": place, "tokens": np.concatenate(held).tobytes(), "docs": spans})
                        held, filled, spans, place = [], 0, [], place + 1
                        if len(rows) == 500:
                            yield batch()
                            rows = []
        if filled:
            held.append(np.full(length - filled, end_token, TOKEN))
            rows.append({"part": part, "place": place, "tokens": np.concatenate(held).tobytes(), "docs": spans})
        if rows:
            yield batch()

    return docs.mapInArrow(pack, f"part int, place long, tokens binary, {_DOCS_SQL}")


def _file(path: str, shard: int) -> str:
    return f"{path}/shard-{shard:06d}.bin"


def _write_shards(ordered: DataFrame, path: str, stride: int, per_shard: int) -> DataFrame:
    """Write each task's sorted records as one file. A repeated task replaces the file with the same bytes."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = out = shard = None
        expand = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            slots = batch.column("slot").to_pylist()
            if slots and out is None:
                shard = slots[0] // per_shard
                store, final = fs.FileSystem.from_uri(_file(path, shard))
                partial = f"{final}.{uuid.uuid4().hex}"
                out = store.open_output_stream(partial)
            sums = []
            for record in batch.column("tokens"):
                data = expand(record.as_py())
                out.write(data)
                sums.append(zlib.crc32(data))
            offsets = [s % per_shard * stride for s in slots]
            columns = [batch.column("slot"), pa.array([shard] * len(slots), pa.int32()), pa.array(offsets, pa.int64()), pa.array(sums, pa.int64()), batch.column("docs").cast(_DOCS)]
            yield pa.RecordBatch.from_arrays(columns, schema=_INDEX)
        if out is not None:
            out.close()
            store.move(partial, final)

    return ordered.mapInArrow(write, f"slot long, shard int, offset long, crc32 long, {_DOCS_SQL}")


def write_training_order(
    docs: DataFrame,
    path: str,
    encoder: Callable[[], Callable],
    *,
    end_token: int,
    key: str = "doc_id",
    text: str = "text",
    length: int = 2048,
    per_shard: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Write ``docs`` below ``path`` and return the index: ``slot, shard, offset, crc32, docs``.

    ``encoder`` is called once per task and returns the function from a text
    to its token ids. Each text is followed by ``end_token``; a sequence
    holds ``length`` tokens, of as many documents as it takes, and the last
    one of an input partition is filled up with ``end_token``. ``docs`` lists
    the documents in a sequence and where their tokens lie; a row without a
    key has a null there. Null and empty texts are left out, repeated rows
    are written as often as they occur.

    ``path`` is a new folder in storage that all executors share; it gets
    ``shard-<number>.bin`` files of ``per_shard`` records and the index as
    Parquet. The order depends on ``seed`` and on how the input is split.
    Sequences are packed once and kept in the checkpoint folder, so lost
    tasks are repeated with the same slots.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).where("text <> ''")
    packed_path = fresh_path(spark, "sequences")
    _pack(rows, encoder, end_token, length).write.options(**{"compression": "zstd", "parquet.compression.codec.zstd.level": LEVEL}).parquet(packed_path)
    packed = spark.read.parquet(packed_path)

    before = Window.partitionBy(F.lit(0)).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = packed.groupBy(F.col("part").alias("_part")).count()
    starts = sizes.select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    total = packed.count()

    # Tokens are compressed for the shuffle only.
    @F.pandas_udf("slot long, tokens binary")
    def place(index: pd.Series, tokens: pd.Series) -> pd.DataFrame:
        compress = zstandard.ZstdCompressor(level=LEVEL).compress
        return pd.DataFrame({"slot": permuted(index.to_numpy(np.int64), total, seed), "tokens": tokens.map(compress)})

    # One row per input partition is broadcast.
    placed = packed.join(F.broadcast(starts), F.col("part") == F.col("_part"))
    placed = placed.select(place(F.col("_start") + F.col("place"), F.col("tokens")).alias("at"), "docs").select("at.*", "docs")
    shards = max(1, -(-total // per_shard))
    ordered = placed.repartitionById(shards, F.floor(F.col("slot") / per_shard).cast("int")).sortWithinPartitions("slot")
    fs_made, root = fs.FileSystem.from_uri(path)
    fs_made.create_dir(root)
    _write_shards(ordered, path, length * TOKEN.itemsize, per_shard).write.parquet(f"{path}/index")
    return spark.read.parquet(f"{path}/index")


def read_slots(path: str, first: int, count: int, *, length: int = 2048, per_shard: int = 4096) -> Iterator[np.ndarray]:
    """Token sequences from slot ``first`` on, read in order from the shard files."""
    stride = length * TOKEN.itemsize
    for slot in range(first, first + count):
        shard, at = divmod(slot, per_shard)
        if slot == first or at == 0:
            store, name = fs.FileSystem.from_uri(_file(path, shard))
            records = store.open_input_file(name)
            records.seek(at * stride)
        yield np.frombuffer(records.read(stride), TOKEN)
