"""The corpus operators applied to a folder of tables, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstats.llm import decontamination, divergence, jaccard, language, mixing, quality, sharding, tokens, training_order
from gridstats.llm.columns import word_count
from gridstats.llm.vocabulary import rank_encoder
from gridstats.session import fresh_path
from gridstats.sources.tables import read_table


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document lies in a cluster of 40 shards, and where it would with one more.

    ``doc_id, size, text_crc32, law, shard, slot, grown_shard``. A null text
    has no bytes.
    """
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    now, grown = (sharding.shard_of(F.col("doc_id"), sharding.cluster(2, 4, 5, added)) for added in (0, 1))
    placed = docs.withColumns({"law": F.lit("key"), "shard": now, "grown_shard": grown})
    slots = sharding.with_slots(placed, "shard", "doc_id")
    return slots.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from three quarters of the labelled ones.

    ``doc_id, held_out, lang_pred, score``. Documents are held out by a hash
    of their id.
    """
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    profiles = language.learn_profiles(docs.where(~held_out))
    predicted = docs.select("doc_id", held_out.alias("held_out"), language.predict_language(F.col("text"), profiles).alias("p"))
    return predicted.select("doc_id", "held_out", "p.*")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 90 % of their 3-word shingles: ``doc_id, n_shingles, component_id``."""
    return jaccard.near_duplicates(read_table(spark, folder, "documents"), n=3, percent=90)


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token sequences in training order, written to the shared folder; returns the index."""
    return order_documents(spark, read_table(spark, folder, "documents"))


def order_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    ranks = _vocabulary("byte_bpe_50k.tiktoken")
    path = fresh_path(spark, "training-order")
    return training_order.write_training_order(docs, path, lambda: rank_encoder(ranks), end_token=50256)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages found in documents: ``doc_id, item_id, start, n_words, n_same``."""
    return decontamination.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word statistics of each document and whether the quality rules keep it.

    ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, ratio, odd_chunks``.
    """
    docs = read_table(spark, folder, "documents")
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0))
    m = docs.select("doc_id", n_bytes.alias("n_bytes"), quality.text_measures(F.col("text")).alias("m"))
    failed = quality.base_failed(F.col("m"))
    judged = m.select("doc_id", "m.*", failed.alias("base_failed"), (~failed & quality.in_bands(F.col("m"), F.col("n_bytes"))).alias("kept"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "ratio", "odd_chunks"]
    return judged.select("doc_id", *names)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of each document and whether it exceeds a context of 2,048: ``doc_id, n_bytes, n_tokens, over_limit``."""
    count = tokens.token_count(F.col("text"), _vocabulary("word_bpe_49k.json"), split_words=True)
    docs = read_table(spark, folder, "documents")
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    counted = docs.select("doc_id", n_bytes.alias("n_bytes"), count.alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 2048)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of all sources by weights 5, 2 and 1 takes of each document.

    ``doc_id, size, source_size, target, taken``, in words.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    mixed = mixing.mix_sources(docs, word_count(F.col("text")))
    return mixed.select("doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What sets each source apart from the others of its language: ``lang, source, part, item, value, rank``."""
    return divergence.source_divergence(read_table(spark, folder, "documents"))
