"""From raw documents to training sequences, in stages over whole tables.

Each stage takes ``(spark, docs, folder)``; ``docs`` holds what the stage
before it kept. Between stages the documents are written as Parquet in the
shared folder and read again, so a lost executor never sends the work back to
an earlier stage. All stages but the last return the columns of the
documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstats.llm import decontamination, jaccard, mixing, quality
from gridstats.llm.columns import word_count
from gridstats.llm.components import without
from gridstats.llm.queries import order_documents
from gridstats.session import materialize, settle
from gridstats.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps documents that pass the word rules and lie in the compression bands."""
    return quality.passing(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document, the one with the smallest id, of each group that
    shares 80 % of its 5-word shingles. Documents without an id stay."""
    return jaccard.without_duplicates(docs, n=5, percent=80)


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark, those without an id too."""
    row = F.xxhash64("doc_id", "text")
    benchmark = read_table(spark, folder, "benchmark")
    keyed = docs.select(row.alias("row"), "text")
    leaks = settle(lambda: decontamination.find_leaks(keyed, benchmark, key="row").select("row").distinct())
    return without(docs, leaks, {"row": row})


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats or thins documents until each source has its share of the words."""
    return mixing.repeated(mixing.mix_sources(docs, word_count(F.col("text"))))


def training_order(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Writes the token sequences in training order and returns their index."""
    return order_documents(spark, docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontaminate),
    ("source mixing", mix_sources),
    ("training order", training_order),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents``; returns what the last one returns."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder))
    return docs
