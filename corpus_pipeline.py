"""From raw documents to token ids: the steps that prepare a training corpus, in order.

Each stage takes the documents that the one before kept and works on all of them.  Its result is written
to the cluster's shared folder, and the next stage reads it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import exact_copies, languages, leaks, near_copies, queries
from tidemark.llm.tables import staged, table


def tell_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language can be told, and fill in a missing ``lang``."""
    return languages.keep_told(docs, languages.train_languages(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first of documents with equal texts."""
    return exact_copies.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares at least 80% of its five-word shingles."""
    return near_copies.drop_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a test item."""
    return leaks.drop_leaks(docs, table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn texts into token ids: doc_id, lang, source, ids, n_tokens."""
    ids = docs.select("doc_id", "lang", "source", queries.piece_encoder()("text").alias("ids"))
    return ids.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("language_id", tell_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontaminate", drop_benchmark_leaks),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
