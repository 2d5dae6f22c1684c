"""The jobs of this package over the text tables of a folder."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (exact_copies, languages, leaks, licenses, near_copies, perplexity, pieces, quality, ranked_search, repeats,
                          token_counts)
from tidemark.llm.tables import table


def exact_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents are exact copies, and of which one."""
    return exact_copies.mark_copies(table(spark, sf_dir, "documents"))


def near_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents share at least 80% of their four-word shingles, directly or over others."""
    return near_copies.near_copy_groups(table(spark, sf_dir, "documents"), words=4, percent=80)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents hold which test items."""
    return leaks.leaked_items(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))


def _held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from training, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each document is of good quality, learned from two thirds of the labels."""
    docs, labels = table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")
    scores = quality.quality_scores(docs, labels, ~_held_out(3, 1))
    return scores.select("doc_id", _held_out(3, 1).alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of those whose language is given."""
    docs = table(spark, sf_dir, "documents")
    model = languages.train_languages(docs.where(~_held_out(4, 2)))
    told = languages.document_languages(docs, model)
    return told.select("doc_id", _held_out(4, 2).alias("held_out"), "lang_pred", "score")


def repeated_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What of each document repeats 100 or more bytes from further up in the corpus."""
    return repeats.repeated_spans(table(spark, sf_dir, "documents")).drop("spans")


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probability of each document under a recurrent model and under word counts, learned from four fifths."""
    scores = perplexity.language_model_scores(table(spark, sf_dir, "documents"), ~_held_out(5, 1))
    return scores.select("doc_id", _held_out(5, 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence notices inside documents."""
    return licenses.license_notices(table(spark, sf_dir, "documents"))


def piece_model() -> bytes:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def piece_encoder() -> Callable[[Column], Column]:
    return pieces.encoder(piece_model())


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts and digests of each document's ids and of the text they decode to."""
    model = piece_model()
    encode, decode = pieces.encoder(model), pieces.decoder(model)
    ids = table(spark, sf_dir, "documents").select("doc_id", encode("text").alias("ids"))
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                      F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                      F.sha2(decode("ids"), 256).alias("decoded_sha256"))


def documents_by_token_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many tokens each document takes, and whether it fits into a context of 512."""
    content = token_counts.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return token_counts.token_counts(table(spark, sf_dir, "documents"), content, limit=512)


def documents_for_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that answer each test item best."""
    best = ranked_search.best_documents(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"), top=10)
    return best.withColumnRenamed("query_id", "item_id")
