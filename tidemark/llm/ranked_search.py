"""Ranked search: the best documents of a whole corpus for each of many queries, exactly.

A document is a vector of term impacts, a query a vector of term weights, and the score is their product in
integers.  Documents are dealt out by the length of their vectors, longest first, so that each Arrow batch
is a bucket of similar lengths.  With the score of a query's tenth best document so far as the bar,

* Cauchy-Schwarz passes over a bucket whose longest vector can't reach the bar;
* inside a bucket, only documents with one of the query's heaviest terms are looked at, since the lighter
  ones together can't reach it, and those whose own length leaves them below it go next;
* the survivors get their exact score.

The longest vectors are searched first, which gives every later task a bar to start from.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.tables import staged
from tidemark.llm.words import blocks

#: Query terms that travel with the tasks at a time; more queries are searched in further rounds.
BLOCK_TERMS = 200_000
#: The share of documents, by length of their vectors, that sets the first bars.
FIRST_SHARE = 0.02
#: Terms in one bucket at most, so that long documents can't fill a task's memory.
BUCKET_TERMS = 2_000_000
#: ASCII letters in lower case, digits as they are, a space for any other ASCII character.
_ASCII = bytes(ord(chr(c).lower()) if chr(c).isalnum() else 0x20 for c in range(128))
_PARTS = _ASCII + bytes(range(128, 256))


def terms(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters, digits and any other script's characters, with A-Z in lower case."""
    return text.translate(_PARTS).split() if text else []


def _query_terms(queries: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """query_id and each of its terms once."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in blocks(batches):
            found = [sorted(set(terms(t))) for t in texts]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.list_(pa.binary()))], ["query_id", "terms"])

    rows = queries.select(F.col(id_col).alias("query_id"), text_col)
    kind = rows.schema["query_id"].dataType.simpleString()
    return (rows.mapInArrow(split, f"query_id {kind}, terms array<binary>")
            .select("query_id", F.explode("terms").alias("term")).distinct())


def _vectors(docs: DataFrame, id_col: str, text_col: str, vocabulary: dict[bytes, int]) -> DataFrame:
    """doc_id, its number of terms, and the numbers and counts of those that some query asks for."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in blocks(batches):
            sizes, ends, numbers, counts = [], [0], [], []
            for text in texts:
                words = terms(text)
                found = Counter(map(vocabulary.get, words))
                found.pop(None, None)
                sizes.append(len(words))
                numbers.extend(found)
                counts.extend(found.values())
                ends.append(len(numbers))
            at = pa.array(ends, pa.int32())
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()),
                                   pa.ListArray.from_arrays(at, pa.array(numbers, pa.int32())),
                                   pa.ListArray.from_arrays(at, pa.array(counts, pa.int32()))],
                                  ["doc_id", "n", "terms", "counts"])

    rows = docs.select(F.col(id_col).alias("doc_id"), text_col)
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(count, f"doc_id {kind}, n bigint, terms array<int>, counts array<int>")


def weight(n_docs: int, with_term: int) -> int:
    """How much a term counts: the more, the fewer documents hold it."""
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * with_term + 1)))


def _with_impacts(vectors: DataFrame, n_docs: int, all_terms: int) -> DataFrame:
    """doc_id, terms, impacts and the length of the impact vector, of documents with any query term.

    An impact grows with a term's count and shrinks with the document's size against the average.
    """
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.column("n").to_numpy()
            counts = batch.column("counts")
            sizes = pc.list_value_length(counts).to_numpy()
            damping = 10 + 90 * n * n_docs // max(all_terms, 1)
            tf = counts.flatten().to_numpy().astype(np.int64)
            impacts = 1_000_000_000 * tf // (1000 * tf + 8 * np.repeat(damping, sizes))
            ends = np.concatenate([[0], np.cumsum(sizes)])
            squares = np.concatenate([[0.0], np.cumsum(impacts.astype(float) ** 2)])
            yield pa.record_batch([batch.column("doc_id"), batch.column("terms"),
                                   pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(impacts)),
                                   pa.array(np.sqrt(np.diff(squares[ends])))], ["doc_id", "terms", "impacts", "length"])

    kind = vectors.schema["doc_id"].dataType.simpleString()
    return (vectors.where(F.size("terms") > 0)
            .mapInArrow(weigh, f"doc_id {kind}, terms array<int>, impacts array<bigint>, length double"))


@dataclass
class Query:
    """A query's terms, heaviest first, and for each place the length of what follows it."""

    terms: np.ndarray
    weights: np.ndarray
    rest: np.ndarray

    @classmethod
    def of(cls, numbers: list[int], weights: np.ndarray) -> Query:
        order = sorted(numbers, key=lambda t: -weights[t])
        own = weights[order].astype(np.int64)
        # A little more than the exact length, so that rounding never hides a document.
        rest = np.sqrt(np.append(np.cumsum(own[::-1].astype(float) ** 2)[::-1], 0)) * (1 + 1e-9)
        return cls(np.array(order, np.int64), own, rest)


class Bucket:
    """Documents of similar length, by term."""

    def __init__(self, numbers: np.ndarray, impacts: np.ndarray, ends: np.ndarray, lengths: np.ndarray, n_terms: int):
        order = np.argsort(numbers, kind="stable")
        self.docs = np.repeat(np.arange(len(lengths)), np.diff(ends))[order]
        self.impacts = impacts[order]
        self.starts = np.searchsorted(numbers[order], np.arange(n_terms + 1))
        self.lengths, self.longest = lengths, lengths.max(initial=0) * (1 + 1e-9)

    def search(self, query: Query, bar: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that score at least ``bar``, which is above 0, and their scores."""
        leading = int(np.searchsorted(-query.rest * self.longest, -bar, "right"))
        scores = np.zeros(len(self.lengths), np.int64)
        if not leading:  # not even the longest vector in the query's own direction gets there
            return np.array([], np.int64), scores[:0]
        for term, own in zip(query.terms[:leading], query.weights[:leading]):
            at = slice(self.starts[term], self.starts[term + 1])
            scores[self.docs[at]] += own * self.impacts[at]
        left = np.flatnonzero((scores > 0) & (scores + query.rest[leading] * self.lengths >= bar))
        for term, own in zip(query.terms[leading:], query.weights[leading:]):
            docs = self.docs[self.starts[term]: self.starts[term + 1]]
            if len(docs) and len(left):
                place = np.minimum(np.searchsorted(docs, left), len(docs) - 1)
                held = docs[place] == left
                scores[left[held]] += own * self.impacts[self.starts[term] + place[held]]
        left = left[scores[left] >= bar]
        return left, scores[left]


def _buckets(batches: Iterator[pa.RecordBatch], n_terms: int) -> Iterator[tuple[Bucket, pa.Array]]:
    """Each batch as one bucket, or as several where its documents hold many terms; with the documents' ids."""
    for batch in batches:
        sizes = pc.list_value_length(batch.column("terms")).to_numpy()
        part = np.cumsum(sizes, dtype=np.int64) // BUCKET_TERMS
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)]
        for start, end in zip(cuts, cuts[1:]):
            rows = batch.slice(start, end - start)
            yield Bucket(rows.column("terms").flatten().to_numpy(), rows.column("impacts").flatten().to_numpy(),
                         np.append(0, np.cumsum(sizes[start:end])), rows.column("length").to_numpy(), n_terms), rows.column("doc_id")


def _rank_key(row: tuple) -> tuple:
    """Highest score first, then the smallest id; a null id comes before others."""
    score, doc = row
    return -score, doc is not None, 0 if doc is None else doc


def _best(vectors: DataFrame, queries: list[Query], bars: np.ndarray, n_terms: int, top: int) -> DataFrame:
    """Rows (query, doc_id, score) that may belong to a query's ``top``: the best of each task, from the bar up."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, kept, kind = bars.copy(), [[] for _ in queries], None
        for bucket, ids in _buckets(batches, n_terms):
            kind = ids.type
            for i, query in enumerate(queries):
                found, scores = bucket.search(query, int(own[i]))
                if len(found):
                    rows = kept[i] + list(zip(scores.tolist(), ids.take(pa.array(found)).to_pylist()))
                    kept[i] = sorted(rows, key=_rank_key)[:top]
                    if len(kept[i]) == top:
                        own[i] = max(own[i], kept[i][-1][0])
        if rows := [(i, *row) for i, best in enumerate(kept) for row in best]:
            query, scores, docs = zip(*rows)
            yield pa.record_batch([pa.array(query, pa.int32()), pa.array(docs, kind), pa.array(scores, pa.int64())],
                                  ["query", "doc_id", "score"])

    kind = vectors.schema["doc_id"].dataType.simpleString()
    return vectors.mapInArrow(search, f"query int, doc_id {kind}, score bigint")


def _ranked(found: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def _search_block(docs: DataFrame, asked: DataFrame, id_col: str, text_col: str, top: int) -> DataFrame:
    """The best documents for the queries of one block, given as rows of query_id and term."""
    rows = asked.collect()
    vocabulary = {t: i for i, t in enumerate(sorted({bytes(r["term"]) for r in rows}))}
    vectors = staged(_vectors(docs, id_col, text_col, vocabulary), "term_counts")
    sums = vectors.agg(F.count_if(F.col("n") > 0).alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    weights = np.full(len(vocabulary), weight(sums["docs"], 0), np.int64)
    for row in vectors.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("docs")).collect():
        weights[row["term"]] = weight(sums["docs"], row["docs"])
    by_id: dict = {}
    for row in rows:
        by_id.setdefault(row["query_id"], []).append(vocabulary[bytes(row["term"])])
    queries = [Query.of(numbers, weights) for numbers in by_id.values()]

    weighed = _with_impacts(vectors, sums["docs"], sums["terms"])
    ordered = staged(weighed.repartitionByRange(F.desc("length")).sortWithinPartitions(F.desc("length")), "impacts")
    edge = ordered.agg(F.percentile_approx("length", 1 - FIRST_SHARE)).first()[0] or 0.0
    bars = np.ones(len(queries), np.int64)
    longest = _best(ordered.where(F.col("length") >= edge), queries, bars, len(vocabulary), top)
    first = staged(_ranked(longest, top), "first_best")
    for row in first.where(F.col("rank") == top).collect():
        bars[row["query"]] = row["score"]
    others = _best(ordered.where(F.col("length") < edge), queries, bars, len(vocabulary), top)
    ids = T.StructType([T.StructField("query", T.IntegerType()), asked.schema["query_id"]])
    names = docs.sparkSession.createDataFrame(list(enumerate(by_id)), ids)
    return (_ranked(first.drop("rank").unionByName(others), top).join(F.broadcast(names), "query")
            .select("query_id", "rank", "doc_id", "score"))


def best_documents(docs: DataFrame, queries: DataFrame, top: int = 10, doc_id: str = "doc_id", query_id: str = "item_id",
                   text_col: str = "text") -> DataFrame:
    """The ``top`` documents with the highest score above 0 for each query: query_id, rank (from 1), doc_id, score.

    Equal scores rank by document id.  Null and empty texts have no terms: such documents count for nothing,
    such queries get no rows.  Rows that repeat a query's id are one query with the terms of all; rows that
    repeat a document are ranked each.  Other columns are ignored, and an empty table gives an empty result.
    """
    asked = staged(_query_terms(queries, query_id, text_col), "query_terms")
    n_blocks = max(1, math.ceil(asked.count() / BLOCK_TERMS))
    found = [_search_block(docs, asked.where(F.pmod(F.xxhash64("query_id"), F.lit(n_blocks)) == block), doc_id, text_col, top)
             for block in range(n_blocks)]
    return reduce(DataFrame.unionByName, found)
