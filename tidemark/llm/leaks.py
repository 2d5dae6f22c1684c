"""Benchmark leaks: passages of documents that copy, edit or reword a test item."""

from __future__ import annotations

from collections.abc import Iterator
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import staged
from tidemark.llm.words import blocks, codes, runs

SEED_WORDS = 3
FILTER_BITS = 24
#: Reward of an equal word; a changed, added or missing word costs 1.
MATCH = 2
#: Words that must align, however short the item, unless it is shorter still.
LEAST_WORDS = 8


def _codes(text: bytes | None) -> np.ndarray:
    """Codes of the words in lower case, without ASCII punctuation."""
    return codes((text or b"").lower().translate(None, punctuation.encode()).split())


def _slots(grams: np.ndarray) -> np.ndarray:
    """Three places in the filter for each gram."""
    return np.stack([grams >> np.uint64(k) & np.uint64((1 << FILTER_BITS) - 1) for k in (0, 20, 40)])


def _item_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in blocks(batches):
        words = [_codes(t) for t in texts]
        grams = [runs(w, SEED_WORDS) for w in words]
        yield pa.RecordBatch.from_arrays(
            [rows.column(0), pa.array([w.view(np.int64) for w in words], pa.list_(pa.int64())),
             pa.array([g.view(np.int64) for g in grams], pa.list_(pa.int64())),
             pa.array([np.unique(_slots(g)).astype(np.int32) for g in grams], pa.list_(pa.int32()))],
            names=["item_id", "words", "seeds", "slots"])


def _passages(taken: bytes, reach: int):
    """Passages around seeds that the filter lets through, with ``reach`` words to either side."""
    bits = np.frombuffer(taken, np.uint8)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in blocks(batches):
            found: list[tuple] = []
            for doc, text in zip(rows.column(0).to_pylist(), texts):
                words = _codes(text)
                grams = runs(words, SEED_WORDS)
                at = np.arange(len(grams))
                for slot in _slots(grams):
                    slot = slot[at]
                    at = at[(bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)]
                    if not len(at):
                        break
                if len(at):
                    for part in np.split(at, np.flatnonzero(np.diff(at) > reach) + 1):
                        start = max(0, part[0] - reach)
                        found.append((doc, start, words[start: part[-1] + SEED_WORDS + reach].view(np.int64), np.unique(grams[part]).view(np.int64)))
            for i in range(0, len(found), 2000):
                yield pa.RecordBatch.from_pylist(
                    [dict(zip(("doc_id", "start", "passage", "seeds"), f)) for f in found[i: i + 2000]],
                    schema=pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("passage", pa.list_(pa.int64())), ("seeds", pa.list_(pa.int64()))]))

    return each


def best_alignment(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Smith-Waterman score of the best local alignment, and the passage position after its last word."""
    steps = np.arange(len(passage) + 1)
    row, best, end = np.zeros(len(passage) + 1, np.int64), 0, 0
    for word in item:
        new = np.zeros_like(row)
        new[1:] = np.maximum(row[:-1] + np.where(passage == word, MATCH, -1), row[1:] - 1)
        # The best way to come from the left over any number of added words.
        row = np.maximum(np.maximum.accumulate(new + steps) - steps, 0)
        top = int(row.argmax())
        if row[top] > best:
            best, end = int(row[top]), top
    return best, end


def aligned(items: pa.Array, passages: pa.Array) -> pa.Array:
    """Share of the item's full score, and the aligned passage words; null where too little aligns."""
    out = []
    for i in range(len(items)):
        item, passage = (np.asarray(x[i].values) for x in (items, passages))
        least = MATCH * min(len(item), LEAST_WORDS)
        found = None
        if MATCH * np.isin(item, passage).sum() >= least:
            score, end = best_alignment(item, passage)
            if score >= least:
                length = best_alignment(item[::-1], passage[:end][::-1])[1]
                found = {"score": score / (MATCH * len(item)), "first": end - length, "last": end - 1}
        out.append(found)
    return pa.array(out, pa.struct([("score", pa.float64()), ("first", pa.int32()), ("last", pa.int32())]))


def leaked_items(docs: DataFrame, items: DataFrame, least: float = 0.5, common: float = 0.001,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document and test item that it holds: doc_id, item_id, similarity, first_word, last_word.

    Runs of three words are the seeds.  A seed is common when more than the share ``common`` of the
    documents hold it with no other seed of its item nearby; common seeds count only next to others, so
    chance phrases start no search while an item leaked into many documents still does.  Each passage
    around seeds is then aligned word by word with the item.  ``similarity`` is the alignment's score as
    a share of an exact copy's (1.0); rows below ``least`` are left out, which keeps edited copies and
    copies of more than half an item.  Null and empty texts match nothing, nor do items without words.

    A bit filter of fixed size tells the tasks which word runs may be seeds.  More items than it can tell
    apart let more passages through to the exact join and lose none.
    """
    made = staged(items.select(F.col("item_id").cast("long"), F.col("text")).mapInArrow(
        _item_seeds, "item_id long, words array<long>, seeds array<long>, slots array<int>").where("size(words) > 0"), "items")
    bits = np.zeros(1 << FILTER_BITS, bool)
    slots = made.select(F.explode("slots").alias("slot")).distinct().toArrow().column(0).to_numpy()
    bits[slots] = True
    reach = made.agg(F.max(F.size("words"))).first()[0] or 0
    taken = np.packbits(bits, bitorder="little").tobytes()
    passages = staged(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col)).mapInArrow(
        _passages(taken, reach), "doc_id long, start long, passage array<long>, seeds array<long>"), "passages")

    seeds = made.select("item_id", F.explode("seeds").alias("seed")).distinct()
    met = (passages.select("doc_id", "start", F.explode("seeds").alias("seed")).join(seeds, "seed")
           .groupBy("doc_id", "start", "item_id").agg(F.count_distinct("seed").alias("n"), F.min("seed").alias("seed")))
    met = staged(met, "seeded")
    chance = met.where("n = 1").groupBy("seed").agg(F.count("*").alias("times")).where(F.col("times") > common * docs.count())
    likely = met.where("n > 1").unionByName(met.where("n = 1").join(chance, "seed", "left_anti")).select("doc_id", "start", "item_id")
    align = F.arrow_udf(aligned, "struct<score:double,first:int,last:int>")
    return (likely.join(passages.drop("seeds"), ["doc_id", "start"]).join(made.select("item_id", "words"), "item_id")
            .select("doc_id", "item_id", "start", align("words", "passage").alias("a")).where(F.col("a.score") >= least)
            .groupBy("doc_id", "item_id").agg(F.max(F.struct(
                F.col("a.score").alias("similarity"), (F.col("start") + F.col("a.first")).alias("first_word"),
                (F.col("start") + F.col("a.last")).alias("last_word"))).alias("best")).select("doc_id", "item_id", "best.*"))


def drop_leaks(docs: DataFrame, items: DataFrame, least: float = 0.5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The input rows that hold no test item, with all their columns."""
    held = leaked_items(docs, items, least, id_col=id_col, text_col=text_col).select(F.col("doc_id").alias("_held")).distinct()
    return docs.join(held, docs[id_col] == held["_held"], "left_anti")
