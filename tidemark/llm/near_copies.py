"""Near copies: documents whose sets of word shingles are alike, found through MinHash signatures.

A signature has 24 symbols of 16 bits, one per hash function; two texts differ in about (1 - similarity)
of them.  It is cut into 6 chunks of 4 symbols.  If two signatures differ in at most 11 symbols, some
chunk differs in at most one, so each chunk is indexed once per symbol left out: any such pair shares
one of its 24 keys.  At similarity 0.8 a pair is missed with a chance below 1 in 20,000, and closer pairs
still less.  Pairs that share a key are confirmed on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.llm.tables import staged
from tidemark.llm.words import blocks, codes, mixed, runs, split

CHUNKS, CHUNK = 6, 4
_FACTORS = mixed(np.arange(1, CHUNKS * CHUNK + 1, dtype=np.uint64)) | np.uint64(1)


def _sketch(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Two checksums of each set, and its index keys."""
    every, starts = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
    sums = np.stack([np.add.reduceat(every, starts), np.add.reduceat(mixed(every), starts)])
    symbols = np.stack([mixed(np.minimum.reduceat(every * f, starts)) >> np.uint64(48) for f in _FACTORS])
    keys = []
    for chunk in range(CHUNKS):
        for left_out in range(CHUNK):
            key = np.full(len(sets), chunk * CHUNK + left_out, np.uint64)
            for k in range(CHUNK):
                if k != left_out:
                    key = key << np.uint64(16) | symbols[chunk * CHUNK + k]
            keys.append(key)
    return sums, np.stack(keys, 1)


def _sketches(words: int):
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in blocks(batches):
            sets = [np.unique(runs(codes(split(t)), words)) for t in texts]
            full = [s for s in sets if len(s)]
            has = np.array([len(s) > 0 for s in sets])
            sums, keys = np.zeros((2, len(sets)), np.int64), np.zeros((0, CHUNKS * CHUNK), np.uint64)
            if full:
                found, keys = _sketch(full)
                sums[:, has] = found.view(np.int64)
            ends = np.concatenate([[0], np.cumsum(has * CHUNKS * CHUNK)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(sums[0]), pa.array(sums[1]),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.reshape(-1).view(np.int64)))],
                names=["id", "n", "sum1", "sum2", "keys"])

    return each


def _shingles(words: int):
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in blocks(batches):
            sets = [np.unique(runs(codes(split(t)), words)) for t in texts]
            ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets).view(np.int64)))],
                names=["id", "shingles"])

    return each


def _alike(shared: Column, a: Column, b: Column, percent: int) -> Column:
    return 100 * shared >= percent * (a + b - shared)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are alike."""
    one = sets.select(F.col("id").alias("a"), F.col("shingles").alias("left"))
    two = sets.select(F.col("id").alias("b"), F.col("shingles").alias("right"))
    shared = F.size(F.array_intersect("left", "right"))
    return pairs.join(one, "a").join(two, "b").where(
        _alike(shared, F.size("left"), F.size("right"), percent)).select("a", "b")


def _rare_first_pairs(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different components whose sets (id, component, shingles) may still be alike.

    With shingles in one order, rarest first, two alike sets share one among the first of each; all before
    the first shared one are missing from the other set.  What remains bounds the shared shingles, and
    rules out copies that were each edited in places of their own.
    """
    each = sets.select("id", "component", F.size("shingles").alias("n"), F.explode("shingles").alias("s"))
    rank = F.row_number().over(Window.partitionBy("id").orderBy("held", "s"))
    ordered = each.join(each.groupBy("s").agg(F.count("*").alias("held")), "s").withColumn("rank", rank)
    early = staged(ordered.where((F.col("held") > 1) & (F.col("rank") <= F.col("n") - F.ceil(F.col("n") * percent / 100) + 1))
                   .select("s", "id", "component", "n", (F.col("n") - F.col("rank") + 1).alias("left")), "early")
    shared = F.least("x.left", "y.left")
    return (early.alias("x").join(early.alias("y"), "s")
            .where((F.col("x.id") < F.col("y.id")) & (F.col("x.component") != F.col("y.component"))
                   & _alike(shared, F.col("x.n"), F.col("y.n"), percent))
            .select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct())


def near_copy_groups(docs: DataFrame, words: int = 5, percent: int = 80,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id, n_shingles, component_id and kept.

    Two documents are linked when 100 * shared shingles >= ``percent`` * all their shingles;
    ``component_id`` is the smallest id reachable over links, and its document is the one that stays.
    Shingles are runs of ``words`` lower-case words; a shorter text is one shingle, and a text that is
    null or has no words links with nothing.  Ids are the documents' keys and not null.

    Equal sets are one document from the start.  Within a key, documents first meet only the member
    with the largest share of shingles that other texts hold too.  Where that leaves members apart, they
    are paired through their rarest shingles, and only if those don't rule the pair out.  So a large group
    of copies costs about one comparison per member, not one per pair.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    made = staged(texts.mapInArrow(_sketches(words), "id long, n long, sum1 long, sum2 long, keys array<long>"), "sketches")
    same = ["n", "sum1", "sum2"]
    classes = made.where("n > 0").groupBy(*same).agg(F.min("id").alias("first"))
    # Equal sets have equal keys, so the row of the smallest id stands for its class.
    firsts = made.join(classes.withColumnRenamed("first", "id"), [*same, "id"], "left_semi").dropDuplicates(["id", *same])
    keyed = firsts.select("id", F.explode("keys").alias("key"))
    common = keyed.groupBy("key").count().where("count > 1").select("key")
    met = staged(keyed.join(common, "key"), "keys")

    sets = staged(texts.join(met.select("id").distinct(), "id", "left_semi")
                  .mapInArrow(_shingles(words), "id long, shingles array<long>"), "shingles")
    alone = (sets.select("id", F.explode("shingles").alias("s")).groupBy("s").agg(F.min("id").alias("id"), F.count("*").alias("n"))
             .where("n = 1").groupBy("id").agg(F.count("*").alias("alone")))
    sizes = (sets.select("id", F.size("shingles").alias("n")).distinct().join(alone, "id", "left")
             .select("id", "n", (F.col("n") - F.coalesce("alone", F.lit(0))).alias("held"))
             .where(100 * F.col("held") >= percent * F.col("n")))
    members = staged(met.join(sizes, "id"), "members")

    def possible(a: str, b: str) -> Column:
        return _alike(F.least(f"{a}.held", f"{b}.held"), F.col(f"{a}.n"), F.col(f"{b}.n"), percent)

    leaders = members.groupBy("key").agg(F.max(F.struct(
        (F.col("held") / F.col("n")).alias("share"), (-F.col("id")).alias("order"), "id", "n", "held")).alias("top")).select("key", "top.*")
    first = (members.alias("m").join(leaders.alias("t"), "key").where((F.col("m.id") != F.col("t.id")) & possible("m", "t"))
             .select(F.col("m.id").alias("a"), F.col("t.id").alias("b")).distinct())
    links = staged(_confirmed(first, sets, percent), "links")
    labels = components(links)

    known = members.join(labels, "id", "left").select("key", "id", F.coalesce("component", "id").alias("component"))
    split_keys = known.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    unsettled = staged(known.join(split_keys, "key", "left_semi").select("id", "component").distinct(), "unsettled")
    rest = _rare_first_pairs(sets.join(unsettled, "id"), percent)
    more = staged(_confirmed(rest, sets, percent), "links")
    if not more.isEmpty():
        labels = components(links.union(more))

    found = classes.join(labels.withColumnRenamed("id", "first"), "first", "left").select(
        *same, F.coalesce("component", "first").alias("component"))
    return (made.drop("keys").join(found, same, "left")
            .select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"),
                    F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def drop_near_copies(docs: DataFrame, words: int = 5, percent: int = 80,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The input rows whose document stays, with all their columns."""
    gone = near_copy_groups(docs, words, percent, id_col, text_col).where("NOT kept").select(F.col("doc_id").alias("_gone"))
    return docs.join(gone, docs[id_col] == gone["_gone"], "left_anti")
