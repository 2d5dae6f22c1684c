"""Exact copies: documents whose texts are equal once runs of white space count as one space."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import staged, unused_names

SALTS = 32
FILTER_BITS = 27


def one_spaced(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    content = docs.select(F.col(id_col).alias("id"), one_spaced(F.col(text_col)).alias("content"))
    return content.select("id", "content", F.sha2("content", 256).alias("digest"),
                          F.pmod(F.xxhash64("id"), F.lit(SALTS)).cast("int").alias("salt"))


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per distinct text: digest, keep_id (smallest id), group_size and the salts it occurs under.

    Copies are combined in three steps, and each compares whole texts, not only digests: within each
    input task (the partial step of the first aggregate), then per digest and salt, then over the salts
    of a digest.  A text that fills a third of the table reaches the first shuffle as at most 32 rows
    per task and the second as 32 rows in all.
    """
    salted = _rows(docs, id_col, text_col).groupBy("digest", "salt", "content").agg(
        F.min("id").alias("id"), F.count("*").alias("n"))
    return salted.groupBy("digest", "content").agg(
        F.min("id").alias("keep_id"), F.sum("n").alias("group_size"),
        F.bit_or(F.expr("shiftleft(1L, salt)")).alias("salts")).drop("content")


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id, keep_id, group_size, kept, text_sha256.

    The row with the smallest id of equal texts stays.  Null texts count as empty texts.  Rows that
    repeat an id and its text each count in ``group_size`` and carry the same ``keep_id``.  An empty
    table gives an empty result, and other columns are ignored.
    """
    groups = copy_groups(docs, id_col, text_col)
    # One row per digest and salt, so that the copies of a frequent text are looked up in many tasks.
    per_salt = groups.select("digest", "keep_id", "group_size", F.explode(F.expr(
        f"filter(sequence(0, {SALTS - 1}), s -> (shiftright(salts, s) & 1L) = 1L)")).alias("salt"))
    return (_rows(docs, id_col, text_col).drop("content").join(per_salt, ["digest", "salt"])
            .select(F.col("id").alias("doc_id"), "keep_id", "group_size",
                    F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256")))


def _word(slot: Column) -> Column:
    return F.shiftright(slot, 6)


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The input rows that stay, one per distinct text, with all their columns.

    Null texts count as empty.  A text whose digest occurs once has no copy, so only the others are shuffled and
    compared.  A bit filter of fixed size, broadcast as 64-bit words, tells the two apart.  More repeated digests
    than it can hold let more rows through to the comparison and lose none.
    """
    digest, keep, slot, word, bits = unused_names(docs, "_digest", "_keep", "_slot", "_word", "_bits")
    rows = docs.withColumn(digest, F.unhex(F.sha2(one_spaced(F.col(text_col)), 256)))
    repeated = rows.groupBy(F.xxhash64(digest).alias(slot)).agg(F.count("*").alias(keep)).where(F.col(keep) > 1)
    taken = repeated.select(F.pmod(slot, F.lit(1 << FILTER_BITS)).alias(slot))
    words = staged(taken.groupBy(_word(F.col(slot)).alias(word)).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(slot, F.lit(64)).cast("int"))).alias(bits)), "repeated")
    own = F.pmod(F.xxhash64(digest), F.lit(1 << FILTER_BITS))
    told = rows.join(F.broadcast(words), _word(own) == F.col(word), "left")
    maybe = F.coalesce(F.getbit(F.col(bits), F.pmod(own, F.lit(64)).cast("int")), F.lit(0)) == 1
    copies, alone = (told.where(which).select(*rows.columns) for which in (maybe, ~maybe))
    kept = copy_groups(copies, id_col, text_col).select(F.unhex("digest").alias(digest), F.col("keep_id").alias(keep))
    same = copies[digest].eqNullSafe(kept[digest]) & copies[id_col].eqNullSafe(kept[keep])
    first = copies.join(kept, same, "left_semi").dropDuplicates([id_col, digest])
    return alone.unionByName(first).drop(digest)
