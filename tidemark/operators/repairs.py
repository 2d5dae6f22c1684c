"""Suggest the right parent for references that a typing mistake broke.

Two texts at most one edit apart share a text when each may lose one character: the deletion neighbourhood.
So orphans and parents are joined by hashes of these shorter texts, and only pairs that meet are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def plain(value: Column) -> Column:
    """A text without white space at its ends and without upper case."""
    return F.lower(F.regexp_replace(value, r"(?U)^\s+|\s+$", ""))


def _neighbourhood(value: Column) -> Column:
    """Hashes of a text and of all texts that lack one of its characters."""
    places = F.when(F.length(value) > 0, F.sequence(F.lit(1), F.length(value))).otherwise(F.array().cast("array<int>"))
    shorter = F.transform(places, lambda i: F.concat(F.substring(value, F.lit(1), i - 1), F.substring(value, i + 1, F.length(value))))
    return F.array_distinct(F.transform(F.concat(F.array(value), shorter), lambda text: F.xxhash64(text)))


def orphan_values(references: DataFrame, parents: DataFrame) -> DataFrame:
    """column_name, value and uses of every value that is no key of its column's parent table.

    ``references`` has column_name and value, one row per use; ``parents`` has column_name and id.
    """
    used = references.filter("value IS NOT NULL").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("uses"))
    known = parents.select("column_name", F.col("id").alias("value"))
    return used.join(known, ["column_name", "value"], "left_anti")


def suggest_parents(orphans: DataFrame, parents: DataFrame) -> DataFrame:
    """The orphans with ``parents``, all keys at most one edit away, in order; empty if there are none.

    An edit adds, removes or replaces one character.  Case and white space at both ends don't matter.
    """
    lost = orphans.select("column_name", "value", plain(F.col("value")).alias("_lost"))
    known = parents.select("column_name", "id", plain(F.col("id")).alias("_known"))
    near = (lost.withColumn("_near", F.explode(_neighbourhood(F.col("_lost"))))
            .join(known.withColumn("_near", F.explode(_neighbourhood(F.col("_known")))), ["column_name", "_near"])
            .filter(F.levenshtein("_lost", "_known", 1) >= 0)
            .groupBy("column_name", "value").agg(F.array_sort(F.collect_set("id")).alias("parents")))
    none = F.array().cast("array<string>")
    return orphans.join(near, ["column_name", "value"], "left").withColumn("parents", F.coalesce("parents", none))
