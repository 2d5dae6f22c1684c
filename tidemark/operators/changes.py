"""Operators over the landed change feed (one row per delivered change, at-least-once).

A change is identified by its ``lsn``; re-deliveries and twice-landed extracts repeat the same row
image with another ``extract_id`` or ``landed_at``.  Changes of one visit are ordered by ``lsn``, never by
arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.spec import VISIT_COLUMNS

SYNC_INTERVAL_SECONDS = 1800


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per lsn: the first delivery (smallest extract_id, then earliest landing).

    A map-side combining aggregate: each task keeps its best delivery per lsn before the shuffle.
    """
    first = F.min(F.struct(F.col("extract_id"), F.col("landed_at"),
                           *[F.col(f"`{c}`") for c in changes.columns if c not in ("extract_id", "landed_at", "lsn")]))
    picked = changes.groupBy("lsn").agg(first.alias("_first"))
    return picked.select("lsn", "_first.*").select(*changes.columns)


def latest_changes(changes: DataFrame) -> DataFrame:
    """Each visit's change with the greatest lsn (op and lsn kept with the 21 visit columns).

    A top-1 per id: Spark keeps the best row per id inside each map task before the shuffle.
    """
    w = Window.partitionBy("id").orderBy(F.col("lsn").desc(), F.col("extract_id").asc())
    return (changes.withColumn("_r", F.row_number().over(w)).filter("_r = 1")
            .select("lsn", "op", *[F.col(f"`{c}`") for c in VISIT_COLUMNS]))


def edited_columns(changes: DataFrame, source: DataFrame) -> DataFrame:
    """For every edit, the columns that differ from the visit's image before it.

    That image is the visit's previous change by lsn, or its row in ``source``, the table as it was before the
    feed.  Without either, ``changed_columns`` is NULL.
    """
    image = F.struct(*[F.col(f"`{c}`") for c in VISIT_COLUMNS])
    before = F.lag("_image").over(Window.partitionBy("id").orderBy("lsn"))
    edits = (distinct_changes(changes).select("lsn", "id", "commit_at", "op", image.alias("_image"))
             .withColumn("_before", before).filter(F.col("op") == "u"))
    first = source.dropDuplicates(["id"]).select(F.col("id").alias("_id"), image.alias("_source"))
    edits = edits.join(first, F.col("_before").isNull() & (F.col("id") == F.col("_id")), "left")
    earlier = edits.withColumn("_before", F.coalesce("_before", "_source"))
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"_image.`{c}`").eqNullSafe(F.col(f"_before.`{c}`")), F.lit(c)) for c in VISIT_COLUMNS]))
    return earlier.select("lsn", "id", "commit_at", F.when(F.col("_before").isNotNull(), differing).alias("changed_columns"))


def late_commit_exposure(changes: DataFrame, interval_seconds: int = SYNC_INTERVAL_SECONDS) -> DataFrame:
    """Per UTC day of the change's own cursor: inserts and updates, how many were committed more than
    one sync interval after their cursor (a mark-based sync has passed them by then), and the largest
    delay.  Sizes the lookback a mark-based sync needs."""
    d = changes.filter(F.col("op").isin("c", "u")).dropDuplicates(["lsn"])
    cursor = F.when(F.col("op") == "u", F.col("updated_at")).otherwise(F.col("created_at"))
    d = d.withColumn("_cursor", cursor).filter(F.col("_cursor").isNotNull())
    delay = F.col("commit_at") - F.col("_cursor")
    return (d.groupBy(F.date_from_unix_date(F.floor(F.col("_cursor") / 86400).cast("int")).alias("day"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("changes"),
                 F.count_if(delay > interval_seconds).cast("bigint").alias("late"),
                 F.max(delay).cast("bigint").alias("max_delay_seconds")))
