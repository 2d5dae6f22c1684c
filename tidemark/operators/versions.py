"""Resolve an append-only replica into versions and current state.

The replica only ever receives appends, so one visit has several rows: one per picked edit, plus exact
copies when a run was replayed.  These operators give both readings of "replacing" rows: collapse exact
re-sends of a version, or keep only the latest version of each key.

Ties are broken by the remaining columns (ascending, NULLs first), so results are repeatable.  Every
operator works per key, so Spark shuffles once on the key; the top-1 window filter lets Spark keep only
the best row per key inside each map task before the shuffle, which keeps a very hot key cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.spec import TableSpec, VISITS


def _others(df: DataFrame, exclude: list[str]) -> list:
    return [F.col(f"`{c}`").asc_nulls_first() for c in df.columns if c not in exclude]


def collapse_replays(df: DataFrame, spec: TableSpec = VISITS) -> DataFrame:
    """One row per (key, created, updated): re-sent copies go, distinct versions stay.

    Planned as a hash aggregate with a map-side partial step, so copies collapse before the shuffle.
    """
    keys = list(spec.key) + [c for c in (spec.created, spec.updated) if c]
    return df.dropDuplicates(keys).select(*df.columns)


def latest_by_key(df: DataFrame, spec: TableSpec = VISITS, drop_deleted: bool = False,
                  deleted_column: str = "is_deleted") -> DataFrame:
    """The latest version of each key: a row with the greatest ``updated`` cursor.

    With ``drop_deleted`` a key whose latest version is soft-deleted disappears.  The filter runs after
    ranking, so an older, undeleted version never comes back in its place.
    """
    keys = list(spec.key)
    order = [F.col(spec.updated).desc_nulls_last()] + _others(df, keys + [spec.updated])
    w = Window.partitionBy(*keys).orderBy(*order)
    out = df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")
    if drop_deleted:
        out = out.filter(~F.coalesce(F.col(deleted_column) == 1, F.lit(False)))
    return out


def current_rows(df: DataFrame, spec: TableSpec = VISITS) -> DataFrame:
    """All distinct rows of each key that carry its greatest ``updated`` cursor (there may be several).

    Exact copies are removed with a map-side combining aggregate; each key's greatest cursor is a
    partial aggregate too; the rows at that cursor are then picked by a semi join on (key, cursor),
    which spreads even a very hot key over as many tasks as it has versions.
    """
    keys = list(spec.key)
    d = df.distinct()
    top = d.groupBy(*keys).agg(F.max(spec.updated).alias("_top"))
    on = [d[k] == top[k] for k in keys] + [d[spec.updated].eqNullSafe(top["_top"])]
    return d.join(top, on, "left_semi")


def soft_deleted(df: DataFrame, spec: TableSpec = VISITS, deleted_column: str = "is_deleted") -> DataFrame:
    """Keys whose current version (greatest ``updated``) is soft-deleted, with that cursor as deleted_at.

    A single aggregate: for each key the greatest (updated, is-deleted) pair tells whether some row at
    the greatest cursor is deleted.
    """
    keys = list(spec.key)
    flag = F.coalesce(F.col(deleted_column) == 1, F.lit(False))
    top = F.max(F.struct(F.col(spec.updated).alias("u"), flag.alias("d")))
    return (df.groupBy(*keys).agg(top.alias("_top"))
            .filter(F.col("_top.d") & F.col("_top.u").isNotNull())
            .select(*keys, F.col("_top.u").cast("bigint").alias("deleted_at")))


def version_time(spec: TableSpec = VISITS):
    """A row's version time: ``updated`` when it is greater than 0 (edited), else ``created``."""
    u, c = F.col(spec.updated), F.col(spec.created)
    return F.when(u > 0, u).otherwise(c)


def snapshot_as_of(df: DataFrame, as_of: int, spec: TableSpec = VISITS, name: str = "version_at"
                   ) -> DataFrame:
    """Each key's latest version whose version time is at or before ``as_of`` (time 0 means unknown)."""
    keys = list(spec.key)
    vt = version_time(spec)
    cand = df.withColumn(name, vt.cast("bigint")).filter((F.col(name) <= as_of) & (F.col(name) != 0))
    order = [F.col(name).desc()] + _others(df, keys)
    w = Window.partitionBy(*keys).orderBy(*order)
    return cand.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def version_counts(df: DataFrame, spec: TableSpec = VISITS) -> DataFrame:
    """Per key: rows, distinct ``updated`` values, and copies (rows minus distinct whole rows)."""
    keys = list(spec.key)
    whole = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return whole.groupBy(*keys).agg(
        F.sum("_n").cast("bigint").alias("row_count"),
        F.count_distinct(spec.updated).cast("bigint").alias("versions"),
        (F.sum("_n") - F.count(F.lit(1))).cast("bigint").alias("copies"),
    )


def replayed_versions(df: DataFrame, spec: TableSpec = VISITS) -> DataFrame:
    """Versions (key, created, updated) appended more than once: copies and distinct whole rows."""
    vkeys = list(spec.key) + [spec.created, spec.updated]
    whole = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (whole.groupBy(*vkeys)
            .agg(F.sum("_n").cast("bigint").alias("copies"), F.count(F.lit(1)).cast("bigint").alias("distinct_rows"))
            .filter(F.col("copies") > 1))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Every distinct whole row once (exact replays removed, distinct versions kept)."""
    return df.distinct()
