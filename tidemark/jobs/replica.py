"""Jobs that resolve the append-only replica: current state, versions, snapshots and previews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.sizing import written_side
from tidemark.jobs import tables
from tidemark.jobs.tables import VISIT_COLS_SQL
from tidemark.operators import versions
from tidemark.operators.inspect import preview
from tidemark.spec import VISIT_COLUMNS

SNAPSHOT_AS_OF = 1746057600  # 2025-05-01 00:00 UTC

_TIEBREAK_SQL = ", ".join(
    (f'"{c}"' if c == "countryCode" else c) + " ASC NULLS FIRST" for c in VISIT_COLUMNS
    if c not in ("id", "updated_at"))

_ALL_BUT_ID_SQL = ", ".join(
    (f'"{c}"' if c == "countryCode" else c) + " ASC NULLS FIRST" for c in VISIT_COLUMNS if c != "id")

CURRENT_VISITS_SQL = f"""
SELECT {VISIT_COLS_SQL} FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, {_TIEBREAK_SQL}) AS rn
  FROM visit_target) t
WHERE rn = 1
"""


def current_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest version of each visit in the replica (soft-deleted ones included)."""
    return versions.latest_by_key(tables.visit_target(spark, tables_dir))


CURRENT_VISITS_LIVE_SQL = CURRENT_VISITS_SQL.rstrip() + " AND coalesce(is_deleted, 0) <> 1\n"


def current_visits_live(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state without soft-deleted visits; deleting after ranking keeps old versions out."""
    return versions.latest_by_key(tables.visit_target(spark, tables_dir), drop_deleted=True)


SOFT_DELETED_VISITS_SQL = """
WITH top AS (SELECT id, max(updated_at) AS u FROM visit_target GROUP BY id)
SELECT t.id, max(t.updated_at) AS deleted_at
FROM visit_target t JOIN top ON t.id = top.id AND t.updated_at = top.u
WHERE t.is_deleted = 1 GROUP BY t.id
"""


def soft_deleted_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits whose current replica version is soft-deleted, with that version's updated_at."""
    return versions.soft_deleted(tables.visit_target(spark, tables_dir))


SNAPSHOT_AS_OF_SQL = f"""
SELECT {VISIT_COLS_SQL}, version_at FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY version_at DESC, {_ALL_BUT_ID_SQL}) AS rn
  FROM (SELECT *, CAST(CASE WHEN updated_at > 0 THEN updated_at ELSE created_at END AS BIGINT) AS version_at
        FROM visit_target) v
  WHERE version_at <= {SNAPSHOT_AS_OF} AND version_at <> 0) t
WHERE rn = 1
"""


def snapshot_as_of(spark: SparkSession, tables_dir: str, as_of: int = SNAPSHOT_AS_OF) -> DataFrame:
    """Each visit as the replica knew it at cursor time ``as_of`` (default 2025-05-01 00:00 UTC)."""
    return versions.snapshot_as_of(tables.visit_target(spark, tables_dir), as_of)


VERSION_COUNTS_SQL = """
SELECT id, sum(n) AS row_count, count(DISTINCT updated_at) AS versions, sum(n) - count(*) AS copies
FROM (SELECT *, count(*) AS n FROM visit_target GROUP BY ALL) g
GROUP BY id
"""


def version_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per visit: replica rows, distinct versions and exact copies."""
    return versions.version_counts(tables.visit_target(spark, tables_dir))


COLLAPSE_REPLAYS_SQL = f"""
SELECT {VISIT_COLS_SQL} FROM (
  SELECT *, row_number() OVER (PARTITION BY id, created_at, updated_at ORDER BY {_TIEBREAK_SQL}) AS rn
  FROM visit_target) t
WHERE rn = 1
"""


def collapse_replays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One replica row per (id, created_at, updated_at): re-sent copies go, distinct versions stay."""
    return versions.collapse_replays(tables.visit_target(spark, tables_dir))


REPLAYED_VERSIONS_SQL = """
SELECT id, created_at, updated_at, sum(n) AS copies, count(*) AS distinct_rows
FROM (SELECT *, count(*) AS n FROM visit_target GROUP BY ALL) g
GROUP BY id, created_at, updated_at HAVING sum(n) > 1
"""


def replayed_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions appended more than once, with copies and distinct whole rows."""
    return versions.replayed_versions(tables.visit_target(spark, tables_dir))


PREVIEW_TARGET_SQL = f"""
SELECT * FROM visit_target ORDER BY {', '.join((chr(34) + c + chr(34)) + ' ASC NULLS FIRST' for c in VISIT_COLUMNS)}
LIMIT 10
"""


def preview_target(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Ten replica rows, first in the order of all 21 columns, for a quick repeatable look."""
    return preview(tables.visit_target(spark, tables_dir), n, VISIT_COLUMNS)


CHANGED_VISIT_HISTORY_SQL = """
SELECT t.* FROM visit_target t WHERE t.id IN (SELECT id FROM visit_changes)
"""


def changed_visit_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full replica history of every visit that appears in the change feed (repeats kept).

    A semi join: the feed's distinct ids are small next to the replica, so they are written
    once and Spark broadcasts them if their file is small; otherwise both sides are shuffled once on id.
    """
    target = tables.visit_target(spark, tables_dir)
    ids = written_side(tables.visit_changes(spark, tables_dir).select("id").distinct())
    return target.join(ids, "id", "left_semi").select(*VISIT_COLUMNS)
