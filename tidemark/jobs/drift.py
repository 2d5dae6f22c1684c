"""Jobs that check a load: statuses per key, column differences, reasons, estimates, per-branch gaps."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import fill_nulls
from tidemark.functions.sizing import written_side
from tidemark.jobs import tables
from tidemark.jobs.lanes import LOOKBACK_SECONDS, filled_columns_sql
from tidemark.jobs.replica import CURRENT_VISITS_LIVE_SQL
from tidemark.operators import drift, lanes, reports, versions
from tidemark.spec import VISIT_COLUMNS, VISITS

log = logging.getLogger("tidemark.drift")


def _c(c: str) -> str:
    return '"countryCode"' if c == "countryCode" else c


_EQ_SQL = " AND ".join(f"c.{_c(x)} IS NOT DISTINCT FROM s.{_c(x)}" for x in VISIT_COLUMNS)


def status_sql(target: str, source: str = "visit_source") -> str:
    return f"""
WITH src AS (SELECT DISTINCT {filled_columns_sql('v')} FROM {source} v),
top AS (SELECT id, max(updated_at) AS u FROM {target} GROUP BY id),
cur AS (SELECT DISTINCT t.* FROM {target} t JOIN top ON t.id = top.id AND t.updated_at IS NOT DISTINCT FROM top.u),
ok AS (SELECT DISTINCT c.id FROM cur c JOIN src s ON {_EQ_SQL}),
status AS (
  SELECT id, 'missing' AS status FROM src WHERE id NOT IN (SELECT id FROM top)
  UNION ALL SELECT id, 'extra' FROM top WHERE id NOT IN (SELECT id FROM src)
  UNION ALL SELECT id, 'stale' FROM src WHERE id IN (SELECT id FROM top) AND id NOT IN (SELECT id FROM ok)
  UNION ALL SELECT id, 'ok' FROM src WHERE id IN (SELECT id FROM ok))"""


VERIFY_LOAD_SQL = status_sql("visit_target") + "\nSELECT id, status FROM status WHERE status <> 'ok'\n"

_SUMMARY_SQL = """
SELECT s.status, CAST(count(x.id) AS BIGINT) AS keys
FROM (VALUES ('missing'), ('extra'), ('stale'), ('ok')) AS s(status) LEFT JOIN status x ON x.status = s.status
GROUP BY s.status
"""
DRIFT_SUMMARY_SQL = status_sql("visit_target") + _SUMMARY_SQL


def verify_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys that are missing from the replica, extra in it, or stale, reading the replica back.

    Only ranges of keys whose digests differ are compared by key.  The number of keys per status found there is
    logged, and so are the rows of the ranges that agree.
    """
    digests = drift.Digests(tables.visit_source(spark, tables_dir), tables.visit_target(spark, tables_dir))
    counts = Observation("load status")
    counted = digests.differences().observe(counts, *[F.count_if(F.col("status") == s).alias(s) for s in drift.STATUSES])
    problems = written_side(counted.filter(F.col("status") != "ok"))
    agreed = digests.ranges.agg(F.sum(F.when(F.col("same"), F.col("rows")))).first()[0] or 0
    log.info("load status: %s where ranges differ, %d rows where they agree", counts.get, agreed)
    return problems


def drift_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of keys per load status (missing, extra, stale, ok), as a health check."""
    st = drift.load_status(tables.visit_source(spark, tables_dir), tables.visit_target(spark, tables_dir))
    return drift.status_counts(st)


STALE_COLUMN_DIFFS_SQL = status_sql("visit_target") + "\n" + "UNION ALL\n".join(
    f"""SELECT s.id, '{c}' AS column_name FROM src s JOIN status x ON x.id = s.id AND x.status = 'stale'
WHERE NOT EXISTS (SELECT 1 FROM cur c WHERE c.id = s.id AND c.{_c(c)} IS NOT DISTINCT FROM s.{_c(c)})
""" for c in VISIT_COLUMNS if c != "id")


def stale_column_diffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each stale key, the columns whose source value differs from every current replica row."""
    return drift.stale_column_diffs(tables.visit_source(spark, tables_dir), tables.visit_target(spark, tables_dir))


MISSING_REASONS_SQL = """
WITH m AS (SELECT max(updated_at) AS wu, max(created_at) AS wc FROM visit_target),
absent AS (SELECT DISTINCT * FROM visit_source WHERE id NOT IN (SELECT id FROM visit_target))
SELECT a.id, CASE
  WHEN a.updated_at IS NULL AND a.created_at IS NULL THEN 'no_cursor'
  WHEN a.updated_at IS NOT NULL AND (m.wu IS NULL OR a.updated_at > m.wu) THEN 'pending_updated'
  WHEN a.updated_at IS NOT NULL THEN 'late_updated'
  WHEN m.wc IS NULL OR a.created_at > m.wc THEN 'pending_created'
  ELSE 'late_created' END AS reason
FROM absent a, m
"""


def missing_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why each source visit absent from the replica was not copied, by the lane rules."""
    source, target = tables.visit_source(spark, tables_dir), tables.visit_target(spark, tables_dir)
    return drift.missing_reasons(source, target, lanes.read_marks(target))


def estimate_drift_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing and stale shares estimated from a repeatable hash sample of at least 10,000 source ids."""
    return drift.estimate_drift_rate(tables.visit_source(spark, tables_dir), tables.visit_target(spark, tables_dir))


BRANCH_RECONCILIATION_SQL = f"""
WITH live AS ({CURRENT_VISITS_LIVE_SQL}),
s AS (SELECT branch_id, count(*) AS n, sum(coalesce(receipt, 0)) AS r
      FROM (SELECT DISTINCT * FROM visit_source) v WHERE coalesce(is_deleted, 0) <> 1 GROUP BY branch_id),
t AS (SELECT branch_id, count(DISTINCT id) AS n, sum(coalesce(receipt, 0)) AS r FROM live GROUP BY branch_id)
SELECT coalesce(s.branch_id, t.branch_id) AS branch_id,
       CAST(coalesce(s.n, 0) AS BIGINT) AS source_visits, CAST(coalesce(t.n, 0) AS BIGINT) AS replica_visits,
       CAST(coalesce(s.r, 0) AS DOUBLE) AS source_receipts, CAST(coalesce(t.r, 0) AS DOUBLE) AS replica_receipts,
       CAST(coalesce(s.n, 0) - coalesce(t.n, 0) AS BIGINT) AS visit_gap
FROM s FULL OUTER JOIN t ON s.branch_id IS NOT DISTINCT FROM t.branch_id
"""


def branch_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per branch: source and replica live visit counts, receipt totals and the visit gap."""
    live = versions.latest_by_key(tables.visit_target(spark, tables_dir), drop_deleted=True)
    return reports.branch_reconciliation(tables.visit_source(spark, tables_dir), live)


DRIFT_AFTER_LOOKBACK_SYNC_SQL = (
    f"""WITH m0 AS (SELECT max(updated_at) - {LOOKBACK_SECONDS} AS wu, max(created_at) - {LOOKBACK_SECONDS} AS wc
            FROM visit_target),
d AS (SELECT s.* FROM visit_source s, m0 m
      WHERE (m.wu IS NULL OR (s.updated_at IS NOT NULL AND s.updated_at > m.wu))
         OR (m.wc IS NULL OR (s.updated_at IS NULL AND s.created_at IS NOT NULL AND s.created_at > m.wc))),
replica AS (SELECT * FROM visit_target UNION ALL SELECT {filled_columns_sql('d')} FROM d),"""
    + status_sql("replica").replace("WITH src AS", "src AS", 1) + _SUMMARY_SQL)


def drift_after_lookback_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load status counts after one sync run that lowers both marks by a three-day lookback."""
    source, target = tables.visit_source(spark, tables_dir), tables.visit_target(spark, tables_dir)
    marks = lanes.read_marks(target).lowered(LOOKBACK_SECONDS)
    delta = fill_nulls(lanes.incremental_delta(source, marks, lane=None), VISITS)
    after = target.unionByName(delta)
    return drift.status_counts(drift.load_status(source, after))


MISSING_REASONS_BY_BRANCH_SQL = f"""
WITH r AS ({MISSING_REASONS_SQL}),
b AS (SELECT DISTINCT id, branch_id FROM visit_source)
SELECT b.branch_id, r.reason, count(*) AS visits FROM r JOIN b ON b.id = r.id GROUP BY b.branch_id, r.reason
"""


def missing_reasons_by_branch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many source visits each branch is missing from the replica, by lane reason.

    Tells whether drift is concentrated (one branch's late commits, one branch's NULL cursors) and so
    whether a lookback or a repair backfill is the remedy.
    """
    source, target = tables.visit_source(spark, tables_dir), tables.visit_target(spark, tables_dir)
    reasons = drift.missing_reasons(source, target, lanes.read_marks(target))
    branch = source.select("id", "branch_id").dropDuplicates(["id"])
    return (reasons.join(branch, "id").groupBy("branch_id", "reason")
            .agg(F.count(F.lit(1)).cast("bigint").alias("visits")))


STALE_COLUMNS_BY_BRANCH_SQL = f"""
WITH d AS ({STALE_COLUMN_DIFFS_SQL}),
b AS (SELECT DISTINCT id, branch_id FROM visit_source)
SELECT b.branch_id, d.column_name, count(*) AS stale_visits FROM d JOIN b ON b.id = d.id
GROUP BY b.branch_id, d.column_name
"""


def stale_columns_by_branch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per branch and column, how many stale visits differ from the source in that column.

    Differences only in business columns point at edits that kept their cursor; differences in
    columns the replica fills ('' or 0) point at a fill mismatch rather than a missed edit.
    """
    source, target = tables.visit_source(spark, tables_dir), tables.visit_target(spark, tables_dir)
    diffs = drift.stale_column_diffs(source, target, keep=["branch_id"])
    return (diffs.groupBy("branch_id", "column_name")
            .agg(F.count(F.lit(1)).cast("bigint").alias("stale_visits")))
