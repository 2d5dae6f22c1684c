"""Analytics jobs: what the replica exists to serve, and quick profiles of the source export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.sizing import written_side
from tidemark.jobs import tables
from tidemark.jobs.replica import CURRENT_VISITS_LIVE_SQL
from tidemark.operators import reports, summaries, versions


def _live(spark: SparkSession, tables_dir: str) -> DataFrame:
    return versions.latest_by_key(tables.visit_target(spark, tables_dir), drop_deleted=True)


VISITS_BY_BRANCH_DAY_SQL = f"""
WITH live AS ({CURRENT_VISITS_LIVE_SQL})
SELECT branch_id, CAST(epoch_ms(created_at * 1000) AS DATE) AS day, count(*) AS visits,
       CAST(sum(receipt) AS DOUBLE) AS receipts, CAST(sum(points) AS DOUBLE) AS points
FROM live WHERE created_at <> 0 GROUP BY ALL
"""


def visits_by_branch_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily visits, receipts and points per branch from the replica's current live state."""
    return reports.visits_by_branch_day(_live(spark, tables_dir))


CUSTOMER_VISIT_SUMMARY_SQL = f"""
WITH live AS ({CURRENT_VISITS_LIVE_SQL})
SELECT customer_id, count(*) AS visits, CAST(sum(receipt) AS DOUBLE) AS receipts,
       min(created_at) FILTER (WHERE created_at > 0) AS first_visit,
       max(created_at) FILTER (WHERE created_at > 0) AS last_visit
FROM live GROUP BY customer_id
"""


def customer_visit_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-customer visit totals from the replica's current live state, walk-in account included."""
    return reports.customer_visit_summary(_live(spark, tables_dir))


TOP_CUSTOMERS_BY_VISITS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY visits DESC, customer_id) AS INTEGER) AS rank, customer_id, visits
FROM (SELECT customer_id, count(DISTINCT id) AS visits FROM visit_source
      WHERE customer_id IS NOT NULL GROUP BY customer_id)
ORDER BY visits DESC, customer_id LIMIT 10
"""


def top_customers_by_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten customers with the most visits in the source export, ranked."""
    return reports.top_customers_by_visits(tables.visit_source(spark, tables_dir))


def approx_distinct_customers_by_branch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct customers per branch (HyperLogLog++, about 1% relative error)."""
    return reports.approx_distinct_customers_by_branch(tables.visit_source(spark, tables_dir))


def approx_receipt_quantiles_by_branch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of receipt per branch over distinct visits."""
    return reports.approx_receipt_quantiles_by_branch(tables.visit_source(spark, tables_dir))


FRAUD_RATE_BY_BRANCH_SQL = """
SELECT branch_id, coalesce(lower(trim(sync_mechanism)), '') AS sync_mechanism, count(*) AS visits,
       count(*) FILTER (WHERE is_fraud = 1) AS flagged, CAST(avg(CASE WHEN is_fraud = 1 THEN 1.0 ELSE 0.0 END) AS DOUBLE)
       AS flagged_share
FROM (SELECT DISTINCT * FROM visit_source) v GROUP BY ALL
"""


def fraud_rate_by_branch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits flagged as fraud per branch and sync mechanism (mechanism trimmed, one case; '' if none)."""
    return reports.fraud_rate_by_branch(tables.visit_source(spark, tables_dir))


_WIDE_JOINS = [("branches", "branch"), ("stores", "store"), ("cashiers", "cashier"), ("app_users", "customer")]
WIDE_VISITS_SQL = (
    "SELECT v.*, branches.name AS branch_name, branches.city AS branch_city, branches.country AS branch_country, "
    "stores.name AS store_name, cashiers.name AS cashier_name, app_users.name AS customer_name "
    "FROM (SELECT DISTINCT * FROM visit_source) v "
    + " ".join(f"LEFT JOIN {t} ON {t}.id = v.{r}_id" for t, r in _WIDE_JOINS))


def wide_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the visits with the names of their branch, store, cashier and customer, for analysts to query."""
    wide = reports.wide_visits(tables.visit_source(spark, tables_dir), tables.branches(spark, tables_dir),
                               tables.stores(spark, tables_dir), tables.cashiers(spark, tables_dir), tables.app_users(spark, tables_dir))
    return written_side(wide)


CUSTOMER_RETENTION_SQL = """
WITH top AS (SELECT *, rank() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST) AS k FROM visit_target),
cur AS (SELECT * FROM top WHERE k = 1 AND id NOT IN (SELECT id FROM top WHERE k = 1 AND is_deleted = 1)),
m AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', epoch_ms(created_at * 1000)) AS DATE) AS active_month
      FROM cur WHERE created_at > 0),
f AS (SELECT customer_id, min(active_month) AS first_month FROM m GROUP BY customer_id)
SELECT first_month, active_month, count(DISTINCT customer_id) AS customers FROM m JOIN f USING (customer_id) GROUP BY ALL
"""


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many customers come back: per month of first visit, those active in each later month."""
    return reports.customer_retention(tables.visit_target(spark, tables_dir))


REPLICA_FRESHNESS_BY_BRANCH_SQL = f"""
WITH live AS ({CURRENT_VISITS_LIVE_SQL}),
s AS (SELECT branch_id, max(greatest(updated_at, created_at)) AS n FROM visit_source GROUP BY branch_id),
t AS (SELECT branch_id, max(greatest(updated_at, created_at)) AS n FROM live GROUP BY branch_id)
SELECT coalesce(s.branch_id, t.branch_id) AS branch_id, s.n AS source_newest, t.n AS replica_newest,
       s.n - t.n AS lag_seconds
FROM s FULL OUTER JOIN t ON s.branch_id = t.branch_id
"""


def replica_freshness_by_branch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per branch, the newest cursor in the source and in the replica's live state, and the lag between.

    A branch whose lag stands out has commits the lanes keep missing (late commits, NULL cursors).
    """
    return reports.freshness_by_branch(tables.visit_source(spark, tables_dir), _live(spark, tables_dir))


LATE_COMMIT_EXPOSURE_BY_DAY_SQL = """
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY lsn ORDER BY extract_id) AS k
                          FROM visit_changes WHERE op IN ('c', 'u')) WHERE k = 1),
c AS (SELECT commit_at, CASE WHEN op = 'u' THEN updated_at ELSE created_at END AS cur FROM d)
SELECT CAST(epoch_ms(cur * 1000) AS DATE) AS day, count(*) AS changes,
       count(*) FILTER (WHERE commit_at - cur > 1800) AS late, max(commit_at - cur) AS max_delay_seconds
FROM c WHERE cur IS NOT NULL GROUP BY 1
"""


def late_commit_exposure_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day of the change cursor, inserts and updates committed after a 30-minute sync had passed them."""
    from tidemark.operators.changes import late_commit_exposure
    return late_commit_exposure(tables.visit_changes(spark, tables_dir))


def branch_activity_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per branch and day: customers of the last 7 and 30 days and their median receipt, from stored daily summaries."""
    visits = summaries.live_rows(tables.visit_target(spark, tables_dir))
    return summaries.activity_trend(written_side(summaries.daily_summaries(visits)))
