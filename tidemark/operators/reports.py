"""Analytics served from the replica's current live state and from the source export.

Every report is a grouped aggregate: Spark aggregates inside each map task before the shuffle, so a
branch with a fifth of all visits or a walk-in account with a third of them costs one partial row per
task, not a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import utc_day


def visits_by_branch_day(live: DataFrame) -> DataFrame:
    """Visits, receipts and points per (branch, UTC day of created_at); created_at 0 means unknown."""
    return (live.filter(F.col("created_at") != 0)
            .groupBy("branch_id", utc_day(F.col("created_at")).alias("day"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("visits"),
                 F.sum("receipt").cast("double").alias("receipts"),
                 F.sum("points").cast("double").alias("points")))


def customer_visit_summary(live: DataFrame) -> DataFrame:
    """Per customer: visits, receipt total, first and last known visit time."""
    known = F.when(F.col("created_at") > 0, F.col("created_at"))
    return (live.groupBy("customer_id")
            .agg(F.count(F.lit(1)).cast("bigint").alias("visits"),
                 F.sum("receipt").cast("double").alias("receipts"),
                 F.min(known).cast("bigint").alias("first_visit"),
                 F.max(known).cast("bigint").alias("last_visit")))


def top_customers_by_visits(source: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the most distinct visits; ties by customer id.

    The distinct count is planned as two aggregates, the first keyed by (customer, visit), so even the
    walk-in account spreads over many tasks.  The top-k runs per partition before a single merge.
    """
    counts = (source.filter(F.col("customer_id").isNotNull())
              .groupBy("customer_id").agg(F.count_distinct("id").cast("bigint").alias("visits")))
    top = counts.orderBy(F.col("visits").desc(), F.col("customer_id").asc()).limit(k)
    w = Window.orderBy(F.col("visits").desc(), F.col("customer_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "customer_id", "visits")


def approx_distinct_customers_by_branch(source: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per branch (relative standard deviation ``rsd``)."""
    return (source.groupBy("branch_id")
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers")))


def approx_receipt_quantiles_by_branch(source: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of receipt per branch over distinct visits (rank error 1/accuracy)."""
    one = source.dropDuplicates(["id"]).filter(F.col("receipt").isNotNull())
    q = F.percentile_approx("receipt", [0.5, 0.9, 0.99], accuracy)
    return (one.groupBy("branch_id").agg(q.alias("_q"))
            .select("branch_id", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def branch_reconciliation(source: DataFrame, live: DataFrame) -> DataFrame:
    """Per branch: live visit counts and receipt totals on each side, and the visit gap."""
    src = (source.dropDuplicates(["id"])
           .filter(~F.coalesce(F.col("is_deleted") == 1, F.lit(False)))
           .groupBy("branch_id")
           .agg(F.count(F.lit(1)).alias("source_visits"),
                F.sum(F.coalesce(F.col("receipt"), F.lit(0.0))).alias("source_receipts")))
    rep = (live.groupBy("branch_id")
           .agg(F.count_distinct("id").alias("replica_visits"),
                F.sum(F.coalesce(F.col("receipt"), F.lit(0.0))).alias("replica_receipts")))
    j = src.join(rep, "branch_id", "full_outer")
    sv = F.coalesce(F.col("source_visits"), F.lit(0)).cast("bigint")
    rv = F.coalesce(F.col("replica_visits"), F.lit(0)).cast("bigint")
    return j.select("branch_id", sv.alias("source_visits"), rv.alias("replica_visits"),
                    F.coalesce(F.col("source_receipts"), F.lit(0.0)).cast("double").alias("source_receipts"),
                    F.coalesce(F.col("replica_receipts"), F.lit(0.0)).cast("double").alias("replica_receipts"),
                    (sv - rv).alias("visit_gap"))


def wide_visits(source: DataFrame, branches: DataFrame, stores: DataFrame, cashiers: DataFrame, users: DataFrame) -> DataFrame:
    """Each visit once with the names behind its four references; a reference without a row leaves NULLs."""
    out = source.dropDuplicates(["id"])
    for rows, reference, columns in ((branches, "branch", ["name", "city", "country"]), (stores, "store", ["name"]),
                                     (cashiers, "cashier", ["name"]), (users, "customer", ["name"])):
        named = rows.dropDuplicates(["id"]).select(F.col("id").alias("_id"), *[F.col(c).alias(f"{reference}_{c}") for c in columns])
        out = out.join(named, F.col(f"{reference}_id") == F.col("_id"), "left").drop("_id")
    return out


def customer_retention(target: DataFrame) -> DataFrame:
    """Customers by the month of their first visit and each month in which they came, from live current visits.

    A visit with a soft-deleted current row is left out whole.  Customers shrink to one row per month before
    their first month is looked up, so the walk-in account costs no more than any other.
    """
    visit = Window.partitionBy("id")
    current = (target.select("id", "updated_at", "created_at", "customer_id", "is_deleted").distinct()
               .withColumn("_rank", F.rank().over(visit.orderBy(F.col("updated_at").desc_nulls_last()))).filter("_rank = 1")
               .withColumn("_gone", F.max(F.coalesce(F.col("is_deleted") == 1, F.lit(False))).over(visit)))
    months = (current.filter(~F.col("_gone") & (F.col("created_at") > 0))
              .select("customer_id", F.trunc(utc_day(F.col("created_at")), "month").alias("active_month")).distinct())
    first = F.min("active_month").over(Window.partitionBy("customer_id"))
    return (months.withColumn("first_month", first).groupBy("first_month", "active_month")
            .agg(F.count_if(F.col("customer_id").isNotNull()).cast("bigint").alias("customers")))


def fraud_rate_by_branch(source: DataFrame) -> DataFrame:
    """Distinct visits, fraud-flagged visits and their share per (branch, sync mechanism)."""
    mechanism = F.coalesce(F.lower(F.trim(F.col("sync_mechanism"))), F.lit(""))
    flagged = F.coalesce(F.col("is_fraud") == 1, F.lit(False))
    return (source.dropDuplicates(["id"])
            .groupBy("branch_id", mechanism.alias("sync_mechanism"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("visits"),
                 F.count_if(flagged).cast("bigint").alias("flagged"),
                 F.avg(flagged.cast("double")).alias("flagged_share")))


def freshness_by_branch(source: DataFrame, live: DataFrame) -> DataFrame:
    """Per branch: the newest cursor on each side and how many seconds the replica trails the source."""
    newest = F.max(F.greatest(F.col("updated_at"), F.col("created_at")))
    src = source.groupBy("branch_id").agg(newest.alias("source_newest"))
    rep = live.groupBy("branch_id").agg(newest.alias("replica_newest"))
    return (src.join(rep, "branch_id", "full_outer")
            .select("branch_id", F.col("source_newest").cast("bigint"), F.col("replica_newest").cast("bigint"),
                    (F.col("source_newest") - F.col("replica_newest")).cast("bigint").alias("lag_seconds")))
