"""Daily summaries that add up: customers and receipts of any span of days, without reading visits again.

A summary holds two sketches, one of the customers seen and one of the receipts.  Sketches of several days merge
into the sketch of all their visits, in which a customer of two days counts once.  One row per branch and day,
a few kilobytes each, stands for any number of visits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import utc_day
from tidemark.spec import TableSpec, VISITS

#: Exact up to 16,384 customers, beyond that with a standard error of 0.8%.
LOG_CUSTOMERS = 14
#: Quantiles are off by about 0.4% of the rank.
RECEIPT_DETAIL = 800


def live_rows(target: DataFrame, spec: TableSpec = VISITS, deleted: str = "is_deleted") -> DataFrame:
    """The replica's current rows, copies once, of every key of which no current row is soft-deleted."""
    key = spec.key[0]
    newest = Window.partitionBy(key).orderBy(F.col(spec.updated).desc_nulls_last())
    current = target.distinct().withColumn("_rank", F.rank().over(newest)).filter("_rank = 1")
    gone = F.max(F.coalesce(F.col(deleted) == 1, F.lit(False))).over(Window.partitionBy(key))
    return current.withColumn("_gone", gone).filter("NOT _gone").drop("_rank", "_gone")


def daily_summaries(visits: DataFrame) -> DataFrame:
    """branch_id, day, visits, and the sketches ``customers`` and ``receipts``; visits without a time are left out."""
    # Sketches pass over empty text, which is a customer like any other here.
    customer = F.concat(F.lit("c"), F.col("customer_id"))
    return (visits.filter("created_at > 0").groupBy("branch_id", utc_day(F.col("created_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("visits"), F.theta_sketch_agg(customer, LOG_CUSTOMERS).alias("customers"),
                 F.kll_sketch_agg_double("receipt", RECEIPT_DETAIL).alias("receipts")))


def _median(sketch: Column) -> Column:
    return F.when(F.kll_sketch_get_n_double(sketch) > 0, F.kll_sketch_get_quantile_double(sketch, F.lit(0.5)))


def totals(summaries: DataFrame, *by: str) -> DataFrame:
    """visits, customers and median_receipt of all given summaries together, per value of ``by``."""
    merged = summaries.groupBy(*by).agg(F.sum("visits").alias("visits"), F.theta_union_agg("customers", LOG_CUSTOMERS).alias("_c"),
                                        F.kll_merge_agg_double("receipts", RECEIPT_DETAIL).alias("_r"))
    return merged.select(*by, "visits", F.theta_sketch_estimate("_c").cast("double").alias("customers"), _median(F.col("_r")).alias("median_receipt"))


def activity_trend(summaries: DataFrame, short: int = 7, long: int = 30) -> DataFrame:
    """Per branch and day: customers of the last ``short`` and ``long`` days, and the median receipt of the latter.

    There is a row for each day, up to the last of all, on which the branch has a visit in the ``long`` days before.
    """
    last = summaries.agg(F.max("day")).first()[0]
    ends = F.explode(F.sequence("day", F.least(F.date_add("day", long - 1), F.lit(last))))
    spread = summaries.select("branch_id", F.col("day").alias("_from"), ends.alias("day"), "visits", "customers", "receipts")
    longer = totals(spread, "branch_id", "day")
    shorter = totals(spread.filter(F.date_diff("day", "_from") < short), "branch_id", "day")
    return (longer.join(shorter.select("branch_id", "day", F.col("customers").alias("_short")), ["branch_id", "day"], "left")
            .select("branch_id", "day", F.coalesce("_short", F.lit(0.0)).alias(f"customers_{short}"),
                    F.col("customers").alias(f"customers_{long}"), F.col("median_receipt").alias(f"median_receipt_{long}")))
