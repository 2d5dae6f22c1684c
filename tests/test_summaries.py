"""Figures from merged daily summaries lie within the stated errors of exact ones."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidemark.jobs import reports, tables
from tidemark.operators import summaries


def exact_visits(path):
    df = pd.read_parquet(path).drop_duplicates()
    df = df[df["updated_at"] == df.groupby("id")["updated_at"].transform("max")]
    df = df[df.groupby("id")["is_deleted"].transform("max") != 1]
    df = df[df["created_at"] > 0]
    return df.assign(day=pd.to_datetime(df["created_at"] // 86400 * 86400, unit="s").dt.date)


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_trend_is_close_to_exact_figures(spark, data_root, size):
    found = {(r["branch_id"], r["day"]): r for r in reports.branch_activity_trend(spark, f"{data_root}/{size}").collect()}
    visits, wanted = exact_visits(f"{data_root}/{size}/visit_target.parquet"), 0
    last = visits["day"].max()
    for branch, rows in visits.groupby("branch_id"):
        for day in pd.date_range(rows["day"].min(), last).date:
            month = rows[(rows["day"] <= day) & (rows["day"] > day - dt.timedelta(30))]
            if not len(month):
                assert (branch, day) not in found
                continue
            wanted, row = wanted + 1, found[branch, day]
            week = month[month["day"] > day - dt.timedelta(7)]
            for name, part in (("customers_7", week), ("customers_30", month)):
                n = part["customer_id"].nunique()
                assert abs(row[name] - n) <= max(0.05 * n, 1)
            low = (month["receipt"] < row["median_receipt_30"]).sum() + 1
            high = (month["receipt"] <= row["median_receipt_30"]).sum()
            assert low <= high and low - 0.02 * len(month) - 1 <= len(month) / 2 <= high + 0.02 * len(month) + 1
    assert wanted == len(found)


def test_any_span_comes_from_summaries_alone(spark, sf001):
    visits = summaries.live_rows(tables.visit_target(spark, sf001))
    daily = summaries.daily_summaries(visits).cache()
    span = F.col("day").between(dt.date(2025, 2, 3), dt.date(2025, 5, 17))
    got = summaries.totals(daily.filter(span)).first()
    rows = visits.filter(F.date_from_unix_date((F.col("created_at") / 86400).cast("int")).between(dt.date(2025, 2, 3), dt.date(2025, 5, 17)))
    exact = rows.agg(F.count("*").alias("n"), F.count_distinct("customer_id").alias("c")).first()
    assert got["visits"] == exact["n"] and abs(got["customers"] - exact["c"]) <= 0.05 * exact["c"]
    daily.unpersist()
    assert summaries.totals(daily.limit(0), "branch_id").count() == 0


def test_empty_customers_and_missing_receipts(spark):
    rows = spark.createDataFrame([("b", "", 90000, None), ("b", "x", 90000, None), ("b", "x", 5, 1.0), ("b", "y", 0, 1.0)],
                                 "branch_id string, customer_id string, created_at bigint, receipt double")
    found = {r["day"].day: tuple(r)[2:] for r in summaries.activity_trend(summaries.daily_summaries(rows)).collect()}
    assert found == {1: (1.0, 1.0, 1.0), 2: (2.0, 2.0, 1.0)}
