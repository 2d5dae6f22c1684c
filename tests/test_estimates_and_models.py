"""Approximate answers within their stated error, and the fraud model's held-out ranking."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidemark.jobs import drift, fraud, reports, tables
from tidemark.operators.fraud import area_under_roc


def test_approx_distinct_within_five_percent(spark, sf001):
    got = {r["branch_id"]: r["approx_customers"] for r in reports.approx_distinct_customers_by_branch(spark, sf001).collect()}
    src = pd.read_parquet(f"{sf001}/visit_source.parquet")
    exact = src.dropna(subset=["customer_id"]).groupby("branch_id", dropna=False)["customer_id"].nunique()
    for branch, n in exact.items():
        assert abs(got[branch] - n) <= 0.05 * n


def test_quantiles_within_rank_error(spark, sf001):
    got = {r["branch_id"]: r for r in reports.approx_receipt_quantiles_by_branch(spark, sf001).collect()}
    src = pd.read_parquet(f"{sf001}/visit_source.parquet").drop_duplicates("id").dropna(subset=["receipt"])
    for branch, g in src.groupby("branch_id"):
        vals = sorted(g["receipt"])
        n = len(vals)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            ranks = [i + 1 for i, v in enumerate(vals) if v == got[branch][col]]
            assert any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks), (branch, col)


def test_drift_estimate_close_to_exact(spark, sf01):
    est = drift.estimate_drift_rate(spark, sf01).first()
    exact = {r["status"]: r["keys"] for r in drift.drift_summary(spark, sf01).collect()}
    n = exact["missing"] + exact["stale"] + exact["ok"]
    assert est["sampled_ids"] >= min(10000, n)
    assert abs(est["missing_share"] - exact["missing"] / n) <= 0.01
    assert abs(est["stale_share"] - exact["stale"] / n) <= 0.01


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_fraud_scores_held_out_visits(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    scored = fraud.fraud_flag_model(spark, d).cache()
    visits = tables.visit_source(spark, d).dropDuplicates(["id"])
    held = visits.filter(fraud.held_out()).select("id", "is_fraud")
    assert scored.count() == held.count() == scored.select("id").distinct().count()
    bounds = scored.agg(F.min("score"), F.max("score")).first()
    assert 0.0 <= bounds[0] and bounds[1] <= 1.0
    joined = scored.join(held, "id")
    if joined.filter("is_fraud = 1").count() >= 50:
        assert area_under_roc(joined) >= 0.70
