"""Constraint checks and the cascading delete, on rows built here and on the odd tables."""

from pyspark.sql import functions as F

from tidemark.jobs import quality
from tidemark.operators import integrity
from tidemark.spec import BRANCHES, STORES


def test_orphans_match_exactly(spark):
    branches = spark.createDataFrame([("b1", "One"), ("B2", "Two")], "id string, name string")
    stores = spark.createDataFrame([("s1", "b1"), ("s2", "b2"), ("s3", ""), ("s4", None), ("s5", " b1")],
                                   "id string, branch_id string")
    t = {"branches": integrity.Table("branches", branches, BRANCHES),
         "stores": integrity.Table("stores", stores, STORES)}
    got = sorted(r["id"] for r in integrity.fk_orphans(t, integrity.relationships(t)).collect())
    assert got == ["s2", "s3", "s5"]


def test_not_null_ignores_empty_strings(spark):
    branches = spark.createDataFrame([("b1", ""), ("b2", None), (None, "x")], "id string, name string")
    got = {(r["id"], r["column_name"]) for r in
           integrity.not_null_violations([integrity.Table("branches", branches, BRANCHES)]).collect()}
    assert got == {("b2", "name"), (None, "id")}


def test_cascade_leaves_no_orphans(spark, sf001):
    t = quality.schema_tables(spark, sf001)
    del t["app_users"]
    rels = quality.VISIT_RELATIONSHIPS + quality.DIMENSION_RELATIONSHIPS
    root = quality.busiest_branch(t["visit_source"].df, t["branches"].df)
    _, survivors = integrity.cascade_delete(t, rels, "branches", root)
    after = {n: integrity.Table(n, df, t[n].spec) for n, df in survivors.items()}
    gone = root.first()["id"]
    assert after["branches"].df.filter(F.col("id") == gone).count() == 0
    before = {tuple(r) for r in integrity.fk_orphans(t, [r for r in rels if r.parent in t]).collect()}
    now = {tuple(r) for r in integrity.fk_orphans(after, [r for r in rels if r.parent in after]).collect()}
    assert now <= before  # the delete creates no orphan
    assert after["visit_source"].df.filter(F.col("branch_id") == gone).count() == 0


def test_quarantine_and_clean_rows_partition_the_ids(spark, odd):
    t = quality.schema_tables(spark, odd)
    clean, bad = quality.quarantine_split(t["visit_source"].df, quality.quarantine_reasons(t["visit_source"].df, t))
    ids = t["visit_source"].df.select("id").distinct().count()
    assert clean.count() + bad.select("id").distinct().count() == ids
    assert clean.select("id").distinct().count() == clean.count()
