"""Load statuses and column differences of hand-made rows."""

import re

from pyspark.sql import functions as F

from tests.test_lanes import visits
from tests.test_plans import plan_of
from tidemark.functions.columns import fill_nulls
from tidemark.jobs import tables
from tidemark.operators import drift
from tidemark.spec import VISITS


def test_statuses_and_ties(spark):
    source = visits(spark, [("missing", 1, 1), ("stale", 1, 5), ("ok", 1, 5), ("ok", 1, 5), ("tie", 2, 5), ("null", None, None),
                            ("older match", 1, 5), (" ok", 1, 1)])
    target = visits(spark, [("extra", 1, 1), ("stale", 2, 5), ("stale", 3, 5), ("ok", 1, 5), ("ok", 9, 4), ("tie", 1, 5), ("tie", 2, 5),
                            ("older match", 1, 5), ("older match", 1, 6), ("null", None, None)])
    target = fill_nulls(target, VISITS)
    found = {r["id"]: r["status"] for r in drift.load_status(source, target).collect()}
    assert found == {"missing": "missing", "extra": "extra", "stale": "stale", "ok": "ok", "tie": "ok", "null": "ok",
                     "older match": "stale", " ok": "missing"}
    columns = {(r["id"], r["column_name"]) for r in drift.stale_column_diffs(source, target).collect()}
    assert columns == {("stale", "created_at"), ("older match", "updated_at")}
    counts = {r["status"]: r["keys"] for r in drift.status_counts(drift.load_status(source, target)).collect()}
    assert counts == {"missing": 2, "extra": 1, "stale": 2, "ok": 3}


def shuffled_columns(df):
    """The columns that each shuffle of the plan carries."""
    plan = df.sparkSession._jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    return [set(re.findall(r"([\w]+)#", columns)) for columns in re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)]


def test_each_table_is_scanned_once_and_only_digests_are_shuffled(spark, sf001):
    source, target = tables.visit_source(spark, sf001), tables.visit_target(spark, sf001)
    for digests in (drift.source_digests(source), drift.replica_digests(target)):
        assert plan_of(digests).count("FileScan parquet") == 1
        assert shuffled_columns(digests) and all(c <= {"id", "updated_at", "_d1", "_d2", "_rank"} for c in shuffled_columns(digests))
    compared = drift.verify_load(source, target)  # reads the written digests, not the tables
    assert "visit_source" not in plan_of(compared) and "visit_target" not in plan_of(compared)
    assert not any("order_id" in c for c in shuffled_columns(compared))


def test_current_rows_of_the_replica_are_shuffled_once(spark, sf001):
    """Older versions and copies go in one shuffle by key; copies and rows without a cursor or key count once."""
    assert len(shuffled_columns(drift.replica_digests(tables.visit_target(spark, sf001)))) == 1
    target = visits(spark, [("a", 1, 5), ("a", 1, 5), ("a", 2, 5), ("a", 1, 4), ("b", 1, None), ("b", 1, None), (None, 1, 1), (None, 1, 1)])
    found = [r["id"] for r in drift.replica_digests(target).collect()]
    assert sorted(found, key=str) == [None, "a", "a", "b"]


def test_only_ranges_that_differ_are_compared_by_key(spark, sf0001):
    source = tables.visit_source(spark, sf0001)
    replica = fill_nulls(source, VISITS)
    same = drift.Digests(source, replica.repartition(5))
    assert same.ranges.where("NOT same").count() == 0 and same.differences().count() == 0
    assert same.ranges.agg({"rows": "sum"}).first()[0] == source.select("id").distinct().count()

    one = replica.orderBy("id").first()["id"]
    edited = replica.withColumn("points", F.when(F.col("id") == one, -5).otherwise(F.col("points")))
    found = {r["id"]: r["status"] for r in drift.Digests(source, edited).differences().collect()}
    assert found[one] == "stale" and list(found.values()).count("ok") == len(found) - 1 < 5


def test_digests_tell_nulls_apart_but_not_zeros(spark):
    rows = visits(spark, [("a", 1, None), ("b", None, 1), ("c", 1, 1)])
    assert drift.load_status(rows, fill_nulls(rows, VISITS)).where("status <> 'ok'").count() == 0
    swapped = visits(spark, [("a", None, 1), ("b", 1, None), ("c", 1, 1)])
    assert drift._digested(rows, VISITS).intersect(drift._digested(swapped, VISITS)).count() == 1
    zero, minus = (rows.withColumn("points", F.lit(x)) for x in (0.0, -0.0))
    assert drift.load_status(zero, fill_nulls(minus, VISITS)).where("status <> 'ok'").count() == 0
