"""Readers and writers: declared schemas, JDBC options, key-ordered files, global row numbers."""

import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tidemark.jobs import sync
from tidemark.session import local_path
from tidemark.sources import jdbc
from tidemark.sources.tables import SchemaMismatch, range_predicates, range_read, read_declared
from tidemark.session import new_work_dir


def test_declared_schema_rejects_missing_and_changed_columns(spark):
    path = new_work_dir(spark, "test-schema")
    spark.createDataFrame([("a", 1)], "id string, seen bigint").write.parquet(path)
    with pytest.raises(SchemaMismatch, match="seen is bigint"):
        read_declared(spark, path, T.StructType([T.StructField("id", T.StringType()),
                                                 T.StructField("seen", T.IntegerType())]))
    with pytest.raises(SchemaMismatch, match="missing column state"):
        read_declared(spark, path, T.StructType([T.StructField("id", T.StringType()),
                                                 T.StructField("state", T.IntegerType())]))


def test_every_file_needs_all_declared_columns(spark):
    path = new_work_dir(spark, "test-files")
    spark.createDataFrame([("a", 1)], "id string, seen int").coalesce(1).write.parquet(path)
    spark.createDataFrame([("b", 2)], "id string, seen int").coalesce(1).write.mode("append").parquet(path)
    declared = T.StructType([T.StructField("id", T.StringType()), T.StructField("seen", T.IntegerType())])
    assert read_declared(spark, path, declared).count() == 2
    spark.createDataFrame([("c",)], "id string").coalesce(1).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch, match="missing column seen"):
        read_declared(spark, path, declared)


@pytest.mark.parametrize("n", [1, 3, 50])
def test_ranges_hold_every_row_once(spark, n):
    path = new_work_dir(spark, "test-ranges")
    values = [None, None, -(1 << 62), -1, 0, 5, 5, 9, 10, 11, 1 << 62]
    spark.createDataFrame([(v,) for v in values], "at bigint").write.parquet(path)
    ranges = jdbc.RangePartitioning("at", 0, 10, n)
    found = range_read(spark, path, T.StructType([T.StructField("at", T.LongType())]), ranges)
    assert sorted(found.collect(), key=str) == sorted([(v,) for v in values], key=str)
    assert len(range_predicates(ranges)) == min(n, 10)


def test_jdbc_options_and_remote_sql():
    # Made-up connection details for the test; no database is contacted.
    conn = jdbc.Connection("jdbc:postgresql://db.example/visits", "org.postgresql.Driver", "reader", "not-a-secret")
    opts = jdbc.scan_options(conn, jdbc.RangePartitioning("created_at", 0, 1000, 4), fetch_size=500,
                             dbtable="app_user_visits_fact")
    assert opts["partitionColumn"] == "created_at" and opts["numPartitions"] == "4"
    assert opts["fetchsize"] == "500" and opts["dbtable"] == "app_user_visits_fact"
    sql = jdbc.marks_query("app_user_visits_fact", "created_at", "updated_at")
    assert 'MAX("updated_at") AS "last_updated"' in sql and 'COUNT(*) AS "row_count"' in sql


def test_sorted_write_orders_each_file_and_separates_ranges(spark, sf001):
    df = sync.sorted_target_write(spark, sf001)
    assert df.count() == spark.read.parquet(f"{sf001}/visit_target.parquet").count()
    folder = local_path(df.inputFiles()[0].rsplit("/", 1)[0])
    ranges = []
    for f in sorted(glob.glob(f"{folder}/*.parquet")):
        t = pq.read_table(f, columns=["id", "created_at", "updated_at"]).to_pylist()
        keys = [(r["id"], r["created_at"], r["updated_at"]) for r in t]
        assert keys == sorted(keys)
        if keys:
            ranges.append((keys[0][0], keys[-1][0]))
    ranges.sort()
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))


def test_sorted_append_keeps_earlier_files(spark):
    from tidemark.plans.maintenance import sorted_append
    path = new_work_dir(spark, "test-append")
    a = spark.createDataFrame([("b", 1, 1), ("a", 1, 2)], "id string, created_at bigint, updated_at bigint")
    sorted_append(a, path)
    sorted_append(a, path)
    assert spark.read.parquet(path).count() == 4


def test_distinct_changes_keep_the_first_delivery(spark):
    from tidemark.operators.changes import distinct_changes
    df = spark.createDataFrame([(1, 5, "x"), (1, 3, "x"), (2, 4, "y")], "lsn bigint, extract_id bigint, id string")
    df = df.withColumn("landed_at", F.current_timestamp())
    got = sorted((r["lsn"], r["extract_id"]) for r in distinct_changes(df).collect())
    assert got == [(1, 3), (2, 4)]
