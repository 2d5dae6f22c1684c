"""Replicas that don't exist yet, deletes that arrive before their insert, and long lists."""

import os

import pytest
from pyspark.sql import functions as F
from tidemark.jobs import lanes, sync
from tidemark.plans import replica
from tidemark.plans.current_table import CurrentTable
from tidemark.sources.jdbc import Connection


def test_a_delete_merged_before_its_insert_stays_deleted(spark, tmp_path):
    table = CurrentTable(spark, str(tmp_path / "t"), "id", ["id", "v"])
    table.merge(spark.createDataFrame([("a", 1, 5, True)], "id string, v int, seq long, gone boolean"), "seq", F.col("gone"))
    table.merge(spark.createDataFrame([("a", 1, 4, False), ("b", 2, 4, False)], "id string, v int, seq long, gone boolean"), "seq", F.col("gone"))
    assert [r.id for r in table.read().collect()] == ["b"]


def test_jobs_run_before_the_replica_exists(spark, sf0001, tmp_path):
    os.symlink(f"{sf0001}/visit_source.parquet", tmp_path / "visit_source.parquet")
    assert lanes.high_water_marks(spark, str(tmp_path)).first()[2] == 0
    report = sync.incremental_sync(spark, str(tmp_path)).first()
    assert report["rows_after"] == spark.read.parquet(f"{sf0001}/visit_source.parquet").count()


def test_database_errors_are_not_taken_for_an_absent_table(spark, monkeypatch):
    def fails(*_):
        raise RuntimeError("database does not exist")

    monkeypatch.setattr("tidemark.sources.jdbc.jdbc_query_scan", fails)
    target = replica.JdbcReplica(spark, Connection("jdbc:postgresql://db/shop"), "visits")
    with pytest.raises(RuntimeError, match="database"):
        target.read()
    monkeypatch.setattr("tidemark.sources.jdbc.jdbc_query_scan", lambda *_: spark.createDataFrame([(0,)], "n int"))
    assert target.read() is None
