"""Resolving an append-only replica: replays, latest versions and soft deletes, on rows built here."""

from pyspark.sql import functions as F

from tests.test_lanes import visits
from tidemark.operators import versions


def replica(spark):
    # id "x": three versions, the latest soft-deleted; id "y": a replayed copy; id "z": a tie on updated_at.
    rows = [("x", 10, 20), ("x", 10, 30), ("x", 10, 40), ("y", 5, 0), ("y", 5, 0), ("z", 7, 9), ("z", 8, 9)]
    df = visits(spark, rows)
    return df.withColumn("is_deleted", F.when((F.col("id") == "x") & (F.col("updated_at") == 40), 1)
                         .otherwise(0).cast("smallint"))


def test_collapse_replays_keeps_versions(spark):
    df = replica(spark)
    once = versions.collapse_replays(df)
    assert once.count() == 6
    again = versions.collapse_replays(once.unionByName(df.filter("id = 'y'")))
    assert sorted(map(tuple, again.select("id", "created_at", "updated_at").collect())) == \
        sorted(map(tuple, once.select("id", "created_at", "updated_at").collect()))


def test_latest_by_key_and_ties_are_repeatable(spark):
    df = replica(spark)
    got = {r["id"]: (r["created_at"], r["updated_at"]) for r in versions.latest_by_key(df).collect()}
    assert got == {"x": (10, 40), "y": (5, 0), "z": (7, 9)}
    shuffled = df.repartition(5)
    assert {r["id"]: r["created_at"] for r in versions.latest_by_key(shuffled).collect()}["z"] == 7


def test_deleting_after_ranking_does_not_bring_back_older_versions(spark):
    live = versions.latest_by_key(replica(spark), drop_deleted=True)
    assert sorted(r["id"] for r in live.collect()) == ["y", "z"]


def test_soft_deleted_reports_the_deleting_version(spark):
    got = [tuple(r) for r in versions.soft_deleted(replica(spark)).collect()]
    assert got == [("x", 40)]


def test_current_rows_keeps_every_row_at_the_top(spark):
    cur = versions.current_rows(replica(spark))
    assert sorted(r["id"] for r in cur.collect()) == ["x", "y", "z", "z"]


def test_version_counts_and_replayed_versions(spark):
    df = replica(spark)
    counts = {r["id"]: (r["row_count"], r["versions"], r["copies"]) for r in versions.version_counts(df).collect()}
    assert counts == {"x": (3, 3, 0), "y": (2, 1, 1), "z": (2, 1, 0)}
    rep = [tuple(r) for r in versions.replayed_versions(df).collect()]
    assert rep == [("y", 5, 0, 2, 1)]


def test_snapshot_as_of(spark):
    snap = {r["id"]: r["version_at"] for r in versions.snapshot_as_of(replica(spark), 30).collect()}
    assert snap == {"x": 30, "y": 5, "z": 9}
