"""Sync runs against a Parquet replica in a fresh folder: backfill, delta, no-op, recovery, one writer."""

import pytest
from pyspark.sql import functions as F

from tests.test_lanes import visits
from tidemark import sync_command
from tidemark.plans import locks, maintenance, sync
from tidemark.plans.replica import ParquetReplica
from tidemark.session import list_dir, new_work_dir, write_marker
from tidemark.spec import VISITS


@pytest.fixture
def work(spark):
    return new_work_dir(spark, "test-sync")


def test_backfill_then_delta_then_noop(spark, work):
    replica = ParquetReplica(spark, f"{work}/replica")
    source = visits(spark, [("a", 1, None), ("b", 2, None), ("c", None, None), ("c", None, None)])
    first = sync.incremental_sync(source, replica, f"{work}/state")
    assert (first.mode, first.created_rows, first.updated_rows, first.rows_after) == ("backfill", 4, 0, 4)
    assert replica.read().filter(F.col("created_at").isNull()).count() == 0  # NULL cursors filled with 0
    changed = source.unionByName(visits(spark, [("a", 1, 5), ("d", 3, None)]))
    second = sync.incremental_sync(changed, replica, f"{work}/state")
    assert (second.mode, second.updated_rows, second.created_rows) == ("delta", 1, 1)
    assert (second.marks_updated, second.marks_created, second.rows_after) == (0, 2, 6)
    third = sync.incremental_sync(changed, replica, f"{work}/state")
    assert (third.mode, third.rows_after) == ("noop", 6)
    assert replica.read().count() == 6
    # The recorded marks that spare the next run a scan equal the replica's own.
    state = sync.SyncState(replica, f"{work}/state")
    assert state.load_marks() == replica.marks(VISITS)
    modes = [r["mode"] for r in state.history().orderBy("run_id").collect()]
    assert modes == ["backfill", "delta", "noop"]


def test_empty_source_writes_nothing(spark, work):
    replica = ParquetReplica(spark, f"{work}/replica")
    report = sync.incremental_sync(visits(spark, []), replica, f"{work}/state")
    assert (report.mode, report.created_rows, report.rows_after) == ("backfill", 0, 0)
    assert replica.read() is None


def test_unreadable_replica_fails_instead_of_backfilling(spark, work):
    bad = ParquetReplica(spark, f"{work}/replica", seed_paths=(f"{work}/no-such-table",))
    with pytest.raises(Exception):
        sync.incremental_sync(visits(spark, [("a", 1, None)]), bad, f"{work}/state")


@pytest.mark.parametrize("appended", [0, 2, 4])
def test_interrupted_append_is_finished_on_restart(spark, work, appended):
    replica = ParquetReplica(spark, f"{work}/replica")
    source = visits(spark, [(f"v{i}", i, None) for i in range(1, 41)]).repartition(4)
    state = sync.SyncState(replica, f"{work}/state")
    run_id = sync.new_run_id()
    sync.stage_delta(source, replica.marks(VISITS), state, run_id, backfill=True)
    write_marker(spark, f"{state.work}/locks/of-the-stopped-run")
    stage = state.stage_path(run_id)
    files = [f"{stage}/{n}" for n in list_dir(spark, stage) if n.endswith(".parquet")]
    assert len(files) == 4
    if appended:
        replica.append(spark.read.parquet(*files[:appended]))  # as a database would hold them after a crash
    report = sync.incremental_sync(source, replica, f"{work}/state", lease=2)
    assert report.recovered_runs == 1 and report.mode == "noop"
    assert replica.read().select("id").distinct().count() == 40
    assert sync.incremental_sync(source, replica, f"{work}/state").recovered_runs == 0


def test_an_interrupted_backfill_can_be_started_again(spark, work):
    replica = ParquetReplica(spark, f"{work}/replica")
    source = visits(spark, [("a", 1, None), ("b", 2, None)])
    state = sync.SyncState(replica, f"{work}/state")
    run_id = sync.new_run_id()
    sync.stage_delta(source, replica.marks(VISITS), state, run_id, backfill=True)
    replica.append_staged(run_id, state.root)  # stopped before the run was recorded as done
    sync.full_backfill(source, replica, f"{work}/state")
    assert replica.read().count() == 2
    with pytest.raises(ValueError):
        sync.full_backfill(source, replica, f"{work}/state")


def test_one_writer_while_its_lock_is_renewed(spark, work):
    with locks.WriterLock(spark, work, lease=2):
        with pytest.raises(locks.WriterBusy):  # waits for longer than the lease
            locks.WriterLock(spark, work, lease=2, wait=4).__enter__()
    with locks.WriterLock(spark, work, lease=2, wait=0):
        pass


def test_a_writer_that_lost_its_lock_does_not_commit(spark, work):
    with locks.WriterLock(spark, work, lease=60) as lock:
        lock.check()
        lock._renewed -= 61
        with pytest.raises(locks.WriterBusy):
            lock.check()


def test_compaction_switches_readers_and_marks(spark, work):
    replica = ParquetReplica(spark, f"{work}/replica")
    source = visits(spark, [("a", 1, None), ("a", 1, None), ("b", 2, 3)])
    sync.incremental_sync(source, replica, f"{work}/state")
    maintenance.compact(replica, f"{work}/state")
    assert ParquetReplica(spark, f"{work}/replica").read().count() == 2
    assert sync.incremental_sync(source, replica, f"{work}/state").rows_after == 2


def test_a_named_batch_is_appended_once(spark, work):
    replica = ParquetReplica(spark, f"{work}/replica")
    for _ in range(2):
        replica.append(visits(spark, [("a", 1, None)]), "batch-1")
    replica.append(visits(spark, [("a", 1, None)]), "batch-10")
    assert replica.read().count() == 2


def test_repair_keeps_older_versions_only(spark, work):
    replica = ParquetReplica(spark, f"{work}/replica")
    replica.append(visits(spark, [("a", 1, 5), ("a", 1, 9), ("b", 1, 2), ("b", 1, 2), ("gone", 1, 1)]))
    source = visits(spark, [("a", 1, 7), ("b", 1, 4), ("new", 3, None)])
    found = maintenance.repair(source, replica, f"{work}/state")
    assert found == {"missing": 1, "extra": 1, "stale": 2, "ok": 0}
    kept = sorted((r["id"], r["updated_at"]) for r in replica.read().collect())
    assert kept == [("a", 5), ("a", 7), ("b", 2), ("b", 2), ("b", 4), ("new", 0)]
    assert maintenance.repair(source, replica, f"{work}/state") == {"missing": 0, "extra": 0, "stale": 0, "ok": 3}
    assert sorted((r["id"], r["updated_at"]) for r in replica.read().collect()) == kept
    assert sync.incremental_sync(source, replica, f"{work}/state").mode == "noop"


def test_command_keeps_replica_and_run_log_between_starts(spark, work):
    visits(spark, [("a", 1, None), ("b", 2, 3)]).write.parquet(f"{work}/source")
    for _ in range(2):
        sync_command.main([f"{work}/source", f"{work}/replica", f"{work}/state"])
    log = sync.SyncState(ParquetReplica(spark, f"{work}/replica"), f"{work}/state").history().orderBy("run_id").collect()
    assert [(r["mode"], r["rows_after"]) for r in log] == [("backfill", 2), ("noop", 2)]


def test_second_run_on_real_tables_writes_nothing(spark, sf0001, work):
    from tidemark.jobs import tables
    from tidemark.jobs.sync import seeded_replica
    replica = seeded_replica(spark, sf0001, work)
    source = tables.visit_source(spark, sf0001)
    first = sync.incremental_sync(source, replica, f"{work}/state")
    second = sync.incremental_sync(source, replica, f"{work}/state")
    assert first.mode == "delta" and second.mode == "noop" and second.rows_after == first.rows_after


def test_dimension_replicas_keep_nulls_and_visits_fill_them(spark, work):
    from tidemark.spec import BRANCHES
    branches = spark.createDataFrame([("b1", "One", None, "Oslo", None, None, 5)], BRANCHES.schema)
    dim = ParquetReplica(spark, f"{work}/branches", (), BRANCHES.schema)
    sync.incremental_sync(branches, dim, f"{work}/branches-state", BRANCHES)
    row = dim.read().first()
    assert row["address"] is None and row["created_at"] is None and row["updated_at"] == 5
    visit = ParquetReplica(spark, f"{work}/visits")
    sync.incremental_sync(visits(spark, [("v1", None, None)]), visit, f"{work}/visits-state")
    row = visit.read().first()
    assert row["created_at"] == 0 and row["phone_number"] == ""
