"""Streaming jobs over extract files written here: ordering by lsn, re-deliveries, late landings, restarts."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tidemark.plans.current_table import CurrentTable
from tidemark.plans.replica import ParquetReplica
from tidemark.session import local_path, new_work_dir
from tidemark.spec import CHANGE_SCHEMA, VISIT_COLUMNS
from tidemark.streaming import changes as stream

T0 = 1751328000


def change(lsn, op, vid, commit_at, extract_id, landed, **cols):
    row = {f.name: None for f in CHANGE_SCHEMA.fields}
    row.update(lsn=lsn, op=op, id=vid, commit_at=commit_at, extract_id=extract_id,
               landed_at=dt.datetime.fromtimestamp(landed, dt.timezone.utc), customer_id="u1", branch_id="b1",
               store_id="s1", cashier_id="c1", is_deleted=0, is_fraud=0, created_at=commit_at, **cols)
    return row


def arrow_schema():
    types = {"string": pa.string(), "bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(),
             "smallint": pa.int16(), "timestamp": pa.timestamp("us", tz="UTC")}
    return pa.schema([(f.name, types[f.dataType.simpleString()]) for f in CHANGE_SCHEMA.fields])


def land(folder, extract_rows):
    """Write one extract file, stamped with its landing time so the stream reads files in landing order."""
    os.makedirs(folder, exist_ok=True)
    ext = extract_rows[0]["extract_id"]
    path = os.path.join(folder, f"extract-{ext:06d}-{len(os.listdir(folder))}.parquet")
    pq.write_table(pa.Table.from_pylist(extract_rows, schema=arrow_schema()), path)
    t = extract_rows[0]["landed_at"].timestamp()
    os.utime(path, (t, t))


# Made-up feed: visit "a" is inserted, updated, and its update is re-delivered in the next extract;
# visit "b" is inserted then deleted, but the delete's extract lands before the insert's (late file);
# visit "c" is only inserted, in an extract that lands twice.
EXTRACTS = [
    [change(1, "c", "a", T0 + 10, 1, T0 + 1800, points=1.0), change(2, "u", "a", T0 + 20, 1, T0 + 1800, points=2.0)],
    [change(2, "u", "a", T0 + 20, 2, T0 + 3600, points=2.0), change(4, "d", "b", T0 + 1900, 2, T0 + 3600)],
    [change(3, "c", "b", T0 + 30, 1, T0 + 9000)],
    [change(5, "c", "c", T0 + 40, 3, T0 + 9100)],
    [change(5, "c", "c", T0 + 40, 3, T0 + 9100)],
]


@pytest.fixture
def landing(spark):
    folder = new_work_dir(spark, "test-landing")
    return folder


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_current_state_orders_by_lsn_and_survives_restart(spark, landing):
    work = new_work_dir(spark, "test-state")
    sink, ckpt = stream.BatchSink(spark, f"{work}/sink"), f"{work}/ckpt"
    for rows in EXTRACTS[:2]:
        land(local_path(landing), rows)
    run(stream.current_state(stream.change_stream(spark, landing, 1), sink, ckpt))
    for rows in EXTRACTS[2:]:
        land(local_path(landing), rows)
    run(stream.current_state(stream.change_stream(spark, landing, 1), sink, ckpt))  # restart on the checkpoint
    got = {r["id"]: (r["lsn"], r["points"]) for r in stream.read_current_state(sink).collect()}
    assert got == {"a": (2, 2.0), "c": (5, None)}


def test_microbatch_sync_appends_each_landed_row_once(spark, landing):
    work = new_work_dir(spark, "test-micro")
    replica, ckpt = ParquetReplica(spark, f"{work}/replica"), f"{work}/ckpt"
    for rows in EXTRACTS[:3]:
        land(local_path(landing), rows)
    run(stream.microbatch_sync(stream.change_stream(spark, landing, 1), replica, ckpt, stream.ALL_AVAILABLE))
    for rows in EXTRACTS[3:]:
        land(local_path(landing), rows)
    run(stream.microbatch_sync(stream.change_stream(spark, landing, 1), replica, ckpt, stream.ALL_AVAILABLE))
    got = replica.read()
    assert got.count() == 6  # every c/u row of every landed copy; the delete appends nothing
    assert got.filter(F.col("points").isNull()).count() == 0  # NULLs filled


def test_first_deliveries_and_late_side_output(spark, landing):
    work = new_work_dir(spark, "test-first")
    sink, ckpt = stream.BatchSink(spark, f"{work}/sink"), f"{work}/ckpt"
    for rows in EXTRACTS:
        land(local_path(landing), rows)
    run(stream.first_deliveries(stream.change_stream(spark, landing, 2), sink, ckpt))
    first = {r["lsn"]: (r["first_extract_id"], r["first_landed_at"].timestamp()) for r in
             stream.read_first_deliveries(sink).collect()}
    assert first[2] == (1, T0 + 1800) and len(first) == 5
    late = {r["lsn"]: r["delay_seconds"] for r in stream.late_changes(stream.read_first_deliveries(sink)).collect()}
    assert late == {3: 8970, 5: 9060}  # more than an hour between commit and first landing


def test_branch_windows_count_distinct_changes(spark, landing):
    work = new_work_dir(spark, "test-windows")
    sink, ckpt = stream.BatchSink(spark, f"{work}/sink"), f"{work}/ckpt"
    for rows in EXTRACTS:
        land(local_path(landing), rows)
    run(stream.branch_windows(stream.change_stream(spark, landing, 1), sink, ckpt))
    got = {r["window_start"]: tuple(r)[2:] for r in stream.read_branch_windows(sink).collect()}
    assert got == {T0: (4, 3, 1, 0), T0 + 1800: (1, 0, 0, 1)}


def test_branch_windows_need_no_special_state_store(spark, landing):
    setting, work = "spark.sql.streaming.stateStore.providerClass", new_work_dir(spark, "test-plain-store")
    sink, before = stream.BatchSink(spark, f"{work}/sink"), spark.conf.get(setting)
    for rows in EXTRACTS:
        land(local_path(landing), rows)
    spark.conf.unset(setting)
    try:
        run(stream.branch_windows(stream.change_stream(spark, landing, 1), sink, f"{work}/ckpt"))
    finally:
        spark.conf.set(setting, before)
    assert sorted(tuple(r)[1:3] for r in stream.read_branch_windows(sink).collect()) == [(T0, 4), (T0 + 1800, 1)]


def test_merging_the_same_changes_again_writes_nothing(spark):
    table = CurrentTable(spark, new_work_dir(spark, "test-merge"), "id", VISIT_COLUMNS)
    rows = spark.createDataFrame([change(1, "c", "a", T0, 1, T0), change(2, "d", "b", T0, 1, T0)], CHANGE_SCHEMA)
    assert table.merge(rows, seq="lsn", deleted=F.col("op") == "d", ties_win=False) == 2  # the row and the delete's tombstone
    assert table.merge(rows, seq="lsn", deleted=F.col("op") == "d", ties_win=False) == 0
    assert [r["id"] for r in table.read().collect()] == ["a"]


def test_batch_sink_lands_each_batch_once(spark):
    sink = stream.BatchSink(spark, new_work_dir(spark, "test-sink"))
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "n bigint, v string")
    # An attempt cut short by a failure: files but no commit marker.
    spark.createDataFrame([(9, "partial")], "n bigint, v string").write.parquet(f"{sink.batch_path(0)}/attempt=0")
    os.remove(os.path.join(local_path(sink.batch_path(0)), "attempt=0", "_SUCCESS"))
    sink.write(rows, 0)
    sink.write(rows, 0)  # replayed after a restart
    sink.write(rows.limit(1), 1)
    got = sorted(tuple(r) for r in sink.read(rows.schema).collect())
    assert got == [(1, "a"), (1, "a"), (2, "b")]


def test_compaction_keeps_the_resolved_table_and_its_tombstones(spark):
    table = CurrentTable(spark, new_work_dir(spark, "test-compact"), "id", VISIT_COLUMNS)
    first = spark.createDataFrame([change(1, "c", "a", T0, 1, T0), change(2, "c", "b", T0, 1, T0)], CHANGE_SCHEMA)
    table.merge(first, seq="lsn", deleted=F.col("op") == "d", ties_win=False)
    table.merge(spark.createDataFrame([change(3, "d", "b", T0, 2, T0)], CHANGE_SCHEMA), seq="lsn",
                deleted=F.col("op") == "d", ties_win=False)
    folded = table.compact(new_work_dir(spark, "test-compacted"))
    assert sorted(map(tuple, folded.read().collect())) == sorted(map(tuple, table.read().collect()))
    late = spark.createDataFrame([change(2, "c", "b", T0, 1, T0)], CHANGE_SCHEMA)  # older than the delete
    assert folded.merge(late, seq="lsn", deleted=F.col("op") == "d", ties_win=False) == 0
    assert [r["id"] for r in folded.read().collect()] == ["a"]


def test_log_capture_applies_deletes_and_ignores_older_late_changes(spark, landing):
    table = CurrentTable(spark, new_work_dir(spark, "test-cdc-table"), "id", VISIT_COLUMNS)
    ckpt = new_work_dir(spark, "test-cdc") + "/ckpt"
    for rows in EXTRACTS[:2]:
        land(local_path(landing), rows)
    run(stream.cdc_to_replica(stream.change_stream(spark, landing, 1), table, ckpt))
    for rows in EXTRACTS[2:]:
        land(local_path(landing), rows)  # includes the insert of "b", landing after its delete
    run(stream.cdc_to_replica(stream.change_stream(spark, landing, 1), table, ckpt))
    got = {r["id"]: r["points"] for r in table.read().collect()}
    assert got == {"a": 2.0, "c": 0.0}  # "b" stays deleted; NULL points filled with 0
