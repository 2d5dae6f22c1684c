"""The set-based replay of a week of sync runs equals running the runs one by one (plain pandas)."""

import pandas as pd

from tidemark.jobs import sync


def run_one_by_one(d: str, with_marks: bool = False) -> list[tuple]:
    src = pd.read_parquet(f"{d}/visit_source.parquet").drop_duplicates("id")
    ch = pd.read_parquet(f"{d}/visit_changes.parquet").drop_duplicates("lsn").sort_values("lsn")
    tgt = pd.read_parquet(f"{d}/visit_target.parquet")
    wu, wc, n = tgt.updated_at.max(), tgt.created_at.max(), len(tgt)
    out = []
    for k in range(1, sync.RUNS + 1):
        run_at = sync.FIRST_RUN_AT + sync.RUN_INTERVAL * (k - 1)
        last = ch[ch.commit_at <= run_at].groupby("id").tail(1)
        cur = pd.concat([src[~src.id.isin(last.id)][["id", "updated_at", "created_at"]],
                         last[last.op != "d"][["id", "updated_at", "created_at"]]])
        up = cur.updated_at.notna() & (cur.updated_at > wu)
        cr = cur.updated_at.isna() & cur.created_at.notna() & (cur.created_at > wc)
        picked = cur[up | cr]
        if len(picked):
            wu = max(wu, picked.updated_at.fillna(0).max())
            wc = max(wc, picked.created_at.fillna(0).max())
        n += len(picked)
        if with_marks:
            out.append((run_at, int(wu), int(wc), int(run_at - max(wu, wc))))
        else:
            out.append((run_at, int(up.sum()), int(cr.sum()), int(n)))
    return out


def test_replay_equals_sequential_runs(spark, sf001):
    got = sorted(tuple(r) for r in sync.replay_sync_runs(spark, sf001).collect())
    assert got == run_one_by_one(sf001)


def test_replay_on_odd_tables(spark, odd):
    got = sorted(tuple(r) for r in sync.replay_sync_runs(spark, odd).collect())
    assert got == run_one_by_one(odd)


def test_lag_by_run_equals_sequential_marks(spark, sf001):
    got = sorted(tuple(r) for r in sync.sync_lag_by_run(spark, sf001).collect())
    assert got == run_one_by_one(sf001, with_marks=True)


def test_replay_agrees_with_real_sync_runs(spark, sf0001):
    """Six real runs of the staged sync, each on the export with the changes committed by its time."""
    from pyspark.sql import functions as F

    from tidemark.jobs import tables
    from tidemark.jobs.sync import seeded_replica
    from tidemark.operators import lanes
    from tidemark.operators.changes import latest_changes
    from tidemark.plans import sync as sync_plan
    from tidemark.plans.replay import replay_runs
    from tidemark.session import new_work_dir
    from tidemark.spec import VISIT_COLUMNS

    runs = 6
    source = tables.visit_source(spark, sf0001).dropDuplicates(["id"])
    changes = tables.visit_changes(spark, sf0001)
    target = tables.visit_target(spark, sf0001)
    want = sorted(tuple(r) for r in replay_runs(source, changes, lanes.read_marks(target), sync.FIRST_RUN_AT,
                                                sync.RUN_INTERVAL, runs).collect())
    work = new_work_dir(spark, "test-runs")
    replica = seeded_replica(spark, sf0001, work)
    got = []
    for k in range(runs):
        run_at = sync.FIRST_RUN_AT + k * sync.RUN_INTERVAL
        latest = latest_changes(changes.filter(F.col("commit_at") <= run_at))
        as_of = (source.join(latest.select("id"), "id", "left_anti").select(*VISIT_COLUMNS)
                 .unionByName(latest.filter(F.col("op") != "d").select(*VISIT_COLUMNS)))
        report = sync_plan.incremental_sync(as_of, replica, f"{work}/state")
        got.append((run_at, report.updated_rows, report.created_rows, report.rows_after))
    assert got == want
