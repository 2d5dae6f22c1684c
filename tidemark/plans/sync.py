"""One scheduled sync run, with staging so that an interrupted append is finished, never lost.

A run reads the replica's marks, chooses backfill (empty replica), delta or no-op, and copies the
chosen source rows in three durable steps:

1. **stage**: the delta, filled with the replica's defaults, is written once.  The lane counts are
   observed during this same write, so the source is scanned exactly once.
2. **append**: the staged rows become part of the replica.  A Parquet replica takes them over as they
   are, in one commit; a database receives a copy.
3. **record**: a ``done`` marker names the run.

A run first appends every complete stage without a ``done`` marker.  It never recomputes marks from a
half-written replica, so no delta row is lost; rows that a database received twice are exact copies,
which :func:`tidemark.operators.versions.collapse_replays` removes.

Each finished run records the new marks (the old ones raised by the maxima observed while staging) with
the replica's version, so the next run reads one tiny record instead of aggregating the whole replica.
If anything else has written to the replica since, the marks are computed from it again.
"""

from __future__ import annotations

import logging
import time
import uuid
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import fill_nulls
from tidemark.operators import lanes
from tidemark.plans.locks import LEASE_SECONDS, WriterLock
from tidemark.session import exists, list_dir, write_marker
from tidemark.spec import TableSpec, VISITS

log = logging.getLogger("tidemark.sync")

MARKS_DDL = "last_updated bigint, last_created bigint, row_count bigint, generation bigint, writes bigint"
REPORT_DDL = ("mode string, updated_rows bigint, created_rows bigint, marks_updated bigint, marks_created bigint, "
              "rows_after bigint")
HISTORY_DDL = f"{REPORT_DDL}, run_id string, recovered_runs bigint, new_updated bigint, new_created bigint"


@dataclass
class SyncReport:
    """What a run did.  ``marks_*`` are the replica's marks before the run, ``new_*`` those after it."""

    mode: str
    updated_rows: int
    created_rows: int
    marks_updated: int | None
    marks_created: int | None
    rows_after: int
    run_id: str = ""
    recovered_runs: int = 0
    new_updated: int | None = None
    new_created: int | None = None

    def to_df(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([astuple(self)[:6]], REPORT_DDL)


class SyncState:
    """The progress of one replica's syncs: staged deltas, done markers, recorded marks and the run log."""

    def __init__(self, replica, root: str):
        self.spark, self.replica, self.root = replica.spark, replica, root.rstrip("/")
        self.work = replica.work_dir(self.root)

    def lock(self, lease: float = LEASE_SECONDS) -> WriterLock:
        return WriterLock(self.spark, f"{self.work}/locks", lease)

    def stage_path(self, run_id: str) -> str:
        return f"{self.work}/data/{run_id}"

    def pending(self) -> list[str]:
        """Complete stages (Spark wrote ``_SUCCESS``) whose append is not recorded as done."""
        done = set(list_dir(self.spark, f"{self.work}/done"))
        return [run_id for run_id in list_dir(self.spark, f"{self.work}/data")
                if run_id.startswith("run-") and run_id not in done
                and exists(self.spark, f"{self.stage_path(run_id)}/_SUCCESS")]

    def mark_done(self, run_id: str) -> None:
        write_marker(self.spark, f"{self.work}/done/{run_id}")

    def save_marks(self, marks: lanes.Marks, version: tuple[int, int], run_id: str) -> None:
        row = [(marks.last_updated, marks.last_created, marks.row_count, *version)]
        self.spark.createDataFrame(row, MARKS_DDL).coalesce(1).write.json(f"{self.root}/marks/{run_id}")

    def load_marks(self) -> lanes.Marks | None:
        """The newest recorded marks, if the replica is still as that run left it."""
        version = self.replica.version()
        for run_id in reversed(list_dir(self.spark, f"{self.root}/marks") if version else []):
            if exists(self.spark, f"{self.root}/marks/{run_id}/_SUCCESS"):
                row = self.spark.read.schema(MARKS_DDL).json(f"{self.root}/marks/{run_id}").first()
                same = (row["generation"], row["writes"]) == version
                return lanes.Marks(row["last_updated"], row["last_created"], row["row_count"]) if same else None
        return None

    def log_report(self, report: SyncReport) -> None:
        """Add the run to the run log."""
        self.spark.createDataFrame([astuple(report)], HISTORY_DDL).coalesce(1).write.json(f"{self.root}/reports/{report.run_id}")

    def history(self) -> DataFrame:
        """The run log: one row per finished run, named by :class:`SyncReport`; run ids sort by time."""
        if not list_dir(self.spark, f"{self.root}/reports"):
            return self.spark.createDataFrame([], HISTORY_DDL)
        return self.spark.read.schema(HISTORY_DDL).json(f"{self.root}/reports/*")


def new_run_id() -> str:
    return f"run-{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def stage_delta(source: DataFrame, marks: lanes.Marks, state: SyncState, run_id: str, spec: TableSpec = VISITS,
                backfill: bool = False, maxima: dict | None = None) -> tuple[int, int]:
    """Write the filled delta of ``source`` to the stage of ``run_id``; return (updated, created) counts.

    The counts, and the cursor maxima of the staged rows (put into ``maxima`` when given), are
    observed during the same write, so the source is scanned once.
    """
    if backfill:
        chosen = source.withColumn("_lane", F.lit("created"))
    else:
        chosen = lanes.incremental_delta(source, marks, spec, lane="_lane")
    # Lanes are chosen on the raw rows; the fill only touches the copied columns.
    staged = fill_nulls(chosen, spec, keep=["_lane"]) if spec.fill_nulls else chosen.select(*spec.columns, "_lane")
    obs = Observation(f"stage_{run_id}")
    counted = staged.observe(obs, F.count_if(F.col("_lane") == "updated").alias("updated"),
                             F.count_if(F.col("_lane") == "created").alias("created"),
                             F.max(spec.updated).alias("max_updated"), F.max(spec.created).alias("max_created"))
    counted.drop("_lane").write.mode("errorifexists").parquet(state.stage_path(run_id))
    got = obs.get
    if maxima is not None:
        maxima.update(updated=got["max_updated"], created=got["max_created"])
    return int(got["updated"]), int(got["created"])


def recover(state: SyncState) -> int:
    """Finish every staged delta whose append was not recorded; return how many were finished."""
    pending = state.pending()
    for run_id in pending:
        log.warning("finishing interrupted sync run %s", run_id)
        state.replica.append_staged(run_id, state.root)
        state.mark_done(run_id)
    return len(pending)


def incremental_sync(source: DataFrame, replica, state_dir: str, spec: TableSpec = VISITS, lookback: int = 0,
                     lease: float = LEASE_SECONDS) -> SyncReport:
    """One run: recover, read marks, choose backfill / delta / no-op, stage, append, record."""
    state = SyncState(replica, state_dir)
    with state.lock(lease) as lock:
        recovered = recover(state)
        version = replica.version()
        marks = state.load_marks() or replica.marks(spec)
        run_id = new_run_id()
        maxima: dict = {}
        updated, created = stage_delta(source, marks.lowered(lookback), state, run_id, spec, marks.empty, maxima)
        total = updated + created
        lock.check()
        if total:
            replica.append_staged(run_id, state.root)
        state.mark_done(run_id)
        after = lanes.Marks(_greater(marks.last_updated, maxima["updated"]), _greater(marks.last_created, maxima["created"]),
                            marks.row_count + total)
        if version:
            state.save_marks(after, (version[0], version[1] + bool(total)), run_id)
        mode = "backfill" if marks.empty else "delta" if total else "noop"
        log.info("sync %s: mode=%s updated=%d created=%d", run_id, mode, updated, created)
        report = SyncReport(mode, updated, created, marks.last_updated, marks.last_created, after.row_count, run_id, recovered,
                            after.last_updated, after.last_created)
        state.log_report(report)
        return report


def _greater(a, b):
    return b if a is None else a if b is None else max(a, b)


def full_backfill(source: DataFrame, replica, state_dir: str, spec: TableSpec = VISITS) -> SyncReport:
    """Copy every source row into an empty (or absent) replica; an empty source writes nothing.

    A backfill that was interrupted can be started again: its staged rows are appended, not copied anew.
    """
    if not SyncState(replica, state_dir).pending() and replica.marks(spec).row_count:
        raise ValueError("full_backfill needs an empty replica; use incremental_sync")
    return incremental_sync(source, replica, state_dir, spec)
