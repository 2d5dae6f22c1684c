"""Replica upkeep: compaction without replays, repair from the source, and key-ordered writes.

Key-ordered files let readers skip those that cannot hold a key.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.clustering import clustered
from tidemark.operators.drift import filled_source, load_status, status_counts
from tidemark.operators.versions import distinct_rows
from tidemark.plans.replica import ParquetReplica
from tidemark.plans.sync import SyncState, recover
from tidemark.spec import TableSpec, VISITS

log = logging.getLogger("tidemark.maintenance")

SORT_COLUMNS = ("id", "created_at", "updated_at")


def key_ordered(df: DataFrame, sort_columns: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Range partitioned on the first sort column and sorted within each partition."""
    n = partitions or max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return df.repartitionByRange(n, sort_columns[0]).sortWithinPartitions(*sort_columns)


def sorted_write(df: DataFrame, path: str, sort_columns: Sequence[str], partitions: int | None = None,
                 mode: str = "overwrite") -> None:
    """Write ``df`` range partitioned on the first sort column and sorted within each file.

    Each file then covers its own range of keys (ranges meet only at their edges), and Parquet's
    min/max statistics let a key lookup skip every other file.
    """
    key_ordered(df, sort_columns, partitions).write.mode(mode).parquet(path)


def sorted_append(df: DataFrame, path: str, sort_columns: Sequence[str] = SORT_COLUMNS) -> None:
    """Append rows as new files that are key-ordered like :func:`sorted_write`; earlier files stay."""
    sorted_write(df, path, list(sort_columns), mode="append")


def _rewrite(replica: ParquetReplica, state_dir: str, change: Callable[[DataFrame], DataFrame]) -> None:
    """Put changed rows in the place of all rows, in place.

    The writer lock is held throughout, so that nothing is appended meanwhile, and readers switch to the new
    files in one step.
    """
    state = SyncState(replica, state_dir)
    with state.lock() as lock:
        recover(state)
        current = replica.read()
        if current is None:
            raise FileNotFoundError(replica.location)
        replica.replace(change(current), lock)


def compact(replica: ParquetReplica, state_dir: str) -> None:
    """Rewrite the replica with every distinct row once, ordered by key.

    Marks are unchanged, since distinct versions (and so the maxima) all stay.
    """
    _rewrite(replica, state_dir, lambda rows: key_ordered(distinct_rows(rows), SORT_COLUMNS))


def cluster(replica: ParquetReplica, state_dir: str, columns: Sequence[str] = ("id", "customer_id", "branch_id"),
            files: int = 64) -> None:
    """Rewrite the replica so that looking up a value of any of ``columns`` reads only part of its files.

    All rows stay.  Parquet's statistics tell readers which files can't hold a value.
    """
    _rewrite(replica, state_dir, lambda rows: clustered(rows, columns, files))


def repaired_rows(source: DataFrame, target: DataFrame, spec: TableSpec = VISITS) -> DataFrame:
    """The replica as it should be: each source row once, after the older versions of its key.

    Rows of keys that the source no longer has go, and so do versions that are not older than the source row.
    """
    key, updated = spec.key[0], spec.updated
    rows = filled_source(source, spec)
    known = rows.select(F.col(key).alias("_key"), F.col(updated).alias("_updated"))
    older = target.join(known, (F.col(key) == F.col("_key")) & (F.col(updated) < F.col("_updated")), "left_semi")
    return older.unionByName(rows)


def repair(source: DataFrame, replica: ParquetReplica, state_dir: str, spec: TableSpec = VISITS) -> dict[str, int]:
    """Bring a drifted replica back into agreement with its source, in place.

    Returns how many keys were missing, extra, stale and ok before.
    """
    state = SyncState(replica, state_dir)
    with state.lock() as lock:
        recover(state)
        target = replica.read()
        if target is None:
            target = source.sparkSession.createDataFrame([], spec.schema)
        found = {r["status"]: r["keys"] for r in status_counts(load_status(source, target, spec)).collect()}
        log.info("repair of %s: %s", replica.location, found)
        replica.replace(repaired_rows(source, target, spec), lock)
        return found
