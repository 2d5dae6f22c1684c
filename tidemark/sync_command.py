"""One start of the scheduled sync, for cron or a workflow scheduler.

    python -m tidemark.sync_command /tables/visit_source.parquet /shared/replica /shared/replica-state
    python -m tidemark.sync_command 'jdbc:postgresql://db/shop#public.visits' 'jdbc:clickhouse://dwh/shop#visits' /shared/state

The replica and the state folder last between starts: the first start copies everything, later ones what
is new or edited.  Every start adds a row to the run log.  Source and replica are Parquet paths or database
tables; ``SOURCE_DB_USER``, ``SOURCE_DB_PASSWORD``, ``REPLICA_DB_USER`` and ``REPLICA_DB_PASSWORD`` give the logins.
``--preview`` only shows some rows of the source.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tidemark.plans.sync import SyncReport, incremental_sync
from tidemark.plans.locations import preview_at, replica_at, source_at
from tidemark.spec import DIMENSIONS, VISITS


def start(spark: SparkSession, source: str, replica: str, state: str, table: str = "visits", lookback: int = 0,
          ranges: int = 1) -> SyncReport:
    """Bring the replica at ``replica`` up to date with the table at ``source``."""
    spec = VISITS if table == "visits" else DIMENSIONS[table]
    return incremental_sync(source_at(spark, source, spec, ranges), replica_at(spark, replica, spec), state, spec, lookback)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tidemark.sync_command", description="Sync a replica with its source once.")
    parser.add_argument("source", help="the source table: a Parquet path or jdbc:...#table")
    parser.add_argument("replica", nargs="?", help="where the replica lies, likewise; the first start creates it")
    parser.add_argument("state", nargs="?", help="folder of the run log, the recorded marks and the staged rows")
    parser.add_argument("--table", default="visits", choices=["visits", *DIMENSIONS])
    parser.add_argument("--lookback", type=int, default=0, help="seconds to reach back for late commits")
    parser.add_argument("--ranges", type=int, default=1, help="parallel reads of a database source; with more than one, "
                        "set --lookback to longer than a run takes, since each reads at its own moment")
    parser.add_argument("--preview", type=int, metavar="ROWS", help="show so many rows of the source, in order of id, and stop")
    args = parser.parse_args(argv)
    if args.preview is None and not args.state:
        parser.error("a sync needs a source, a replica and a state folder")
    spark = SparkSession.builder.appName(f"tidemark sync {args.table}").getOrCreate()
    if args.preview is not None:
        preview_at(spark, args.source, args.preview, "id").show(args.preview, truncate=False)
    else:
        print(start(spark, args.source, args.replica, args.state, args.table, args.lookback, args.ranges))


if __name__ == "__main__":
    main()
