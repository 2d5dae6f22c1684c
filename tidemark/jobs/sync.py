"""Jobs that write the replica: backfill, one incremental run, all tables, rewrites and merges.

The given ``visit_target`` table is read-only, so these jobs open a replica that starts from its files
and appends under a fresh folder of the shared work area (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import fill_nulls
from tidemark.jobs import tables
from tidemark.jobs.lanes import MARKS_CTE_SQL, CREATED_PREDICATE_SQL, UPDATED_PREDICATE_SQL, filled_columns_sql
from tidemark.jobs.replica import CURRENT_VISITS_SQL
from tidemark.jobs.tables import VISIT_COLS_SQL
from tidemark.operators import lanes, versions
from tidemark.operators.changes import latest_changes
from tidemark.plans import maintenance, sync
from tidemark.plans.current_table import CurrentTable
from tidemark.plans.replica import ParquetReplica
from tidemark.session import exists, new_work_dir
from tidemark.sources.tables import table_path
from tidemark.spec import APP_USERS, BRANCHES, CASHIERS, STORES, VISIT_COLUMNS, VISIT_SCHEMA, VISITS


def seeded_replica(spark: SparkSession, tables_dir: str, work: str) -> ParquetReplica:
    """A replica that starts from the stored ``visit_target`` files, if there are any, and appends under ``work``."""
    stored = table_path(tables_dir, "visit_target")
    return ParquetReplica(spark, f"{work}/replica", (stored,) if exists(spark, stored) else ())


def _empty(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], VISIT_SCHEMA)


FULL_BACKFILL_SQL = f"SELECT {filled_columns_sql('v')} FROM visit_source v"


def full_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy every source visit into an empty replica (NULLs as '' or 0); return the replica's rows."""
    work = new_work_dir(spark, "backfill")
    replica = ParquetReplica(spark, f"{work}/replica")
    sync.full_backfill(tables.visit_source(spark, tables_dir), replica, f"{work}/state")
    return replica.read() or _empty(spark)


INCREMENTAL_SYNC_SQL = f"""
WITH m AS (SELECT max(updated_at) AS wu, max(created_at) AS wc, count(*) AS n FROM visit_target),
c AS (SELECT count(*) AS total, count(*) FILTER (WHERE {UPDATED_PREDICATE_SQL}) AS up,
             count(*) FILTER (WHERE NOT {UPDATED_PREDICATE_SQL} AND {CREATED_PREDICATE_SQL}) AS cr FROM visit_source s, m)
SELECT CASE WHEN m.n = 0 THEN 'backfill' WHEN c.up + c.cr = 0 THEN 'noop' ELSE 'delta' END AS mode,
       CASE WHEN m.n = 0 THEN 0 ELSE c.up END AS updated_rows,
       CASE WHEN m.n = 0 THEN c.total ELSE c.cr END AS created_rows,
       CASE WHEN m.n = 0 THEN NULL ELSE m.wu END AS marks_updated,
       CASE WHEN m.n = 0 THEN NULL ELSE m.wc END AS marks_created,
       m.n + CASE WHEN m.n = 0 THEN c.total ELSE c.up + c.cr END AS rows_after
FROM m, c
"""


def incremental_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One scheduled run against the replica: marks, mode, staged append, and its report row."""
    work = new_work_dir(spark, "sync")
    report = sync.incremental_sync(tables.visit_source(spark, tables_dir), seeded_replica(spark, tables_dir, work),
                                   f"{work}/state")
    return report.to_df(spark)


TARGET_AFTER_SYNC_SQL = f"""
WITH {MARKS_CTE_SQL}, d AS (SELECT s.* FROM visit_source s, m WHERE {UPDATED_PREDICATE_SQL} OR {CREATED_PREDICATE_SQL})
SELECT * FROM visit_target UNION ALL SELECT {filled_columns_sql('d')} FROM d
"""


def target_after_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole replica after one incremental run appended both lanes."""
    work = new_work_dir(spark, "sync")
    replica = seeded_replica(spark, tables_dir, work)
    sync.incremental_sync(tables.visit_source(spark, tables_dir), replica, f"{work}/state")
    return replica.read()


SYNC_ALL_TABLES_SQL = """
SELECT 'visit_source' AS table_name, count(*) AS rows_written FROM visit_source
UNION ALL SELECT 'branches', count(*) FROM branches
UNION ALL SELECT 'stores', count(*) FROM stores
UNION ALL SELECT 'cashiers', count(*) FROM cashiers
UNION ALL SELECT 'app_users', count(*) FROM app_users
"""


def sync_all_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill the visits table and its four dimensions, each into its own empty replica.

    Each table is driven by its own spec (schema, key, cursors, fill rule); the visits replica fills
    NULLs, dimension replicas keep them.  Every table is staged before its append, so a failure in one
    table leaves the others whole, and the failed one is finished by its next run.
    """
    work = new_work_dir(spark, "sync_all")
    plan = [("visit_source", tables.visit_source(spark, tables_dir), VISITS),
            ("branches", tables.branches(spark, tables_dir), BRANCHES),
            ("stores", tables.stores(spark, tables_dir), STORES),
            ("cashiers", tables.cashiers(spark, tables_dir), CASHIERS),
            ("app_users", tables.app_users(spark, tables_dir), APP_USERS)]
    rows = []
    for name, df, spec in plan:
        replica = ParquetReplica(spark, f"{work}/{name}/replica", (), spec.schema)
        report = sync.incremental_sync(df, replica, f"{work}/{name}/state", spec)
        rows.append((name, report.updated_rows + report.created_rows))
    return spark.createDataFrame(rows, "table_name string, rows_written bigint")


COMPACT_TARGET_SQL = "SELECT DISTINCT * FROM visit_target"


def compact_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the replica without exact replays (marks unchanged) and return the rewritten rows."""
    work = new_work_dir(spark, "compact")
    replica = seeded_replica(spark, tables_dir, work)
    maintenance.compact(replica, f"{work}/state")
    return replica.read()


def clustered_replica(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the replica as 64 files clustered by visit, customer and branch; its rows with their ``file_no``."""
    work = new_work_dir(spark, "clustered")
    replica = seeded_replica(spark, tables_dir, work)
    maintenance.cluster(replica, f"{work}/state", files=64)
    file_no = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("int")
    return replica.read().select(file_no.alias("file_no"), *VISIT_COLUMNS)


REPAIR_REPLICA_SQL = f"""
WITH s AS (SELECT DISTINCT {filled_columns_sql('v')} FROM visit_source v)
SELECT * FROM s
UNION ALL SELECT t.* FROM visit_target t JOIN s ON t.id = s.id AND t.updated_at < s.updated_at
"""


def repair_replica(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add visits that the replica misses, replace stale ones, remove those the source no longer has."""
    work = new_work_dir(spark, "repair")
    replica = seeded_replica(spark, tables_dir, work)
    maintenance.repair(tables.visit_source(spark, tables_dir), replica, f"{work}/state")
    return replica.read()


SORTED_TARGET_WRITE_SQL = "SELECT * FROM visit_target"


def sorted_target_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the replica ordered by (id, created_at, updated_at), range partitioned by id; read it back."""
    out = new_work_dir(spark, "sorted") + "/replica"
    maintenance.sorted_write(tables.visit_target(spark, tables_dir), out, ["id", "created_at", "updated_at"])
    return spark.read.schema(VISIT_SCHEMA).parquet(out)


UPSERT_CURRENT_TABLE_SQL = f"""
WITH cur AS ({CURRENT_VISITS_SQL}),
{MARKS_CTE_SQL},
d AS (SELECT DISTINCT {filled_columns_sql('s')} FROM visit_source s, m WHERE {UPDATED_PREDICATE_SQL} OR {CREATED_PREDICATE_SQL}),
j AS (SELECT cur.id AS cid, d.id AS did, d.updated_at >= cur.updated_at AS newer FROM cur FULL OUTER JOIN d
      ON cur.id = d.id)
SELECT {VISIT_COLS_SQL} FROM d WHERE id IN (SELECT did FROM j WHERE cid IS NULL OR newer)
UNION ALL
SELECT {VISIT_COLS_SQL} FROM cur WHERE id IN (SELECT cid FROM j WHERE did IS NULL OR NOT newer)
"""


def upsert_current_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep a stored current-state table of the replica up to date by upserting the next sync delta.

    Only delta rows that change the table are written: a row wins when its updated_at is at least the
    current one's, and an identical row is not written again.
    """
    work = new_work_dir(spark, "current")
    source, target = tables.visit_source(spark, tables_dir), tables.visit_target(spark, tables_dir)
    table = CurrentTable(spark, f"{work}/current", "id", VISIT_COLUMNS)
    table.merge(versions.latest_by_key(target), seq="updated_at")
    marks = lanes.read_marks(target)
    delta = (fill_nulls(lanes.incremental_delta(source, marks, lane=None), VISITS).dropDuplicates(["id"]))
    table.merge(delta, seq="updated_at", ties_win=True)
    return table.read()


APPLY_CHANGE_LOG_SQL = f"""
WITH ch AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY lsn ORDER BY extract_id) AS k
                           FROM visit_changes) WHERE k = 1),
lt AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY lsn DESC) AS rn FROM ch) WHERE rn = 1)
SELECT {VISIT_COLS_SQL} FROM (SELECT DISTINCT * FROM visit_source) s WHERE id NOT IN (SELECT id FROM lt)
UNION ALL SELECT {VISIT_COLS_SQL} FROM lt WHERE op <> 'd'
"""

_BEFORE_ANY_CHANGE = -(1 << 62)


def apply_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the landed change feed into the source export: upserts applied, deleted visits removed.

    The export becomes the first batch of a stored current table; the latest change of each visit (by
    lsn, whatever its landing order) is merged in as a second batch.  Merging the same feed again
    writes nothing.
    """
    work = new_work_dir(spark, "changelog")
    table = CurrentTable(spark, f"{work}/visits", "id", VISIT_COLUMNS)
    base = tables.visit_source(spark, tables_dir).dropDuplicates(["id"]).withColumn(
        "_lsn", F.lit(_BEFORE_ANY_CHANGE))
    table.merge(base, seq="_lsn")
    latest = latest_changes(tables.visit_changes(spark, tables_dir))
    table.merge(latest, seq="lsn", deleted=F.col("op") == "d", ties_win=False)
    return table.read()


FIRST_RUN_AT = 1751328000 + 1800  # the first run after the export, 2025-07-01 00:30 UTC
RUN_INTERVAL = 1800
RUNS = 336  # a week of 30-minute runs


def replay_sync_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catch up the replica by replaying a week of 30-minute syncs over the change feed.

    Each run sees the export with every change committed by its time applied, and appends its lanes to
    the replica so far.  See :mod:`tidemark.plans.replay` for how the runs are evaluated together.
    """
    from tidemark.plans.replay import replay_runs
    target = tables.visit_target(spark, tables_dir)
    return replay_runs(tables.visit_source(spark, tables_dir), tables.visit_changes(spark, tables_dir),
                       lanes.read_marks(target), FIRST_RUN_AT, RUN_INTERVAL, RUNS)


def sync_lag_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each replayed 30-minute run, the replica's marks after it and how far they trail the run.

    A lag that keeps growing means the runs are not catching up; a lag that jumps back to minutes
    after each run is the normal rhythm of a 30-minute sync.
    """
    from tidemark.plans.replay import replay_lag
    target = tables.visit_target(spark, tables_dir)
    return replay_lag(tables.visit_source(spark, tables_dir), tables.visit_changes(spark, tables_dir),
                      lanes.read_marks(target), FIRST_RUN_AT, RUN_INTERVAL, RUNS)
