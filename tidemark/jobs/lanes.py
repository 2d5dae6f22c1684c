"""Jobs about the next sync: marks, lanes, the delta and its counts, and reading the source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.jobs import tables
from tidemark.operators import lanes
from tidemark.operators.conform import conform_schema, fill_defaults
from tidemark.operators.inspect import preview
from tidemark.sources.jdbc import RangePartitioning
from tidemark.sources.tables import range_read, table_path
from tidemark.spec import VISIT_COLUMNS, VISIT_SCHEMA, VISITS

LOOKBACK_SECONDS = 259200  # three days

# SQL pieces shared by the statements of the lane jobs: the marks of the replica, and each lane's rule.
MARKS_CTE_SQL = "m AS (SELECT max(updated_at) AS wu, max(created_at) AS wc FROM visit_target)"
UPDATED_PREDICATE_SQL = "(m.wu IS NULL OR (s.updated_at IS NOT NULL AND s.updated_at > m.wu))"
CREATED_PREDICATE_SQL = "(m.wc IS NULL OR (s.updated_at IS NULL AND s.created_at IS NOT NULL AND s.created_at > m.wc))"


def _source_and_marks(spark: SparkSession, tables_dir: str):
    source = tables.visit_source(spark, tables_dir)
    marks = lanes.read_marks(tables.visit_target(spark, tables_dir))
    return source, marks


HIGH_WATER_MARKS_SQL = """
SELECT max(updated_at) AS last_updated, max(created_at) AS last_created, count(*) AS row_count
FROM visit_target
"""


def high_water_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The replica's sync state: greatest updated_at, greatest created_at and row count."""
    return lanes.high_water_marks(tables.visit_target(spark, tables_dir))


UPDATED_LANE_SQL = f"WITH {MARKS_CTE_SQL} SELECT s.* FROM visit_source s, m WHERE {UPDATED_PREDICATE_SQL}"


def updated_lane(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source rows edited since the replica's last updated_at mark."""
    source, marks = _source_and_marks(spark, tables_dir)
    return lanes.updated_rows(source, marks)


CREATED_LANE_SQL = f"WITH {MARKS_CTE_SQL} SELECT s.* FROM visit_source s, m WHERE {CREATED_PREDICATE_SQL}"


def created_lane(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Never-edited source rows created since the replica's last created_at mark."""
    source, marks = _source_and_marks(spark, tables_dir)
    return lanes.created_rows(source, marks)


INCREMENTAL_DELTA_SQL = f"""
WITH {MARKS_CTE_SQL}
SELECT s.*, CASE WHEN {UPDATED_PREDICATE_SQL} THEN 'updated' ELSE 'created' END AS lane
FROM visit_source s, m WHERE {UPDATED_PREDICATE_SQL} OR {CREATED_PREDICATE_SQL}
"""


def incremental_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both lanes of the next sync, each row tagged with the lane that selects it."""
    source, marks = _source_and_marks(spark, tables_dir)
    return lanes.incremental_delta(source, marks)


LOOKBACK_DELTA_SQL = INCREMENTAL_DELTA_SQL.replace(
    "max(updated_at) AS wu, max(created_at) AS wc",
    f"max(updated_at) - {LOOKBACK_SECONDS} AS wu, max(created_at) - {LOOKBACK_SECONDS} AS wc")


def lookback_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delta with both marks lowered by three days, so late commits within it are caught again."""
    source, marks = _source_and_marks(spark, tables_dir)
    return lanes.incremental_delta(source, marks.lowered(LOOKBACK_SECONDS))


PUSHED_DELTA_READ_SQL = f"WITH {MARKS_CTE_SQL} SELECT s.* FROM visit_source s, m WHERE {UPDATED_PREDICATE_SQL} OR {CREATED_PREDICATE_SQL}"


def pushed_delta_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only the delta rows, read in one pass with the lane predicate evaluated by the scan.

    The marks are literals, so the OR of both lanes appears under ``PushedFilters`` of the Parquet scan
    and row groups whose cursor statistics lie below both marks are skipped.
    """
    source, marks = _source_and_marks(spark, tables_dir)
    return source.filter(lanes.delta_predicate(marks))


CHANGE_COUNTS_SQL = f"""
WITH {MARKS_CTE_SQL}
SELECT count(*) AS total,
       count(*) FILTER (WHERE {UPDATED_PREDICATE_SQL}) AS updated,
       count(*) FILTER (WHERE NOT {UPDATED_PREDICATE_SQL} AND {CREATED_PREDICATE_SQL}) AS created
FROM visit_source s, m
"""


def change_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counts a sync logs: source rows in total and in each lane, from one scan."""
    source, marks = _source_and_marks(spark, tables_dir)
    return lanes.change_counts(source, marks)


def filled_columns_sql(expr_alias: str) -> str:
    """SQL select list of the 21 visit columns of ``expr_alias`` with the replica's defaults filled in."""
    parts = []
    for f in VISIT_SCHEMA.fields:
        name = f'"{f.name}"' if f.name == "countryCode" else f.name
        t = f.dataType.simpleString()
        default = "''" if t == "string" else f"CAST(0 AS {_duck_type(t)})"
        parts.append(f"CAST(coalesce({expr_alias}.{name}, {default}) AS {_duck_type(t)}) AS {name}")
    return ", ".join(parts)


def _duck_type(spark_type: str) -> str:
    return {"string": "VARCHAR", "int": "INTEGER", "bigint": "BIGINT", "double": "DOUBLE",
            "smallint": "SMALLINT"}[spark_type]


FILL_TARGET_DEFAULTS_SQL = f"""
WITH {MARKS_CTE_SQL}, d AS (SELECT s.* FROM visit_source s, m WHERE {UPDATED_PREDICATE_SQL} OR {CREATED_PREDICATE_SQL})
SELECT {filled_columns_sql('d')} FROM d
"""


def fill_target_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delta with NULLs replaced by the replica's defaults, filled after the lanes are chosen."""
    source, marks = _source_and_marks(spark, tables_dir)
    return fill_defaults(lanes.incremental_delta(source, marks, lane=None))


READ_VISIT_SOURCE_SQL = f"SELECT {', '.join(chr(34) + c + chr(34) for c in VISIT_COLUMNS)} FROM visit_source"


def read_visit_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The source visits with the declared 21-column schema; a missing column or other type fails."""
    return tables.visit_source(spark, tables_dir)


CONFORM_VISIT_SCHEMA_SQL = f"SELECT {', '.join(chr(34) + c + chr(34) for c in VISIT_COLUMNS)} FROM visit_changes"


def conform_visit_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed change rows mapped onto the replica's 21 columns, names, order and types."""
    return conform_schema(tables.visit_changes(spark, tables_dir), VISITS)


PARTITIONED_SOURCE_READ_SQL = READ_VISIT_SOURCE_SQL


#: A range for each month of the first half of 2025.
MONTHS = RangePartitioning("created_at", 1735689600, 1751328000, 6)


def partitioned_source_read(spark: SparkSession, tables_dir: str, ranges: RangePartitioning = MONTHS) -> DataFrame:
    """The source read in parallel ranges of a column: exactly the rows of a single read, NULLs and outliers included."""
    return range_read(spark, table_path(tables_dir, "visit_source"), VISIT_SCHEMA, ranges)


PREVIEW_SOURCE_SQL = "SELECT * FROM visit_source ORDER BY id LIMIT 10"


def preview_source(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Ten source rows, the first by id, for a quick repeatable look (a top-k, not a full sort)."""
    return preview(tables.visit_source(spark, tables_dir), n, ["id"])
