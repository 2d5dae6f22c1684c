"""JDBC sources and sinks.

A :class:`Connection` holds a URL, driver class and credentials.  Reads can be split into parallel
ranges of a numeric column (Spark issues one query per range, the first range also taking NULLs);
aggregates and previews that should run inside the database go through :func:`jdbc_query_scan`, since
the plain JDBC source pushes down filters and column lists but not aggregates or limits.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Connection:
    url: str
    driver: str | None = None  # only needed where the driver's jar doesn't register itself
    user: str | None = None
    password: str | None = None
    properties: dict = field(default_factory=dict)

    def options(self) -> dict[str, str]:
        opts = {"url": self.url}
        if self.driver:
            opts["driver"] = self.driver
        if self.user is not None:
            opts["user"] = self.user
        if self.password is not None:
            opts["password"] = self.password
        opts.update({k: str(v) for k, v in self.properties.items()})
        return opts


@dataclass(frozen=True)
class RangePartitioning:
    """Read ``num_partitions`` ranges of ``column`` between ``lower`` and ``upper`` in parallel.

    The bounds only decide the stride; rows outside them (and NULLs) are still read by the first and
    last ranges, so the result is always the whole table.
    """

    column: str
    lower: int
    upper: int
    num_partitions: int

    def options(self) -> dict[str, str]:
        return {"partitionColumn": self.column, "lowerBound": str(self.lower),
                "upperBound": str(self.upper), "numPartitions": str(self.num_partitions)}


def scan_options(conn: Connection, partitioning: RangePartitioning | None = None, fetch_size: int = 10000,
                 **extra) -> dict[str, str]:
    opts = conn.options()
    opts["fetchsize"] = str(fetch_size)
    if partitioning is not None:
        opts.update(partitioning.options())
    opts.update({k: str(v) for k, v in extra.items()})
    return opts


def jdbc_table_scan(spark: SparkSession, conn: Connection, table: str,
                    partitioning: RangePartitioning | None = None, fetch_size: int = 10000,
                    schema_ddl: str | None = None) -> DataFrame:
    """Read a whole table (bare or schema-qualified name), optionally as parallel ranges.

    Filters and column selections applied to the result are sent to the database as a WHERE clause
    and a column list of every range query.
    """
    reader = spark.read.format("jdbc").options(**scan_options(conn, partitioning, fetch_size, dbtable=table))
    if schema_ddl:
        reader = reader.option("customSchema", schema_ddl)
    return reader.load()


def jdbc_query_scan(spark: SparkSession, conn: Connection, sql: str, fetch_size: int = 10000) -> DataFrame:
    """Run ``sql`` inside the database and read its result (used for marks and previews)."""
    return spark.read.format("jdbc").options(**scan_options(conn, None, fetch_size, query=sql)).load()


def stored_name(conn: Connection, table: str) -> tuple[str | None, str]:
    """Schema and name under which the database lists ``table``: quoted parts as written, others in its own case."""
    kind = conn.url.split(":")[1].lower()
    fold = {"postgresql": str.lower, "redshift": str.lower, "oracle": str.upper, "db2": str.upper, "snowflake": str.upper,
            "h2": str.upper, "derby": str.upper}.get(kind, str)
    parts = [p[1:-1].replace('""', '"') if p.startswith('"') else fold(p) for p in re.findall(r'"(?:[^"]|"")*"|[^."]+', table)]
    return (parts[-2] if len(parts) > 1 else None), parts[-1]


def table_exists(spark: SparkSession, conn: Connection, table: str) -> bool:
    """Whether the database's own list has the table, given by name or as schema.name."""
    schema, name = stored_name(conn, table)
    where = " AND ".join(f"{column} = '{value.replace(chr(39), chr(39) * 2)}'"
                         for column, value in (("table_name", name), ("table_schema", schema)) if value)
    return jdbc_query_scan(spark, conn, f"SELECT count(*) AS n FROM information_schema.tables WHERE {where}").first()["n"] > 0


def preview_query(conn: Connection, table: str, n: int, order_by: str | None = None) -> str:
    """SQL for the first ``n`` rows, ordered and cut inside the database."""
    kind, order = conn.url.split(":")[1].lower(), f' ORDER BY "{order_by}"' if order_by else ""
    if kind in ("mysql", "mariadb"):
        order = order.replace('"', "`")
    if kind == "sqlserver":
        return f"SELECT TOP {n} * FROM {table}{order}"
    limit = f"FETCH FIRST {n} ROWS ONLY" if kind in ("oracle", "db2", "derby") else f"LIMIT {n}"
    return f"SELECT * FROM {table}{order} {limit}"


def jdbc_preview(spark: SparkSession, conn: Connection, table: str, n: int = 10, order_by: str | None = None) -> DataFrame:
    """``n`` rows of a remote table; with ``order_by`` the same ones each time.  The database sends no others."""
    return jdbc_query_scan(spark, conn, preview_query(conn, table, n, order_by))


def even_ranges(spark: SparkSession, conn: Connection, table: str, column: str, n: int) -> RangePartitioning | None:
    """``n`` ranges between the smallest and greatest value, asked from the database; None for a column without values."""
    row = jdbc_query_scan(spark, conn, f'SELECT MIN("{column}") AS "low", MAX("{column}") AS "high" FROM {table}').first()
    return None if row["low"] is None else RangePartitioning(column, int(row["low"]), int(row["high"]) + 1, n)


def jdbc_append(df: DataFrame, conn: Connection, table: str, batch_size: int = 5000,
                isolation: str = "NONE", num_partitions: int | None = None,
                create_column_types: str | None = None) -> None:
    """Append ``df`` to ``table`` in batches of ``batch_size`` rows; creates the table if absent."""
    opts = conn.options()
    opts.update({"dbtable": table, "batchsize": str(batch_size), "isolationLevel": isolation})
    if num_partitions:
        opts["numPartitions"] = str(num_partitions)
    if create_column_types:
        opts["createTableColumnTypes"] = create_column_types
    df.write.format("jdbc").options(**opts).mode("append").save()


def marks_query(table: str, created: str, updated: str) -> str:
    """SQL that computes the sync marks inside the database (one row)."""
    return (f'SELECT MAX("{updated}") AS "last_updated", MAX("{created}") AS "last_created", '
            f'COUNT(*) AS "row_count" FROM {table}')
