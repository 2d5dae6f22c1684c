"""Where a table lies, as written on a command line: a Parquet path, or ``jdbc:...#table`` for a database table.

User and password of a database come from environment variables, so that they show in no process list.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.conform import conform_schema
from tidemark.operators.inspect import preview
from tidemark.plans.replica import JdbcReplica, ParquetReplica
from tidemark.sources.jdbc import Connection, even_ranges, jdbc_preview, jdbc_table_scan
from tidemark.sources.tables import read_declared
from tidemark.spec import TableSpec


def database_table(location: str, role: str) -> tuple[Connection, str] | None:
    """The connection and table of a database location; None for a path.

    For the role "source", the login is taken from ``SOURCE_DB_USER`` and ``SOURCE_DB_PASSWORD``.
    """
    if not location.startswith("jdbc:"):
        return None
    url, _, table = location.rpartition("#")
    if not url or not table:
        raise ValueError(f"{location} names no table; write it as jdbc:...#table")
    env = f"{role.upper()}_DB"
    return Connection(url, os.environ.get(f"{env}_DRIVER"), os.environ.get(f"{env}_USER"), os.environ.get(f"{env}_PASSWORD")), table


def source_at(spark: SparkSession, location: str, spec: TableSpec, ranges: int = 1) -> DataFrame:
    """The source table with the columns of ``spec``; a database table is read in so many parallel ranges."""
    remote = database_table(location, "source")
    if remote is None:
        return read_declared(spark, location, spec.schema)
    split = even_ranges(spark, *remote, spec.created, ranges) if ranges > 1 else None
    return conform_schema(jdbc_table_scan(spark, *remote, split), spec, case_sensitive=False)


def replica_at(spark: SparkSession, location: str, spec: TableSpec) -> ParquetReplica | JdbcReplica:
    remote = database_table(location, "replica")
    return JdbcReplica(spark, *remote) if remote else ParquetReplica(spark, location, schema=spec.schema)


def preview_at(spark: SparkSession, location: str, n: int = 10, order_by: str | None = None) -> DataFrame:
    """A few rows for a quick look; a database orders and cuts them itself."""
    remote = database_table(location, "source")
    return jdbc_preview(spark, *remote, n, order_by) if remote else preview(spark.read.parquet(location), n, [order_by] if order_by else None)
