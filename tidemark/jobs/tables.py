"""Readers for the tables of the visits domain, each with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import exists
from tidemark.sources.tables import read_table
from tidemark.spec import (APP_USERS, BRANCHES, CASHIERS, CHANGE_SCHEMA, LINES_SCHEMA, STORES, VISIT_COLUMNS,
                           VISIT_SCHEMA)


def visit_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "visit_source", VISIT_SCHEMA)


def visit_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The replica; empty while no run has created it."""
    if not exists(spark, f"{tables_dir}/visit_target.parquet"):
        return spark.createDataFrame([], VISIT_SCHEMA)
    return read_table(spark, tables_dir, "visit_target", VISIT_SCHEMA)


def visit_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "visit_changes", CHANGE_SCHEMA)


def branches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "branches", BRANCHES)


def stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stores", STORES)


def cashiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "cashiers", CASHIERS)


def app_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "app_users", APP_USERS)


def key_file_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "key_file_lines", LINES_SCHEMA)


def dim_file_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "dim_file_lines", LINES_SCHEMA)


VISIT_COLS_SQL = ", ".join(f'"{c}"' if c == "countryCode" else c for c in VISIT_COLUMNS)
