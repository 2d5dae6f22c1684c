"""Parquet tables read with their declared schema.

Nothing is inferred: the declared columns are checked against the files' own schema first, so a
missing column or a changed type fails the job instead of silently turning into NULLs.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sources.jdbc import RangePartitioning
from tidemark.spec import TableSpec


class SchemaMismatch(ValueError):
    """The stored table does not have the declared columns and types."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def check_schema(found: T.StructType, declared: T.StructType, table: str) -> None:
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for f in declared.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(f"{f.name} is {have[f.name].simpleString()}, declared {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))


def _file_schemas(spark: SparkSession, files: list[str]) -> dict[str, str]:
    """One file for each different schema among the files, by the schema's text.  Only footers are read."""
    parquet, hadoop = spark._jvm.org.apache.parquet.hadoop, spark._jvm.org.apache.hadoop.fs
    conf = spark.sparkContext._jsc.hadoopConfiguration()

    def schema_of(file: str) -> str:
        reader = parquet.ParquetFileReader.open(parquet.util.HadoopInputFile.fromPath(hadoop.Path(spark._jvm.java.net.URI(file)), conf))
        try:
            return reader.getFileMetaData().getSchema().toString()
        finally:
            reader.close()

    with ThreadPoolExecutor(16) as pool:
        return dict(zip(pool.map(schema_of, files), files))


def read_declared(spark: SparkSession, path: str, schema: T.StructType, table: str | None = None) -> DataFrame:
    """Read Parquet at ``path`` with exactly the columns, order and types of ``schema``.

    Every file is checked, since Spark reads a column that a file lacks as NULL.
    """
    found = spark.read.parquet(path)
    check_schema(found.schema, schema, table or path)
    files = found.inputFiles()
    if len(files) > 1:
        for file in _file_schemas(spark, files).values():
            check_schema(spark.read.parquet(file).schema, schema, file)
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, tables_dir: str, name: str, spec: TableSpec | T.StructType | None = None
               ) -> DataFrame:
    """Read table ``name`` from ``tables_dir``; with a spec or schema, enforce it."""
    path = table_path(tables_dir, name)
    if spec is None:
        return spark.read.parquet(path)
    schema = spec.schema if isinstance(spec, TableSpec) else spec
    return read_declared(spark, path, schema, name)


def range_predicates(ranges: RangePartitioning) -> list[Column]:
    """One predicate per range.  The first range also takes NULL and what lies below the bounds, the last what lies above."""
    column, n = F.col(f"`{ranges.column}`"), ranges.num_partitions
    cuts = sorted({ranges.lower + (ranges.upper - ranges.lower) * i // n for i in range(1, n)} - {ranges.lower})
    if not cuts:
        return [F.lit(True)]
    between = [(column >= a) & (column < b) for a, b in zip(cuts, cuts[1:])]
    return [column.isNull() | (column < cuts[0]), *between, column >= cuts[-1]]


def range_read(spark: SparkSession, path: str, schema: T.StructType, ranges: RangePartitioning) -> DataFrame:
    """Read a Parquet table in parallel ranges of a numeric column: exactly the rows of a single read.

    Each range is a scan of its own whose predicate reaches the files, so it passes over row groups outside it
    and decodes the rest in columnar batches.  This pays for tables that are about ordered by the column.
    """
    rows = read_declared(spark, path, schema)
    return reduce(DataFrame.unionAll, [rows.filter(p) for p in range_predicates(ranges)])
