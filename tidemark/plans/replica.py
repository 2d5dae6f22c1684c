"""The replica a sync writes to: a committed Parquet table, or a database table.

A :class:`ParquetReplica` keeps every write in a folder of its own under ``data``.  A write becomes part
of the table when an empty marker named after it appears under ``commits``, so readers see all of a write
or nothing.  Markers stand in generations; a rewrite opens the next one, and readers follow the newest,
which switches all of them at once.  The replica may start from existing read-only files
(``seed_paths``), which count until the first rewrite.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidemark.operators.lanes import Marks, read_marks
from tidemark.plans.locks import WriterLock
from tidemark.session import list_dir, write_marker
from tidemark.sources.jdbc import Connection, jdbc_append, jdbc_query_scan, jdbc_table_scan, marks_query, table_exists
from tidemark.sources.tables import read_declared
from tidemark.spec import VISIT_SCHEMA


@dataclass
class ParquetReplica:
    spark: SparkSession
    location: str
    seed_paths: tuple[str, ...] = ()
    schema: T.StructType = VISIT_SCHEMA

    def committed(self) -> tuple[int, list[str]]:
        """The current generation and the names of its writes."""
        for generation in reversed(list_dir(self.spark, f"{self.location}/commits")):
            if names := list_dir(self.spark, f"{self.location}/commits/{generation}"):
                return int(generation), [n for n in names if not n.startswith((".", "_"))]
        return 0, []

    def version(self) -> tuple[int, int]:
        """Changes with every write: the generation and its number of writes."""
        generation, names = self.committed()
        return generation, len(names)

    def read(self) -> DataFrame | None:
        """All rows committed so far; ``None`` when the replica does not exist yet."""
        generation, names = self.committed()
        parts = [read_declared(self.spark, p, self.schema) for p in self.seed_paths] if generation == 0 else []
        if names:
            parts.append(self.spark.read.schema(self.schema).parquet(*[self.data_path(n) for n in names]))
        if not parts:
            return None
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out

    def marks(self, spec) -> Marks:
        """The sync marks, from one aggregate over the stored files (an absent replica is empty)."""
        return read_marks(self.read(), spec)

    def data_path(self, name: str) -> str:
        return f"{self.location}/data/{name}"

    def work_dir(self, state_dir: str) -> str:
        """The folder of staged data, done markers and writer locks.

        It is the table's own: appending a staged delta then copies nothing, and writers meet at one lock and
        one record of finished runs whatever state folder they use.
        """
        return self.location

    def append_staged(self, name: str, state_dir: str) -> None:
        """Make a finished write part of the table; doing so again changes nothing."""
        write_marker(self.spark, f"{self.location}/commits/{self.committed()[0]:06d}/{name}")

    def append(self, df: DataFrame, batch: str | None = None) -> None:
        """Append rows in one commit.  A named batch that was committed before is skipped."""
        batch = batch or f"rows-{uuid.uuid4().hex}"
        if any(n.rpartition(".")[0] == batch for n in self.committed()[1]):
            return
        name = f"{batch}.{uuid.uuid4().hex[:8]}"  # an attempt that a failure cut short keeps its own folder
        self._write(df, name)
        self.append_staged(name, "")

    def replace(self, df: DataFrame, lock: WriterLock) -> None:
        """Put ``df`` in the place of all rows: readers see the old rows or the new ones, never a mix.

        The caller holds the writer lock, so that no append falls between reading the old rows and this.
        """
        name = f"whole-{uuid.uuid4().hex}"
        generation = self.committed()[0] + 1
        self._write(df, name)
        lock.check()
        write_marker(self.spark, f"{self.location}/commits/{generation:06d}/{name}")

    def _write(self, df: DataFrame, name: str) -> None:
        df.select(*[f"`{f.name}`" for f in self.schema.fields]).write.mode("errorifexists").parquet(self.data_path(name))


@dataclass
class JdbcReplica:
    """A replica kept in a database table, appended to in JDBC batches without a transaction."""

    spark: SparkSession
    conn: Connection
    table: str
    batch_size: int = 5000
    isolation: str = "NONE"
    create_column_types: str | None = None
    options: dict = field(default_factory=dict)

    def read(self) -> DataFrame | None:
        """The table's rows, or ``None`` while the database lists no such table; read errors propagate."""
        return jdbc_table_scan(self.spark, self.conn, self.table) if table_exists(self.spark, self.conn, self.table) else None

    def marks(self, spec) -> Marks:
        """The sync marks, computed inside the database; an absent table is an empty replica."""
        if not table_exists(self.spark, self.conn, self.table):
            return Marks(None, None, 0)
        row = jdbc_query_scan(self.spark, self.conn, marks_query(self.table, spec.created, spec.updated)).first()
        return Marks(row["last_updated"], row["last_created"], int(row["row_count"] or 0))

    def version(self) -> None:
        """Unknown: others may write to the table, so its marks are always asked for."""

    def work_dir(self, state_dir: str) -> str:
        return state_dir

    def append_staged(self, name: str, state_dir: str) -> None:
        """Copy staged rows into the table; after a failure part way, doing so again repeats some of them."""
        self.append(self.spark.read.parquet(f"{state_dir}/data/{name}"))

    def append(self, df: DataFrame) -> None:
        jdbc_append(df, self.conn, self.table, self.batch_size, self.isolation,
                    create_column_types=self.create_column_types)
