"""Follow a changing source table as a stream, without a change feed.

The source is kept as whole versions, each published in one step: its files lie under ``data``, and an entry
in ``log`` makes it visible.  The log is what the stream reads, one version at a time and in order.  Of the
first version every row is delivered, of later ones what a sync would copy: rows whose cursors lie above the
marks of all rows delivered before.  The marks come from the delivered rows themselves and each version is
delivered in one commit named after it, so a restart at any moment neither loses nor repeats a row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.lanes import Marks, delta_predicate
from tidemark.plans.replica import ParquetReplica
from tidemark.session import list_dir
from tidemark.sources.tables import read_declared
from tidemark.spec import TableSpec, VISITS
from tidemark.streaming.changes import EVERY_30_MINUTES

LOG_DDL = "version int, files string"


@dataclass
class VersionedTable:
    """A table whose every state is kept as a version, counted from 0."""

    spark: SparkSession
    location: str
    spec: TableSpec = VISITS

    @property
    def log(self) -> str:
        return f"{self.location}/log"

    def versions(self) -> DataFrame:
        """version and the folder of its files."""
        if not list_dir(self.spark, self.log):
            return self.spark.createDataFrame([], LOG_DDL)
        return self.spark.read.schema(LOG_DDL).json(self.log)

    def publish(self, rows: DataFrame) -> int:
        """Make ``rows`` the table's next version.  One writer at a time."""
        version = self.versions().count()
        files = f"{self.location}/data/{version:09d}"
        # What a failed attempt left there was never visible.
        rows.select(*self.spec.columns).write.mode("overwrite").parquet(files)
        self.spark.createDataFrame([(version, files)], LOG_DDL).coalesce(1).write.mode("append").json(self.log)
        return version

    def read(self, files: str) -> DataFrame:
        return read_declared(self.spark, files, self.spec.schema)


def delivered_schema(spec: TableSpec = VISITS) -> T.StructType:
    return T.StructType([T.StructField("source_version", T.IntegerType()), *spec.schema.fields])


class Delivery:
    """Copies each version's new rows into ``sink``, once."""

    def __init__(self, table: VersionedTable, sink: ParquetReplica):
        self.table, self.sink, self.spec = table, sink, table.spec
        self.marks: Marks | None = None

    def _delivered(self) -> set[int]:
        return {int(n.split(".")[0].removeprefix("version-")) for n in self.sink.committed()[1]}

    def _read_marks(self) -> Marks:
        """The greatest cursors delivered so far, 0 before any."""
        rows = self.sink.read()
        top = rows.agg(F.max(self.spec.updated), F.max(self.spec.created)).first() if rows is not None else (None, None)
        return Marks(top[0] or 0, top[1] or 0, 0)

    def deliver(self, version: int, files: str) -> None:
        rows = self.table.read(files)
        if version:
            # The process that delivered the version before still knows its marks; a new one asks the sink.
            self.marks = self.marks or self._read_marks()
            rows = rows.filter(delta_predicate(self.marks, self.spec))
        before, top = self.marks or Marks(0, 0, 0), Observation(f"version {version}")
        self.marks = None  # until the commit below has gone through
        told = rows.observe(top, F.max(self.spec.updated).alias("updated"), F.max(self.spec.created).alias("created"))
        self.sink.append(told.withColumn("source_version", F.lit(version)), f"version-{version:09d}")
        self.marks = Marks(max(before.last_updated, top.get["updated"] or 0), max(before.last_created, top.get["created"] or 0), 0)

    def up_to(self, newest: int) -> None:
        """Deliver every version up to ``newest`` that isn't there yet, in order."""
        done = self._delivered()
        for row in self.table.versions().filter(F.col("version") <= newest).orderBy("version").collect():
            if row["version"] not in done:
                self.deliver(row["version"], row["files"])


def follow_table(table: VersionedTable, sink: ParquetReplica, checkpoint: str, trigger: dict = EVERY_30_MINUTES) -> StreamingQuery:
    """Deliver each new version's new and edited rows, unchanged but for ``source_version``, to ``sink``.

    The checkpoint keeps the stream's position in the log.  Log entries that arrive together, late or again
    change nothing, since the versions are delivered by number.
    """
    delivery = Delivery(table, sink)

    def handle(entries: DataFrame, _batch: int) -> None:
        newest = entries.agg(F.max("version")).first()[0]
        if newest is not None:
            delivery.up_to(newest)

    stream = table.spark.readStream.schema(LOG_DDL).json(table.log)
    return stream.writeStream.option("checkpointLocation", checkpoint).trigger(**trigger).foreachBatch(handle).start()
