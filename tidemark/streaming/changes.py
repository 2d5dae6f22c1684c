"""Streaming jobs over the landed change feed.

Extract files land in a folder; :func:`change_stream` reads them as a file stream with the declared
schema, oldest first.  Every job keeps a checkpoint (the progress record) in the shared work area, so a
restart resumes after the last committed micro-batch.

Sinks are append-only folders with one sub-folder per micro-batch.  A batch whose folder is already
complete is skipped when Spark replays it after a failure, and every sink is read through an
idempotent resolution (latest, smallest or greatest per key), so a replayed batch can never change a
result.  Stateful operators keep only what their result needs: one row per visit, or ranges of numbers.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.columns import fill_nulls
from tidemark.plans.current_table import CurrentTable
from tidemark.plans.locks import WriterLock
from tidemark.plans.replica import ParquetReplica
from tidemark.session import exists, list_dir
from tidemark.spec import CHANGE_SCHEMA, VISIT_COLUMNS, VISITS
from tidemark.streaming.seen import unseen_changes

EVERY_30_MINUTES = {"processingTime": "30 minutes"}
ALL_AVAILABLE = {"availableNow": True}


def change_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed extracts as a stream, read with the declared change schema (no inference)."""
    reader = spark.readStream.schema(CHANGE_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


class BatchSink:
    """An append-only folder of micro-batch outputs: ``batch=<id>/attempt=<n>`` per write.

    A replayed batch that already has a committed attempt is skipped; an attempt cut short by a failure
    is left alone and a new attempt is written beside it.  Readers see exactly one committed attempt
    per batch, so every micro-batch lands once.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.location = spark, location.rstrip("/")

    def batch_path(self, batch_id: int) -> str:
        return f"{self.location}/batch={batch_id:012d}"

    def _committed(self, batch_dir: str) -> str | None:
        for attempt in list_dir(self.spark, batch_dir):
            if exists(self.spark, f"{batch_dir}/{attempt}/_SUCCESS"):
                return f"{batch_dir}/{attempt}"
        return None

    def write(self, df: DataFrame, batch_id: int) -> None:
        path = self.batch_path(batch_id)
        if self._committed(path):
            return  # committed before a restart: writing it again would duplicate it
        attempts = list_dir(self.spark, path)
        df.write.mode("errorifexists").parquet(f"{path}/attempt={len(attempts)}")

    def committed_paths(self) -> list[str]:
        out = []
        for name in list_dir(self.spark, self.location):
            if name.startswith("batch="):
                done = self._committed(f"{self.location}/{name}")
                if done:
                    out.append(done)
        return out

    def read(self, schema) -> DataFrame:
        paths = self.committed_paths()
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)


def _start(df: DataFrame, name: str, checkpoint: str, trigger: dict, mode: str, handler) -> StreamingQuery:
    return (df.writeStream.queryName(name).outputMode(mode).option("checkpointLocation", checkpoint)
            .trigger(**trigger).foreachBatch(handler).start())


def microbatch_sync(stream: DataFrame, replica: ParquetReplica, checkpoint: str, trigger: dict = EVERY_30_MINUTES
                    ) -> StreamingQuery:
    """Append every inserted or updated row image to the replica, filled with its defaults.

    No cursor filter is applied: the checkpoint alone tracks progress, so late extracts are still
    appended.  Hard deletes append nothing.  A micro-batch that is replayed after a failure is not
    appended again.  The rows are part of the replica for every other job, and each append takes the
    writer lock, so the stream may run beside scheduled syncs.
    """
    spark, name = stream.sparkSession, f"microbatch_sync-{uuid.uuid4().hex[:8]}"
    rows = fill_nulls(stream.filter(F.col("op").isin("c", "u")), VISITS)

    def append(df: DataFrame, batch_id: int) -> None:
        # The id of a stream lasts as long as its checkpoint, and batches are counted within it.
        stream_id = next(q.id for q in spark.streams.active if q.name == name)
        with WriterLock(spark, f"{replica.work_dir('')}/locks"):
            replica.append(df, f"stream-{stream_id}-{batch_id}")

    return _start(rows, name, checkpoint, trigger, "append", append)


def _latest_struct():
    """Greatest lsn first; among deliveries of one lsn, the first extract (smallest extract_id)."""
    return F.max(F.struct(F.col("lsn"), (-F.col("extract_id")).alias("neg_extract"), F.col("op"),
                          *[F.col(f"`{c}`") for c in VISIT_COLUMNS if c != "id"]))


_VISIT_FIELDS = [c for c in VISIT_COLUMNS if c != "id"]


def current_state(stream: DataFrame, sink: BatchSink, checkpoint: str, trigger: dict = ALL_AVAILABLE
                  ) -> StreamingQuery:
    """Keep, per visit, the change with the greatest lsn seen so far (state: one row per visit).

    Ordering is by lsn, never by arrival, so a late-landing older change cannot replace a newer state.
    Each micro-batch emits the visits whose state changed.
    """
    agg = stream.groupBy("id").agg(_latest_struct().alias("_s")).select(
        "id", F.col("_s.lsn").alias("lsn"), (-F.col("_s.neg_extract")).alias("extract_id"), "_s.op",
        *[F.col(f"_s.`{c}`") for c in _VISIT_FIELDS])
    return _start(agg, "current_state", checkpoint, trigger, "update", lambda df, bid: sink.write(df, bid))


def read_current_state(sink: BatchSink) -> DataFrame:
    """Resolve the emitted states: per visit the greatest lsn; visits deleted last are absent."""
    schema = T.StructType([T.StructField("lsn", T.LongType()), T.StructField("extract_id", T.LongType()),
                           T.StructField("op", T.StringType())] + list(VISITS.schema.fields))
    top = sink.read(schema).groupBy("id").agg(_latest_struct().alias("_s"))
    return (top.filter(F.col("_s.op") != "d")
            .select(F.col("_s.lsn").alias("lsn"), "id", *[F.col(f"_s.`{c}`") for c in _VISIT_FIELDS]))


def _first(deliveries: DataFrame, extract: str = "extract_id", landed: str = "landed_at") -> DataFrame:
    """Per lsn, the smallest extract_id and the earliest landing."""
    return deliveries.groupBy("lsn").agg(
        F.min("op").alias("op"), F.min("id").alias("id"), F.min("commit_at").alias("commit_at"),
        F.min(extract).alias("first_extract_id"), F.min(landed).alias("first_landed_at"))


def first_deliveries(stream: DataFrame, sink: BatchSink, checkpoint: str, trigger: dict = ALL_AVAILABLE
                     ) -> StreamingQuery:
    """Per lsn, the first delivery: smallest extract_id and earliest landed_at.

    Each micro-batch stores the first deliveries of its own, and reading takes the first of those.  The stream
    itself remembers nothing, however long it runs.
    """
    rows = stream.select("lsn", "op", "id", "commit_at", "extract_id", "landed_at")
    return _start(rows, "first_deliveries", checkpoint, trigger, "append", lambda df, bid: sink.write(_first(df), bid))


FIRST_DELIVERY_DDL = ("lsn bigint, op string, id string, commit_at bigint, first_extract_id bigint, "
                      "first_landed_at timestamp")


def read_first_deliveries(sink: BatchSink) -> DataFrame:
    return _first(sink.read(T._parse_datatype_string(FIRST_DELIVERY_DDL)), "first_extract_id", "first_landed_at")


def late_changes(first: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """The side output of changes whose first landing came more than ``threshold_seconds`` late."""
    delay = (F.unix_seconds(F.col("first_landed_at")) - F.col("commit_at")).cast("bigint")
    return (first.select("lsn", "id", "commit_at", "first_landed_at", delay.alias("delay_seconds"))
            .filter(F.col("delay_seconds") > threshold_seconds))


def _window_counts(changes: DataFrame, seconds: int) -> DataFrame:
    start = F.floor(F.col("commit_at") / seconds) * seconds
    return (changes.groupBy("branch_id", start.cast("bigint").alias("window_start"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("changes"),
                 F.count_if(F.col("op") == "c").cast("bigint").alias("inserts"),
                 F.count_if(F.col("op") == "u").cast("bigint").alias("updates"),
                 F.count_if(F.col("op") == "d").cast("bigint").alias("deletes")))


def branch_windows(stream: DataFrame, sink: BatchSink, checkpoint: str, trigger: dict = ALL_AVAILABLE,
                   seconds: int = 1800) -> StreamingQuery:
    """Distinct changes per (branch, tumbling commit-time window), by operation, late arrivals included.

    Repeated deliveries are dropped by lsn first.  No watermark is set, because a change landing days late must
    still count in its own window; the stream remembers ranges of seen lsn values instead.  Each micro-batch
    stores what it adds to the windows.
    """
    changes = unseen_changes(stream, ["branch_id", "commit_at", "op"])
    return _start(changes, "branch_windows", checkpoint, trigger, "append",
                  lambda df, bid: sink.write(_window_counts(df, seconds), bid))


BRANCH_WINDOW_DDL = ("branch_id string, window_start bigint, changes bigint, inserts bigint, updates bigint, "
                     "deletes bigint")


def read_branch_windows(sink: BatchSink) -> DataFrame:
    """Each window's counts, added up over the micro-batches."""
    stored = sink.read(T._parse_datatype_string(BRANCH_WINDOW_DDL))
    return stored.groupBy("branch_id", "window_start").agg(
        *[F.sum(c).alias(c) for c in ("changes", "inserts", "updates", "deletes")])


def cdc_to_replica(stream: DataFrame, table: CurrentTable, checkpoint: str, trigger: dict = ALL_AVAILABLE
                   ) -> StreamingQuery:
    """Log-based capture: keep every committed change, hard deletes included, in a current table.

    The stream keeps the greatest-lsn change per visit as state and emits the visits whose state changed
    in each micro-batch; those rows are appended to the table as one batch (deletes as tombstones).
    Reading the table keeps each visit's greatest lsn, so a replayed batch or an older late change never
    wins.
    """
    agg = stream.groupBy("id").agg(_latest_struct().alias("_s")).select(
        "id", F.col("_s.lsn").alias("lsn"), "_s.op", *[F.col(f"_s.`{c}`") for c in _VISIT_FIELDS])
    agg = fill_nulls(agg, VISITS, keep=("lsn", "op"))

    def apply(df: DataFrame, _bid: int) -> None:
        table.append(df, seq="lsn", deleted=F.col("op") == "d")

    return _start(agg, "cdc_to_replica", checkpoint, trigger, "update", apply)
