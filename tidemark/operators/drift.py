"""Compare the replica with its source: load status per key, column differences, reasons, samples.

Statuses, per key:

* ``missing``: in the source, not in the replica;
* ``extra``: in the replica, not in the source (hard deletes never reach an append-only replica);
* ``stale``: in both, but no current replica row (a row at the key's greatest ``updated`` cursor)
  equals the source row filled with the replica's defaults;
* ``ok``: in both with an equal current row.

Rows are compared by 128-bit digests of all their columns, so only keys, cursors and digests are shuffled.
:class:`Digests` goes down in levels: ranges of keys first, then the keys of ranges that differ, and whole
rows only where columns are asked for.  Where the replica agrees with its source, nothing is compared by key.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import fill_nulls
from tidemark.functions.sizing import written_side
from tidemark.operators.lanes import Marks
from tidemark.spec import TableSpec, VISITS

STATUSES = ["missing", "extra", "stale", "ok"]
#: Ranges of keys that are compared as a whole.
RANGES = 1 << 16


def filled_source(source: DataFrame, spec: TableSpec = VISITS) -> DataFrame:
    """The source as the replica would hold it: defaults filled, one row per key (copies are equal)."""
    return fill_nulls(source, spec).dropDuplicates(list(spec.key))


def _digested(rows: DataFrame, spec: TableSpec, *keep: str) -> DataFrame:
    """Each row as its key, a 128-bit digest of all columns, and the columns in ``keep``."""
    nulls = reduce(lambda a, b: a + b, [F.when(F.col(f"`{c}`").isNull(), F.lit(1 << i)).otherwise(0)
                                        for i, c in enumerate(spec.columns)])  # hashes pass over NULLs
    values = [F.col(f"`{c}`") for c in spec.columns]
    return rows.select(F.col(spec.key[0]), *keep, F.xxhash64(F.lit(1), nulls, *values).alias("_d1"),
                       F.xxhash64(F.lit(2), nulls, *values).alias("_d2"))


def source_digests(source: DataFrame, spec: TableSpec = VISITS) -> DataFrame:
    """Keys and digests of the source rows as the replica would hold them."""
    return _digested(fill_nulls(source, spec), spec).distinct()


def replica_digests(target: DataFrame, spec: TableSpec = VISITS) -> DataFrame:
    """Keys and digests of the replica's current rows.

    A rank cuts older versions inside the map tasks.  Copies go after it, when the rows of a key already lie together.
    """
    newest = Window.partitionBy(spec.key[0]).orderBy(F.col(spec.updated).desc_nulls_last())
    ranked = _digested(target, spec, spec.updated).withColumn("_rank", F.rank().over(newest))
    return ranked.filter("_rank = 1").drop("_rank", spec.updated).distinct()


def _status(source: DataFrame, current: DataFrame, key: str) -> DataFrame:
    """(key, status) from the digests of both sides."""
    s = source.select(key, F.struct("_d1", "_d2").alias("_s"))
    t = current.select(key, F.struct("_d1", "_d2").alias("_t"))
    status = (F.when(F.max(F.col("_t").isNotNull()) == F.lit(False), "missing")
              .when(F.max(F.col("_s").isNotNull()) == F.lit(False), "extra")
              .when(F.max(F.col("_s") == F.col("_t")), "ok").otherwise("stale"))
    return s.join(t, key, "full_outer").groupBy(key).agg(status.alias("status"))


def load_status(source: DataFrame, target: DataFrame, spec: TableSpec = VISITS) -> DataFrame:
    """(id, status) for every key of either side; status is one of :data:`STATUSES`."""
    return _status(source_digests(source, spec), replica_digests(target, spec), spec.key[0])


class Digests:
    """The digests of a source and its replica, written once and compared level by level.

    The first level has :data:`RANGES` ranges of hashed keys.  A range's digest is the sum of those of its rows,
    so it is combined inside the tasks, and two ranges agree if they hold the same rows in any order.
    """

    def __init__(self, source: DataFrame, target: DataFrame, spec: TableSpec = VISITS):
        self.key = spec.key[0]
        place = F.pmod(F.xxhash64(self.key), F.lit(RANGES)).alias("_range")
        self.source = written_side(source_digests(source, spec).select("*", place))
        self.current = written_side(replica_digests(target, spec).select("*", place))
        #: One row per range that holds keys: _range, its rows in the source, and whether both sides agree.
        self.ranges = written_side(self._compared_ranges())

    def _sums(self, side: DataFrame, name: str) -> DataFrame:
        halves = [half for d in ("_d1", "_d2") for half in (F.col(d).bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(d, 32))]
        return side.groupBy("_range").agg(F.struct(F.count(F.lit(1)), *[F.sum(half) for half in halves]).alias(name))

    def _compared_ranges(self) -> DataFrame:
        both = self._sums(self.source, "_s").join(self._sums(self.current, "_t"), "_range", "full_outer")
        rows = F.coalesce(F.col("_s").getField("col1"), F.lit(0)).alias("rows")
        return both.select("_range", rows, F.col("_s").eqNullSafe(F.col("_t")).alias("same"))

    def differences(self) -> DataFrame:
        """(key, status) of every key in the ranges that differ."""
        apart = F.broadcast(self.ranges.filter(~F.col("same")).select("_range"))  # at most RANGES numbers
        return _status(self.source.join(apart, "_range", "left_semi"), self.current.join(apart, "_range", "left_semi"), self.key)


def verify_load(source: DataFrame, target: DataFrame, spec: TableSpec = VISITS) -> DataFrame:
    """Keys with a problem: (id, status) with status missing, extra or stale."""
    return Digests(source, target, spec).differences().filter(F.col("status") != "ok")


def status_counts(status: DataFrame) -> DataFrame:
    """Number of keys per status, all four statuses always present."""
    spark = status.sparkSession
    all_statuses = spark.createDataFrame([(s,) for s in STATUSES], "status string")
    counts = status.groupBy("status").agg(F.count(F.lit(1)).alias("keys"))
    return (all_statuses.join(F.broadcast(counts), "status", "left")
            .select("status", F.coalesce(F.col("keys"), F.lit(0)).cast("bigint").alias("keys")))


def stale_column_diffs(source: DataFrame, target: DataFrame, spec: TableSpec = VISITS, keep: Sequence[str] = ()) -> DataFrame:
    """For stale keys, the columns whose source value differs from every current replica row.

    Whole rows are read of stale keys only.  ``keep`` names source columns to carry along, such as one to group by.
    """
    key, cols = spec.key[0], spec.columns
    stale = written_side(verify_load(source, target, spec).filter(F.col("status") == "stale").select(key))
    newest = Window.partitionBy(key).orderBy(F.col(spec.updated).desc_nulls_last())
    current = (target.select(*cols).join(stale, key, "left_semi").withColumn("_rank", F.rank().over(newest)).filter("_rank = 1")
               .select(F.col(key), F.struct(*cols).alias("_t")))
    rows = filled_source(source.join(stale, key, "left_semi"), spec).select(F.col(key), F.struct(*cols).alias("_s"))
    differs = F.array(*[F.min(~F.col(f"_t.`{c}`").eqNullSafe(F.col(f"_s.`{c}`"))) for c in cols])
    names = F.array_compact(F.array(*[F.when(F.col("_differs")[i], F.lit(c)) for i, c in enumerate(cols)]))
    found = rows.join(current, key).groupBy(key).agg(differs.alias("_differs"), *[F.first(f"_s.`{c}`").alias(c) for c in keep])
    return found.select(key, *keep, F.explode(names).alias("column_name"))


def missing_reasons(source: DataFrame, target: DataFrame, marks: Marks, spec: TableSpec = VISITS) -> DataFrame:
    """Why each source key absent from the replica was never copied, by the lane rules."""
    key = spec.key[0]
    u, c = F.col(spec.updated), F.col(spec.created)
    wu, wc = marks.last_updated, marks.last_created
    absent = (source.dropDuplicates([key])
              .join(target.select(key).distinct(), key, "left_anti"))
    pending_u = u > F.lit(wu) if wu is not None else F.lit(True)
    pending_c = c > F.lit(wc) if wc is not None else F.lit(True)
    reason = (F.when(u.isNull() & c.isNull(), F.lit("no_cursor"))
              .when(u.isNotNull() & pending_u, F.lit("pending_updated"))
              .when(u.isNotNull(), F.lit("late_updated"))
              .when(pending_c, F.lit("pending_created"))
              .otherwise(F.lit("late_created")))
    return absent.select(key, reason.alias("reason"))


def sample_predicate(key_col: str, fraction: float, salt: int = 0):
    """A repeatable hash sample of keys: the same keys are kept on both sides of a comparison."""
    buckets = 1 << 20
    h = F.pmod(F.xxhash64(F.lit(salt), F.col(key_col)), F.lit(buckets))
    return h < F.lit(int(round(fraction * buckets)))


def estimate_drift_rate(source: DataFrame, target: DataFrame, min_sample: int = 10000, spec: TableSpec = VISITS
                        ) -> DataFrame:
    """Missing and stale shares estimated from a hash sample of at least ``min_sample`` source keys."""
    key = spec.key[0]
    # Size the sample from a HyperLogLog estimate (one partial aggregate); the sample itself is counted
    # exactly, and widened until it holds enough keys or every key.
    n = source.agg(F.approx_count_distinct(key, 0.02).alias("n")).first()["n"]
    fraction = 1.0 if n <= min_sample else min(1.0, 1.25 * min_sample / n)
    while True:
        pred = sample_predicate(key, fraction) if fraction < 1.0 else F.lit(True)
        s, t = source.filter(pred), target.filter(pred)
        sampled = s.select(key).distinct().count()
        if sampled >= min_sample or fraction >= 1.0:
            break
        fraction = min(1.0, fraction * 1.5)
    st = load_status(s, t, spec)
    agg = st.agg(
        F.count_if(F.col("status") == "missing").alias("_m"),
        F.count_if(F.col("status") == "stale").alias("_s"))
    return agg.select(
        F.lit(sampled).cast("bigint").alias("sampled_ids"),
        (F.col("_m") / F.lit(max(sampled, 1))).cast("double").alias("missing_share"),
        (F.col("_s") / F.lit(max(sampled, 1))).cast("double").alias("stale_share"))
