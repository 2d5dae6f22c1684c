"""A keyed table kept current by merges, stored as Parquet batches and resolved on read.

Parquet has no MERGE.  Instead each merge appends one batch holding only the rows that change the
table (new keys, newer versions, deletions as tombstones); unchanged keys are not written.  A read keeps,
per key, the row with the greatest ordering value, later batches winning ties, and drops tombstones.
Re-applying the same changes writes nothing, because nothing in them beats the current rows.  The
resolution is a per-key top-1 that Spark prunes inside each map task before its single shuffle; a merge
resolves only the keys it touches, picked out by a join with the written key set.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.sizing import written_side
from tidemark.session import list_dir

SEQ, BATCH, DELETED = "_seq", "batch", "_deleted"


class CurrentTable:
    def __init__(self, spark: SparkSession, location: str, key: str, columns: list[str]):
        self.spark, self.location, self.key, self.columns = spark, location.rstrip("/"), key, list(columns)

    def batches(self) -> list[str]:
        return [n for n in list_dir(self.spark, self.location) if n.startswith("batch=")]

    def _stored(self) -> DataFrame | None:
        if not self.batches():
            return None
        return self.spark.read.parquet(self.location)

    def _resolved_with_meta(self, keys: DataFrame | None = None) -> DataFrame | None:
        stored = self._stored()
        if stored is None:
            return None
        if keys is not None:
            touched = written_side(keys)
            stored = stored.join(touched, self.key, "left_semi")
        w = Window.partitionBy(self.key).orderBy(F.col(SEQ).desc_nulls_last(), F.col(BATCH).desc())
        return stored.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r")

    def read(self) -> DataFrame:
        """One row per live key."""
        top = self._resolved_with_meta()
        if top is None:
            raise FileNotFoundError(self.location)
        return top.filter(~F.col(DELETED)).select(*self.columns)

    def merge(self, changes: DataFrame, seq: str, deleted=None, ties_win: bool = True) -> int:
        """Apply ``changes`` (one row per key) as a new batch; return the number of rows written.

        A change is written when its key is unknown, its ``seq`` is greater than the current one, or
        (``ties_win``) equal with a different row.  ``deleted`` marks tombstones.
        """
        ch = changes.select(*self.columns, F.col(seq).cast("bigint").alias(SEQ),
                            (deleted if deleted is not None else F.lit(False)).alias(DELETED))
        current = self._resolved_with_meta(ch.select(self.key).distinct())
        if current is not None:
            cur = current.select(*[F.col(c).alias(f"_cur_{c}") for c in self.columns],
                                 F.col(SEQ).alias("_cur_seq"), F.col(DELETED).alias("_cur_del"))
            j = ch.join(cur, ch[self.key] == cur[f"_cur_{self.key}"], "left")
            same = reduce(lambda a, b: a & b,
                          [F.col(c).eqNullSafe(F.col(f"_cur_{c}")) for c in self.columns]
                          + [F.col(DELETED).eqNullSafe(F.col("_cur_del"))])
            newer = F.col(SEQ) > F.col("_cur_seq")
            tie = F.col(SEQ).eqNullSafe(F.col("_cur_seq")) & ~same if ties_win else F.lit(False)
            unknown = F.col(f"_cur_{self.key}").isNull()
            ch = j.filter(unknown | newer | tie).select(*self.columns, SEQ, DELETED)
        batch = len(self.batches())
        obs = Observation(f"merge_{batch}")
        ch.observe(obs, F.count(F.lit(1)).alias("n")).write.mode("errorifexists").parquet(
            f"{self.location}/{BATCH}={batch:06d}")
        return int(obs.get["n"])

    def append(self, rows: DataFrame, seq: str, deleted=None) -> None:
        """Write ``rows`` as a new batch without comparing them with the stored state.

        For callers that already keep the winning row per key (a stateful stream): a row that loses to
        a stored one is simply outranked when the table is read, and a replayed batch changes nothing.
        """
        batch = len(self.batches())
        (rows.select(*self.columns, F.col(seq).cast("bigint").alias(SEQ),
                     (deleted if deleted is not None else F.lit(False)).alias(DELETED))
         .write.mode("errorifexists").parquet(f"{self.location}/{BATCH}={batch:06d}"))

    def compact(self, new_location: str) -> "CurrentTable":
        """Fold every batch into one at ``new_location`` and return the table there.

        Each key keeps only its winning row.  Tombstones stay, so that a late change older than a
        delete still cannot bring the key back.  The old location is left untouched for readers that
        still use it.
        """
        top = self._resolved_with_meta()
        if top is None:
            raise FileNotFoundError(self.location)
        (top.select(*self.columns, SEQ, DELETED)
         .write.mode("errorifexists").parquet(f"{new_location.rstrip('/')}/{BATCH}=000000"))
        return CurrentTable(self.spark, new_location, self.key, self.columns)
