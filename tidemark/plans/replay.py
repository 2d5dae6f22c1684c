"""Replay the 30-minute sync over a week of changes without running it 336 times.

Each run sees the source as of its time and appends what its lanes select.  Run by run this is a loop of
Spark jobs; but because marks only grow, it has a closed form that Spark evaluates in a few set-based
steps:

* A *version* of a visit is the exported row or the row image of a change.  It is visible to the runs
  from the first run after its commit (``k0``) until a later change of the visit becomes visible.
* A version is considered only at ``k0``: if its cursor does not beat the marks then, it never will,
  since marks never fall; if it does, it is appended once and the marks rise past it.
* So the updated mark after run k is the running maximum of the updated cursors of versions first
  visible up to k; the created mark is the running maximum of the created cursors of the rows selected
  up to k, which depend only on the (already known) updated marks.

The per-run tables hold one row per run; all heavy work is grouped by visit or by run number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.sizing import written_side
from tidemark.operators.lanes import Marks

LONG_MIN = -(1 << 63)


def versions(source: DataFrame, changes: DataFrame, first_run_at: int, interval: int, runs: int) -> DataFrame:
    """(id, u, c, k0) of every version that at least one run sees, with k0 its first run."""
    src = (source.select("id", "updated_at", "created_at").dropDuplicates(["id"])
           .select("id", F.lit(LONG_MIN).alias("lsn"), F.lit("s").alias("op"),
                   F.col("updated_at").alias("u"), F.col("created_at").alias("c"), F.lit(1).cast("bigint").alias("k0")))
    # A change committed at or before run k is seen from run k on.
    k0 = F.greatest(F.lit(1).cast("bigint"),
                    F.ceil((F.col("commit_at") - F.lit(first_run_at - interval)) / F.lit(interval)).cast("bigint"))
    ch = (changes.dropDuplicates(["lsn"])
          .select("id", "lsn", "op", F.col("updated_at").alias("u"), F.col("created_at").alias("c"), k0.alias("k0")))
    every = src.unionByName(ch)
    nxt = F.lead("k0").over(Window.partitionBy("id").orderBy("lsn"))
    return (every.withColumn("_next", nxt)
            .filter((F.col("op") != "d") & (F.col("k0") <= runs)
                    & (F.col("_next").isNull() | (F.col("_next") > F.col("k0"))))
            .select("id", "u", "c", "k0"))


def _replay(source: DataFrame, changes: DataFrame, start: Marks, first_run_at: int, interval: int, runs: int
            ) -> DataFrame:
    """Per run k: marks before (wu_prev, wc_prev) and after (wu, wc), and the two lane counts."""
    spark = source.sparkSession
    v = written_side(versions(source, changes, first_run_at, interval, runs))
    wu0 = start.last_updated if start.last_updated is not None else LONG_MIN
    wc0 = start.last_created if start.last_created is not None else LONG_MIN
    ks = spark.range(1, runs + 1).select(F.col("id").alias("k0"))
    by_run = Window.orderBy("k0").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev = Window.orderBy("k0")
    # Updated marks: running maximum of updated cursors by first-visible run.
    m = v.groupBy("k0").agg(F.max("u").alias("_m"))
    wu = (ks.join(F.broadcast(m), "k0", "left")
          .withColumn("wu", F.greatest(F.lit(wu0), F.coalesce(F.max("_m").over(by_run), F.lit(wu0))))
          .withColumn("wu_prev", F.coalesce(F.lag("wu").over(prev), F.lit(wu0)))
          .select("k0", "wu", "wu_prev"))
    # Runs are a bounded table (one row each), so broadcasting them is safe.
    vu = v.join(F.broadcast(wu.select("k0", "wu_prev")), "k0")
    up = F.col("u").isNotNull() & (F.col("u") > F.col("wu_prev"))
    raised = F.when(F.col("u").isNull(), F.col("c")).when(up, F.coalesce(F.col("c"), F.lit(0)))
    cmax = vu.groupBy("k0").agg(F.max(raised).alias("_c"))
    marks = (wu.join(F.broadcast(cmax), "k0", "left")
             .withColumn("wc", F.greatest(F.lit(wc0), F.coalesce(F.max("_c").over(by_run), F.lit(wc0))))
             .withColumn("wc_prev", F.coalesce(F.lag("wc").over(prev), F.lit(wc0)))
             .select("k0", "wu", "wc", "wu_prev", "wc_prev"))
    vm = v.join(F.broadcast(marks.select("k0", "wu_prev", "wc_prev")), "k0")
    up = F.col("u").isNotNull() & (F.col("u") > F.col("wu_prev"))
    cr = F.col("u").isNull() & F.col("c").isNotNull() & (F.col("c") > F.col("wc_prev"))
    counts = vm.groupBy("k0").agg(F.count_if(up).alias("_up"), F.count_if(cr).alias("_cr"))
    return (marks.join(F.broadcast(counts), "k0", "left")
            .select("k0", "wu", "wc", F.coalesce("_up", F.lit(0)).cast("bigint").alias("updated_rows"),
                    F.coalesce("_cr", F.lit(0)).cast("bigint").alias("created_rows"))
            .withColumn("run_at", (F.lit(first_run_at - interval) + F.col("k0") * interval).cast("bigint")))


def replay_runs(source: DataFrame, changes: DataFrame, start: Marks, first_run_at: int, interval: int, runs: int
                ) -> DataFrame:
    """One row per run: run_at, updated_rows, created_rows, rows_after."""
    r = _replay(source, changes, start, first_run_at, interval, runs)
    total = F.sum(F.col("updated_rows") + F.col("created_rows")).over(
        Window.orderBy("k0").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return r.select("run_at", "updated_rows", "created_rows",
                    (F.lit(start.row_count) + total).cast("bigint").alias("rows_after"))


def replay_lag(source: DataFrame, changes: DataFrame, start: Marks, first_run_at: int, interval: int, runs: int
               ) -> DataFrame:
    """One row per run: the marks after it and how far the newer mark trails the run time (seconds)."""
    r = _replay(source, changes, start, first_run_at, interval, runs)
    newest = F.greatest(F.col("wu"), F.col("wc"))
    return r.select("run_at", F.col("wu").cast("bigint").alias("last_updated"),
                    F.col("wc").cast("bigint").alias("last_created"),
                    (F.col("run_at") - newest).cast("bigint").alias("lag_seconds"))
