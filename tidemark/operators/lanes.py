"""High-water marks and the two lanes of an incremental sync.

The replica's marks are ``Wu = max(updated_at)`` and ``Wc = max(created_at)`` over all of its rows.  The
next sync copies two disjoint lanes of the source:

* *updated*: ``updated_at`` is non-NULL and strictly greater than ``Wu``;
* *created*: ``updated_at`` is NULL and ``created_at`` is non-NULL and strictly greater than ``Wc``.

A NULL mark (empty replica) selects every row in its lane.  Marks are applied as literals, so the
predicate reaches the source scan (Parquet row-group statistics, or a WHERE clause over JDBC).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.spec import TableSpec, VISITS


@dataclass(frozen=True)
class Marks:
    last_updated: int | None
    last_created: int | None
    row_count: int

    @property
    def empty(self) -> bool:
        return self.row_count == 0

    def lowered(self, lookback: int) -> "Marks":
        """Both marks moved back by ``lookback`` (cursor units), to catch late commits again."""
        lu = None if self.last_updated is None else self.last_updated - lookback
        lc = None if self.last_created is None else self.last_created - lookback
        return Marks(lu, lc, self.row_count)


def high_water_marks(target: DataFrame, spec: TableSpec = VISITS) -> DataFrame:
    """One row: the two maxima, taken independently, and the 64-bit row count of the replica."""
    return target.agg(
        F.max(spec.updated).cast("bigint").alias("last_updated"),
        F.max(spec.created).cast("bigint").alias("last_created"),
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
    )


def read_marks(target: DataFrame | None, spec: TableSpec = VISITS) -> Marks:
    """Collect the marks (a single aggregate row).  ``None`` means an absent replica, i.e. empty."""
    if target is None:
        return Marks(None, None, 0)
    row = high_water_marks(target, spec).first()
    return Marks(row["last_updated"], row["last_created"], int(row["row_count"] or 0))


def updated_predicate(marks: Marks, spec: TableSpec = VISITS) -> Column:
    if marks.last_updated is None:
        return F.lit(True)
    u = F.col(spec.updated)
    return u.isNotNull() & (u > F.lit(marks.last_updated))


def created_predicate(marks: Marks, spec: TableSpec = VISITS) -> Column:
    if marks.last_created is None:
        return F.lit(True)
    u, c = F.col(spec.updated), F.col(spec.created)
    return u.isNull() & c.isNotNull() & (c > F.lit(marks.last_created))


def updated_rows(source: DataFrame, marks: Marks, spec: TableSpec = VISITS) -> DataFrame:
    """Source rows edited after the replica's ``updated_at`` mark."""
    return source.filter(updated_predicate(marks, spec))


def created_rows(source: DataFrame, marks: Marks, spec: TableSpec = VISITS) -> DataFrame:
    """Never-edited source rows created after the replica's ``created_at`` mark."""
    return source.filter(created_predicate(marks, spec))


def delta_predicate(marks: Marks, spec: TableSpec = VISITS) -> Column:
    """The OR of both lanes: one predicate, one scan of the source."""
    return updated_predicate(marks, spec) | created_predicate(marks, spec)


def incremental_delta(source: DataFrame, marks: Marks, spec: TableSpec = VISITS, lane: str | None = "lane",
                      lookback: int = 0) -> DataFrame:
    """Both lanes in one pass; each row once, tagged with its lane (the updated lane wins an overlap).

    ``lookback`` lowers both marks first, so rows committed late within it are selected again; the
    copies this appends are collapsed by :func:`tidemark.operators.versions.collapse_replays`.
    """
    if lookback:
        marks = marks.lowered(lookback)
    up = updated_predicate(marks, spec)
    out = source.filter(up | created_predicate(marks, spec))
    if lane:
        out = out.withColumn(lane, F.when(up, F.lit("updated")).otherwise(F.lit("created")))
    return out


def change_counts(source: DataFrame, marks: Marks, spec: TableSpec = VISITS) -> DataFrame:
    """One row: source rows in total and in each lane, computed in a single scan."""
    up = updated_predicate(marks, spec)
    cp = created_predicate(marks, spec)
    return source.agg(
        F.count(F.lit(1)).cast("bigint").alias("total"),
        F.count_if(up).cast("bigint").alias("updated"),
        F.count_if(~up & cp).cast("bigint").alias("created"),
    )
