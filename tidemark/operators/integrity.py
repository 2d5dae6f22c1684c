"""Constraint checks and cascading deletes.

Parquet tables enforce no key, NOT NULL or foreign key, so the rules of the operational schema become
queries that find the rows those constraints would reject, and a delete that follows the cascading
foreign keys table by table.  Parents are dimension tables: Spark broadcasts them when its size
estimate says they are small and otherwise falls back to a shuffle join.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.sizing import written_side
from tidemark.spec import TableSpec


@dataclass(frozen=True)
class Table:
    """A named table and its description."""

    name: str
    df: DataFrame
    spec: TableSpec


@dataclass(frozen=True)
class Relationship:
    child: str
    column: str
    parent: str
    parent_key: str = "id"


def relationships(tables: dict[str, Table], parent_names: dict[str, str] | None = None) -> list[Relationship]:
    """All foreign keys among ``tables``; ``parent_names`` maps a spec's parent name to a table name."""
    parent_names = parent_names or {}
    out = []
    for t in tables.values():
        for fk in t.spec.foreign_keys:
            parent = parent_names.get(fk.parent, fk.parent)
            if parent in tables:
                out.append(Relationship(t.name, fk.column, parent, fk.parent_key))
    return out


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def null_columns(df: DataFrame, columns: list[str]):
    """An array of the names of ``columns`` that are NULL on the row (empty array if none)."""
    return F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]))


def not_null_violations(tables: list[Table], required: dict[str, list[str]] | None = None) -> DataFrame:
    """(table_name, id, column_name) for every required column that is NULL on some row; '' is a value."""
    frames = []
    for t in tables:
        cols = list((required or {}).get(t.name, t.spec.required))
        key = t.spec.key[0]
        frames.append(
            t.df.select(F.col(key).alias("id"), F.explode(null_columns(t.df, cols)).alias("column_name"))
            .select(F.lit(t.name).alias("table_name"), "id", "column_name"))
    return _union(frames).distinct()


def orphan_values(child: DataFrame, column: str, parent: DataFrame, parent_key: str = "id") -> DataFrame:
    """Distinct non-NULL values of ``child.column`` that name no parent key (one column, ``_orphan``).

    Both sides are reduced to distinct keys first, with map-side combining, so a value carried by a
    third of the child rows (a walk-in account, a busy branch) costs one row per task, not a hot task.
    """
    values = child.select(F.col(column).alias("_orphan")).filter(F.col("_orphan").isNotNull()).distinct()
    keys = parent.select(F.col(parent_key).alias("_parent_key")).distinct()
    return values.join(keys, F.col("_orphan") == F.col("_parent_key"), "left_anti")


def bad_references(tables: dict[str, Table], rels: list[Relationship]) -> DataFrame:
    """(_table, _column, _value): every non-NULL foreign-key value that names no parent key.

    One small table for all relationships, found on distinct keys only.
    """
    sets = [orphan_values(tables[r.child].df, r.column, tables[r.parent].df, r.parent_key)
            .select(F.lit(r.child).alias("_table"), F.lit(r.column).alias("_column"), F.col("_orphan").alias("_value"))
            for r in rels]
    return _union(sets)


def _stacked(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """(id, column_name, value) for each listed reference column of each row."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                      for c in columns])
    return df.select(F.col(key).alias("id"), F.inline(pairs))


def fk_orphans(tables: dict[str, Table], rels: list[Relationship]) -> DataFrame:
    """(table_name, id, column_name, value) of child rows whose non-NULL key matches no parent key.

    Matching is exact (case, white space and Unicode count), so '' is an orphan.  The bad values of all
    relationships are found on distinct keys and gathered in one written table; while its file is
    small, Spark broadcasts it, and each child is scanned once without a shuffle.
    """
    bad = written_side(bad_references(tables, rels))
    frames = []
    for child_name in dict.fromkeys(r.child for r in rels):
        child = tables[child_name]
        cols = [r.column for r in rels if r.child == child_name]
        stacked = _stacked(child.df, child.spec.key[0], cols)
        on = ((F.lit(child_name) == F.col("_table")) & (F.col("column_name") == F.col("_column"))
              & (F.col("value") == F.col("_value")))
        frames.append(stacked.join(bad, on, "left_semi")
                      .select(F.lit(child_name).alias("table_name"), "id", "column_name", "value"))
    return _union(frames).distinct()


def pk_duplicates(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Keys found on more than one row, with their row count (a map-side combining aggregate)."""
    return (df.groupBy(*spec.key).agg(F.count(F.lit(1)).cast("bigint").alias("copies"))
            .filter(F.col("copies") > 1))


def orphan_keys(tables: dict[str, Table], rels: list[Relationship]) -> DataFrame:
    """Distinct keys (``id``) of child rows with at least one orphan reference."""
    return fk_orphans(tables, rels).select("id").distinct()


def cascade_delete(tables: dict[str, Table], rels: list[Relationship], root: str, root_keys: DataFrame
                   ) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Delete ``root_keys`` from table ``root`` and, through cascading foreign keys, all dependants.

    Tables are visited parents first.  A child row goes when any of its foreign keys names a removed
    parent key.  Returns (removed keys per table, surviving rows per table).
    """
    order = parents_first(list(tables), rels)
    removed: dict[str, DataFrame] = {root: root_keys.select(F.col(root_keys.columns[0]).alias("id")).distinct()}
    survivors: dict[str, DataFrame] = {}
    for name in order:
        t = tables[name]
        key = t.spec.key[0]
        if name != root:
            hits = [r for r in rels if r.child == name and r.parent in removed]
            if not hits:
                survivors[name] = t.df
                continue
            flagged = t.df
            conds = []
            for i, r in enumerate(hits):
                gone = written_side(
                    removed[r.parent].select(F.col("id").alias(f"_gone_{i}"), F.lit(True).alias(f"_hit_{i}")))
                flagged = flagged.join(gone, F.col(r.column) == F.col(f"_gone_{i}"), "left").drop(f"_gone_{i}")
                conds.append(F.coalesce(F.col(f"_hit_{i}"), F.lit(False)))
            flagged = flagged.withColumn("_removed", reduce(lambda a, b: a | b, conds))
            drop_cols = [f"_hit_{i}" for i in range(len(hits))] + ["_removed"]
            removed[name] = flagged.filter("_removed").select(F.col(key).alias("id")).distinct()
            survivors[name] = flagged.filter(~F.col("_removed")).drop(*drop_cols)
        else:
            survivors[name] = t.df.join(removed[root], t.df[key] == removed[root]["id"], "left_anti")
    return removed, survivors


def cascade_depths(tables: dict[str, Table], rels: list[Relationship], root: str, root_keys: DataFrame) -> DataFrame:
    """(table_name, id, depth) of every key that a delete of ``root_keys`` removes, whether or not foreign keys form cycles.

    ``depth`` is the fewest foreign keys that lead from a root to the row.  Each round follows only the keys that
    the one before removed, so a cycle ends where it meets keys that are already gone.  Tables that nothing
    refers to, such as a fact table, wait until the others are settled and are then read once.
    """
    inner = [r for r in rels if any(r.child == other.parent for other in rels)]
    start = root_keys.select(F.lit(root).alias("table_name"), F.col(root_keys.columns[0]).alias("id"), F.lit(0).alias("depth"))
    removed = newest = written_side(start.filter("id IS NOT NULL").distinct())
    while inner and not newest.isEmpty():
        reached = _union([_dependants(tables[r.child], r, newest) for r in inner])
        further = reached.groupBy("table_name", "id").agg(F.min("depth").alias("depth"))
        newest = written_side(further.join(removed, ["table_name", "id"], "left_anti"))
        removed = removed.unionByName(newest)
    last = [_dependants(tables[r.child], r, removed) for r in rels if r not in inner]
    return _union([removed, *last]).groupBy("table_name", "id").agg(F.min("depth").alias("depth"))


def _dependants(child: Table, r: Relationship, removed: DataFrame) -> DataFrame:
    """Keys of the child rows that refer to a removed row, one step deeper."""
    gone = removed.filter(F.col("table_name") == r.parent).select(F.col("id").alias("_gone"), "depth")
    return (child.df.select(F.col(child.spec.key[0]).alias("id"), F.col(r.column).alias("_refers")).join(gone, F.col("_refers") == F.col("_gone"))
            .select(F.lit(r.child).alias("table_name"), "id", (F.col("depth") + 1).alias("depth")))


def surviving_rows(table: Table, rels: list[Relationship], removed: DataFrame) -> DataFrame:
    """The rows of a table whose own key isn't removed and that refer to no removed row."""
    rows = table.df
    for column, name in [(table.spec.key[0], table.name), *[(r.column, r.parent) for r in rels if r.child == table.name]]:
        if name == table.name and all(r.parent != name for r in rels):
            continue  # removed only through what it refers to
        gone = removed.filter(F.col("table_name") == name).select(F.col("id").alias("_gone"))
        rows = rows.join(gone, F.col(column) == F.col("_gone"), "left_anti")
    return rows


def parents_first(names: list[str], rels: list[Relationship]) -> list[str]:
    order, seen = [], set()

    def visit(n, stack=()):
        if n in seen:
            return
        if n in stack:
            raise ValueError(f"foreign keys form a cycle through {n}")
        for r in rels:
            if r.child == n and r.parent != n and r.parent in names:
                visit(r.parent, stack + (n,))
        seen.add(n)
        order.append(n)

    for n in names:
        visit(n)
    return order


def removed_report(removed: dict[str, DataFrame]) -> DataFrame:
    """(table_name, id) for every removed key."""
    return _union([df.select(F.lit(name).alias("table_name"), F.col("id")) for name, df in removed.items()]).distinct()
