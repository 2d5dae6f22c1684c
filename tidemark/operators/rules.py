"""Propose a table's rules from its data: keys, required columns, dependencies and references.

The search goes level by level, from single columns to sets of three, and never looks at a set that contains
what is already decided.  A bounded sample refutes most candidates on the driver: for every column it holds
all rows of some values, so rows that agree in a column are there to disagree in others.  What the sample
can't refute is tried on a share of the groups of rows that agree, and only what is left then is checked on all rows.

Column sets that share a column are checked on rows sorted by it.  Rows that agree then lie together, so a task
decides nearly all groups by itself and passes on only those that may go on in another batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.sizing import written_side
from tidemark.spec import ForeignKey, TableSpec

#: Sampled rows for each column.
SAMPLE = 500
#: Candidates that one pass over the rows checks.
AT_ONCE = 500
#: One in so many groups is tried before all rows are.
TRIED = 64
#: Columns, and those that they may determine; columns that determine all others are a key.
Candidate = tuple[tuple[int, ...], tuple[int, ...]]
RULES_DDL = "rule string, columns array<string>, target string"


def _coded(rows: DataFrame) -> DataFrame:
    """Each different row as an array with a 64-bit code for each value, NULL included."""
    codes = [F.xxhash64(F.col(f"`{c}`"), F.col(f"`{c}`").isNull()) for c in rows.columns]
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return written_side(rows.select(F.array(*codes).alias("codes")).repartition(tasks, "codes").distinct())


def _collected(rows: DataFrame, width: int) -> np.ndarray:
    return rows.toArrow().column("codes").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _sample(coded: DataFrame, width: int) -> np.ndarray:
    """Sampled rows with each value as a number: equal numbers in a column are equal values."""
    parts = [coded.orderBy(F.xxhash64(F.get("codes", F.lit(i))), F.xxhash64("codes")).limit(SAMPLE) for i in range(width)]
    # Many rows share a frequent value, such as NULL, so those are most likely to agree in other columns too.
    some = _collected(coded.orderBy(F.xxhash64("codes")).limit(SAMPLE * width), width)
    rows, chance = coded.count(), F.pmod(F.xxhash64("codes"), F.lit(1 << 20))
    frequent = F.lit(False)
    for i, column in enumerate(some.T):
        values, counts = np.unique(column, return_counts=True)
        if counts.max(initial=0) > 1:
            share = SAMPLE * len(some) / (counts.max() * rows)
            frequent |= (F.get("codes", F.lit(i)) == int(values[counts.argmax()])) & (chance < int(share * (1 << 20)))
    parts.append(coded.filter(frequent).limit(SAMPLE * width))
    table = _collected(reduce(DataFrame.unionAll, parts).distinct(), width)
    return np.column_stack([np.unique(column, return_inverse=True)[1] for column in table.T])


def _open_targets(sample: np.ndarray, columns: tuple[int, ...]) -> tuple[bool, np.ndarray]:
    """Whether the sample leaves it open that ``columns`` are a key, and for each column that they determine it."""
    order = np.lexsort(sample[:, columns].T)
    rows = sample[order]
    agree = (rows[1:, columns] == rows[:-1, columns]).all(axis=1)
    return not agree.any(), ~(rows[1:][agree] != rows[:-1][agree]).any(axis=0)


def _together(codes: np.ndarray, columns: tuple[int, ...], seed: int) -> np.ndarray:
    """One 64-bit code for the values of some columns of each row."""
    out = np.full(len(codes), seed, np.uint64)
    for c in columns:
        out = (out ^ codes[:, c]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(32)
    return out


def _groups(candidates: dict[int, Candidate], one_in: int = 1, sorted_rows: bool = False):
    """Per candidate and group of rows that agree in its columns, the least and greatest code of its targets.

    Rows sorted by their first code, one of each candidate's columns, give only the groups that the batch may have cut.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        broken: set[int] = set()
        for batch in batches:
            codes = batch.column(0).flatten().to_numpy().view(np.uint64).reshape(batch.num_rows, -1)
            last = None
            for n, (columns, targets) in candidates.items():
                if n in broken or not len(codes):
                    continue
                if columns != last:
                    left = _together(codes, columns, 1)
                    order = np.argsort(left)
                    order = order[left[order] % np.uint64(one_in) == 0]
                    rows, last = codes[order], columns
                    left, other = left[order], _together(rows, columns, 2)
                    first = np.flatnonzero(np.append(True, (left[1:] != left[:-1]) | (other[1:] != other[:-1]))[: len(left)])
                if not len(left):
                    continue
                right = _together(rows, targets, 3).view(np.int64)
                low, high = np.minimum.reduceat(right, first), np.maximum.reduceat(right, first)
                apart = np.flatnonzero(low != high)[:1]
                if len(apart):  # one such group is enough
                    broken.add(n)
                own = apart if len(apart) else np.flatnonzero(np.isin(rows[first, 0], codes[[0, -1], 0])) if sorted_rows else slice(None)
                parts = [left[first][own].view(np.int64), other[first][own].view(np.int64), low[own], high[own]]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(parts[0]), n, np.int32)), *map(pa.array, parts)],
                                                 names=["n", "left1", "left2", "low", "high"])

    return each


def _found(coded: DataFrame, candidates: list[Candidate], one_in: int) -> DataFrame:
    """The groups of all candidates, each by its number."""
    ddl = "n int, left1 long, left2 long, low long, high long"
    sharing: dict[tuple[int, ...], dict[int, Candidate]] = {}
    for n, candidate in enumerate(candidates):
        sharing.setdefault(candidate[0][:1], {})[n] = candidate
    parts, others = [], {}
    for shared, some in sharing.items():
        used = [*shared, *sorted({c for columns, targets in some.values() for c in columns + targets} - set(shared))]
        # Sorting moves the codes in use of each row, and groups of unsorted rows move five numbers per candidate.
        if one_in > 1 or not shared or len(used) >= 5 * len(some):
            others |= some
            continue
        place = {c: i for i, c in enumerate(used)}
        placed = {n: (tuple(place[c] for c in columns), tuple(place[c] for c in targets)) for n, (columns, targets) in some.items()}
        # The second key lets several tasks share the rows of a frequent value.
        rows = (coded.select(F.array(*[F.get("codes", F.lit(c)) for c in used]).alias("codes"), F.xxhash64("codes").alias("row"))
                .orderBy(F.get("codes", F.lit(0)), "row").select("codes"))
        parts.append(rows.mapInArrow(_groups(placed, sorted_rows=True), ddl))
    if others:
        parts.append(coded.mapInArrow(_groups(others, one_in), ddl))
    return reduce(DataFrame.unionAll, parts)


def _holding(coded: DataFrame, candidates: list[Candidate], one_in: int = 1) -> set[Candidate]:
    """The candidates that hold for all rows, or for one in so many groups of rows that agree in their columns."""
    held: set[Candidate] = set()
    for start in range(0, len(candidates), AT_ONCE):
        part = candidates[start: start + AT_ONCE]
        groups = _found(coded, part, one_in).groupBy("n", "left1", "left2").agg(F.min("low").alias("low"), F.max("high").alias("high"))
        broken = {r["n"] for r in groups.filter("low <> high").select("n").distinct().collect()}
        held |= {c for i, c in enumerate(part) if i not in broken}
    return held


def _likely(coded: DataFrame, candidates: list[Candidate], everything: tuple[int, ...]) -> list[Candidate]:
    """The candidates without the targets that a share of the groups refutes."""
    single = [(columns, t) for columns, targets in candidates for t in ([targets] if targets == everything else [(t,) for t in targets])]
    single = sorted(_holding(coded, single, TRIED))
    still: dict[tuple[int, ...], list[int]] = {}
    for columns, targets in single:
        if targets != everything:
            still.setdefault(columns, []).extend(targets)
    return [c for c in single if c[1] == everything] + [(columns, tuple(targets)) for columns, targets in still.items()]


def keys_and_dependencies(rows: DataFrame, most: int = 3) -> tuple[list[tuple[str, ...]], list[tuple[tuple[str, ...], str]]]:
    """Smallest keys, and smallest column sets that determine another column, each of up to ``most`` columns.

    Rows that are equal in all columns count once.  Columns with a single value and dependencies on a key are left out, as they say nothing.
    """
    names, coded = rows.columns, _coded(rows)
    sample = _sample(coded, len(names))
    everything = tuple(range(len(names)))
    varied = set(everything) - {target for _, (target,) in _holding(coded, [((), (t,)) for t in everything])}
    # Those with most different values come first, since sorting by them leaves the smallest groups.
    ranked = sorted(varied, key=lambda c: (-sample[:, c].max(initial=0), c))
    keys: list[tuple[int, ...]] = []
    found: dict[int, list[set[int]]] = {t: [] for t in varied}
    for size in range(1, most + 1):
        candidates = []
        # A column with a single value can always be left out.
        for columns in combinations(ranked, size):
            if not any(set(k) <= set(columns) for k in keys):
                key, targets = _open_targets(sample, columns)
                still = tuple(t for t in sorted(varied - set(columns))
                              if targets[t] and not any(known <= set(columns) for known in found[t]))
                candidates += [(columns, everything)] * key + [(columns, still)] * bool(still)
        candidates = _likely(coded, candidates, everything)
        holding = _holding(coded, candidates)
        keys += sorted(columns for columns, targets in holding if targets == everything)
        # Most sets determine all that is still open, or are keys; only the others are checked target by target.
        single = [(columns, (t,)) for columns, targets in set(candidates) - holding
                  if targets != everything and len(targets) > 1 and columns not in keys for t in targets]
        for columns, targets in sorted(holding | _holding(coded, single)):
            if columns not in keys:
                for target in targets:
                    found[target].append(set(columns))
    named = [(tuple(names[c] for c in sorted(columns)), names[t]) for t, sets in found.items() for columns in sets]
    return [tuple(names[c] for c in sorted(k)) for k in keys], named


def references(rows: DataFrame, parents: dict[str, DataFrame], key: str = "id", least: float = 0.99) -> list[tuple[str, str]]:
    """Text columns of which at least the share ``least`` of the values are keys of a parent table: (column, parent)."""
    texts = [f.name for f in rows.schema.fields if isinstance(f.dataType, T.StringType) and f.name != key]
    if not texts:
        return []
    held = (rows.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("value")) for c in texts])))
            .filter("value IS NOT NULL").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    held = written_side(held)
    ids = reduce(DataFrame.unionAll, [p.select(F.lit(name).alias("parent"), F.col(key).alias("value")).distinct() for name, p in parents.items()])
    total = {r["column_name"]: r["n"] for r in held.groupBy("column_name").agg(F.sum("n").alias("n")).collect()}
    matched = held.join(ids, "value").groupBy("column_name", "parent").agg(F.sum("n").alias("n")).collect()
    return sorted((r["column_name"], r["parent"]) for r in matched if r["n"] >= least * total[r["column_name"]])


def propose_rules(table: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """One row per rule: rule ('key', 'dependency', 'required' or 'reference'), columns in table order, target.

    Rows that are equal in all columns count once, and NULL equals NULL.  A table with fewer than two different
    rows gives no rules.
    """
    rows, spark = written_side(table.distinct()), table.sparkSession
    found: list[tuple[str, list[str], str]] = []
    if len(rows.take(2)) == 2:
        keys, dependencies = keys_and_dependencies(rows)
        nulls = rows.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in rows.columns]).first()
        found += [("key", list(k), "") for k in keys]
        found += [("dependency", list(columns), target) for columns, target in dependencies]
        found += [("required", [c], "") for c, n in zip(rows.columns, nulls) if n == 0]
        found += [("reference", [column], parent) for column, parent in references(rows, parents)]
    return spark.createDataFrame(found, RULES_DDL)


def proposed_spec(name: str, schema: T.StructType, rules: DataFrame) -> TableSpec:
    """A table description from proposed rules: the smallest key, the required columns and the references."""
    found = [(r["rule"], tuple(r["columns"]), r["target"]) for r in rules.filter("rule <> 'dependency'").collect()]
    keys = sorted((len(columns), [schema.names.index(c) for c in columns], columns) for rule, columns, _ in found if rule == "key")
    cursors = {c: c if c in schema.names else None for c in ("created_at", "updated_at")}
    return TableSpec(name, schema, key=keys[0][2] if keys else tuple(schema.names), created=cursors["created_at"],
                     updated=cursors["updated_at"], required=tuple(c for rule, (c, *_), _ in found if rule == "required"),
                     foreign_keys=tuple(ForeignKey(c, parent) for rule, (c, *_), parent in found if rule == "reference"))
