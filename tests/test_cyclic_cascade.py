"""Cascades through cyclic foreign keys equal a plain search of the graph of references."""

import random

import pytest

from tidemark.operators.integrity import Relationship, Table, cascade_depths, surviving_rows
from tidemark.spec import BRANCHES


def plain_search(rows, rels, root, keys):
    """rows: table name to a list of dicts."""
    depth = {(root, k): 0 for k in keys}
    newest = set(depth)
    while newest:
        reached = {(r.child, row["id"]) for r in rels for row in rows[r.child] if (r.parent, row[r.column]) in newest}
        newest = reached - set(depth)
        depth |= {k: max(depth.values()) + 1 for k in newest}
    return depth


def cascade(spark, rows, rels, root, keys):
    made = {}
    for name, content in rows.items():
        columns = [c for c in content[0]]
        df = spark.createDataFrame([tuple(r[c] for c in columns) for r in content], ", ".join(f"{c} string" for c in columns))
        made[name] = Table(name, df, BRANCHES)
    removed = cascade_depths(made, rels, root, spark.createDataFrame([(k,) for k in keys], "id string"))
    found = {(r["table_name"], r["id"]): r["depth"] for r in removed.collect()}
    left = {name: {r["id"] for r in surviving_rows(t, rels, removed).collect()} for name, t in made.items()}
    return found, left


@pytest.mark.parametrize("seed", range(2))
def test_two_table_cycle_with_a_table_below(spark, seed):
    draw = random.Random(seed)
    rows = {"branches": [{"id": str(i), "manager_id": draw.choice([None, *map(str, range(60))])} for i in range(40)],
            "cashiers": [{"id": str(i), "branch_id": str(draw.randrange(40))} for i in range(60)],
            "visits": [{"id": str(i // 2), "branch_id": str(draw.randrange(50)), "cashier_id": None} for i in range(80)]}
    rels = [Relationship("branches", "manager_id", "cashiers"), Relationship("cashiers", "branch_id", "branches"),
            Relationship("visits", "branch_id", "branches"), Relationship("visits", "cashier_id", "cashiers")]
    found, left = cascade(spark, rows, rels, "branches", ["3", "7"])
    assert found == plain_search(rows, rels, "branches", ["3", "7"])
    gone = {name: {k for n, k in found if n == name} for name in rows}
    assert all(left[name] == {r["id"] for r in rows[name] if r["id"] not in gone[name]} for name in ("branches", "cashiers"))
    assert left["visits"] == {r["id"] for r in rows["visits"] if r["branch_id"] not in gone["branches"]}


def test_table_that_refers_to_itself(spark):
    rows = {"staff": [{"id": str(i), "boss": str(i - 1)} for i in range(6)] + [{"id": "a", "boss": "b"}, {"id": "b", "boss": "a"}]}
    rels = [Relationship("staff", "boss", "staff")]
    found, left = cascade(spark, rows, rels, "staff", ["2"])
    assert found == {("staff", str(i)): i - 2 for i in range(2, 6)} and left["staff"] == {"0", "1", "a", "b"}
    assert cascade(spark, rows, rels, "staff", ["a"])[0] == {("staff", "a"): 0, ("staff", "b"): 1}
    assert cascade(spark, rows, rels, "staff", ["none such"])[1]["staff"] == {r["id"] for r in rows["staff"]}
