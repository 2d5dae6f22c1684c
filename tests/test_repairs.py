"""Suggested parents equal those found by comparing every orphan with every parent."""

import random

from tidemark.operators import repairs


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, before[j] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_equals_comparing_all_pairs(spark):
    draw = random.Random(2)
    words = ["".join(draw.choices("abAé 1", k=draw.randrange(5))) for _ in range(150)]
    ids = sorted({("x", w) for w in words[:70]} | {("y", w) for w in words[50:80]})
    references = [("x", w) for w in words[60:]] + [("y", w) for w in words] + [("x", None)] * 3
    parents = spark.createDataFrame(ids, "column_name string, id string")
    orphans = repairs.orphan_values(spark.createDataFrame(references, "column_name string, value string"), parents)
    found = {(r["column_name"], r["value"]): (r["uses"], r["parents"]) for r in repairs.suggest_parents(orphans, parents).collect()}

    wanted = {}
    for column, value in set(references) - set(ids) - {("x", None)}:
        near = [i for c, i in ids if c == column and distance(i.strip().lower(), value.strip().lower()) <= 1]
        wanted[column, value] = references.count((column, value)), sorted(near)
    assert found == wanted
    assert any(not near for _, near in wanted.values()) and any(len(near) > 1 for _, near in wanted.values())
