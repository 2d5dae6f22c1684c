"""Proposed rules equal those of a plain search over all column sets."""

from itertools import combinations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidemark.jobs import tables
from tidemark.operators import rules
from tidemark.spec import DIMENSIONS, VISIT_COLUMNS


def plain_rules(df: pd.DataFrame):
    """Smallest keys and dependencies of up to three columns, by counting groups."""
    codes = pd.DataFrame({c: pd.factorize(df[c], use_na_sentinel=False)[0] for c in df.columns}).drop_duplicates()
    names, groups = list(df.columns), {(): 1}

    def count(columns):
        columns = tuple(sorted(set(columns), key=names.index))
        if columns not in groups:
            groups[columns] = codes.groupby(list(columns)).ngroups
        return groups[columns]

    keys, dependencies = [], []
    for size in (1, 2, 3):
        for x in combinations(names, size):
            smaller = [y for n in range(size) for y in combinations(x, n)]
            if count(x) == len(codes):
                if not any(count(y) == len(codes) for y in smaller):
                    keys.append(x)
            else:
                dependencies += [(x, t) for t in names if t not in x and count([t]) > 1 and count([*x, t]) == count(x)
                                 and not any(count([*y, t]) == count(y) for y in smaller)]
    return set(keys), set(dependencies)


def found(df):
    keys, dependencies = rules.keys_and_dependencies(df)
    assert len(set(keys)) == len(keys) and len(set(dependencies)) == len(dependencies)
    return set(keys), set(dependencies)


@pytest.mark.parametrize("sample", [2, 500])
def test_planted_rules_are_found(spark, monkeypatch, sample):
    """With two sampled rows a column, nearly everything is left to the check on all rows."""
    monkeypatch.setattr(rules, "SAMPLE", sample)
    made = [(i // 7, i % 7, i % 3, str(i % 3) if i % 3 else None, "one", i // 14, None if i == 5 else 1) for i in range(210)]
    df = spark.createDataFrame(made + made[:9], "day int, shift int, kind int, label string, same string, week int, rare int")
    keys, dependencies = found(df)
    assert (keys, dependencies) == plain_rules(df.toPandas())
    assert ("day", "shift") in keys and {(("kind",), "label"), (("label",), "kind"), (("day",), "week")} <= dependencies


def test_source_tables(spark, sf0001):
    visits = tables.visit_source(spark, sf0001).select(*VISIT_COLUMNS[:12])
    for df in (visits, tables.stores(spark, sf0001), tables.app_users(spark, sf0001)):
        assert found(df) == plain_rules(df.toPandas())


def test_references_required_and_spec(spark, sf0001):
    parents = {name: getattr(tables, name)(spark, sf0001) for name in DIMENSIONS}
    proposed = rules.propose_rules(parents["stores"], parents)
    spec = rules.proposed_spec("stores", parents["stores"].schema, proposed)
    assert spec.key == ("id",) and set(spec.required) >= {"id", "name", "branch_id"}
    assert [(k.column, k.parent) for k in spec.foreign_keys] == [("branch_id", "branches")]


def test_tables_without_two_rows_give_no_rules(spark):
    one = spark.createDataFrame([("a", 1)] * 3, "id string, n int")
    assert rules.propose_rules(one, {"t": one}).count() == 0 == rules.propose_rules(one.limit(0), {"t": one}).count()


def test_few_candidates_are_checked_on_all_rows(spark, monkeypatch):
    checked, holding = [], rules._holding

    def counted(coded, candidates, one_in=1):
        checked.extend(candidates if one_in == 1 else [])
        return holding(coded, candidates, one_in)

    monkeypatch.setattr(rules, "_holding", counted)
    monkeypatch.setattr(rules, "SAMPLE", 20)
    df = spark.range(6000).select("id", *[F.pmod(F.xxhash64("id", F.lit(i)), F.lit(40)).alias(f"c{i}") for i in range(7)])
    assert found(df) == plain_rules(df.toPandas())
    assert len(checked) < 30  # eight columns are checked alone, and hardly any set of two or three


def shared_day(spark):
    """Rows of which many agree in a column, a third of them without a value there."""
    return spark.range(900).selectExpr("id", "IF(id % 3 = 0, NULL, id DIV 4) AS day", "id % 5 AS a", "id % 7 AS b", "id % 11 AS c", "id % 13 AS d",
                                       "id % 17 AS e", "IF(id = 601, 1, 0) AS odd")


def test_groups_cut_by_batches_are_put_together(spark, monkeypatch):
    monkeypatch.setattr(rules, "SAMPLE", 2)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    try:
        df = shared_day(spark)
        assert found(df) == plain_rules(df.toPandas())
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


def test_column_sets_that_share_a_column_pass_on_few_groups(spark):
    coded = rules._coded(shared_day(spark).filter("day IS NOT NULL"))
    candidates = [((1, other), (7,)) for other in range(2, 7)] + [((1,), (7,))]
    passed_on = rules._found(coded, candidates, 1)
    assert passed_on.count() < 600  # the table has 600 rows, and most groups of each candidate have one
    assert rules._holding(coded, candidates) == {c for c in candidates if c != ((1,), (7,))}
