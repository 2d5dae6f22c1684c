"""Lane rules on small rows built here, including the edge cases of strict marks and NULL cursors."""

import pytest
from pyspark.sql import functions as F

from tidemark.operators import lanes
from tidemark.operators.conform import fill_defaults
from tidemark.spec import VISIT_SCHEMA

# (id, created_at, updated_at, expected lane) with Wu = 200 and Wc = 100.
EDGES = [
    ("a", 50, 201, "updated"),    # just above the updated mark
    ("b", 50, 200, None),         # equal to the mark is not newer
    ("c", 101, None, "created"),  # just above the created mark
    ("d", 100, None, None),       # equal to the created mark
    ("e", 90, None, None),        # committed late, below the mark
    ("f", None, None, None),      # no cursor at all
    ("g", 150, 150, None),        # new, but its updated_at is below the mark
    ("h", None, 300, "updated"),  # created_at is not consulted
    ("i", 400, 300, "updated"),   # one lane only, even if created_at is new too
]


def visits(spark, rows):
    full = []
    for vid, c, u in rows:
        r = {f.name: None for f in VISIT_SCHEMA.fields}
        r.update(id=vid, created_at=c, updated_at=u, customer_id="u1", branch_id="b1", store_id="s1",
                 cashier_id="c1", is_deleted=0, is_fraud=0)
        full.append(tuple(r[f.name] for f in VISIT_SCHEMA.fields))
    return spark.createDataFrame(full, VISIT_SCHEMA)


@pytest.fixture(scope="module")
def edge_source(spark):
    return visits(spark, [(i, c, u) for i, c, u, _ in EDGES])


def test_lane_of_each_edge_row(edge_source):
    marks = lanes.Marks(200, 100, 5)
    got = {r["id"]: r["lane"] for r in lanes.incremental_delta(edge_source, marks).collect()}
    assert got == {i: lane for i, _, _, lane in EDGES if lane}


def test_lanes_are_disjoint_and_counted_once(edge_source):
    marks = lanes.Marks(200, 100, 5)
    up = {r["id"] for r in lanes.updated_rows(edge_source, marks).collect()}
    cr = {r["id"] for r in lanes.created_rows(edge_source, marks).collect()}
    assert not up & cr
    counts = lanes.change_counts(edge_source, marks).first()
    assert (counts["total"], counts["updated"], counts["created"]) == (9, len(up), len(cr))


def test_null_marks_select_every_row(edge_source):
    marks = lanes.Marks(None, None, 0)
    assert lanes.updated_rows(edge_source, marks).count() == 9
    assert lanes.created_rows(edge_source, marks).count() == 9
    assert lanes.incremental_delta(edge_source, marks).count() == 9


def test_marks_of_empty_and_absent_replica(spark, edge_source):
    empty = edge_source.limit(0)
    row = lanes.high_water_marks(empty).first()
    assert (row["last_updated"], row["last_created"], row["row_count"]) == (None, None, 0)
    assert lanes.read_marks(None).empty


def test_marks_are_independent_maxima(edge_source):
    row = lanes.high_water_marks(edge_source).first()
    assert (row["last_updated"], row["last_created"], row["row_count"]) == (300, 400, 9)


def test_lookback_contains_the_plain_delta(edge_source):
    marks = lanes.Marks(200, 100, 5)
    plain = {r["id"] for r in lanes.incremental_delta(edge_source, marks).collect()}
    wider = {r["id"] for r in lanes.incremental_delta(edge_source, marks.lowered(60)).collect()}
    assert plain <= wider and {"b", "d", "e", "g"} <= wider


def test_fill_after_choosing_lanes(edge_source):
    marks = lanes.Marks(200, 100, 5)
    filled = fill_defaults(lanes.incremental_delta(edge_source, marks, lane=None))
    row = filled.filter(F.col("id") == "c").first()
    assert row["updated_at"] == 0 and row["phone_number"] == "" and row["points"] == 0.0
    assert filled.count() == 4


def test_predicate_reaches_the_parquet_scan(spark, sf001):
    from tidemark.jobs import lanes as lane_jobs
    plan = lane_jobs.pushed_delta_read(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "updated_at" in plan.split("PushedFilters")[1][:400]


def test_omitted_flag_columns_get_their_default(edge_source):
    filled = fill_defaults(edge_source.drop("is_deleted", "is_fraud"))
    assert filled.columns == [f.name for f in VISIT_SCHEMA.fields]
    assert {(r["is_deleted"], r["is_fraud"]) for r in filled.collect()} == {(0, 0)}
    with pytest.raises(ValueError, match="no column seen"):
        fill_defaults(edge_source.drop("seen"))


def test_lookback_argument_equals_lowered_marks(edge_source):
    marks = lanes.Marks(200, 100, 5)
    a = lanes.incremental_delta(edge_source, marks, lookback=60).collect()
    b = lanes.incremental_delta(edge_source, marks.lowered(60)).collect()
    assert sorted(a, key=str) == sorted(b, key=str)
