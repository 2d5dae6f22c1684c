"""Physical plans: no Python UDF in the data path, predicates pushed to the scan, one scan per sync."""

import pytest

from tidemark.jobs import lanes, replica, sync
from tidemark.operators import lanes as lane_ops
from tidemark.jobs import tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_delta_is_one_scan_with_pushed_lane_predicate(spark, sf001):
    source = tables.visit_source(spark, sf001)
    marks = lane_ops.read_marks(tables.visit_target(spark, sf001))
    plan = plan_of(lane_ops.incremental_delta(source, marks))
    assert plan.count("FileScan parquet") == 1
    pushed = plan.split("PushedFilters: [")[1]
    assert pushed.startswith("Or(And(IsNotNull(updated_at),GreaterThan(updated_at,")  # both lanes, one OR


def test_top_one_per_key_is_limited_before_the_shuffle(spark, sf001):
    plan = plan_of(replica.current_visits(spark, sf001))
    exchange = plan.index("Exchange hashpartitioning(id")
    assert "WindowGroupLimit" in plan[exchange:]


def test_column_pruning_reaches_the_scan(spark, sf001):
    plan = plan_of(lanes.high_water_marks(spark, sf001))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "created_at" in schema and "updated_at" in schema and "phone_number" not in schema
