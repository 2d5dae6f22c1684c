"""Dimension loads, edited columns, stand-ins for NULL, generated visits and retention on small rows."""

import datetime as dt

import pytest

from tests.helpers import assert_same, duck
from tests.test_lanes import visits
from tidemark.functions.columns import fill_nulls
from tidemark.jobs import quality, reports
from tidemark.operators.null_values import null_stand_ins
from tidemark.operators.reports import customer_retention
from tidemark.spec import  VISITS


@pytest.mark.parametrize("job, sql", [(quality.change_audit, quality.CHANGE_AUDIT_SQL), (reports.wide_visits, reports.WIDE_VISITS_SQL),
                                      (reports.customer_retention, reports.CUSTOMER_RETENTION_SQL)])
def test_jobs_equal_their_sql(spark, sf0001, job, sql):
    assert_same(job(spark, sf0001), duck(sf0001), sql)


def test_stand_ins_are_free(spark):
    rows = visits(spark, [("a", -5, None), ("a", -5, None), ("b", 7, -(1 << 63))])
    rows = rows.withColumn("seen", rows["created_at"].cast("int") + 4).fillna({"phone_number": "(none)~"})
    found = {r["column_name"]: tuple(r)[1:] for r in null_stand_ins(rows, VISITS).collect()}
    assert len(found) == 14
    assert found["created_at"] == (0, 0, "-6") and found["updated_at"] == (1, 0, None)
    assert found["seen"] == (0, 0, "-2") and found["phone_number"] == (0, 0, "(none)~~")
    assert found["points"] == (2, 0, "-1.0")


def test_retention_ignores_copies_and_deleted_visits(spark):
    june, july = 1748736000, 1751328000
    rows = fill_nulls(visits(spark, [("a", june, 1), ("a", june, 1), ("b", july, 1), ("c", june - 1, 0)]), VISITS)
    gone = fill_nulls(visits(spark, [("c", june - 1, 5)]), VISITS).replace(0, 1, "is_deleted")
    found = sorted(map(tuple, customer_retention(rows.unionByName(gone)).collect()))
    assert found == [(dt.date(2025, 6, 1), dt.date(2025, 6, 1), 1), (dt.date(2025, 6, 1), dt.date(2025, 7, 1), 1)]
