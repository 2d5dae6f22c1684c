"""A stand-in for NULL is found as long as the type has a free value."""

import dataclasses

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.null_values import null_stand_ins
from tidemark.spec import TableSpec


def stand_in(spark, ddl, values):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("x", T._parse_datatype_string(ddl))])
    spec = dataclasses.replace(TableSpec("t", schema), required=("id",))
    numbered = values.withColumn("id", F.monotonically_increasing_id()).select("id", F.col("x").cast(ddl))
    return null_stand_ins(numbered, spec).first()["stand_in"]


@pytest.mark.parametrize("left_out, found", [(-7, "-7"), (300, "300"), (None, None)])
def test_a_type_that_is_nearly_used_up(spark, left_out, found):
    values = spark.range(-(1 << 15), 1 << 15).withColumnRenamed("id", "x").filter(~F.col("x").eqNullSafe(F.lit(left_out)))
    assert stand_in(spark, "smallint", values) == found


def test_doubles_at_both_ends(spark):
    taken = [-1e308, 1e308, 0.0, 1.0, *map(float, range(-64, 0))]
    found = stand_in(spark, "double", spark.createDataFrame([(v,) for v in taken], "x double"))
    assert float(found) not in taken
