"""Find values that can stand for NULL in a table that takes none."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.columns import default_for
from tidemark.spec import TableSpec

TEXT = "(none)"
TRIED = list(range(-1, -65, -1))
_LOWEST = {T.ShortType(): -(1 << 15), T.IntegerType(): -(1 << 31), T.LongType(): -(1 << 63)}


def _below_all(value: Column, dtype: T.DataType) -> Column:
    """A number less than 0 and every value, or NULL if the type has none."""
    least = F.least(F.min(value), F.lit(0).cast(dtype))
    if dtype in _LOWEST:
        return F.when(least > F.lit(_LOWEST[dtype]), least - F.lit(1).cast(dtype))
    return F.when(least > F.lit(-8e307), least * 2 - 1)


def _above_all(value: Column, dtype: T.DataType) -> Column:
    most = F.greatest(F.max(value), F.lit(0).cast(dtype))
    if dtype in _LOWEST:
        return F.when(most < F.lit(-1 - _LOWEST[dtype]), most + F.lit(1).cast(dtype))
    return F.when(most < F.lit(8e307), most * 2 + 1)


def _stand_in(value: Column, dtype: T.DataType, cursor: bool) -> Column:
    if isinstance(dtype, T.StringType):
        # Longer than every value that starts alike, so equal to none.
        tail = F.max(F.when(value.startswith(TEXT), F.length(value) - len(TEXT) + 1))
        return F.concat(F.lit(TEXT), F.repeat(F.lit("~"), F.coalesce(tail, F.lit(0))))
    if cursor:
        return _below_all(value, dtype)
    tried = F.array(*[F.lit(n).cast(dtype) for n in TRIED])
    free = F.array_except(tried, F.collect_set(F.when(value.isin(TRIED), value)))
    return F.coalesce(F.get(free, F.lit(0)), _below_all(value, dtype), _above_all(value, dtype))


def _free_number(rows: DataFrame, column: str, dtype: T.DataType) -> str | None:
    """The first number that no row holds: one more number than there are values is looked through."""
    values = rows.select(F.col(f"`{column}`").alias("value")).filter("value IS NOT NULL").distinct()
    low, n = _LOWEST.get(dtype, 0), values.count()
    end = min(low + n + 1, -low) if low else n + 1
    numbers = rows.sparkSession.range(low, end).select(F.col("id").cast(dtype).alias("value"))
    return numbers.join(values, "value", "left_anti").agg(F.min("value").cast("string")).first()[0]


def null_stand_ins(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Per nullable column: rows with NULL, rows that hold the default stand-in, and a value that no row holds.

    Cursor columns get a value below all others, which never moves a sync mark.  Numbers are -1 to -64 if one
    of them is free, else beyond the values at either end, else any free one.  Repeated keys count once.
    """
    found, cursors = [], (spec.created, spec.updated)
    types = {f.name: f.dataType for f in spec.schema.fields if f.name not in spec.required}
    for name, dtype in types.items():
        value = F.col(f"`{name}`")
        found.append(F.struct(
            F.lit(name).alias("column_name"), F.count_if(value.isNull()).alias("null_visits"),
            F.count_if(value == default_for(dtype)).alias("default_visits"),
            _stand_in(value, dtype, name in cursors).cast(dtype).cast("string").alias("stand_in")))
    rows = rows.dropDuplicates(list(spec.key))
    result = rows.agg(F.array(*found).alias("_found")).select(F.inline("_found"))
    chosen = []  # one row per column
    for name, nulls, defaults, value in result.collect():
        if value is None and name not in cursors:
            value = _free_number(rows, name, types[name])
        chosen.append((name, nulls, defaults, value))
    return rows.sparkSession.createDataFrame(chosen, result.schema)
