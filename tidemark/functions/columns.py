"""Null handling, row comparison and text clean-up expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.spec import TableSpec


def default_for(dtype: T.DataType):
    """The replica's stand-in for NULL: '' for text, 0 for numbers."""
    if isinstance(dtype, T.StringType):
        return F.lit("")
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
                          T.DecimalType)):
        return F.lit(0).cast(dtype)
    return None


def fill_nulls(df: DataFrame, spec: TableSpec, keep: Sequence[str] = ()) -> DataFrame:
    """Replace NULL with the column default ('' or 0) in every column of ``spec``, keeping order and types.

    Explicit column defaults of the spec (e.g. ``is_deleted`` = 0) take precedence.
    Other columns go, but for those named in ``keep``, which follow unchanged.
    """
    cols = []
    for f in spec.schema.fields:
        c = F.col(f.name)
        if f.name in spec.defaults:
            c = F.coalesce(c, F.lit(spec.defaults[f.name]).cast(f.dataType))
        else:
            d = default_for(f.dataType)
            if d is not None:
                c = F.coalesce(c, d)
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols, *keep)


# White space in the Unicode sense (Java's (?U)\s), so a carriage return or a tab counts too.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
_EDGE_QUOTES = r"^'+|'+$"


def strip_key_text(c: Column) -> Column:
    """Remove white space at both ends, then single quotes at both ends; inner text is kept."""
    return F.regexp_replace(F.regexp_replace(c, _EDGE_SPACE, ""), _EDGE_QUOTES, "")


def utc_day(epoch_seconds: Column) -> Column:
    """The UTC calendar date of an epoch-seconds value, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(epoch_seconds / F.lit(86400)).cast("int"))
