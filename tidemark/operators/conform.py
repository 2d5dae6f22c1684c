"""Conform rows to a table's declared columns, and fill the replica's defaults."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import fill_nulls
from tidemark.spec import TableSpec, VISITS


def conform_schema(df: DataFrame, spec: TableSpec = VISITS, case_sensitive: bool = True,
                   use_defaults: bool = False) -> DataFrame:
    """Select the spec's columns by name, in its order, cast to its types; other columns are dropped.

    A column missing from ``df`` fails, unless ``use_defaults`` is set and the spec declares a default
    for it (the flag columns), which then fills the column.  With ``case_sensitive=False`` a name may
    differ in case (some databases report upper-case names); the output keeps the spec's names, so
    ``countryCode`` still comes out in its own case.
    """
    have = {c if case_sensitive else c.lower(): c for c in df.columns}
    cols = []
    for f in spec.schema.fields:
        key = f.name if case_sensitive else f.name.lower()
        if key in have:
            cols.append(F.col(f"`{have[key]}`").cast(f.dataType).alias(f.name))
        elif use_defaults and f.name in spec.defaults:
            cols.append(F.lit(spec.defaults[f.name]).cast(f.dataType).alias(f.name))
        else:
            raise ValueError(f"{spec.name}: input has no column {f.name}")
    return df.select(*cols)


def fill_defaults(df: DataFrame, spec: TableSpec = VISITS) -> DataFrame:
    """Turn NULL into the replica's defaults ('' for text, 0 for numbers; declared defaults first).

    Omitted flag columns get their declared default.  Apply it *after* choosing lanes: filling
    ``updated_at`` first would move never-edited rows out of the created lane.
    """
    return fill_nulls(conform_schema(df, spec, use_defaults=True), spec)
