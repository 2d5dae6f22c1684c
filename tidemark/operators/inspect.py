"""Quick looks at a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def preview(df: DataFrame, n: int = 10, order_by: list[str] | None = None) -> DataFrame:
    """``n`` rows for a quick look.

    With ``order_by`` the rows are the first ``n`` in that order (ascending, NULLs first), so the look
    is repeatable; Spark plans it as a top-k that keeps ``n`` rows per task before one merge.  Without
    it, any ``n`` rows.
    """
    if order_by:
        df = df.orderBy(*[F.col(f"`{c}`").asc_nulls_first() for c in order_by])
    return df.limit(n)
