"""Let Spark know how large a derived join side really is.

Spark estimates a derived table (distinct values, keys found by a join) at the size of its input, so a
small side is often shuffled together with the large one.  Written once to the shared work folder, the
side has a file size, and Spark's own size check decides whether to broadcast it.  The written table also
cuts the lineage, so a lost executor does not recompute it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.session import new_work_dir


def written_side(df: DataFrame) -> DataFrame:
    """The same rows, read back from a table in the shared work folder."""
    path = new_work_dir(df.sparkSession, "side")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
