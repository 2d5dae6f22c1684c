"""Connected components of a graph given as pairs of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import staged


def components(pairs: DataFrame) -> DataFrame:
    """The smallest id that each id in pairs (a, b) can reach: id, component.

    Each round gives an id the smallest label among its neighbours and then that label's own label, so
    the reach of a label about doubles.  Every round's labels are written to the shared folder.
    """
    both = staged(pairs.select("a", "b").union(pairs.select("b", "a")).distinct(), "links")
    labels = staged(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("b"))
                    .select("id", F.least("id", "b").alias("component")), "labels")
    while True:
        near = (both.join(labels.withColumnRenamed("id", "b"), "b")
                .groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near")))
        lower = labels.join(near, "id").select(
            "id", F.col("component").alias("before"), F.least("component", "near").alias("component"))
        own = labels.select(F.col("id").alias("component"), F.col("component").alias("further"))
        found = staged(lower.join(own, "component", "left").select(
            "id", "before", F.least("component", "further").alias("component")), "labels")
        labels = found.select("id", "component")
        if found.where("component < before").isEmpty():
            return labels
