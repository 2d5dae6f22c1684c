"""Reading the text tables, and tables written between the steps of one job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import new_work_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write rows once to the cluster's shared folder and read them back.

    Later steps then read finished files, so a lost executor costs no more than its own tasks.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hash_sample(rows: DataFrame, id_col: str, size: int) -> DataFrame:
    """About ``size`` rows, the same ones each time: those whose hashed id falls in the share that gives so many."""
    share = size / max(rows.count(), 1)
    return rows.where(F.pmod(F.xxhash64(id_col), F.lit(1 << 30)) < int(min(share, 1) * (1 << 30)))


def unused_names(df: DataFrame, *names: str) -> list[str]:
    """Names for further columns: those given, with underscores until no column of ``df`` has them."""
    taken = {c.lower() for c in df.columns}
    while taken & {n.lower() for n in names}:
        names = tuple(f"_{n}" for n in names)
    return list(names)
