"""Fraud scoring job over the source export."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.jobs import tables
from tidemark.operators import fraud
from tidemark.session import new_work_dir


def held_out(id_col: str = "id"):
    """Visits whose id ends in 0, 1, 2 or 3 are held out for testing; the rest train the model."""
    return F.substring(F.col(id_col), -1, 1).isin("0", "1", "2", "3")


def fraud_flag_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on the training visits' is_fraud flag and score every held-out visit (one row per id).

    The fitted pipeline is saved to the shared work area and scoring uses the saved copy, which is
    what a scheduled scorer would load; the copy also carries no training summary into the tasks.
    """
    visits = tables.visit_source(spark, tables_dir).dropDuplicates(["id"])
    path = new_work_dir(spark, "fraud_model")
    fraud.train(visits.filter(~held_out())).write().save(path)
    return fraud.score(PipelineModel.load(path), visits.filter(held_out()))
