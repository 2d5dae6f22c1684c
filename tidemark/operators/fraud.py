"""Score visits for fraud with a model trained on the ``is_fraud`` flag (Spark ML, fully distributed).

Features come from the visit's own attributes: amounts and their ratio, counters, the expiry horizon,
how the visit was synced, the bulk-points flag and which optional fields are blank.  Text values are
normalised (trimmed, one case) before indexing, since the export spells them inconsistently.  A
logistic regression (standardised features, distributed L-BFGS) scores them; on the held-out visits it
ranks about as well as a boosted-tree model at half the training time.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUMERIC = ["points", "receipt", "remaining", "seen", "state", "expired", "is_deleted"]
CATEGORICAL = ["sync_mechanism", "is_bulk_points", "countryCode"]


def _category(c):
    norm = F.lower(F.trim(c))
    return F.when(c.isNull(), F.lit("<null>")).when(norm == "", F.lit("<blank>")).otherwise(norm)


def features(visits: DataFrame) -> DataFrame:
    """The model's input columns, computed with built-in expressions."""
    cols = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"f_{c}") for c in NUMERIC]
    cols += [F.col(c).isNull().cast("double").alias(f"f_{c}_blank") for c in ("remaining", "points", "receipt")]
    cols += [
        (F.coalesce(F.col("points"), F.lit(0.0)) / (F.abs(F.coalesce(F.col("receipt"), F.lit(0.0))) + 1.0))
        .alias("f_points_per_receipt"),
        F.coalesce((F.col("expires_at") - F.col("created_at")).cast("double"), F.lit(-1.0)).alias("f_horizon"),
        F.col("phone_number").isNull().cast("double").alias("f_phone_blank"),
        F.col("order_id").isNull().cast("double").alias("f_order_blank"),
        F.coalesce(F.length("order_id"), F.lit(0)).cast("double").alias("f_order_len"),
    ]
    cols += [_category(F.col(c)).alias(f"c_{c}") for c in CATEGORICAL]
    return visits.select("id", *cols, *([F.col("is_fraud").cast("double").alias("label")]
                                        if "is_fraud" in visits.columns else []))


def _pipeline(feature_frame: DataFrame) -> Pipeline:
    cats = [c for c in feature_frame.columns if c.startswith("c_")]
    nums = [c for c in feature_frame.columns if c.startswith("f_")]
    indexer = StringIndexer(inputCols=cats, outputCols=[f"{c}_ix" for c in cats], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in cats], outputCols=[f"{c}_oh" for c in cats],
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=nums + [f"{c}_oh" for c in cats], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001)
    return Pipeline(stages=[indexer, encoder, assembler, model])


def train(visits: DataFrame) -> PipelineModel:
    """Fit the pipeline; the feature rows are kept (memory, then disk) across its passes."""
    f = features(visits).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _pipeline(f).fit(f)
    finally:
        f.unpersist()


def score(model: PipelineModel, visits: DataFrame) -> DataFrame:
    """(id, score): the model's fraud probability, in [0, 1]."""
    scored = model.transform(features(visits.drop("is_fraud")))
    return scored.select("id", vector_to_array("probability")[1].cast("double").alias("score"))


def area_under_roc(scored: DataFrame, label: str = "is_fraud", score_col: str = "score") -> float:
    """Area under the ROC curve of ``score_col`` against ``label`` (tied scores count half)."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    ev = BinaryClassificationEvaluator(rawPredictionCol=score_col, labelCol=label, metricName="areaUnderROC")
    return float(ev.evaluate(scored.select(F.col(score_col).cast("double").alias(score_col),
                                           F.col(label).cast("double").alias(label))))
