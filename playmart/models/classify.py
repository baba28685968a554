"""Churn and upgrade prediction: gradient-boosted trees on behaviour before the event.

Users are split by a fixed rule (held out when ``user_id % 5 = 0``); the model is fit on
the other users and scores everyone. Features use only rows before the predicted event.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.models.behaviour import feature_names, user_features
from playmart.plans.reports import signed_in

CANCEL_PAGES = ["Cancel", "Cancellation Confirmation"]


def _fit_and_score(data: DataFrame, label: str, seed: int = 7) -> DataFrame:
    cols = feature_names(data.drop(label))
    data = data.fillna(0.0, subset=cols).withColumn("label", F.col(label).cast("double"))
    assembler = VectorAssembler(inputCols=cols, outputCol="features", handleInvalid="keep")
    gbt = GBTClassifier(maxIter=40, maxDepth=3, stepSize=0.1, subsamplingRate=0.8, seed=seed)
    model = Pipeline(stages=[assembler, gbt]).fit(data.where(~F.col("held_out")))
    scored = model.transform(data)
    return scored.select(
        "user_id", F.col(label).cast("int").alias(label), "held_out",
        vector_to_array("probability")[1].alias("score"),
    )


def churn_model(log: DataFrame) -> DataFrame:
    rows = log.where(signed_in())
    users = rows.groupBy(F.col("userId").cast("int").alias("user_id")).agg(
        F.max((F.col("page") == "Cancellation Confirmation").cast("int")).alias("churned"),
        F.min(F.when(F.col("page").isin(*CANCEL_PAGES), F.col("ts"))).alias("cut"),
    )
    before = (
        rows.withColumn("user_id", F.col("userId").cast("int"))
        .join(users.select("user_id", "cut"), "user_id")
        .where((F.col("cut").isNull() | (F.col("ts") < F.col("cut"))) & ~F.col("page").isin(*CANCEL_PAGES))
        .where(F.col("auth") != "Cancelled")
    )
    feats = user_features(before)
    data = users.select("user_id", "churned").join(feats, "user_id", "left").withColumn(
        "held_out", F.col("user_id") % 5 == 0
    )
    return _fit_and_score(data, "churned")


def upgrade_model(log: DataFrame) -> DataFrame:
    rows = log.where(signed_in())
    users = rows.groupBy(F.col("userId").cast("int").alias("user_id")).agg(
        F.max((F.col("level") == "free").cast("int")).alias("was_free"),
        F.max((F.col("page") == "Submit Upgrade").cast("int")).alias("upgraded"),
        F.min(F.when(F.col("page") == "Submit Upgrade", F.col("ts"))).alias("cut"),
    ).where(F.col("was_free") == 1)
    before = (
        rows.withColumn("user_id", F.col("userId").cast("int"))
        .join(users.select("user_id", "cut"), "user_id")
        .where((F.col("cut").isNull() | (F.col("ts") < F.col("cut"))) & (F.col("page") != "Submit Upgrade"))
    )
    feats = user_features(before)
    data = users.select("user_id", "upgraded").join(feats, "user_id", "left").withColumn(
        "held_out", F.col("user_id") % 5 == 0
    )
    return _fit_and_score(data, "upgraded")
