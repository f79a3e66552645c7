"""Payment propensity of sessions: a logistic regression on session behaviour.

Each session is described by its click and order rows alone: their numbers, distinct
pages and time span.  Its label is whether it also holds a payment.  The model is trained on
a deterministic 80% of sessions (by a hash of the session id) with Spark ML,
whose optimizer aggregates gradients across the cluster, and every session is
then scored.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.plans.actions import action_kind, session_table, site_actions
from clickpulse.session import work_root

FEATURES = ["clicks", "orders", "actions", "pages", "duration_s"]
#: Share of sessions (by id hash) used for training; the rest is held out.
TRAIN_SHARE = 0.8


def session_features(actions: DataFrame) -> DataFrame:
    """Per-session features, ``label`` (1.0 when it holds a payment) and the split.

    ``actions`` holds distinct action rows.
    """
    bucket = F.pmod(F.xxhash64("session_id"), F.lit(1000))
    kind = action_kind()
    # Payment rows must not leak into the inputs, so those are counted without them.
    paid = actions.groupBy("session_id").agg((F.count_if(kind == "pay") > 0).cast("double").alias("label"))
    inputs = session_table(actions.where(kind.isin("click", "order"))).select("session_id", *FEATURES)
    return paid.join(inputs, "session_id", "left").select(
        "session_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in FEATURES],
        "label", (bucket < int(TRAIN_SHARE * 1000)).alias("is_train"))


def fit_propensity(features: DataFrame) -> PipelineModel:
    """Fit the scaler and logistic regression on the training sessions."""
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    return pipeline.fit(features.where("is_train"))


def score_sessions(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``(session_id, clicks, orders, label, is_train, p_pay)`` for every session."""
    scored = model.transform(features)
    return scored.select("session_id", F.col("clicks").cast("bigint").alias("clicks"),
                         F.col("orders").cast("bigint").alias("orders"),
                         F.col("label").cast("int").alias("paid"), "is_train",
                         vector_to_array("probability")[1].alias("p_pay"))


def session_pay_propensity(spark: SparkSession, folder: str) -> DataFrame:
    """Every session scored with its learned probability of holding a payment."""
    # Training passes over the features many times; a reliable checkpoint
    # computes them once and survives a lost executor.
    work_root(spark)
    features = session_features(site_actions(spark, folder)).checkpoint(eager=True)
    return score_sessions(fit_propensity(features), features)
