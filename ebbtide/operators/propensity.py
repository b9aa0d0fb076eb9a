"""Conversion propensity: learn from past sends who converts, score new ones.

Training rows are past sends whose attribution window has closed by the run
date, labelled 1 when the send converted.  Features are only what was known
on the send day, so the model never sees the order it is asked to predict:
the send's intent tier and value band (as written in the ledger) and the
visitor's activity on the send date (events, key events, sessions) from the
export.  The customer snapshot is deliberately left out: it is taken today
and its order count already includes the converting orders.

Everything runs as Spark jobs: activity is pre-aggregated per (visitor, day)
before it is joined to the sends, and the model is Spark ML's logistic
regression, whose passes over the data are distributed tree aggregates.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.config import Policy
from ebbtide.functions import columns as C

CATEGORICAL = ("tier", "value_band")
COUNTS = ("event_count", "key_events", "sessions")
NUMERIC = tuple(f"log_{c}" for c in COUNTS) + ("has_activity",)
LABEL = "label"


def send_day_activity(activity: DataFrame) -> DataFrame:
    """Per (visitor id, export date): the day's largest event, key-event and
    session counts.  A partial aggregate, so a busy visitor never lands in
    one task as raw rows."""
    return activity.groupBy(
        C.trim_ws("user_id").alias("customer_id"), F.col("export_date").alias("send_date")
    ).agg(*[F.max(c).alias(c) for c in COUNTS])


def training_rows(outcomes: DataFrame, activity: DataFrame, as_of: date, policy: Policy = Policy()) -> DataFrame:
    """Labelled sends with closed windows (send date + attribution days before
    ``as_of``), joined to their send-day activity."""
    closed = F.date_add(F.col("send_date"), policy.attribution_days) < F.lit(as_of)
    sends = outcomes.where(closed).select(
        "batch_id",
        "seq",
        "send_date",
        "customer_id",
        "tier",
        "value_band",
        F.col("event_count").alias("ledger_events"),
        F.col("converted").cast("double").alias(LABEL),
    )
    day = send_day_activity(activity)
    joined = sends.join(day, ["customer_id", "send_date"], "left")
    return joined.withColumn("event_count", F.coalesce("event_count", "ledger_events")).drop("ledger_events")


def with_numeric_features(rows: DataFrame) -> DataFrame:
    """Log-scaled counts (missing or negative counts as 0) and an activity flag."""
    out = rows.withColumn("has_activity", F.col("key_events").isNotNull().cast("double"))
    for c in COUNTS:
        count = F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0))
        out = out.withColumn(f"log_{c}", F.log1p(count))
    return out


def propensity_pipeline(reg_param: float = 0.01, max_iter: int = 50) -> Pipeline:
    """Index and one-hot the categories (unseen values get their own slot),
    assemble with the numeric features and fit a logistic regression."""
    indexers = [
        StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep", stringOrderType="alphabetAsc")
        for c in CATEGORICAL
    ]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in CATEGORICAL],
        outputCols=[f"{c}_vec" for c in CATEGORICAL],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(
        inputCols=[f"{c}_vec" for c in CATEGORICAL] + list(NUMERIC), outputCol="features", handleInvalid="keep"
    )
    model = LogisticRegression(featuresCol="features", labelCol=LABEL, regParam=reg_param, maxIter=max_iter)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def _prepared(rows: DataFrame) -> DataFrame:
    filled = rows
    for c in CATEGORICAL:
        filled = filled.withColumn(c, F.coalesce(F.col(c).cast("string"), F.lit("unknown")))
    return with_numeric_features(filled)


def fit_propensity(training: DataFrame, reg_param: float = 0.01, max_iter: int = 50) -> PipelineModel:
    """Fit the pipeline on labelled rows (columns of ``training_rows``)."""
    return propensity_pipeline(reg_param, max_iter).fit(_prepared(training))


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with ``propensity``: the model's probability of converting.
    Only the input's own columns and the score are returned."""
    scored = model.transform(_prepared(rows))
    prob = vector_to_array("probability")[1]
    return scored.select(*[F.col(f"`{c}`") for c in rows.columns], prob.alias("propensity"))


def holdout_auc(model: PipelineModel, held_out: DataFrame) -> float:
    """Area under the ROC curve of the model on labelled held-out rows."""
    scored = model.transform(_prepared(held_out))
    evaluator = BinaryClassificationEvaluator(labelCol=LABEL, rawPredictionCol="rawPrediction")
    return evaluator.evaluate(scored)


def tier_score() -> F.Column:
    """The intent tier as a score (A highest), the ranking the audience uses
    today; the baseline a learnt score has to beat."""
    tier = F.col("tier")
    return F.when(tier == "A", 3.0).when(tier == "B", 2.0).when(tier == "C", 1.0).otherwise(0.0)


def decile_report(scored: DataFrame, model_auc: float | None, tier_auc: float | None, train_sends: int) -> DataFrame:
    """Held-out sends by score decile (10 = highest scores): sends,
    conversions, conversion rate in percent and the score range, with the
    model's and the tier's held-out AUC on every row.

    Decile edges come from Spark's approximate quantiles of the scores (a
    distributed sketch; only the nine edges reach the driver), so equal
    scores share a decile and a decile may be empty.
    """
    edges = scored.approxQuantile("propensity", [i / 10 for i in range(1, 10)], 0.001)
    decile = F.lit(1)
    for edge in edges:
        decile = decile + (F.col("propensity") > F.lit(edge)).cast("int")
    held_out = scored.count()
    return (
        scored.withColumn("decile", decile)
        .groupBy("decile")
        .agg(
            F.count(F.lit(1)).alias("sends"),
            F.sum(LABEL).cast("bigint").alias("conversions"),
            F.min("propensity").alias("min_score"),
            F.max("propensity").alias("max_score"),
        )
        .select(
            "decile",
            "sends",
            "conversions",
            F.round(F.col("conversions") * 100.0 / F.col("sends"), 2).alias("cvr_pct"),
            "min_score",
            "max_score",
            F.lit(model_auc).cast("double").alias("model_auc"),
            F.lit(tier_auc).cast("double").alias("tier_auc"),
            F.lit(train_sends).cast("bigint").alias("train_sends"),
            F.lit(held_out).cast("bigint").alias("held_out_sends"),
        )
    )


def auc_of(scored: DataFrame, score_col: str) -> float | None:
    """Area under the ROC curve of ``score_col`` against the label, or None
    when the rows hold only one class."""
    if scored.select(LABEL).distinct().count() < 2:
        return None
    evaluator = BinaryClassificationEvaluator(labelCol=LABEL, rawPredictionCol=score_col)
    return evaluator.evaluate(scored.select(F.col(score_col).cast("double").alias(score_col), LABEL))
