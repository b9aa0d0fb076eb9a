"""Conversion propensity job: fit on past sends, score today's audience.

The model learns from every past send whose attribution window has closed by
the run date (see ``ebbtide.operators.propensity`` for the features and why
they are leak-free), then scores the day's final audience.  Sending priority
is unchanged; ``propensity`` is an extra column a campaign manager can sort
or cut on.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.config import RunConfig
from ebbtide.operators import activity as act
from ebbtide.operators import attribution as att
from ebbtide.operators import audience as aud
from ebbtide.operators import propensity as prop
from ebbtide.plans.audience import AudienceBuild, require_orders_on
from ebbtide.plans.inputs import RunInputs
from ebbtide.plans.measurement import Measurement
from ebbtide.session import new_run_folder
from ebbtide.sources import sinks

SCORED_COLUMNS = [*aud.AUDIENCE_COLUMNS, "priority", "propensity"]


def labelled_sends(inputs: RunInputs) -> DataFrame:
    """Closed-window sends with their label and send-day activity."""
    m = Measurement(inputs)
    outcomes = att.send_outcomes(m.sends, m.conversions)
    shop_rows = act.stream_filter(act.valid_id_filter(inputs.activity, inputs.policy), inputs.config.stream_token)
    return prop.training_rows(outcomes, shop_rows, inputs.config.as_of, inputs.policy)


def conversion_propensity_model(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Today's audience in priority order with each person's probability of
    converting within the attribution window, learnt from past sends.

    With no labelled send (or only one class of outcome) there is nothing to
    learn from; the score is then null rather than a made-up number.
    """
    inputs = RunInputs(spark, source_dir, config)
    build = AudienceBuild(inputs)
    require_orders_on(build)
    today = aud.priority_order(build.final)
    training = labelled_sends(inputs).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        classes = training.select(prop.LABEL).distinct().count()
        if classes < 2:
            return today.select(*aud.AUDIENCE_COLUMNS, "priority", F.lit(None).cast("double").alias("propensity"))
        model = prop.fit_propensity(training)
    finally:
        training.unpersist()
    return prop.score(model, today.select(*aud.AUDIENCE_COLUMNS, "priority")).select(*SCORED_COLUMNS)


def propensity_backtest(
    spark: SparkSession, source_dir: str, config: RunConfig | None = None, holdout_days: int = 14
) -> DataFrame:
    """Does the learnt score rank past sends better than the intent tier?

    Closed-window sends of the last ``holdout_days`` send days are held out;
    the model is fitted on the earlier ones, scores the held-out sends, and
    the result is the held-out sends by score decile with both AUCs.  When
    the earlier sends hold one outcome only, no model can be fitted: the
    deciles are then of the tier score and ``model_auc`` is null.
    """
    inputs = RunInputs(spark, source_dir, config)
    labelled = labelled_sends(inputs).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        last = labelled.agg(F.max("send_date")).first()[0]
        if last is None:
            return _empty_backtest(spark)
        cutoff = F.date_sub(F.lit(last), holdout_days - 1)
        train = labelled.where(F.col("send_date") < cutoff)
        held_out = labelled.where(F.col("send_date") >= cutoff)
        train_sends = train.count()
        if train.select(prop.LABEL).distinct().count() < 2:
            scored = held_out.withColumn("propensity", prop.tier_score())
            model_auc = None
        else:
            scored = prop.score(prop.fit_propensity(train), held_out)
            model_auc = prop.auc_of(scored, "propensity")
        scored = scored.withColumn("tier_score", prop.tier_score()).persist(StorageLevel.MEMORY_AND_DISK)
        tier_auc = prop.auc_of(scored, "tier_score")
        report = sinks.write_table(
            prop.decile_report(scored, model_auc, tier_auc, train_sends),
            new_run_folder(spark, "propensity-backtest"),
        )
        scored.unpersist()
        return report
    finally:
        labelled.unpersist()


def _empty_backtest(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [],
        "decile int, sends bigint, conversions bigint, cvr_pct double, min_score double, max_score double, "
        "model_auc double, tier_auc double, train_sends bigint, held_out_sends bigint",
    )
