"""Jobs that measure what messages add, and target those whom they move."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.config import RunConfig
from ebbtide.operators import attribution as att
from ebbtide.operators import experiments as exp
from ebbtide.plans.inputs import RunInputs
from ebbtide.session import new_run_folder
from ebbtide.sources import sinks

LEARN_UNTIL, SCORE_FROM = date(2025, 4, 10), date(2025, 4, 14)


def candidate_outcomes(inputs: RunInputs) -> DataFrame:
    """Every candidate with whether they converted."""
    orders = att.eligible_orders(inputs.orders, inputs.test_accounts)
    return exp.with_outcome(inputs.tables.batch_candidates(), orders, inputs.policy)


def incremental_lift_job(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Lift of messaged over held-out candidates: overall, per tier and band."""
    return exp.incremental_lift(candidate_outcomes(RunInputs(spark, source_dir, config)))


def uplift_targeting(
    spark: SparkSession,
    source_dir: str,
    config: RunConfig | None = None,
    learn_until: date = LEARN_UNTIL,
    score_from: date = SCORE_FROM,
) -> DataFrame:
    """Later candidates ranked by how much a message raises their chance to buy.

    Learns from candidates up to ``learn_until``, whose windows close before
    ``score_from``.  Saves the model, and writes the conversion rates of
    messaged and held-out candidates per decile."""
    folder = new_run_folder(spark, "uplift")
    outcomes = sinks.write_table(candidate_outcomes(RunInputs(spark, source_dir, config)), f"{folder}/outcomes")
    earlier, later = exp.split_by_date(outcomes, learn_until, score_from)
    model = exp.fit_uplift(earlier)
    if model is not None:
        model.save(f"{folder}/model")
    ranked = exp.with_decile(exp.predict_uplift(model, later), F.col("uplift"), "candidate_id")
    scored = sinks.write_table(
        ranked.select("candidate_id", "batch_date", "held_out", "converted", "uplift", "decile"), f"{folder}/scored"
    )
    sinks.write_table(exp.decile_rates(scored), f"{folder}/decile_rates")
    return scored
