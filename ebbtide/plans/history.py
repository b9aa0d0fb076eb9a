"""Send-history jobs: cooldowns, ledger log and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbtide.config import RunConfig
from ebbtide.operators import ledger as led
from ebbtide.plans.inputs import RunInputs
from ebbtide.session import new_run_folder
from ebbtide.sources import sinks


def active_cooldown_job(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Sends still cooling down on the run date."""
    i = RunInputs(spark, source_dir, config)
    return led.active_cooldown(i.ledger, i.config.as_of, i.policy)


def cooldown_status_job(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Active cooldown rows per batch and in total."""
    i = RunInputs(spark, source_dir, config)
    return led.cooldown_status(i.ledger, i.config.as_of)


def ledger_log_job(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """The whole ledger with an in-cooldown flag."""
    i = RunInputs(spark, source_dir, config)
    return led.ledger_log(i.ledger, i.config.as_of)


def day_offsets_job(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Expected expiry, window end and recorded cooldown length per send."""
    i = RunInputs(spark, source_dir, config)
    return led.day_offsets(i.ledger, i.policy)


def batch_label_job(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Batch label of each send date in the ledger."""
    i = RunInputs(spark, source_dir, config)
    return led.batch_labels(i.ledger, i.policy)


def cooldown_violations_job(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Sends to phones still in an earlier send's cooldown."""
    i = RunInputs(spark, source_dir, config)
    return led.cooldown_violations(led.ledger_dedup(i.ledger), i.policy)


def optout_violations_job(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Sends to opted-out phones."""
    i = RunInputs(spark, source_dir, config)
    return led.optout_violations(led.ledger_dedup(i.ledger), i.optout_phones)


def send_history_report(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Write the ledger log and the cooldown status for the run date; return
    the written log."""
    i = RunInputs(spark, source_dir, config)
    folder = new_run_folder(spark, "send-history")
    log = sinks.write_table(led.ledger_log(i.ledger, i.config.as_of), f"{folder}/ledger_log")
    sinks.write_table(led.cooldown_status(i.ledger, i.config.as_of), f"{folder}/cooldown_status")
    return log
