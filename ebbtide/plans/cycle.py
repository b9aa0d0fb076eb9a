"""The daily cycle: measure earlier sends, build today's audience, record it.

State lives in a workspace folder: the send ledger (a Parquet table
partitioned by send date, expiry date and batch), each day's lists and reports, and a
progress marker for replays.  Steps run in a fixed order, and the ledger is
written last, so a stopped run can simply be run again:

* measurement ignores the batch being built, so it is unaffected by an
  earlier attempt of the same day;
* cooldown ignores that batch too, so the audience comes out the same;
* appending the batch overwrites its own partition only.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.config import RunConfig
from ebbtide.functions import columns as C
from ebbtide.plans.audience import run_audience
from ebbtide.plans.inputs import RunInputs
from ebbtide.plans.measurement import GrowingMeasurement, Measurement, run_measurement
from ebbtide.session import new_run_folder
from ebbtide.sources import sinks
from ebbtide.sources.tables import SourceTables, require_table


def batch_rows(audience: DataFrame, as_of: date, config: RunConfig) -> DataFrame:
    """Ledger rows for today's audience: send date, expiry (send + cooldown
    days) as text, today's batch label, and seq in priority order."""
    policy = config.policy
    return audience.select(
        F.lit(as_of.isoformat()).alias("send_date"),
        F.lit((as_of + timedelta(days=policy.cooldown_days)).isoformat()).alias("cooldown_until"),
        "full_name",
        "phone",
        "email",
        "tier",
        "value_band",
        "event_count",
        "lifetime_spend_raw",
        "customer_id",
        F.lit(C.batch_label_text(as_of, policy)).alias("batch_id"),
        F.lit(None).cast("string").alias("note"),
        F.col("priority").cast("bigint").alias("seq"),
    )


BATCH_COLUMNS = [
    "phone",
    "send_date",
    "cooldown_until",
    "full_name",
    "email",
    "tier",
    "value_band",
    "event_count",
    "lifetime_spend_raw",
    "customer_id",
    "batch_id",
    "note",
    "seq",
]


class Workspace:
    """Folder layout of a cycle's own tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.ledger = f"{self.root}/ledger"
        self.progress = f"{self.root}/progress"

    def day(self, as_of: date) -> str:
        return f"{self.root}/days/{as_of.isoformat()}"

    def ensure_ledger(self, history: DataFrame) -> None:
        """Create the ledger from existing send history the first time."""
        if not sinks.path_exists(self.spark, self.ledger):
            sinks.import_ledger(history, self.ledger)

    def read_ledger(self, cooling_on: date | None = None) -> DataFrame:
        return sinks.read_ledger(self.spark, self.ledger, cooling_on)

    def inputs(self, source_dir: str, config: RunConfig) -> RunInputs:
        """Inputs of a run that keeps its sends in this ledger."""
        cooling = self.read_ledger(config.as_of)
        return RunInputs(self.spark, source_dir, config, self.read_ledger(), cooling)


def run_daily_cycle(
    spark: SparkSession,
    source_dir: str,
    config: RunConfig,
    workspace: Workspace,
    measured: GrowingMeasurement | None = None,
) -> DataFrame:
    """One day: measurement reports, then lists, then the ledger batch.
    Returns the recorded batch, read back from the ledger.  ``measured`` keeps
    what is known of earlier batches from one day of a replay to the next."""
    as_of = config.as_of
    label = C.batch_label_text(as_of, config.policy)
    require_table(spark, SourceTables(spark, source_dir).path("shop_orders"))
    workspace.ensure_ledger(SourceTables(spark, source_dir).send_ledger())

    inputs = workspace.inputs(source_dir, config)
    day = workspace.day(as_of)

    if measured is None:
        before_today = Measurement(inputs, ledger=inputs.ledger.where(F.col("batch_id") != F.lit(label)))
    else:
        before_today = measured.before_batch(inputs, label)
    run_measurement(before_today, f"{day}/reports")

    audience = run_audience(inputs, f"{day}/lists").audience
    sinks.append_batch(batch_rows(audience, as_of, config), label, workspace.ledger)
    return workspace.read_ledger().where(F.col("batch_id") == F.lit(label)).select(*BATCH_COLUMNS)


def _config_with_workspace(spark: SparkSession, config: RunConfig | None, purpose: str) -> RunConfig:
    config = config or RunConfig()
    if config.workspace is None:
        config = replace(config, workspace=new_run_folder(spark, purpose))
    return config


def daily_cycle(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Entry point for one day; returns the batch recorded in the ledger."""
    config = _config_with_workspace(spark, config, "cycle")
    return run_daily_cycle(spark, source_dir, config, Workspace(spark, config.workspace))


def ledger_append(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Record today's audience as a batch of the workspace ledger (created
    from the send history if needed); returns the batch as written."""
    config = _config_with_workspace(spark, config, "ledger")
    workspace = Workspace(spark, config.workspace)
    tables = SourceTables(spark, source_dir)
    workspace.ensure_ledger(tables.send_ledger())
    inputs = workspace.inputs(source_dir, config)
    audience = run_audience(inputs, f"{workspace.day(config.as_of)}/lists").audience
    label = C.batch_label_text(config.as_of, config.policy)
    sinks.append_batch(batch_rows(audience, config.as_of, config), label, workspace.ledger)
    return workspace.read_ledger().where(F.col("batch_id") == F.lit(label)).select(*BATCH_COLUMNS)


def run_backfill(spark: SparkSession, source_dir: str, config: RunConfig, start: date, end: date) -> DataFrame:
    """Replay the daily cycle for each date from ``start`` to ``end`` in
    order, each day seeing the ledger left by the day before.  The last
    completed date is recorded after each day; a restart resumes after it.
    Returns the ledger rows of the replayed dates' batches."""
    workspace = Workspace(spark, config.workspace)
    done = sinks.read_text_marker(spark, workspace.progress)
    day = start
    if done is not None:
        day = max(start, date.fromisoformat(done) + timedelta(days=1))
    measured = GrowingMeasurement(spark)
    while day <= end:
        run_daily_cycle(spark, source_dir, replace(config, as_of=day), workspace, measured)
        sinks.write_text_marker(spark, workspace.progress, day.isoformat())
        day += timedelta(days=1)
    labels = [C.batch_label_text(start + timedelta(days=n), config.policy) for n in range((end - start).days + 1)]
    return workspace.read_ledger().where(F.col("batch_id").isin(labels)).select(*BATCH_COLUMNS)


def daily_cycle_backfill(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Replay the ten days ending on the run date."""
    config = _config_with_workspace(spark, config, "backfill")
    end = config.as_of
    return run_backfill(spark, source_dir, config, end - timedelta(days=9), end)
