"""Campaign measurement: from ledger and orders to conversions and reports.

``Measurement`` lays out the shared frames: deduplicated sends, batch anchor
dates, eligible orders and the conversions.  ``measure_campaigns`` computes
the conversions once, writes them, and derives every report table from that
written copy so that all figures agree.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.config import RunConfig
from ebbtide.operators import attribution as att
from ebbtide.operators import ledger as led
from ebbtide.operators import metrics as met
from ebbtide.plans.inputs import RunInputs
from ebbtide.session import new_run_folder
from ebbtide.sources import sinks

DEDUP_OUTPUT = [
    "batch_id",
    "seq",
    "send_date_parsed",
    "phone_clean",
    "full_name",
    "email",
    "email_key",
    "name_key",
    "tier",
    "value_band",
    "customer_id",
]

BACKTEST_THRESHOLDS = list(range(5, 61, 5))
# Cooldown lengths tried by the cooldown backtest, in days.
COOLDOWN_LENGTHS = list(range(3, 22))


class Measurement:
    """Lazy frames shared by every measurement report, over the batches that
    ``RunConfig.sent_between`` allows by their anchor date."""

    def __init__(self, inputs: RunInputs, ledger: DataFrame | None = None):
        self.inputs = inputs
        self.policy = inputs.policy
        self._ledger = ledger
        self._sent_between = inputs.config.sent_between

    @cached_property
    def ledger(self) -> DataFrame:
        return self._ledger if self._ledger is not None else self.inputs.ledger

    @cached_property
    def deduped(self) -> DataFrame:
        return led.ledger_dedup(self.ledger)

    @cached_property
    def anchors(self) -> DataFrame:
        anchors = led.batch_anchor_date(self.deduped)
        if self._sent_between is None:
            return anchors
        return anchors.where(F.col("anchor_date").between(*map(F.lit, self._sent_between)))

    @cached_property
    def sends(self) -> DataFrame:
        """Deduplicated sends dated by their batch's anchor date."""
        return led.dated_sends(self.deduped, self.anchors)

    @cached_property
    def orders(self) -> DataFrame:
        return att.eligible_orders(self.inputs.orders, self.inputs.test_accounts)

    @cached_property
    def email_conversions(self) -> DataFrame:
        return att.attribution_email(self.sends, self.orders, self.policy)

    @cached_property
    def conversions(self) -> DataFrame:
        return att.attribution_with_fallback(self.sends, self.orders, self.policy)

    def reports(self, conversions: DataFrame) -> dict[str, DataFrame]:
        """Every report table, from one conversions frame."""
        summary = met.batch_summary(self.anchors, conversions)
        return {
            "batch_summary": summary,
            "campaign_kpis": met.campaign_kpis(summary),
            "conversions_by_tier": met.conversions_by_tier(conversions),
            "conversions_by_value": met.conversions_by_value(conversions),
            "non_converters": att.non_converters(self.sends, conversions),
            "conversion_detail": att.conversion_detail(conversions),
        }


def _measurement(spark: SparkSession, source_dir: str, config: RunConfig | None) -> Measurement:
    return Measurement(RunInputs(spark, source_dir, config))


def eligible_orders_job(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Paid orders of non-test accounts, typed, with match keys."""
    return _measurement(spark, source_dir, config).orders


def ledger_dedup_job(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """One send per (batch, phone)."""
    return _measurement(spark, source_dir, config).deduped.select(*DEDUP_OUTPUT)


def batch_anchor_date_job(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Each batch's anchor date and number of sends."""
    return _measurement(spark, source_dir, config).anchors.select("batch_id", "anchor_date", "sent")


def attribution_email_job(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Orders credited to sends by email within the window."""
    return _measurement(spark, source_dir, config).email_conversions.select(*att.CONVERSION_COLUMNS)


def attribution_with_fallback_job(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Email attribution plus the name fallback."""
    return _measurement(spark, source_dir, config).conversions.select(*att.CONVERSION_COLUMNS)


def non_converters_job(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Sends whose email never converted in any batch."""
    m = _measurement(spark, source_dir, config)
    return att.non_converters(m.sends, m.conversions)


def conversion_detail_job(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Conversion listing with lag labels."""
    return att.conversion_detail(_measurement(spark, source_dir, config).conversions)


def batch_summary_job(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Per-batch and total sends, conversions, CVRs and revenue."""
    m = _measurement(spark, source_dir, config)
    return met.batch_summary(m.anchors, m.conversions)


def campaign_kpis_job(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """One-row headline figures."""
    m = _measurement(spark, source_dir, config)
    return met.campaign_kpis(met.batch_summary(m.anchors, m.conversions))


def conversions_by_tier_job(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Conversions, revenue and average order per tier."""
    return met.conversions_by_tier(_measurement(spark, source_dir, config).conversions)


def conversions_by_value_job(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Conversions and revenue per value band."""
    return met.conversions_by_value(_measurement(spark, source_dir, config).conversions)


def _outcomes(m: Measurement) -> DataFrame:
    return att.send_outcomes(m.sends, m.conversions)


def segment_cvr_lift_job(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Recipient CVR and lift per tier and per value band."""
    return met.segment_cvr_lift(_outcomes(_measurement(spark, source_dir, config)))


def conversion_lag_job(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Conversions by days from send to order."""
    m = _measurement(spark, source_dir, config)
    return met.conversion_lag(m.conversions, m.policy)


def revenue_concentration_job(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Share and cumulative share of revenue per value band."""
    return met.revenue_concentration(met.conversions_by_value(_measurement(spark, source_dir, config).conversions))


def non_converter_profile_job(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Non-converting sends by tier and band."""
    m = _measurement(spark, source_dir, config)
    return met.non_converter_profile(att.non_converters(m.sends, m.conversions))


def campaign_health_job(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """CVR grade, tier A lift and lag shares."""
    m = _measurement(spark, source_dir, config)
    conversions = m.conversions
    kpis = met.campaign_kpis(met.batch_summary(m.anchors, conversions))
    lift = met.segment_cvr_lift(att.send_outcomes(m.sends, conversions))
    lag = met.conversion_lag(conversions, m.policy)
    return met.campaign_health(kpis, lift, lag, m.policy)


def report_order_job(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Report positions of the summary rows."""
    m = _measurement(spark, source_dir, config)
    return met.report_order(met.batch_summary(m.anchors, m.conversions))


def display_columns_job(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Summary figures rendered as report text."""
    m = _measurement(spark, source_dir, config)
    return met.display_columns(met.batch_summary(m.anchors, m.conversions))


def daily_campaign_trend_job(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Daily sends, conversions, revenue and trailing 7-day CVR."""
    m = _measurement(spark, source_dir, config)
    return met.daily_campaign_trend(met.batch_summary(m.anchors, m.conversions))


def tier_threshold_backtest_job(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Recipient CVR of sends at or above each event-count threshold."""
    return met.tier_threshold_backtest(_outcomes(_measurement(spark, source_dir, config)), BACKTEST_THRESHOLDS)


def tier_cvr_by_batch_job(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Recipient conversion per batch and tier."""
    return met.tier_cvr_by_batch(_outcomes(_measurement(spark, source_dir, config)))


def send_frequency_per_phone_job(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """How often each phone was messaged and what it brought back."""
    m = _measurement(spark, source_dir, config)
    return met.send_frequency_per_phone(m.sends, m.conversions)


class GrowingMeasurement:
    """Measurement of a ledger that gains one batch at a time, while the orders
    stay as they are.

    What a batch's sends brought depends on no other batch, so each batch is
    measured once and stored, and later reports are made from what is stored."""

    def __init__(self, spark: SparkSession):
        self.folder = new_run_folder(spark, "measured")
        self._sends: DataFrame | None = None
        self._conversions: DataFrame | None = None
        self._latest: str | None = None

    def before_batch(self, inputs: RunInputs, label: str) -> Measurement:
        """All batches of the ledger but ``label``, which is recorded next in place
        of any rows it has."""
        own = F.col("batch_id")
        unmeasured = inputs.ledger.where(own != F.lit(label))
        if self._latest is not None:
            unmeasured = unmeasured.where(own == F.lit(self._latest))
        new = Measurement(inputs, ledger=unmeasured)
        folder = f"{self.folder}/{label}"
        new.sends = sinks.write_table(new.sends, f"{folder}/sends")
        conversions = sinks.write_table(new.conversions.select(*att.CONVERSION_COLUMNS), f"{folder}/conversions")
        if self._latest is None:
            self._sends, self._conversions = new.sends, conversions
        else:
            self._sends = self._sends.where(own != F.lit(label)).unionByName(new.sends)
            self._conversions = self._conversions.where(own != F.lit(label)).unionByName(conversions)
        self._latest = label
        whole = Measurement(inputs)
        whole.deduped = whole.sends = self._sends
        whole.conversions = self._conversions
        return whole


class MeasurementResult:
    def __init__(self, folder: str, conversions: DataFrame, tables: dict[str, DataFrame]):
        self.folder = folder
        self.conversions = conversions
        self.tables = tables


def cooldown_length_backtest_job(
    spark: SparkSession, source_dir: str, config: RunConfig | None = None
) -> DataFrame:
    """Past sends that each cooldown length from 3 to 21 days would have
    suppressed, and the conversions among them."""
    m = _measurement(spark, source_dir, config)
    return met.cooldown_length_backtest(_outcomes(m), led.previous_send_days(m.sends), COOLDOWN_LENGTHS)


def tier_transition_job(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Repeat sends by the move of the phone's tier and band since its
    previous send day, with their conversion rate."""
    m = _measurement(spark, source_dir, config)
    return met.tier_transition(_outcomes(m), led.previous_send_days(m.sends))


def run_measurement(measurement: Measurement, folder: str) -> MeasurementResult:
    """Compute conversions once, write them, then write every report table
    derived from the written conversions.  Sends and batch anchors feed
    several reports, so they are kept in memory for the job's duration."""
    shared = (measurement.sends, measurement.anchors)
    for frame in shared:
        frame.persist()
    try:
        conversions = sinks.write_table(
            measurement.conversions.select(*att.CONVERSION_COLUMNS), f"{folder}/conversions"
        )
        written = {
            name: sinks.write_table(frame, f"{folder}/{name}")
            for name, frame in measurement.reports(conversions).items()
        }
    finally:
        for frame in shared:
            frame.unpersist()
    return MeasurementResult(folder, conversions, written)


def measure_campaigns(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Whole measurement job; returns the written conversions."""
    m = _measurement(spark, source_dir, config)
    folder = f"{m.inputs.config.workspace}/measurement" if m.inputs.config.workspace else new_run_folder(spark, "measurement")
    return run_measurement(m, folder).conversions


def report_tables(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Publish every campaign report and send-history table; returns an index
    of the written tables with their row counts."""
    m = _measurement(spark, source_dir, config)
    as_of = m.inputs.config.as_of
    folder = new_run_folder(spark, "reports")
    result = run_measurement(m, folder)
    written = dict(result.tables)
    written["ledger_log"] = sinks.write_table(led.ledger_log(m.inputs.ledger, as_of), f"{folder}/ledger_log")
    written["cooldown_status"] = sinks.write_table(
        led.cooldown_status(m.inputs.ledger, as_of), f"{folder}/cooldown_status"
    )
    index = None
    for name, frame in written.items():
        part = frame.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
            F.lit(name).alias("table_name"), F.lit(f"{folder}/{name}").alias("path"), "rows"
        )
        index = part if index is None else index.unionByName(part)
    return index
