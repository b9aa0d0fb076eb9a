"""Ingest jobs (raw tables to typed tables) and per-column cleaning jobs.

Each ``*_ingest`` job writes its typed table to a fresh run folder and
returns it read back; the column jobs apply one cleaning rule to a whole
table so the rule can be checked at scale.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.config import RunConfig
from ebbtide.functions import columns as C
from ebbtide.operators.quality import failure_reason
from ebbtide.plans.inputs import RunInputs
from ebbtide.session import new_run_folder
from ebbtide.sources import ingest, sinks

log = logging.getLogger(__name__)


def activity_export_ingest(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Parse every export line into a typed activity row; write the typed
    table and the quarantine of unreadable lines; log line counts per file.

    The export is parsed once: the typed table is written with each line's
    problem (and, for problem lines only, the raw text), and the quarantine
    and the per-file counts are read from that written table.
    """
    i = RunInputs(spark, source_dir, config)
    folder = new_run_folder(spark, "activity")
    lines = i.tables.activity_export()
    fields = ingest.parse_export_fields(ingest.export_data_lines(lines))
    issue = failure_reason()
    flagged = fields.withColumn("issue", issue).withColumn(
        "issue_line", F.when(F.col("issue").isNotNull(), F.col("line"))
    )
    written = sinks.write_table(ingest.type_export_fields(flagged, ("issue", "issue_line")), f"{folder}/activity")
    sinks.write_table(
        written.where(F.col("issue").isNotNull()).select(
            "file_name", "line_no", "export_date", F.col("issue_line").alias("line"), F.col("issue").alias("reason")
        ),
        f"{folder}/quarantine",
    )
    counts = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("raw_lines")).join(
        written.groupBy("file_name").agg(F.count(F.lit(1)).alias("parsed_rows")), "file_name", "left"
    )
    sinks.write_table(counts, f"{folder}/line_counts")
    return written.select(*ingest.ACTIVITY_COLUMNS)


def customer_snapshot_ingest(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Typed, contactable customer table, written and read back."""
    i = RunInputs(spark, source_dir, config)
    return sinks.write_table(i.customers, f"{new_run_folder(spark, 'customers')}/customers")


def optout_ingest(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Normalised opt-out phones, written and read back."""
    i = RunInputs(spark, source_dir, config)
    return sinks.write_table(i.optout_phones, f"{new_run_folder(spark, 'optouts')}/optout_phones")


def orders_ingest(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Typed orders with match keys, written and read back."""
    i = RunInputs(spark, source_dir, config)
    return sinks.write_table(i.orders, f"{new_run_folder(spark, 'orders')}/orders")


def ledger_ingest(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Typed send history, every row kept."""
    i = RunInputs(spark, source_dir, config)
    return i.ledger.select(*ingest.LEDGER_TYPED_COLUMNS)


# --- single cleaning rules over whole tables ----------------------------------


def lenient_number_job(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Order amount text read as a number, unreadable as 0."""
    orders = RunInputs(spark, source_dir, config).tables.shop_orders()
    return orders.select("order_id", F.col("amount").alias("amount_text"), C.lenient_double("amount").alias("amount"))


def match_key_job(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Order email and name match keys."""
    orders = RunInputs(spark, source_dir, config).tables.shop_orders()
    return orders.select(
        "order_id", C.match_key("email").alias("email_key"), C.match_key("customer_name").alias("name_key")
    )


def money_amount_job(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Lifetime spend parsed from currency text."""
    i = RunInputs(spark, source_dir, config)
    return i.customers_raw.select(
        "customer_id", "lifetime_spend_raw", C.money_amount("lifetime_spend_raw", i.policy).alias("lifetime_spend")
    )


def value_band_job(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Value band of every snapshot row."""
    i = RunInputs(spark, source_dir, config)
    spend = C.money_amount("lifetime_spend_raw", i.policy)
    return i.customers_raw.select(
        "customer_id", "lifetime_spend_raw", spend.alias("lifetime_spend"), C.value_band(spend, i.policy).alias("value_band")
    )


def message_type_job(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Message template of every snapshot row."""
    i = RunInputs(spark, source_dir, config)
    band = C.value_band(C.money_amount("lifetime_spend_raw", i.policy), i.policy)
    return i.customers_raw.select("customer_id", band.alias("value_band"), C.message_type(band, i.policy).alias("message_type"))


PHONE_COLUMNS = ["contact_phone", "member_phone", "recipient_phone"]


def best_phone_job(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """First filled-in phone column of every snapshot row."""
    i = RunInputs(spark, source_dir, config)
    return i.customers_raw.select(
        "customer_id",
        C.best_phone(*PHONE_COLUMNS).alias("best_phone"),
        C.best_phone_source(PHONE_COLUMNS).alias("source_column"),
    )


def clean_phone_job(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Each phone column cleaned to 8 digits or null."""
    i = RunInputs(spark, source_dir, config)
    return i.customers_raw.select(
        "customer_id",
        C.clean_phone("contact_phone", i.policy).alias("contact_clean"),
        C.clean_phone("member_phone", i.policy).alias("member_clean"),
        C.clean_phone("recipient_phone", i.policy).alias("recipient_clean"),
    )


def lenient_date_job(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Parsed send and expiry dates of every ledger row."""
    i = RunInputs(spark, source_dir, config)
    return i.ledger.select("batch_id", "seq", "send_date_parsed", "cooldown_until_parsed")
