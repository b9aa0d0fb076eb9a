"""Readers for the shop's raw input tables.

Every table is read with a declared schema, so a scan never infers types and
Catalyst can push filters and column pruning into the Parquet reader.
A missing send ledger reads as an empty table with the ledger's schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

SITE_EVENTS = (
    "event_id bigint, event_ts timestamp_ntz, received_ts timestamp_ntz, client_id string, "
    "user_id string, session_id bigint, stream_name string, event_name string, page_path string, "
    "transaction_id string, revenue double"
)
ACTIVITY_EXPORT = "export_date date, file_name string, line_no bigint, line string"
SHOP_CUSTOMERS = (
    "customer_id string, full_name string, email string, contact_phone string, member_phone string, "
    "recipient_phone string, lifetime_spend_raw string, order_count bigint, registered_at timestamp_ntz"
)
NEW_MEMBERS = (
    "customer_id string, full_name string, email string, phone string, joined_on date, "
    "member_level string, order_count bigint"
)
OPTOUT_ROWS = "row_no bigint, country_code string, phone string"
SHOP_ORDERS = (
    "order_id bigint, order_date date, customer_name string, email string, amount string, status string"
)
SEND_LEDGER = (
    "send_date string, cooldown_until string, full_name string, phone string, email string, tier string, "
    "value_band string, event_count bigint, lifetime_spend_raw string, customer_id string, batch_id string, "
    "note string, seq bigint"
)
TEST_ACCOUNTS = "account_name string, email string, reason string"
BATCH_CANDIDATES = (
    "candidate_id bigint, batch_id string, batch_date date, customer_id string, full_name string, email string, "
    "phone string, tier string, value_band string, event_count bigint, key_events bigint, sessions bigint, held_out boolean"
)
ORDER_ACCOUNTS = "order_id bigint, customer_id string"

SCHEMAS = {
    "site_events": SITE_EVENTS,
    "activity_export": ACTIVITY_EXPORT,
    "shop_customers": SHOP_CUSTOMERS,
    "new_members": NEW_MEMBERS,
    "optout_rows": OPTOUT_ROWS,
    "shop_orders": SHOP_ORDERS,
    "send_ledger": SEND_LEDGER,
    "test_accounts": TEST_ACCOUNTS,
    "batch_candidates": BATCH_CANDIDATES,
    "order_accounts": ORDER_ACCOUNTS,
}

LEDGER_COLUMNS = [f.strip().split(" ")[0] for f in SEND_LEDGER.split(",")]


class SourceTables:
    """The raw tables of one shop, stored as ``<folder>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def site_events(self) -> DataFrame:
        return self.read("site_events")

    def activity_export(self) -> DataFrame:
        return self.read("activity_export")

    def shop_customers(self) -> DataFrame:
        return self.read("shop_customers")

    def new_members(self) -> DataFrame:
        return self.read("new_members")

    def optout_rows(self) -> DataFrame:
        return self.read("optout_rows")

    def shop_orders(self) -> DataFrame:
        return self.read("shop_orders")

    def test_accounts(self) -> DataFrame:
        return self.read("test_accounts")

    def batch_candidates(self) -> DataFrame:
        return self.read("batch_candidates")

    def order_accounts(self) -> DataFrame:
        return self.read("order_accounts")

    def send_ledger(self) -> DataFrame:
        return read_ledger_table(self.spark, self.path("send_ledger"))


def read_ledger_table(spark: SparkSession, path: str) -> DataFrame:
    """Send history in the raw ledger layout; a ledger that does not exist yet
    is an empty table (no cooldowns, nothing to measure)."""
    try:
        return spark.read.schema(SEND_LEDGER).parquet(path).select(*LEDGER_COLUMNS)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], SEND_LEDGER)
        raise


def require_table(spark: SparkSession, path: str) -> None:
    """Raise ``FileNotFoundError`` when a required input table is absent."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"required input table is missing: {path}")
