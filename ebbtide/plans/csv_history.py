"""First run of a shop that has kept its history in CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbtide.config import RunConfig
from ebbtide.session import new_run_folder
from ebbtide.sources import csv_files, ingest, sinks


def import_csv_history(spark: SparkSession, folder: str, config: RunConfig | None = None) -> DataFrame:
    """Load ``ledger.csv``, ``orders.csv`` and the analytics exports
    (``exports/<date>/<file>``) below ``folder`` into the typed ledger, orders
    and activity tables; return the ledger.

    Each of the three is cleaned by the rules that hold for the stored tables."""
    config = config or RunConfig()
    folder, tables = folder.rstrip("/"), new_run_folder(spark, "csv-history")
    lines = csv_files.read_export_files(spark, f"{folder}/exports", f"{tables}/export_lines")
    sinks.write_table(ingest.activity_export_ingest(lines), f"{tables}/activity")
    sinks.write_table(ingest.orders_ingest(csv_files.read_orders_csv(spark, f"{folder}/orders.csv")), f"{tables}/orders")
    ledger = csv_files.read_ledger_csv(spark, f"{folder}/ledger.csv")
    return sinks.write_table(ingest.ledger_ingest(ledger, config.policy), f"{tables}/ledger")
