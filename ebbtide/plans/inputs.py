"""Typed inputs of one run, built lazily from the raw tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.config import RunConfig
from ebbtide.sources import ingest
from ebbtide.sources.tables import SourceTables


class RunInputs:
    """The raw tables of a source folder and their typed forms.

    Frames are plain lazy DataFrames; a job that reuses one several times
    persists it itself.  ``ledger_override`` lets a job run against its own
    ledger table instead of the source folder's send history, and
    ``cooling_override`` look for cooldowns only in those of its rows that can
    still have one.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        config: RunConfig | None = None,
        ledger_override: DataFrame | None = None,
        cooling_override: DataFrame | None = None,
    ):
        self.spark = spark
        self.config = config or RunConfig()
        self.policy = self.config.policy
        self.tables = SourceTables(spark, source_dir)
        self._ledger_override = ledger_override
        self._cooling_override = cooling_override

    @cached_property
    def activity(self) -> DataFrame:
        return ingest.activity_export_ingest(self.tables.activity_export())

    @cached_property
    def activity_today(self) -> DataFrame:
        """Activity rows of the run date.  All lines of an export file have one
        date, so the filter comes first and other days are never read."""
        lines = self.tables.activity_export().where(F.col("export_date") == F.lit(self.config.as_of))
        return ingest.activity_export_ingest(lines)

    @cached_property
    def customers_raw(self) -> DataFrame:
        return self.tables.shop_customers()

    @cached_property
    def customers(self) -> DataFrame:
        return ingest.customer_snapshot_ingest(self.customers_raw, self.policy)

    @cached_property
    def members(self) -> DataFrame:
        return self.tables.new_members()

    @cached_property
    def optout_phones(self) -> DataFrame:
        return ingest.optout_ingest(self.tables.optout_rows(), self.policy)

    @cached_property
    def orders(self) -> DataFrame:
        return ingest.orders_ingest(self.tables.shop_orders())

    @cached_property
    def test_accounts(self) -> DataFrame:
        return self.tables.test_accounts()

    @cached_property
    def ledger_raw(self) -> DataFrame:
        if self._ledger_override is not None:
            return self._ledger_override
        return self.tables.send_ledger()

    @cached_property
    def ledger(self) -> DataFrame:
        return ingest.ledger_ingest(self.ledger_raw, self.policy)

    @cached_property
    def cooling_sends(self) -> DataFrame:
        """Ledger rows that have every active cooldown among them."""
        if self._cooling_override is None:
            return self.ledger
        return ingest.ledger_ingest(self._cooling_override, self.policy)

    @cached_property
    def site_events(self) -> DataFrame:
        return self.tables.site_events()
