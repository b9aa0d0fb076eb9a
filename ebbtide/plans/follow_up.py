"""Jobs on what became of earlier sends: whom to message again, whether credit
went to the right orders, and what share of revenue was recovered."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.config import RunConfig
from ebbtide.operators import credit
from ebbtide.operators import customers as cust
from ebbtide.operators import follow_up
from ebbtide.operators import ledger as led
from ebbtide.plans.inputs import RunInputs
from ebbtide.plans.measurement import Measurement
from ebbtide.session import new_run_folder
from ebbtide.sources import sinks
from ebbtide.sources.tables import require_table

FOLLOW_UP_SENDS = date(2025, 3, 31), date(2025, 4, 19)
RECOVERY_SENDS = date(2025, 4, 1), date(2025, 4, 27)


def follow_up_audience(
    spark: SparkSession,
    source_dir: str,
    config: RunConfig | None = None,
    sent_between: tuple[date, date] = FOLLOW_UP_SENDS,
) -> DataFrame:
    """Recipients of the given send dates who have bought nothing since and may
    be messaged again.

    Writes the list, and a log of the recipients dropped for an order with the
    ids of their orders.  Stops before writing anything if there is no orders
    table, as everyone would look like a non-buyer."""
    i = RunInputs(spark, source_dir, replace(config or RunConfig(), sent_between=sent_between))
    require_table(spark, i.tables.path("shop_orders"))
    folder = new_run_folder(spark, "follow-up")
    dated = Measurement(i).sends.where(F.col("phone_clean").isNotNull())
    open_sends, buyers = follow_up.split_by_later_order(dated, i.orders, i.config.as_of)
    cooling = led.active_cooldown(i.ledger, i.config.as_of, i.policy)
    sinks.write_table(follow_up.later_orders(buyers, i.orders, i.config.as_of), f"{folder}/dropped_for_orders")
    return sinks.write_table(follow_up.follow_up_list(open_sends, cooling, i.optout_phones), f"{folder}/follow_up_list")


def attribution_audit_job(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Credited and missed (send, order) pairs, judged by the accounts behind
    the orders."""
    i = RunInputs(spark, source_dir, config)
    m = Measurement(i)
    clusters = cust.identity_clusters(i.customers_raw, i.members, i.policy)
    conversions = sinks.write_table(m.conversions, f"{new_run_folder(spark, 'attribution-audit')}/conversions")
    return credit.attribution_audit(m.sends, m.orders, conversions, i.tables.order_accounts(), clusters, i.policy)


def recovered_revenue_share_job(
    spark: SparkSession,
    source_dir: str,
    config: RunConfig | None = None,
    sent_between: tuple[date, date] = RECOVERY_SENDS,
) -> DataFrame:
    """Recovered orders against all store orders, for sends of the given dates
    and the orders that their windows can hold."""
    m = Measurement(RunInputs(spark, source_dir, replace(config or RunConfig(), sent_between=sent_between)))
    last = date.fromordinal(sent_between[1].toordinal() + m.policy.attribution_days)
    return credit.recovered_revenue_share(m.orders, m.conversions, sent_between[0], last)
