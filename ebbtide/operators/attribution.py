"""Attribution: credit orders to earlier sends.

A send converts when an eligible order with the same email key is placed from
the send date to send date + 3 days.  Sends with no email hit in their window
fall back to the exact name key.  Orders are never used up.

The interval join is written as an equi-join on (key, day): each send is
expanded into the days of its window (four rows), so the join needs no range
condition and a busy key is spread over its days instead of meeting every
order of that key in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.config import Policy
from ebbtide.functions import columns as C

CONVERSION_COLUMNS = [
    "batch_id",
    "seq",
    "order_id",
    "send_date",
    "order_date",
    "days_to_convert",
    "full_name",
    "email",
    "phone",
    "tier",
    "value_band",
    "order_amount",
    "match_method",
]


def eligible_orders(orders: DataFrame, test_accounts: DataFrame) -> DataFrame:
    """Paid orders that are not from a test account (by email key or by
    account-name key)."""
    test_emails = test_accounts.select(C.match_key("email").alias("email_key")).dropna().distinct()
    test_names = test_accounts.select(C.match_key("account_name").alias("name_key")).dropna().distinct()
    return (
        orders.where(F.col("status") == "paid")
        .join(test_emails, "email_key", "left_anti")
        .join(test_names, "name_key", "left_anti")
        .select("order_id", "order_date", "customer_name", "email", "amount", "email_key", "name_key")
    )


def _window_days(sends: DataFrame, key: str, policy: Policy) -> DataFrame:
    offsets = F.sequence(F.lit(0), F.lit(policy.attribution_days))
    return (
        sends.where(F.col(key).isNotNull() & F.col("send_date").isNotNull())
        .select("*", F.explode(offsets).alias("days_to_convert"))
        .withColumn("order_date", F.date_add("send_date", F.col("days_to_convert")))
    )


def interval_join(sends: DataFrame, orders: DataFrame, key: str, method: str, policy: Policy) -> DataFrame:
    """(send, order) pairs with equal ``key`` and the order inside the send's
    window, tagged with ``method``."""
    expanded = _window_days(sends, key, policy)
    order_side = orders.where(F.col(key).isNotNull()).select(
        F.col(key), "order_date", "order_id", F.col("amount").alias("order_amount")
    )
    return expanded.join(order_side, [key, "order_date"], "inner").select(
        "batch_id",
        "seq",
        "order_id",
        "send_date",
        "order_date",
        F.col("days_to_convert").cast("int").alias("days_to_convert"),
        "full_name",
        "email",
        "phone",
        "tier",
        "value_band",
        "order_amount",
        F.lit(method).alias("match_method"),
    )


def attribution_email(sends: DataFrame, orders: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """(send, order) pairs with equal email keys inside the send's window.
    ``sends`` carry ``send_date`` (the batch anchor date)."""
    return interval_join(sends, orders, "email_key", "email", policy)


def attribution_with_fallback(sends: DataFrame, orders: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Email matches, plus name matches for sends with no email match in
    their window.  Precedence is per send, keyed by (batch_id, seq)."""
    by_email = attribution_email(sends, orders, policy)
    hit = by_email.select("batch_id", "seq").distinct()
    fallback_sends = sends.join(hit, ["batch_id", "seq"], "left_anti")
    by_name = interval_join(fallback_sends, orders, "name_key", "name", policy)
    return by_email.unionByName(by_name)


def converted_sends(conversions: DataFrame) -> DataFrame:
    """Distinct (batch_id, seq) of sends with at least one conversion."""
    return conversions.select("batch_id", "seq").distinct()


def send_outcomes(sends: DataFrame, conversions: DataFrame) -> DataFrame:
    """Every send with ``converted`` (has a conversion row) and ``orders``
    (its number of conversion rows)."""
    per_send = conversions.groupBy("batch_id", "seq").agg(F.count(F.lit(1)).alias("orders"))
    orders = F.coalesce("orders", F.lit(0)).cast("bigint")
    return (
        sends.join(per_send, ["batch_id", "seq"], "left")
        .withColumn("orders", orders)
        .withColumn("converted", F.col("orders") > 0)
    )


NON_CONVERTER_COLUMNS = ["batch_id", "seq", "send_date", "full_name", "phone", "email", "tier", "value_band"]


def non_converters(sends: DataFrame, conversions: DataFrame, scope: str = "email") -> DataFrame:
    """Sends whose email key matches no converted send's email key, across
    all batches and methods.  Null counts as a value here: one converted send
    with no email hides every send with no email.

    With ``scope`` ``send``, the sends that did not convert themselves."""
    if scope == "send":
        return sends.join(converted_sends(conversions), ["batch_id", "seq"], "left_anti").select(*NON_CONVERTER_COLUMNS)
    if scope != "email":
        raise ValueError(f"scope is {scope!r}; it has to be 'email' or 'send'")
    converted_keys = (
        conversions.select("batch_id", "seq")
        .distinct()
        .join(sends.select("batch_id", "seq", "email_key"), ["batch_id", "seq"])
        .select(F.col("email_key").alias("converted_key"))
        .distinct()
    )
    return sends.join(
        converted_keys, sends["email_key"].eqNullSafe(converted_keys["converted_key"]), "left_anti"
    ).select(*NON_CONVERTER_COLUMNS)


def conversion_detail(conversions: DataFrame) -> DataFrame:
    """The report's detail listing with a readable lag label."""
    return conversions.select(
        "batch_id",
        "seq",
        "order_id",
        "send_date",
        "order_date",
        C.lag_label("days_to_convert").alias("lag_label"),
        "full_name",
        "phone",
        "tier",
        "value_band",
        "order_amount",
        "match_method",
    )
