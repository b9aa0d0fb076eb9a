"""Who may be messaged again: earlier recipients who bought nothing since."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: Value bands and messages as the follow-up list shows them.
BAND_LABELS = {"vip": "VIP客戶", "key": "重要客戶", "active": "活躍客戶", "regular": "一般客戶", "prospect": "潛在新客"}
MESSAGE_LABELS = {
    "vip": "VIP關懷問候 + 專屬優惠",
    "key": "VIP關懷問候 + 專屬優惠",
    "active": "新品推薦 + 回購優惠",
    "regular": "產品推薦 + 滿額免運",
}
FIRST_ORDER_MESSAGE = "品牌介紹 + 首購優惠碼"

KEYS = ("email_key", "name_key")


def _label(band: str, labels: dict[str, str], otherwise: str | None = None) -> Column:
    found = F.lit(otherwise)
    for value, label in labels.items():
        found = F.when(F.col(band) == value, F.lit(label)).otherwise(found)
    return found


def split_by_later_order(sends: DataFrame, orders: DataFrame, as_of: date) -> tuple[DataFrame, DataFrame]:
    """Sends whose recipient ordered nothing from the send date to ``as_of``,
    and the others.

    An order counts in any status, by email or by name.  Its date is later than
    a send exactly if the latest date of that key is, so each key brings one
    row to the join, however many orders it has."""
    known = orders.where(F.col("order_date") <= F.lit(as_of))
    flagged = sends
    for key in KEYS:
        latest = known.where(F.col(key).isNotNull()).groupBy(F.col(key).alias(f"_{key}")).agg(F.max("order_date").alias(f"_{key}_last"))
        flagged = flagged.join(latest, F.col(key) == F.col(f"_{key}"), "left").drop(f"_{key}")
    bought = F.coalesce(F.greatest(*[F.col(f"_{key}_last") for key in KEYS]) >= F.col("send_date"), F.lit(False))
    flagged = flagged.withColumn("_bought", bought).drop(*[f"_{key}_last" for key in KEYS])
    return flagged.where(~F.col("_bought")).drop("_bought"), flagged.where("_bought").drop("_bought")


def later_orders(buyers: DataFrame, orders: DataFrame, as_of: date) -> DataFrame:
    """The recipients in ``buyers`` with the ids of their orders since the send."""
    known = orders.where(F.col("order_date") <= F.lit(as_of))
    found = None
    for key in KEYS:
        own = known.select(F.col(key).alias("_key"), "order_id", "order_date")
        pairs = buyers.join(own, (F.col(key) == F.col("_key")) & (F.col("order_date") >= F.col("send_date")))
        pairs = pairs.select("batch_id", "seq", "phone_clean", "send_date", "order_id")
        found = pairs if found is None else found.unionByName(pairs)
    return found.groupBy("batch_id", "seq", F.col("phone_clean").alias("phone"), "send_date").agg(
        F.array_sort(F.collect_set("order_id")).alias("order_ids")
    )


def follow_up_list(sends: DataFrame, cooling: DataFrame, optout_phones: DataFrame) -> DataFrame:
    """One row per phone of ``sends``, from its latest send, with the message to
    send; phones that are in a cooldown or on the opt-out list are left out."""
    blocked = cooling.select("phone_clean").unionByName(optout_phones.select(F.col("phone").alias("phone_clean")))
    free = sends.join(blocked.where("phone_clean IS NOT NULL").distinct(), "phone_clean", "left_anti")
    columns = ["customer_id", "full_name", "email", "tier", "value_band"]
    latest = F.min(F.struct(F.datediff(F.lit(date(2000, 1, 1)), "send_date").alias("newest"), "batch_id", "seq", "send_date", *columns))
    return (
        free.groupBy(F.col("phone_clean").alias("phone"))
        .agg(latest.alias("s"))
        .select(
            "phone",
            *[f"s.{c}" for c in columns],
            _label("s.value_band", BAND_LABELS).alias("value_label"),
            _label("s.value_band", MESSAGE_LABELS, FIRST_ORDER_MESSAGE).alias("message_label"),
            F.col("s.send_date").alias("last_sent"),
        )
    )
