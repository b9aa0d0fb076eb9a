"""Who gets credit for an order: checks of attribution against the shop
accounts, and recovered orders against all orders."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.config import Policy
from ebbtide.functions import columns as C
from ebbtide.operators.attribution import interval_join

PAIR = ["batch_id", "seq", "order_id"]


def known_id(c: Column | str) -> Column:
    """A trimmed customer id; null when blank."""
    return F.nullif(C.trim_ws(c), F.lit(""))


def with_identity(rows: DataFrame, clusters: DataFrame) -> DataFrame:
    """``rows`` with ``identity``: the cluster of their ``customer_id``, the id
    itself where no cluster lists it, null where the id is unknown."""
    ids = clusters.select(F.col("customer_id").alias("_id"), "cluster_id")
    own = known_id("customer_id")
    return rows.join(ids, own == F.col("_id"), "left").withColumn("identity", F.coalesce("cluster_id", own)).drop("_id", "cluster_id")


def attribution_audit(
    sends: DataFrame,
    orders: DataFrame,
    conversions: DataFrame,
    accounts: DataFrame,
    clusters: DataFrame,
    policy: Policy = Policy(),
) -> DataFrame:
    """Credited (send, order) pairs, and pairs of one identity that got no credit.

    ``verdict`` is ``confirmed`` or ``wrong`` where both identities are known,
    ``unverifiable`` where one isn't, and ``missed`` without credit.  ``sends``
    are dated, ``accounts`` name the customer behind an order, ``clusters`` group
    customers of one household.  Every conversion is in the result once."""
    sender = with_identity(sends, clusters)
    buyer = with_identity(
        orders.join(accounts.groupBy("order_id").agg(F.max(known_id("customer_id")).alias("customer_id")), "order_id", "left"),
        clusters,
    )
    same_person = interval_join(sender, buyer, "identity", "identity", policy)
    missed = (
        same_person.join(conversions.select(*PAIR), PAIR, "left_anti")
        .dropDuplicates(PAIR)
        .select(*PAIR, "order_date", "tier", "order_amount", F.lit(None).cast("string").alias("credited_by"), F.lit("missed").alias("verdict"))
    )
    send_identity = sender.groupBy("batch_id", "seq").agg(F.max("identity").alias("sender"))
    order_identity = buyer.groupBy("order_id").agg(F.max("identity").alias("buyer"))
    equal = F.col("sender") == F.col("buyer")
    verdict = F.when(equal, "confirmed").when(~equal, "wrong").otherwise("unverifiable")
    credited = (
        conversions.join(send_identity, ["batch_id", "seq"], "left")
        .join(order_identity, "order_id", "left")
        .select(*PAIR, "order_date", "tier", "order_amount", F.col("match_method").alias("credited_by"), verdict.alias("verdict"))
    )
    return credited.unionByName(missed)


def recovered_revenue_share(orders: DataFrame, conversions: DataFrame, first: date, last: date) -> DataFrame:
    """Orders dated ``first`` to ``last`` per day and in total, and those among
    them that ``conversions`` credit, each counted once.

    The total row (null date) is there even without orders; a ratio is null
    when its divisor is 0."""
    recovered = conversions.select("order_id").distinct().withColumn("recovered", F.lit(True))
    inside = orders.where(F.col("order_date").between(F.lit(first), F.lit(last))).join(recovered, "order_id", "left")
    amount, credited = F.col("amount"), F.col("recovered").isNotNull()
    money = lambda c, name: F.coalesce(F.sum(c), F.lit(0)).cast(C.MONEY).alias(name)
    figures = [
        F.count(F.lit(1)).alias("orders"),
        money(amount, "revenue"),
        F.count_if(credited).alias("recovered_orders"),
        money(F.when(credited, amount), "recovered_revenue"),
    ]
    per_day = inside.groupBy("order_date").agg(*figures).withColumn("is_total", F.lit(False))
    total = per_day.agg(
        F.lit(None).cast("date").alias("order_date"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast(per_day.schema[c].dataType).alias(c) for c in per_day.columns[1:-1]],
    ).withColumn("is_total", F.lit(True))
    ratio = lambda a, b: F.try_divide(F.col(a).cast("double"), F.col(b).cast("double"))
    return per_day.unionByName(total).select(
        "order_date",
        "is_total",
        "orders",
        "revenue",
        "recovered_orders",
        "recovered_revenue",
        C.percent("recovered_revenue", "revenue").alias("revenue_share"),
        ratio("revenue", "orders").alias("average_order"),
        ratio("recovered_revenue", "recovered_orders").alias("recovered_average_order"),
    )
