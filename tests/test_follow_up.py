"""Credit checks and the follow-up list on hand-built rows."""

from __future__ import annotations

import os
import shutil
from datetime import date
from decimal import Decimal

import pytest

from ebbtide.operators import credit, follow_up
from ebbtide.operators.attribution import attribution_with_fallback
from ebbtide.plans import follow_up as jobs
from ebbtide.plans import measurement

DAY = date(2025, 4, 1)
SENDS = (
    "batch_id string, seq long, send_date date, customer_id string, email_key string, name_key string, full_name string, "
    "email string, phone string, phone_clean string, tier string, value_band string"
)
ORDERS = "order_id long, order_date date, amount decimal(18,2), email_key string, name_key string"


def send(seq, customer=None, email=None, name=None, day=DAY, phone="p", band="vip"):
    return ("b", seq, day, customer, email, name, name, email, phone, phone, "A", band)


def order(n, email=None, name=None, day=date(2025, 4, 2)):
    return (n, day, Decimal(10), email, name)


def test_every_verdict_of_the_audit(spark):
    """Made-up people; c1 and c2 are one household."""
    sends = spark.createDataFrame(
        [send(1, " c1 ", "a@x"), send(2, "c3", None, "common"), send(3, "", "g@x"), send(4, "c4", "old@x"), send(5, "c9", "q@x")], SENDS
    )
    orders = spark.createDataFrame(
        [order(1, "a@x"), order(2, "b@x", "common"), order(3, "g@x"), order(4, "new@x"), order(5, "new@x", day=date(2025, 4, 5))], ORDERS
    )
    accounts = spark.createDataFrame([(1, "c2"), (2, "c5"), (3, "c6"), (4, "c4 "), (5, "c4"), (7, None)], "order_id long, customer_id string")
    clusters = spark.createDataFrame([("c1", "c1"), ("c2", "c1"), ("c3", "c3"), ("c5", "c5")], "customer_id string, cluster_id string")
    conversions = attribution_with_fallback(sends, orders)
    found = credit.attribution_audit(sends, orders, conversions, accounts, clusters).collect()
    assert sorted((r["seq"], r["order_id"], r["credited_by"], r["verdict"]) for r in found if r["verdict"] != "missed") == [
        (1, 1, "email", "confirmed"), (2, 2, "name", "wrong"), (3, 3, "email", "unverifiable")
    ]
    assert [(r["seq"], r["order_id"], r["credited_by"]) for r in found if r["verdict"] == "missed"] == [(4, 4, None)]


def test_each_conversion_is_audited_once(spark, odd):
    pair = ["batch_id", "seq", "order_id"]
    audited = jobs.attribution_audit_job(spark, odd).where("credited_by IS NOT NULL").select(*pair).collect()
    credited = measurement.attribution_with_fallback_job(spark, odd).select(*pair).collect()
    assert sorted(map(tuple, audited)) == sorted(map(tuple, credited))


def test_recovered_orders_count_once(spark):
    orders = spark.createDataFrame([order(1), order(2), order(3, day=date(2025, 4, 3)), order(4, day=date(2025, 5, 9))], ORDERS)
    credited = spark.createDataFrame([(1,), (1,), (4,)], "order_id long")
    rows = credit.recovered_revenue_share(orders, credited, DAY, date(2025, 4, 30)).orderBy("is_total", "order_date").collect()
    assert [tuple(r)[:6] for r in rows] == [
        (date(2025, 4, 2), False, 2, 20, 1, 10), (date(2025, 4, 3), False, 1, 10, 0, 0), (None, True, 3, 30, 1, 10)
    ]
    assert tuple(rows[0])[6:] == (50, 10, 10) and rows[1]["recovered_average_order"] is None
    (total,) = credit.recovered_revenue_share(orders.limit(0), credited, DAY, DAY).collect()
    assert tuple(total) == (None, True, 0, 0, 0, 0, None, None, None)


def test_an_order_by_either_key_drops_the_recipient(spark):
    sends = spark.createDataFrame(
        [send(1, email="a@x"), send(2, name="bo"), send(3, email="c@x", name="cy"), send(4), send(5, email="d@x"), send(6, email="e@x")], SENDS
    )
    orders = spark.createDataFrame(
        [order(1, "a@x"), order(2, "a@x", day=DAY), order(3, "zz", "bo"), order(4, None, None), order(5, "d@x", day=date(2025, 3, 31)),
         order(6, "e@x", day=date(2025, 5, 2))], ORDERS
    )
    stay, gone = follow_up.split_by_later_order(sends, orders, date(2025, 4, 30))
    assert sorted(r["seq"] for r in stay.collect()) == [3, 4, 5, 6]
    log = follow_up.later_orders(gone, orders, date(2025, 4, 30)).collect()
    assert sorted((r["seq"], r["order_ids"]) for r in log) == [(1, [1, 2]), (2, [3])]


def test_latest_free_send_of_each_phone(spark):
    sends = spark.createDataFrame(
        [send(1), send(2, day=date(2025, 4, 5), band="regular"), send(3, day=date(2025, 4, 5)), send(4, phone="cooling"), send(5, phone="out")],
        SENDS,
    )
    cooling = spark.createDataFrame([("cooling",), (None,)], "phone_clean string")
    out = spark.createDataFrame([("out",)], "phone string")
    (row,) = follow_up.follow_up_list(sends, cooling, out).collect()
    assert (row["phone"], row["last_sent"], row["value_label"]) == ("p", date(2025, 4, 5), "一般客戶")


def test_stops_without_an_orders_table(spark, sf0001, tmp_path):
    folder = tmp_path / "tables"
    shutil.copytree(sf0001, folder, ignore=shutil.ignore_patterns("shop_orders*"))
    assert not os.path.exists(folder / "shop_orders.parquet")
    with pytest.raises(FileNotFoundError):
        jobs.follow_up_audience(spark, str(folder))
