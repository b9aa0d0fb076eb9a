"""Audience operators on small hand-built frames (all names, phones and
emails are made up for the test)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ebbtide.functions import columns as C
from ebbtide.operators import audience as aud
from ebbtide.operators import ledger as led
from ebbtide.sources import ingest

AUDIENCE_SCHEMA = (
    "phone string, customer_id string, full_name string, email string, tier string, value_band string, "
    "message_type string, event_count bigint, key_events bigint, sessions bigint, lifetime_spend_raw string, "
    "order_count bigint, source string"
)


def cand(phone, cid, tier, events, name="N", email="e@x.test", spend=None):
    return (phone, cid, name, email, tier, "regular", "m", events, 1, 1, spend, 1, "match")


def test_phone_dedup_prefers_tier_then_events_then_id(spark):
    rows = [
        cand("50000001", "b", "B", 90),
        cand("50000001", "a", "A", 40),
        cand("50000002", "c", "B", 30),
        cand("50000002", "d", "B", 25),
        cand("50000003", "f", "C", 10),
        cand("50000003", "e", "C", 10),
        cand("50000004", "g", "B", 5, name=None),
        cand("50000004", "g", "B", 5, name="Zed"),
    ]
    out = {r["phone"]: (r["customer_id"], r["full_name"]) for r in aud.phone_dedup(spark.createDataFrame(rows, AUDIENCE_SCHEMA)).collect()}
    assert out == {"50000001": ("a", "N"), "50000002": ("c", "N"), "50000003": ("e", "N"), "50000004": ("g", None)}


def test_cooldown_blocks_through_expiry_inclusive(spark):
    ledger = spark.createDataFrame(
        [("01Apr2025_Batch1", 1, "2025-04-01", "2025-04-11", "50000001"),
         ("01Apr2025_Batch1", 2, "2025-04-01", "TBD", "50000002")],
        "batch_id string, seq long, send_date string, cooldown_until string, phone string",
    ).select(
        "batch_id", "seq", "phone", F.lit(None).cast("string").alias("x"),
        C.lenient_date("cooldown_until").alias("cooldown_until_parsed"),
        C.clean_phone("phone").alias("phone_clean"),
    )
    on_11 = {r["phone_clean"] for r in led.active_cooldown(ledger, dt.date(2025, 4, 11)).collect()}
    on_12 = {r["phone_clean"] for r in led.active_cooldown(ledger, dt.date(2025, 4, 12)).collect()}
    assert on_11 == {"50000001"} and on_12 == set()
    own_batch_ignored = led.active_cooldown(ledger, dt.date(2025, 4, 1)).collect()
    assert own_batch_ignored == []


def test_first_removal_rule_wins_and_optouts_are_normalised(spark):
    candidates = spark.createDataFrame(
        [cand("50000001", "a", "A", 50), cand("50000002", "b", "A", 50), cand("50000003", "c", "A", 50)],
        AUDIENCE_SCHEMA,
    )
    cooldown = spark.createDataFrame([("50000001",), ("50000001",)], "phone_clean string")
    optout_sheet = spark.createDataFrame(
        [(1, "Opt-out list", None), (2, "852", "5000 0001"), (3, "852", "5000 0002"), (4, "852", "5000 0002")],
        "row_no long, country_code string, phone string",
    )
    optouts = ingest.optout_ingest(optout_sheet)
    assert sorted(r["phone"] for r in optouts.collect()) == ["50000001", "50000002"]
    flagged = {r["phone"]: r["drop_reason"] for r in aud.suppression_reasons(candidates, cooldown, optouts).collect()}
    assert flagged == {"50000001": "cooldown", "50000002": "optout", "50000003": None}
    kept = aud.optout_suppression(aud.cooldown_suppression(candidates, cooldown), optouts)
    assert [r["phone"] for r in kept.collect()] == ["50000003"]


def test_same_day_needs_both_email_and_name(spark):
    audience = spark.createDataFrame(
        [cand("50000001", "a", "A", 50, "Ann Lee", "ann@x.test"),
         cand("50000002", "b", "A", 50, "Bo Chan", "bo@x.test"),
         cand("50000003", "c", "A", 50, "Cy Ho", None)],
        AUDIENCE_SCHEMA,
    )
    orders = spark.createDataFrame(
        [(1, dt.date(2025, 4, 30), "cancelled", " ANN@x.test ", "ann lee"),
         (2, dt.date(2025, 4, 30), "paid", "other@x.test", "Bo Chan"),
         (3, dt.date(2025, 4, 30), "paid", None, "Cy Ho")],
        "order_id long, order_date date, status string, email string, customer_name string",
    ).select("order_id", "order_date", "status",
             C.match_key("email").alias("email_key"), C.match_key("customer_name").alias("name_key"))
    kept = sorted(r["phone"] for r in aud.same_day_suppression(audience, orders).collect())
    assert kept == ["50000002", "50000003"]
    log = [(r["phone"], r["order_id"]) for r in aud.same_day_removals(audience, orders).collect()]
    assert log == [("50000001", 1)]
    assert aud.same_day_suppression(audience, orders, "either").count() == 0
    log = sorted((r["phone"], r["order_id"]) for r in aud.same_day_removals(audience, orders, "either").collect())
    assert log == [("50000001", 1), ("50000002", 2), ("50000003", 3)]


def test_backfill_needs_phone_and_zero_orders(spark):
    unmatched = spark.createDataFrame([("u1",), ("u2",), ("u3",), ("u4",)], "user_id string")
    tiered = spark.createDataFrame(
        [("u1", "f1", 3, 30, 1, 2, "C"), ("u1", "f1", 9, 45, 2, 3, "A"), ("u1", "f2", 1, 45, 0, 1, "B"),
         ("u2", "f1", 4, 10, 0, 1, "C"), ("u3", "f1", 5, 10, 0, 1, "C"), ("u4", "f1", 6, 10, 0, 1, "C")],
        "user_id string, file_name string, line_no long, event_count long, key_events long, sessions long, tier string",
    )
    members = spark.createDataFrame(
        [(" u1 ", "New One", "n1@x.test", "5000 0009", 0), ("u2", "New Two", None, "5000 0008", 1),
         ("u3", "New Three", None, "123", 0), ("u4", "New Four", None, "50000007", None)],
        "customer_id string, full_name string, email string, phone string, order_count long",
    )
    rows = aud.new_member_backfill(unmatched, tiered, members).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["customer_id"], r["phone"], r["tier"], r["value_band"], r["event_count"], r["key_events"], r["sessions"]) == (
        "u1", "50000009", "B", "prospect", 45, 0, 1,
    )
    assert r["message_type"] == "brand_intro_first_order_code" and r["order_count"] == 0 and r["source"] == "backfill"


def test_priority_is_a_total_order(spark):
    rows = [cand(f"5000{i:04d}", f"c{i % 7}", "ABC"[i % 3], i % 5) for i in range(200)]
    df = spark.createDataFrame(rows, AUDIENCE_SCHEMA).repartition(7)
    got = [(r["phone"], r["priority"]) for r in aud.priority_order(df).collect()]
    expect = sorted(rows, key=lambda r: ("ABC".index(r[4]), -r[7], r[1], r[0]))
    assert sorted(got, key=lambda x: x[1]) == [(r[0], i + 1) for i, r in enumerate(expect)]


def test_unmatched_keeps_best_tier(spark):
    tiered = spark.createDataFrame(
        [(dt.date(2025, 4, 30), "u1", "C"), (dt.date(2025, 4, 30), "u1", "A"), (dt.date(2025, 4, 30), "k1", "B")],
        "export_date date, user_id string, tier string",
    )
    customers = spark.createDataFrame([(" k1 ",)], "customer_id string")
    got = [(r["user_id"], r["tier"]) for r in aud.unmatched_visitors(tiered, customers).collect()]
    assert got == [("u1", "A")]
