"""Attribution and report rules on small hand-built sends and orders (all
people, emails and amounts are made up for the test)."""

from __future__ import annotations

import datetime as dt
import decimal

from ebbtide.config import RunConfig
from ebbtide.functions import columns as C
from ebbtide.operators import attribution as att
from ebbtide.operators import ledger as led
from ebbtide.operators import metrics as met
from ebbtide.plans import measurement

D = dt.date
LEDGER = (
    "batch_id string, seq long, send_date string, cooldown_until string, full_name string, phone string, "
    "email string, tier string, value_band string, event_count long"
)


def typed_ledger(spark, rows):
    raw = spark.createDataFrame(rows, LEDGER)
    return raw.select(
        "batch_id", "seq", "full_name", "phone", "email", "tier", "value_band", "event_count",
        C.lenient_date("send_date").alias("send_date_parsed"),
        C.lenient_date("cooldown_until").alias("cooldown_until_parsed"),
        C.clean_phone("phone").alias("phone_clean"),
        C.match_key("email").alias("email_key"),
        C.match_key("full_name").alias("name_key"),
        raw["batch_id"].alias("customer_id"),
    )


def orders(spark, rows):
    df = spark.createDataFrame(rows, "order_id long, order_date date, customer_name string, email string, amount string")
    return df.select(
        "order_id", "order_date", "customer_name", "email", C.lenient_money("amount").alias("amount"),
        C.match_key("email").alias("email_key"), C.match_key("customer_name").alias("name_key"),
    )


def sends_of(ledger):
    deduped = led.ledger_dedup(ledger)
    return led.dated_sends(deduped, led.batch_anchor_date(deduped))


def pairs(df):
    return sorted((r["batch_id"], r["seq"], r["order_id"], r["match_method"]) for r in df.collect())


def test_window_is_send_day_to_three_days_after(spark):
    ledger = typed_ledger(spark, [("b1", 1, "2025-04-12", "2025-04-22", "Ann", "50000001", "ann@x.test", "A", "vip", 50)])
    o = orders(spark, [(i, D(2025, 4, day), "Ann", "ANN@x.test ", "10") for i, day in enumerate([11, 12, 15, 16])])
    got = [(r["order_id"], r["days_to_convert"]) for r in att.attribution_email(sends_of(ledger), o).collect()]
    assert sorted(got) == [(1, 0), (2, 3)]


def test_email_hit_hides_name_hits_per_send(spark):
    ledger = typed_ledger(spark, [
        ("b1", 1, "2025-04-12", "x", "Ann", "50000001", "ann@x.test", "A", "vip", 50),
        ("b1", 2, "2025-04-12", "x", "Bo", "50000002", "bo@x.test", "B", "key", 30),
        ("b1", 3, "2025-04-12", "x", "Bo", "50000003", None, "B", "key", 30),
        ("b1", 4, "2025-04-12", "x", None, "50000004", None, "C", "key", 30),
    ])
    o = orders(spark, [
        (1, D(2025, 4, 13), "Someone", "ann@x.test", "5"),
        (2, D(2025, 4, 13), "Ann", "other@x.test", "5"),
        (3, D(2025, 4, 20), "x", "bo@x.test", "5"),
        (4, D(2025, 4, 14), "bo", "", "7"),
        (5, D(2025, 4, 14), None, None, "7"),
    ])
    got = pairs(att.attribution_with_fallback(sends_of(ledger), o))
    # send 1: email hit only; sends 2 and 3: one order by name each; send 4: no keys, nothing
    assert got == [("b1", 1, 1, "email"), ("b1", 2, 4, "name"), ("b1", 3, 4, "name")]
    conversions = att.attribution_with_fallback(sends_of(ledger), o)
    # Send 3 converted without an email, which hides send 4 unless only itself counts.
    assert att.non_converters(sends_of(ledger), conversions).count() == 0
    assert [r["seq"] for r in att.non_converters(sends_of(ledger), conversions, "send").collect()] == [4]


def test_repeated_ledger_rows_and_anchor_date(spark):
    ledger = typed_ledger(spark, [
        ("b1", 1, "TBD", "x", "Ann", "50000001", "ann@x.test", "A", "vip", 50),
        ("b1", 2, "2025-04-12", "x", "Bo", "50000002", "bo@x.test", "B", "key", 30),
        ("b1", 3, "2025-04-12", "x", "Bo", "5000 0002", "bo@x.test", "B", "key", 30),
        ("b2", 1, "2025-04-13", "x", "Cy", None, "cy@x.test", "B", "key", 30),
        ("b2", 2, "2025-04-13", "x", "Cy", None, "cy@x.test", "B", "key", 30),
    ])
    anchors = {r["batch_id"]: (r["anchor_date"], r["sent"]) for r in led.batch_anchor_date(led.ledger_dedup(ledger)).collect()}
    assert anchors == {"b1": (None, 2), "b2": (D(2025, 4, 13), 2)}
    o = orders(spark, [(1, D(2025, 4, 12), "Bo", "bo@x.test", "5")])
    assert pairs(att.attribution_with_fallback(sends_of(ledger), o)) == []


def test_summary_counts_orders_and_recipients(spark):
    ledger = typed_ledger(spark, [
        ("b1", 1, "2025-04-12", "x", "Ann", "50000001", "ann@x.test", "A", "vip", 50),
        ("b2", 1, "2025-04-14", "x", "Bo", "50000002", "bo@x.test", "B", "key", 30),
    ])
    o = orders(spark, [(1, D(2025, 4, 12), "Ann", "ann@x.test", "10.50"), (2, D(2025, 4, 13), "Ann", "ann@x.test", "N/A")])
    sends = sends_of(ledger)
    conv = att.attribution_with_fallback(sends, o)
    summary = {r["batch_id"]: r.asDict() for r in met.batch_summary(led.batch_anchor_date(led.ledger_dedup(ledger)), conv).collect()}
    assert summary["b1"]["converted"] == 2 and summary["b1"]["converted_recipients"] == 1
    assert summary["b1"]["cvr"] == 200.0 and summary["b1"]["revenue"] == decimal.Decimal("10.50")
    assert summary["b2"]["converted"] == 0 and summary["b2"]["cvr"] == 0.0
    assert summary[None]["sent"] == 2 and summary[None]["cvr"] == 100.0 and summary[None]["recipient_cvr"] == 50.0
    kpis = met.campaign_kpis(met.batch_summary(led.batch_anchor_date(led.ledger_dedup(ledger)), conv)).collect()[0]
    assert kpis["revenue_per_conversion"] == 5.25 and kpis["revenue_per_send"] == 5.25
    nc = [(r["batch_id"], r["seq"]) for r in att.non_converters(sends, conv).collect()]
    assert nc == [("b2", 1)]


def test_empty_ledger_gives_one_zero_total_row(spark):
    ledger = typed_ledger(spark, [])
    o = orders(spark, [(1, D(2025, 4, 12), "Ann", "ann@x.test", "10")])
    sends = sends_of(ledger)
    conv = att.attribution_with_fallback(sends, o)
    rows = met.batch_summary(led.batch_anchor_date(led.ledger_dedup(ledger)), conv).collect()
    assert len(rows) == 1 and rows[0]["is_total"] and rows[0]["sent"] == 0 and rows[0]["cvr"] == 0.0
    kpis = met.campaign_kpis(met.batch_summary(led.batch_anchor_date(led.ledger_dedup(ledger)), conv)).collect()[0]
    assert kpis["revenue_per_conversion"] is None and kpis["revenue_per_send"] is None
    lag = sorted((r["days_to_convert"], r["conversions"], r["share"]) for r in met.conversion_lag(conv).collect())
    assert lag == [(0, 0, None), (1, 0, None), (2, 0, None), (3, 0, None)]


def test_non_converters_treat_null_email_as_a_value(spark):
    ledger = typed_ledger(spark, [
        ("b1", 1, "2025-04-12", "x", "Ann", "50000001", None, "A", "vip", 50),
        ("b1", 2, "2025-04-12", "x", "Bo", "50000002", None, "B", "key", 30),
        ("b2", 1, "2025-04-20", "x", "Ann", "50000001", "ann@x.test", "A", "vip", 50),
        ("b3", 1, "2025-04-25", "x", "Ann", "50000001", "ANN@x.test", "A", "vip", 50),
    ])
    o = orders(spark, [(1, D(2025, 4, 12), "Ann", None, "5"), (2, D(2025, 4, 21), "x", "ann@x.test", "5")])
    sends = sends_of(ledger)
    conv = att.attribution_with_fallback(sends, o)
    assert pairs(conv) == [("b1", 1, 1, "name"), ("b2", 1, 2, "email")]
    assert att.non_converters(sends, conv).collect() == []


def test_cooldown_violation_uses_latest_earlier_send(spark):
    ledger = typed_ledger(spark, [
        ("b1", 1, "2025-04-01", "x", "A", "50000001", None, "A", "vip", 5),
        ("b2", 1, "2025-04-05", "x", "A", "50000001", None, "A", "vip", 5),
        ("b3", 1, "2025-04-15", "x", "A", "50000001", None, "A", "vip", 5),
        ("b4", 1, "2025-04-30", "x", "A", "50000001", None, "A", "vip", 5),
    ])
    got = sorted((r["batch_id"], r["previous_batch_id"], r["days_since"]) for r in led.cooldown_violations(led.ledger_dedup(ledger)).collect())
    assert got == [("b2", "b1", 4), ("b3", "b2", 10)]


def test_only_batches_of_the_given_dates_are_measured(spark, sf001):
    span = D(2025, 4, 1), D(2025, 4, 10)
    every, some = (
        measurement.attribution_with_fallback_job(spark, sf001, RunConfig(sent_between=b)) for b in (None, span)
    )
    inside = every.where(every.send_date.between(*span))
    assert pairs(some) == pairs(inside) and 0 < some.count() < every.count()
