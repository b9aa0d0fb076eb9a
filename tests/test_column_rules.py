"""Cleaning rules on hand-written values, including awkward ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ebbtide.functions import columns as C


def one_column(spark, values, expr_fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr_fn(F.col("v"))).collect()]


def test_lenient_number(spark):
    values = ["12", "12.0", " 7 ", "1e3", "-2.5", ".5", "1,234", "abc", "", None, "1d", "N/A", "HK$1,234.50"]
    assert one_column(spark, values, C.lenient_double) == [12.0, 12.0, 7.0, 1000.0, -2.5, 0.5, 0, 0, 0, 0, 0, 0, 0]
    assert one_column(spark, ["12", "12.9", "-3.7", "1,234", None], C.lenient_count) == [12, 12, -3, 0, 0]


def test_lenient_money_rounds_to_cents(spark):
    import decimal

    got = one_column(spark, ["12.345", "0.005", "N/A", "100"], C.lenient_money)
    assert got == [decimal.Decimal("12.35"), decimal.Decimal("0.01"), decimal.Decimal("0.00"), decimal.Decimal("100.00")]


def test_money_amount_and_bands(spark):
    values = ["HK$100,000", "99,999.99", "$50,000", "10000", "9999.99", "0.01", "0", "-5", "abc", "nan", None, "-"]
    bands = one_column(spark, values, lambda c: C.value_band(C.money_amount(c)))
    assert bands == [
        "vip", "key", "key", "active", "regular", "regular", "prospect", "prospect", "prospect", "prospect",
        "prospect", "prospect",
    ]
    assert one_column(spark, ["HK$12,345.60", "1,234.5", "-5"], lambda c: C.money_amount(c).cast("double")) == [
        12345.6, 1234.5, -5.0,
    ]


def test_message_type_fallback(spark):
    got = one_column(spark, ["vip", "key", "active", "regular", "prospect", "other", None], C.message_type)
    assert got == [
        "vip_care_exclusive_offer",
        "vip_care_exclusive_offer",
        "new_arrivals_repurchase_offer",
        "recommendation_free_shipping",
        "brand_intro_first_order_code",
        "brand_intro_first_order_code",
        "brand_intro_first_order_code",
    ]


def test_intent_tier_thresholds(spark):
    rows = [(40, 1), (40, 0), (39, 9), (20, 0), (19, 9), (5, 0), (4, 9)]
    df = spark.createDataFrame(rows, "e long, k long")
    got = [r[0] for r in df.select(C.intent_tier("e", "k")).collect()]
    assert got == ["A", "B", "B", "B", "C", "C", None]


def test_clean_phone(spark):
    # Phone values below are made up for the test.
    values = ["+852 5000-0001", "5000001", "0050000001", "50000001.0", "５０００ ０００２", "(852) 50000003", None, "n/a"]
    assert one_column(spark, values, C.clean_phone) == [
        "50000001", None, "50000001", "00000010", "50000002", "50000003", None, None,
    ]


def test_best_phone_picks_first_present(spark):
    # Made-up phone cells.
    df = spark.createDataFrame(
        [(" ", "None", "50000003"), ("123", "50000002", None), ("nan", None, None), ("n/a", "50000004", None)],
        "a string, b string, c string",
    )
    got = [tuple(r) for r in df.select(C.best_phone("a", "b", "c"), C.best_phone_source(["a", "b", "c"])).collect()]
    assert got == [("50000003", "c"), ("123", "a"), (None, None), ("n/a", "a")]


def test_match_key_trims_unicode_space_and_is_idempotent(spark):
    values = ["  Alice@Example.COM\t", "　陳大文 ", "", "   ", None, "A  B"]
    got = one_column(spark, values, C.match_key)
    assert got == ["alice@example.com", "陳大文", None, None, None, "a  b"]
    assert one_column(spark, got, lambda c: C.match_key(C.match_key(c))) == got


def test_lenient_date(spark):
    values = ["2025-04-01", "2025/4/1", " 2025-04-30 ", "2025-02-30", "TBD", "", "-", "01/04/2025", None]
    got = one_column(spark, values, C.lenient_date)
    d = dt.date
    assert got == [d(2025, 4, 1), d(2025, 4, 1), d(2025, 4, 30), None, None, None, None, None, None]


def test_batch_label(spark):
    df = spark.createDataFrame([(dt.date(2025, 4, 3),), (dt.date(2025, 12, 25),)], "d date")
    assert [r[0] for r in df.select(C.batch_label("d")).collect()] == ["03Apr2025_Batch1", "25Dec2025_Batch1"]
    assert C.batch_label_text(dt.date(2025, 4, 30)) == "30Apr2025_Batch1"


@pytest.mark.parametrize(
    "value,text",
    [(6.25, "6.2"), (6.75, "6.8"), (0.05, "0.1"), (0.15, "0.1"), (162.0, "162.0"), (0.0, "0.0"), (99.95, "100.0"),
     (1 / 3 * 100, "33.3"), (2.45, "2.5")],
)
def test_one_decimal_rounds_exact_binary_half_even(spark, value, text):
    assert one_column(spark, [value], C.fixed_one_decimal, "double") == [text]
    assert f"{value:.1f}" == text


def test_money_text_and_lag_label(spark):
    import decimal

    df = spark.createDataFrame([(decimal.Decimal("1234.5"), 0), (decimal.Decimal("0"), 2)], "m decimal(18,2), d int")
    got = [tuple(r) for r in df.select(C.money_text("m"), C.lag_label("d")).collect()]
    assert got == [("HK$1,234.50", "same day"), ("HK$0.00", "+2 days")]
