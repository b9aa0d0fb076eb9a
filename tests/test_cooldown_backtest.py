"""Cooldown length backtest against a brute-force replay in plain Python."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Row

from ebbtide.operators import ledger as led
from ebbtide.operators import metrics as met

SCHEMA = "batch_id string, seq long, phone_clean string, send_date_parsed date, converted boolean"


def _outcomes(n: int, seed: int) -> list[Row]:
    """Made-up sends: a few phones (one of them very busy), repeated days,
    a missing phone and a missing date among them."""
    rng = random.Random(seed)
    start = dt.date(2025, 3, 1)
    rows = []
    for i in range(n):
        phone = "50000000" if rng.random() < 0.3 else f"5{rng.randint(0, 40):07d}"
        if i % 53 == 0:
            phone = None
        day = None if i % 61 == 0 else start + dt.timedelta(days=rng.randint(0, 60))
        rows.append(
            Row(batch_id=f"b{i % 9}", seq=i, phone_clean=phone, send_date_parsed=day, converted=rng.random() < 0.2)
        )
    return rows


def _brute_force(rows: list[Row], lengths: list[int]) -> dict[int, tuple[int, int, int]]:
    days_by_phone: dict[str, set] = {}
    for r in rows:
        if r.phone_clean is not None and r.send_date_parsed is not None:
            days_by_phone.setdefault(r.phone_clean, set()).add(r.send_date_parsed)
    out = {}
    for n in lengths:
        suppressed = suppressed_converted = 0
        for r in rows:
            if r.phone_clean is None or r.send_date_parsed is None:
                continue
            earlier = [d for d in days_by_phone[r.phone_clean] if d < r.send_date_parsed]
            if earlier and (r.send_date_parsed - max(earlier)).days <= n:
                suppressed += 1
                suppressed_converted += int(r.converted)
        out[n] = (len(rows), suppressed, suppressed_converted)
    return out


def test_backtest_matches_brute_force(spark):
    rows = _outcomes(700, seed=4)
    lengths = [1, 3, 10, 21]
    sends = spark.createDataFrame(rows, SCHEMA)
    result = met.cooldown_length_backtest(sends, led.previous_send_days(sends), lengths).collect()
    got = {r["cooldown_days"]: (r["sends"], r["suppressed_sends"], r["suppressed_converted"]) for r in result}
    assert got == _brute_force(rows, lengths)
    for r in result:
        assert r["kept_sends"] == r["sends"] - r["suppressed_sends"]


def test_backtest_of_no_sends_is_empty(spark):
    sends = spark.createDataFrame([], SCHEMA)
    assert met.cooldown_length_backtest(sends, led.previous_send_days(sends), [3, 10]).count() == 0


def test_tier_transition_matches_brute_force(spark):
    rng = random.Random(8)
    rows = [
        Row(**r.asDict(), tier=rng.choice(["A", "B", "C", None]), value_band=rng.choice(["vip", "regular"]))
        for r in _outcomes(500, seed=6)
    ]
    sends = spark.createDataFrame(rows, SCHEMA + ", tier string, value_band string")
    got = {
        (r["previous_tier"], r["tier"], r["previous_band"], r["band"]): (r["sends"], r["converted"])
        for r in met.tier_transition(sends, led.previous_send_days(sends)).collect()
    }
    first_of_day: dict[tuple, Row] = {}
    for r in rows:
        if r.phone_clean is None or r.send_date_parsed is None:
            continue
        key = (r.phone_clean, r.send_date_parsed)
        if key not in first_of_day or (r.batch_id, r.seq) < (first_of_day[key].batch_id, first_of_day[key].seq):
            first_of_day[key] = r
    expected: dict[tuple, list[int]] = {}
    for r in rows:
        if r.phone_clean is None or r.send_date_parsed is None:
            continue
        earlier = [d for (p, d) in first_of_day if p == r.phone_clean and d < r.send_date_parsed]
        if not earlier:
            continue
        prev = first_of_day[(r.phone_clean, max(earlier))]
        cell = expected.setdefault((prev.tier, r.tier, prev.value_band, r.value_band), [0, 0])
        cell[0] += 1
        cell[1] += int(r.converted)
    assert got == {k: tuple(v) for k, v in expected.items()}
