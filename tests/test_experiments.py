"""Lift and uplift of messages on hand-built candidates and on the sample."""

from __future__ import annotations

import math
import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from ebbtide.operators import experiments as exp
from ebbtide.plans import experiments
from ebbtide.sources.tables import BATCH_CANDIDATES

DAY = date(2025, 4, 1)
ORDERS = "order_id long, order_date date, email_key string, name_key string"


def candidate(n: int, email=None, name=None, tier="A", band="vip", held_out=False, day=DAY, counts=(10, 1, 1)):
    return (n, "b", day, None, name, email, None, tier, band, *counts, held_out)


def test_outcome_by_either_key_within_the_window(spark):
    """Made-up people: blank and null keys match nothing, copies don't multiply."""
    rows = [
        candidate(1, " ANN@x.test ", "Ann"), candidate(2, "bo@x.test", "Bo"), candidate(3, None, "cy "), candidate(4),
        candidate(5, "", ""), candidate(6, "late@x.test"), candidate(7, "early@x.test"), candidate(1, " ANN@x.test ", "Ann"),
    ]
    orders = [
        (1, date(2025, 4, 4), "ann@x.test", "ann"), (2, date(2025, 4, 1), "ann@x.test", None), (3, DAY, None, "cy"),
        (4, date(2025, 4, 5), "late@x.test", None), (5, date(2025, 3, 31), "early@x.test", None), (6, DAY, None, None),
    ]
    found = exp.with_outcome(spark.createDataFrame(rows, BATCH_CANDIDATES), spark.createDataFrame(orders, ORDERS))
    got = sorted((r["candidate_id"], r["converted"]) for r in found.collect())
    assert got == [(1, True), (1, True), (2, False), (3, True), (4, False), (5, False), (6, False), (7, False)]


def outcomes(spark, rows):
    return spark.createDataFrame(rows, "tier string, value_band string, held_out boolean, converted boolean")


def test_every_figure_of_the_lift(spark):
    rows = [("A", "vip", False, k < 3) for k in range(10)] + [("A", None, True, k < 1) for k in range(5)]
    rows += [(None, "vip", None, True), ("B", "key", False, True)]
    found = {(r["dimension"], r["segment"]): r for r in exp.incremental_lift(outcomes(spark, rows)).collect()}
    assert set(found) == {("all", "all"), ("tier", "A"), ("tier", "B"), ("value_band", "vip"), ("value_band", "key")}
    a = found["tier", "A"]
    spread = 196 * math.sqrt(0.3 * 0.7 / 10 + 0.2 * 0.8 / 5)
    assert tuple(a)[2:6] == (10, 3, 5, 1)
    assert tuple(a)[6:] == pytest.approx((30, 20, 10, 10 - spread, 10 + spread, 1))
    b = found["tier", "B"]
    assert tuple(b)[2:] == (1, 1, 0, 0, 100, None, None, None, None, None)
    (empty,) = exp.incremental_lift(outcomes(spark, [])).collect()
    assert tuple(empty) == ("all", "all", 0, 0, 0, 0, *[None] * 6)


def test_uplift_finds_whom_messages_move_and_ignores_later_outcomes(spark):
    """Made-up candidates: only those with two key events buy because of a message."""
    rows = []
    for n in range(6000):
        keys, held = n % 4, n // 4 % 5 == 0
        bought = (n // 20) % 10 < (5 if keys >= 2 and not held else 1)
        rows.append((n, "A" if n % 3 else None, "key", 10 + n % 7, keys, 1 if n % 11 else None, held, bought))
    schema = "candidate_id long, tier string, value_band string, event_count long, key_events long, sessions long, held_out boolean, converted boolean"
    table = spark.createDataFrame(rows, schema)
    scored = exp.predict_uplift(exp.fit_uplift(table), table)
    low, high = (scored.where(c).agg(F.avg("uplift")).first()[0] for c in ("key_events < 2", "key_events >= 2"))
    assert abs(low) < 0.1 and 0.3 < high < 0.5
    features = ["tier", "value_band", "event_count", "key_events", "sessions"]
    assert scored.groupBy(*features).agg(F.countDistinct("uplift").alias("n")).where("n > 1").count() == 0
    nobody_held_out = table.where("NOT held_out")
    assert exp.fit_uplift(nobody_held_out) is None and exp.fit_uplift(table.limit(0)) is None
    assert exp.predict_uplift(None, table).agg(F.max("uplift")).first()[0] == 0


def test_deciles_are_even_and_in_order(spark):
    table = spark.createDataFrame([(n, float(n % 6)) for n in range(47)], "candidate_id long, uplift double")
    rows = exp.with_decile(table, F.col("uplift"), "candidate_id").collect()
    by = {d: [r["uplift"] for r in rows if r["decile"] == d] for d in range(1, 11)}
    assert sorted({len(v) for v in by.values()}) == [4, 5]
    assert all(min(by[d]) >= max(by[d + 1]) for d in range(1, 10))


def test_targeted_candidates_gain_most_on_held_out_dates(spark, data_root):
    """Later candidates of the largest sample, whose outcomes weren't learnt from."""
    scored = experiments.uplift_targeting(spark, os.path.join(data_root, "sf0.1"))
    gain = F.avg(F.when(~F.col("held_out"), F.col("converted").cast("int"))) - F.avg(F.when(F.col("held_out"), F.col("converted").cast("int")))
    best = scored.where("decile <= 3").agg(gain).first()[0]
    assert best > scored.where("decile > 3").agg(gain).first()[0]
    assert scored.agg(F.min("batch_date")).first()[0] >= experiments.SCORE_FROM
