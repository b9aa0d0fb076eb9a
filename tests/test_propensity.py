"""Propensity model: held-out accuracy on built sends where the outcome
follows the features, and the rule that open windows are never learnt from."""

from __future__ import annotations

import random
from datetime import date, timedelta

from pyspark.sql import Row

from ebbtide.config import Policy
from ebbtide.operators import propensity as prop


def _sends(spark, n: int, seed: int):
    """Made-up sends: tier A visitors with key events convert, the rest do not,
    with a tenth of labels flipped as noise.  Some rows have no activity and
    odd categories (null tier, an unknown band)."""
    rng = random.Random(seed)
    outcomes, activity = [], []
    start = date(2025, 3, 1)
    for i in range(n):
        send_date = start + timedelta(days=i % 40)
        tier = rng.choice(["A", "B", "C", None])
        band = rng.choice(["vip", "regular", "prospect", "mystery"])
        key = rng.randint(0, 3) if tier == "A" else 0
        events = rng.randint(1, 120)
        converted = tier == "A" and key > 0
        if rng.random() < 0.1:
            converted = not converted
        cid = f"c{i:05d}"
        outcomes.append(Row(batch_id=f"b{i % 40}", seq=i, send_date=send_date, customer_id=cid,
                            tier=tier, value_band=band, event_count=events, converted=converted))
        if i % 7:
            activity.append(Row(user_id=f" {cid} ", export_date=send_date, event_count=events,
                                key_events=key, sessions=rng.randint(1, 9)))
            activity.append(Row(user_id=cid, export_date=send_date, event_count=1, key_events=0, sessions=1))
    return spark.createDataFrame(outcomes), spark.createDataFrame(activity)


def test_held_out_auc_beats_chance(spark):
    outcomes, activity = _sends(spark, 1200, seed=7)
    rows = prop.training_rows(outcomes, activity, date(2025, 6, 1), Policy())
    train, held_out = rows.where("seq % 4 != 0"), rows.where("seq % 4 = 0")
    model = prop.fit_propensity(train)
    assert prop.holdout_auc(model, held_out) > 0.8


def test_training_rows_keep_only_closed_windows(spark):
    outcomes, activity = _sends(spark, 200, seed=3)
    as_of = date(2025, 3, 20)
    rows = prop.training_rows(outcomes, activity, as_of, Policy(attribution_days=3))
    latest = rows.agg({"send_date": "max"}).first()[0]
    assert latest == as_of - timedelta(days=4)
    expected = outcomes.where(f"send_date <= date'{as_of - timedelta(days=4)}'").count()
    assert rows.count() == expected


def test_send_day_activity_takes_the_busiest_row_per_visitor_day(spark):
    _, activity = _sends(spark, 30, seed=1)
    day = prop.send_day_activity(activity)
    assert day.count() == activity.selectExpr("trim(user_id)", "export_date").distinct().count()
    assert day.where("event_count < 1").count() == 0


def test_scores_are_probabilities_for_every_row(spark):
    outcomes, activity = _sends(spark, 400, seed=11)
    rows = prop.training_rows(outcomes, activity, date(2025, 6, 1), Policy())
    model = prop.fit_propensity(rows)
    today = rows.drop("label").limit(50)
    scored = prop.score(model, today)
    assert scored.count() == 50
    assert scored.where("propensity is null or propensity < 0 or propensity > 1").count() == 0
    assert scored.columns == today.columns + ["propensity"]


def test_decile_report_covers_every_held_out_send(spark):
    # Made-up scored sends: the score is the label plus noise, so higher
    # deciles convert more.
    rng = random.Random(5)
    rows = []
    for i in range(500):
        label = float(rng.random() < 0.3)
        rows.append(Row(seq=i, tier=rng.choice("ABC"), label=label, propensity=label * 0.5 + rng.random() * 0.6))
    scored = spark.createDataFrame(rows)
    report = prop.decile_report(scored, prop.auc_of(scored, "propensity"), None, 123).orderBy("decile").collect()
    assert sum(r["sends"] for r in report) == 500
    assert sum(r["conversions"] for r in report) == sum(int(r.label) for r in rows)
    assert {r["held_out_sends"] for r in report} == {500}
    assert {r["train_sends"] for r in report} == {123}
    assert report[-1]["cvr_pct"] > report[0]["cvr_pct"]
    assert all(a["max_score"] <= b["min_score"] for a, b in zip(report, report[1:]))


def test_auc_matches_pairwise_count(spark):
    rng = random.Random(9)
    rows = [Row(label=float(rng.random() < 0.4), s=float(rng.randint(0, 5))) for _ in range(300)]
    pos = [r.s for r in rows if r.label == 1.0]
    neg = [r.s for r in rows if r.label == 0.0]
    pairs = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    expected = pairs / (len(pos) * len(neg))
    assert abs(prop.auc_of(spark.createDataFrame(rows), "s") - expected) < 1e-9


def test_auc_is_none_for_one_class(spark):
    rows = spark.createDataFrame([Row(label=0.0, s=0.1), Row(label=0.0, s=0.9)])
    assert prop.auc_of(rows, "s") is None
