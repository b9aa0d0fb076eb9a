"""Reruns of a ledger batch, late hits, long fields and one-day reads, on
small rows built here.  Names, phones and lines are made up for the tests."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

from ebbtide.config import RunConfig
from ebbtide.operators.quality import field_count
from ebbtide.plans.audience import audience_funnel_job, same_day_suppression_job, upload_list
from ebbtide.plans.inputs import RunInputs
from ebbtide.session import new_run_folder
from ebbtide.sources import sinks
from ebbtide.sources.tables import SEND_LEDGER, SITE_EVENTS
from ebbtide.streaming.jobs import event_dedup_stream


def ledger_row(day: str | None, batch: str, seq: int) -> tuple:
    return (day, None, "A", "60000000", None, "A", "vip", 1, None, None, batch, None, seq)


def test_a_rerun_replaces_undated_rows_and_may_be_empty(spark):
    path = new_run_folder(spark, "test-ledger")
    old = [ledger_row("2025-04-01", "x", 1), ledger_row("", "x", 2), ledger_row("2025-04-01", "y", 1)]
    sinks.import_ledger(spark.createDataFrame(old, SEND_LEDGER), path)
    stored = lambda: sorted((r["batch_id"], r["seq"]) for r in sinks.read_ledger(spark, path).collect())
    sinks.append_batch(spark.createDataFrame([ledger_row("2025-04-02", "x", 9)], SEND_LEDGER), "x", path)
    assert stored() == [("x", 9), ("y", 1)]
    sinks.append_batch(spark.createDataFrame([], SEND_LEDGER), "x", path)
    assert stored() == [("y", 1)]


def test_a_look_for_cooldowns_opens_no_expired_files(spark):
    """Made-up sends of two days, one of them with a longer cooldown than usual."""
    path = new_run_folder(spark, "test-ledger")
    row = lambda day, until, batch: (day, until, *ledger_row(day, batch, 1)[2:])
    sent = [row("2025-03-01", "2025-03-11", "a"), row("2025-03-01", "2025/06/01", "b"), row("2025-04-25", "2025-05-05", "c"), row("", "TBD", "d")]
    sinks.import_ledger(spark.createDataFrame(sent, SEND_LEDGER), path)
    cooling = sinks.read_ledger(spark, path, date(2025, 4, 30))
    assert sorted(r["batch_id"] for r in cooling.collect()) == ["b", "c"] and sinks.read_ledger(spark, path).count() == 4
    plan = cooling._jdf.queryExecution().executedPlan().toString()
    assert "expires_on" in plan.split("PartitionFilters: ")[1].split("]")[0]
    assert {p.name.split("=")[0] for p in Path(path.removeprefix("file:")).glob("*=*/*=*/*=*")} == {"batch_id"}


def test_upsert_writes_changed_buckets_only(spark):
    path = f"{new_run_folder(spark, 'test-upsert')}/t"
    table = lambda *rows: spark.createDataFrame(rows, "id string, name string, email string")
    files = lambda: {str(f): f.stat().st_mtime_ns for f in Path(path.removeprefix("file:")).rglob("*.parquet")}
    first = [(f"k{n}", f"name {n}", None) for n in range(40)]
    assert sinks.upsert(table(*first), "id", path, 8).count() == 40
    before = files()
    assert sinks.upsert(table(*first), "id", path, 8).count() == 40 and files() == before
    # A value that moves to the next column is a change, and other rows stay.
    found = sinks.upsert(table(("k1", None, "name 1"), ("new", "x", None)), "id", path, 8)
    assert sorted(map(tuple, found.where("id IN ('k1', 'k2', 'new')").collect())) == [
        ("k1", None, "name 1"), ("k2", "name 2", None), ("new", "x", None)
    ]
    assert found.count() == 41 and len(before.keys() & files().keys()) >= len(before) - 2


def test_late_hits_stay_and_copies_go_across_runs(spark):
    folder = new_run_folder(spark, "test-hits")
    config = replace(RunConfig(), workspace=f"{folder}/work")

    def arrive(*hits: tuple[int, int]) -> list[int]:
        rows = [(i, datetime(2025, 4, day), datetime(2025, 4, 30), "c", None, 1, "s", "e", "/", None, None) for i, day in hits]
        spark.createDataFrame(rows, SITE_EVENTS).coalesce(1).write.mode("append").parquet(f"{folder}/site_events.parquet")
        return sorted(r["event_id"] for r in event_dedup_stream(spark, folder, config).collect())

    assert arrive((1, 29), (1, 29), (2, 30)) == [1, 2]
    assert arrive((3, 2), (1, 29)) == [1, 2, 3]  # 28 days late, and a copy from the run before


def test_long_quoted_field_counts_as_one(spark):
    lines = ['a,"' + "x," * 50_000 + '",b', 'a,"b ""c, d"" e",f', "a,b"]
    counted = spark.createDataFrame([(x,) for x in lines], "line string").select(field_count("line").alias("n"))
    assert [r["n"] for r in counted.collect()] == [3, 3, 2]


def test_one_day_jobs_read_one_day(spark, sf0001):
    plan = RunInputs(spark, sf0001).activity_today._jdf.queryExecution().executedPlan().toString()
    filters = [line for line in plan.splitlines() if "activity_export" in line and "PushedFilters" in line]
    assert filters and all("EqualTo(export_date,2025-04-30)" in line for line in filters)


def test_lists_are_stored_in_the_workspace(spark, sf0001):
    config = replace(RunConfig(), workspace=new_run_folder(spark, "test-lists"))
    funnel = audience_funnel_job(spark, sf0001, config)
    stored = spark.read.parquet(f"{config.workspace}/audience/funnel")
    assert stored.drop("run_date").collect() == funnel.collect()
    assert stored.first()["run_date"] == date(2025, 4, 30)
    same_day_suppression_job(spark, sf0001, config)
    assert "phone" in spark.read.parquet(f"{config.workspace}/audience/same_day_removals").columns
    uploaded = [r["phone"] for r in upload_list(spark, sf0001, config).collect()]
    audience = spark.read.parquet(f"{config.workspace}/audience/audience").orderBy("priority").collect()
    assert uploaded == [r["phone"] for r in audience]
