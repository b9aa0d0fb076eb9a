"""Daily cycle state handling, and streaming jobs against their batch
counterparts, on the smallest sample."""

from __future__ import annotations

import datetime as dt
import shutil
import tempfile
from dataclasses import replace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from ebbtide.config import RunConfig
from ebbtide.functions import columns as C
from ebbtide.operators import activity as act
from ebbtide.plans import audience, cycle, measurement
from ebbtide.plans.inputs import RunInputs
from ebbtide.sources import sinks
from ebbtide.streaming import jobs as streams


def rows(df, cols=None):
    cols = cols or df.columns
    return sorted(tuple(r) for r in df.select(*cols).collect())


def fresh_config(**changes) -> RunConfig:
    return replace(RunConfig(workspace=tempfile.mkdtemp(prefix="ebbtide-cycle-")), **changes)


def test_daily_cycle_is_idempotent(spark, sf0001):
    config = fresh_config()
    first = rows(cycle.daily_cycle(spark, sf0001, config))
    second = rows(cycle.daily_cycle(spark, sf0001, config))
    assert first == second and len(first) > 0
    ledger = sinks.read_ledger(spark, f"{config.workspace}/ledger")
    label = C.batch_label_text(config.as_of)
    assert ledger.where(ledger.batch_id == label).count() == len(first)
    original = spark.read.parquet(f"{sf0001}/send_ledger.parquet")
    assert ledger.where(ledger.batch_id != label).count() == original.count()
    audience_rows = rows(audience.build_audience(spark, sf0001), ["phone"])
    assert sorted((r[0],) for r in first) == audience_rows
    batch = {r[0]: r for r in first}
    some = next(iter(batch.values()))
    assert some[1] == "2025-04-30" and some[2] == "2025-05-10" and some[10] == "30Apr2025_Batch1"
    seqs = sorted(r[12] for r in first)
    assert seqs == list(range(1, len(first) + 1))


def test_cycle_stops_before_writing_without_orders(spark, sf0001, tmp_path):
    source = tmp_path / "tables"
    source.mkdir()
    for name in ("activity_export", "shop_customers", "new_members", "optout_rows", "send_ledger", "test_accounts"):
        shutil.copy(f"{sf0001}/{name}.parquet", source / f"{name}.parquet")
    config = fresh_config()
    with pytest.raises(FileNotFoundError):
        cycle.daily_cycle(spark, str(source), config)
    assert not sinks.path_exists(spark, f"{config.workspace}/ledger")


def test_backfill_resumes_after_a_stop(spark, sf0001):
    end = dt.date(2025, 4, 30)
    start = end - dt.timedelta(days=3)
    whole = fresh_config()
    full = rows(cycle.run_backfill(spark, sf0001, whole, start, end))
    stopped = fresh_config()
    cycle.run_backfill(spark, sf0001, stopped, start, start + dt.timedelta(days=1))
    assert sinks.read_text_marker(spark, f"{stopped.workspace}/progress") == "2025-04-28"
    resumed = rows(cycle.run_backfill(spark, sf0001, stopped, start, end))
    assert full == resumed and len(full) > 0
    labels = {r[10] for r in full}
    assert labels <= {C.batch_label_text(start + dt.timedelta(days=n)) for n in range(4)}
    # A phone sent on one replayed day is in cooldown on the next ones.
    by_phone = {}
    for r in full:
        by_phone.setdefault(r[0], []).append(r[1])
    assert all(len(days) == 1 for days in by_phone.values())


def test_replayed_days_measure_each_batch_once(spark, sf0001):
    """After a batch has been replaced, sends and conversions equal those of the
    whole ledger, though only the new batch is attributed anew."""
    history = spark.read.parquet(f"{sf0001}/send_ledger.parquet")
    source, first, second = [r[0] for r in history.groupBy("batch_id").count().orderBy("batch_id").limit(3).collect()]
    new = history.where(history.batch_id == source).withColumn("batch_id", F.lit(first))
    replaced = history.where(history.batch_id != first).unionByName(new)

    measured = measurement.GrowingMeasurement(spark)
    measured.before_batch(RunInputs(spark, sf0001, ledger_override=history), first)
    inputs = RunInputs(spark, sf0001, ledger_override=replaced)
    grown = measured.before_batch(inputs, second)
    whole = measurement.Measurement(inputs, ledger=inputs.ledger.where(F.col("batch_id") != second))

    keys = ["batch_id", "seq", "order_id", "send_date", "match_method"]
    conversions = rows(grown.conversions, keys)
    assert conversions == rows(whole.conversions, keys) and first in {r[0] for r in conversions}
    assert rows(grown.sends, ["batch_id", "seq"]) == rows(whole.sends, ["batch_id", "seq"])
    assert rows(grown.anchors) == rows(whole.anchors)
    stored = spark.read.parquet(f"{measured.folder}/{second}/sends")
    assert {r["batch_id"] for r in stored.select("batch_id").collect()} == {first}


def test_streaming_attribution_equals_batch(spark, sf0001):
    streamed = rows(streams.streaming_attribution(spark, sf0001))
    batch = rows(measurement.attribution_with_fallback_job(spark, sf0001))
    assert streamed == batch and len(batch) > 0


def test_event_dedup_stream_keeps_one_row_per_event(spark, sf0001):
    out = streams.event_dedup_stream(spark, sf0001)
    hits = spark.read.parquet(f"{sf0001}/site_events.parquet")
    assert rows(out) == rows(hits.dropDuplicates(["event_id"]))


def test_streaming_rollup_matches_batch_rollup_for_a_day(spark, sf0001):
    rolled = streams.streaming_activity_rollup(spark, sf0001)
    day = dt.date(2025, 4, 30)
    cols = ["user_id", "stream_name", "event_count", "sessions", "key_events", "transactions", "purchase_revenue"]
    streamed = rows(rolled.where(rolled.window_end == day), cols)
    inputs = RunInputs(spark, sf0001)
    batch = rows(act.activity_rollup(inputs.site_events, day), cols)
    assert streamed == batch and len(batch) > 0


def in_parts(spark, source, target, table, order, parts):
    """Write ``table`` part by part into ``target``, rows by ``order``; yields after each."""
    whole = spark.read.parquet(f"{source}/{table}.parquet").toPandas().sort_values(order, kind="stable")
    schema = spark.read.parquet(f"{source}/{table}.parquet").schema
    folder = target / f"{table}.parquet"
    folder.mkdir()
    size = -(-len(whole) // parts)
    for n in range(parts):
        pq.write_table(pa.Table.from_pandas(whole[n * size : (n + 1) * size], to_arrow_schema(schema)), folder / f"part-{n}.parquet")
        yield n


def test_rollup_stream_goes_on_after_a_stop(spark, sf0001, tmp_path):
    config = fresh_config()
    for _ in in_parts(spark, sf0001, tmp_path, "site_events", "received_ts", 3):
        out = streams.streaming_activity_rollup(spark, str(tmp_path), config)
    assert rows(out) == rows(streams.streaming_activity_rollup(spark, sf0001))
    again = streams.streaming_activity_rollup(spark, str(tmp_path), config)
    assert rows(again) == rows(out)


def test_attribution_stream_stores_closed_windows_once(spark, sf0001, tmp_path):
    for name in ("send_ledger", "test_accounts"):
        shutil.copy(f"{sf0001}/{name}.parquet", tmp_path / f"{name}.parquet")
    config = fresh_config()
    earlier = set()
    for _ in in_parts(spark, sf0001, tmp_path, "shop_orders", "order_date", 3):
        closed = rows(streams.streaming_attribution(spark, str(tmp_path), config, ended=False))
        assert earlier <= set(closed)
        earlier = set(closed)
        # Asking for the open windows too must not decide them.
        streams.streaming_attribution(spark, str(tmp_path), config)
    whole = rows(measurement.attribution_with_fallback_job(spark, sf0001))
    assert rows(streams.streaming_attribution(spark, str(tmp_path), config)) == whole
    assert 0 < len(earlier) <= len(whole)


def test_orders_that_arrive_after_their_window_count(spark, sf0001, tmp_path):
    """Orders by customer name come in no order of dates."""
    for name in ("send_ledger", "test_accounts"):
        shutil.copy(f"{sf0001}/{name}.parquet", tmp_path / f"{name}.parquet")
    config = fresh_config()
    for _ in in_parts(spark, sf0001, tmp_path, "shop_orders", "customer_name", 3):
        found = rows(streams.streaming_attribution(spark, str(tmp_path), config))
    assert found == rows(measurement.attribution_with_fallback_job(spark, sf0001))
