"""Carts that come back, visits around a message and hours to send, on small
rows built here.  Customers, phones and hits are made up for the tests."""

from __future__ import annotations

import csv
from datetime import date, datetime
from pathlib import Path
from ebbtide.session import new_run_folder
from ebbtide.sources import sinks

HIT = "user_id string, event_ts timestamp_ntz, event_name string"
SEND = "batch_id string, tier string, send_date date, customer_id string"


def at(day: int, hour: int = 12) -> datetime:
    return datetime(2025, 4, day, hour)


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def test_one_upload_list_per_hour_in_order(spark):
    path = f"{new_run_folder(spark, 'test-uploads')}/upload"
    people = [(f"{n:08}", 9 + n % 12, (n * 7919) % 1000) for n in range(1000)]
    lists = spark.createDataFrame(people, "phone string, send_hour int, priority int").repartition(5)
    sinks.write_delimited(lists, path, columns=["phone"], order=["priority"], per="send_hour")
    for hour in range(9, 21):
        (file,) = Path(path.removeprefix("file:")).glob(f"send_hour={hour}/*.csv")
        with file.open() as lines:
            assert [r["phone"] for r in csv.DictReader(lines)] == [p for p, h, _ in sorted(people, key=lambda x: x[2]) if h == hour]
