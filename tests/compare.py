"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "site_events",
    "activity_export",
    "shop_customers",
    "new_members",
    "optout_rows",
    "shop_orders",
    "send_ledger",
    "test_accounts",
    "batch_candidates",
    "order_accounts",
]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, int):
        return v
    if isinstance(v, datetime.datetime):
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, list):
        return tuple(v)
    return v


def normalise(rows, columns) -> Counter:
    return Counter(tuple(_norm(r[c] if isinstance(r, dict) else r[i]) for i, c in enumerate(columns)) for r in rows)


def without_close_rows(missing: Counter, extra: Counter) -> tuple[Counter, Counter]:
    """Drop pairs of rows that differ only by the rounding of doubles."""
    exact = lambda row: tuple(None if isinstance(v, float) else v for v in row)
    by_rest: dict[tuple, list[tuple]] = {}
    for row in extra.elements():
        by_rest.setdefault(exact(row), []).append(row)
    left = Counter()
    for row in missing.elements():
        rest = by_rest.get(exact(row), [])
        close = [r for r in rest if all(v == w or math.isclose(v, w, rel_tol=1e-9, abs_tol=1.1e-6) for v, w in zip(row, r, strict=True) if isinstance(v, float))]
        if close:
            rest.remove(close[0])
        else:
            left[row] += 1
    return left, Counter(r for rest in by_rest.values() for r in rest)


def assert_same_rows(spark_df, folder: str, sql: str) -> int:
    cols, expected = duckdb_rows(folder, sql)
    got = [row.asDict() for row in spark_df.select(*cols).collect()]
    want = normalise(expected, cols)
    have = normalise(got, cols)
    missing, extra = without_close_rows(want - have, have - want)
    assert not missing and not extra, (
        f"columns {cols}\nmissing {len(missing)} e.g. {list(missing.items())[:3]}\n"
        f"extra {len(extra)} e.g. {list(extra.items())[:3]}"
    )
    return sum(want.values())
