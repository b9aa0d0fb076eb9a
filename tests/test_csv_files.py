"""CSV files as a shop may have them, written here with Python's csv module."""

from __future__ import annotations

import csv
from datetime import date

import pytest

from ebbtide.plans.csv_history import import_csv_history
from ebbtide.sources.csv_files import read_csv_table, read_export_files, read_ledger_csv

#: Made-up notes that CSV readers often damage.
NOTES = ['say "hi", twice', "two\nlines", "carriage\rreturn", "back\\slash\\", '\\"', " outer blanks ", "007", "N/A", "nan", "None", "漢字 é", "'", '"', ""]
HEADER = ["發送日期", "冷卻到期日", "全名", "WhatsApp電話", "電郵", "意向程度", "客戶價值", "GA4_事件數", "累積消費金額", "顧客ID", "發送批次", "備註", "seq"]


def ledger_row(n: int, note: str) -> list[str]:
    return ["2025-04-01", "2025/04/11", "Ann", "0091234567", "", "A", "vip", "12", "HK$1,000.00", "c", "b", note, str(n)]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_ledger_text_survives(spark, tmp_path, line_end):
    """Also with the columns in another order, an extra one, and a byte-order mark."""
    path = tmp_path / "ledger.csv"
    with path.open("w", encoding="utf-8-sig", newline="") as file:
        rows = [HEADER, *[ledger_row(n, note) for n, note in enumerate(NOTES)]]
        csv.writer(file, lineterminator=line_end).writerows([*row[::-1], "extra"] for row in rows)
    found = {r["seq"]: r for r in read_ledger_csv(spark, str(path)).collect()}
    assert {n: r["note"] for n, r in found.items()} == {n: note or None for n, note in enumerate(NOTES)}
    assert (found[0]["phone"], found[0]["event_count"], found[0]["email"]) == ("0091234567", 12, None)


def test_a_missing_column_is_an_error(spark, tmp_path):
    (tmp_path / "t.csv").write_text("a,b\n1,x\n")
    assert read_csv_table(spark, str(tmp_path / "t.csv"), "b string, a int").first() == ("x", 1)
    with pytest.raises(ValueError, match="no column for c"):
        read_csv_table(spark, str(tmp_path / "t.csv"), "a int, c string")


def test_lines_keep_their_numbers_over_blocks(spark, tmp_path):
    (tmp_path / "exports" / "2025-04-30").mkdir(parents=True)
    lines = {name: [f"{name} {k}" if k % 5 else "" for k in range(1, n + 1)] for name, n in (("a b.csv", 3000), ("c+%20.csv", 7))}
    for name, own in lines.items():
        (tmp_path / "exports" / "2025-04-30" / name).write_text("\n".join(own) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        found = read_export_files(spark, str(tmp_path / "exports"), str(tmp_path / "work")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    expected = [(date(2025, 4, 30), name, k, line) for name, own in lines.items() for k, line in enumerate(own, 1)]
    assert sorted(map(tuple, found)) == sorted(expected)


def test_history_loads_into_typed_tables(spark, tmp_path):
    with (tmp_path / "ledger.csv").open("w", newline="") as file:
        csv.writer(file).writerows([HEADER, ledger_row(1, "x")])
    (tmp_path / "orders.csv").write_text('order_id,order_date,customer_name,email,amount,status\n1,2025-04-02,Ann,a@x,"1,0",paid\n')
    (tmp_path / "exports" / "2025-04-30").mkdir(parents=True)
    (tmp_path / "exports" / "2025-04-30" / "f.csv").write_text("# export\n\nid,stream\n" + "a" * 24 + ",shop,USER_ID,12\n")
    (row,) = import_csv_history(spark, str(tmp_path)).collect()
    assert (row["send_date_parsed"], row["phone_clean"], row["note"]) == (date(2025, 4, 1), "91234567", "x")
