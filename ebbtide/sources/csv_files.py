"""Reading a shop's existing CSV files.

Fields may hold commas, line breaks, backslashes and doubled quotes.  Text stays
as it is, outer blanks and leading zeros included; only an empty field is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ebbtide.sources.sinks import write_table
from ebbtide.sources.tables import SEND_LEDGER, SHOP_ORDERS

#: How fields are quoted; the same for reading and writing.
CSV_FORMAT = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

#: Headers of the send ledger as the shop keeps it, and the columns they stand for.
LEDGER_HEADERS = {
    "發送日期": "send_date",
    "冷卻到期日": "cooldown_until",
    "全名": "full_name",
    "WhatsApp電話": "phone",
    "電郵": "email",
    "意向程度": "tier",
    "客戶價值": "value_band",
    "GA4_事件數": "event_count",
    "累積消費金額": "lifetime_spend_raw",
    "顧客ID": "customer_id",
    "發送批次": "batch_id",
    "備註": "note",
}


def _typed(text: Column, kind: str) -> Column:
    return text if kind == "string" else F.btrim(text).try_cast(kind)


def read_csv_table(spark: SparkSession, path: str, schema: str, headers: dict[str, str] | None = None) -> DataFrame:
    """The columns of ``schema`` from the CSV file or folder at ``path``.

    Columns are found by their name in the header row, or by the one that
    ``headers`` maps to it, in any order; others are ignored, and a missing one
    is an error.  Text that isn't of the column's type reads as null."""
    raw = spark.read.options(**CSV_FORMAT, multiLine=True).csv(path)
    own = {}
    for name in raw.columns:
        plain = name.removeprefix("\ufeff").strip()
        own[(headers or {}).get(plain, plain)] = F.col(f"`{name}`")
    fields = StructType.fromDDL(schema).fields
    missing = [f.name for f in fields if f.name not in own]
    if missing:
        raise ValueError(f"{path} has no column for {', '.join(missing)}")
    return raw.select(*[_typed(F.nullif(own[f.name], F.lit("")), f.dataType.simpleString()).alias(f.name) for f in fields])


def read_ledger_csv(spark: SparkSession, path: str) -> DataFrame:
    """Send history kept as CSV, in the raw ledger layout."""
    return read_csv_table(spark, path, SEND_LEDGER, LEDGER_HEADERS)


def read_orders_csv(spark: SparkSession, path: str) -> DataFrame:
    """Shop orders exported as CSV, in the layout of the orders table."""
    return read_csv_table(spark, path, SHOP_ORDERS)


def read_export_files(spark: SparkSession, folder: str, work_folder: str) -> DataFrame:
    """Lines of the analytics exports at ``<folder>/<export date>/<file>``, with
    their numbers in the file.

    A large file is read in blocks by several tasks.  Lines are numbered within
    their block, and a sum over the blocks of a file, few rows, gives where each
    begins.  The lines are stored in ``work_folder`` first, so that their order
    stays as read."""
    # Names come as in a URL, but with plus signs as they are.
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    read = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(folder)
    lines = write_table(
        read.select(
            F.col("_metadata.file_path").alias("path"),
            name.alias("file_name"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("place"),
            F.regexp_replace("value", "\r$", "").alias("line"),
        ),
        work_folder,
    )
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        lines.groupBy("path", "block")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("path", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    )
    inside = F.row_number().over(Window.partitionBy("path", "block").orderBy("place"))
    day = F.regexp_extract("path", r"([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]*$", 1)
    return (
        lines.withColumn("inside", inside)
        .join(starts, ["path", "block"])
        .select(
            F.try_to_date(day, "yyyy-MM-dd").alias("export_date"),
            "file_name",
            (F.col("start") + F.col("inside")).alias("line_no"),
            "line",
        )
    )
