"""Writers for the job's own tables: lists, reports and the send ledger.

The ledger is a Parquet table partitioned by send date, expiry date and batch,
so that a look for active cooldowns opens no older files.  Appending a batch uses
dynamic partition overwrite, so a rerun for the same day replaces all rows of
that batch and leaves every other batch untouched.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.functions import columns as C
from ebbtide.session import new_run_folder
from ebbtide.sources.tables import LEDGER_COLUMNS, SEND_LEDGER, read_ledger_table

# Partition columns come last in a stored table.
LEDGER_PARTITIONS = ["sent_on", "expires_on", "batch_id"]
_STORED_LEDGER = SEND_LEDGER.replace("batch_id string, ", "") + ", sent_on date, expires_on date, batch_id string"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (a folder this run owns) and return
    the table read back, which also cuts the lineage for later steps."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_delimited(df: DataFrame, path: str, columns: list[str], order: list[str], per: str | None = None) -> None:
    """One delimited text file of ``columns`` with a header, rows in ``order``.
    Meant for hand-offs such as the daily upload list, whose consumer wants
    one file.  With ``per``, one such file for each value of that column, in a
    folder named after it."""
    groups = [per] if per else []
    rows = df.select(*dict.fromkeys([*groups, *columns, *order]))
    parts = rows.repartition(per) if per else rows.repartition(1)
    writer = parts.sortWithinPartitions(*groups, *order).select(*groups, *columns).write.mode("overwrite").option("header", True)
    writer.partitionBy(*groups).csv(path)


def _with_dates(rows: DataFrame) -> DataFrame:
    """Ledger rows with their dates as dates; null where the text isn't one."""
    return rows.select(
        *LEDGER_COLUMNS,
        C.lenient_date("send_date").alias("sent_on"),
        C.lenient_date("cooldown_until").alias("expires_on"),
    )


def import_ledger(history: DataFrame, path: str) -> None:
    """Create the ledger table at ``path`` from existing send history."""
    rows = _with_dates(history).hint("rebalance", *LEDGER_PARTITIONS)
    rows.write.mode("overwrite").partitionBy(*LEDGER_PARTITIONS).parquet(path)


def append_batch(batch: DataFrame, batch_id: str, path: str) -> None:
    """Record ``batch`` in the ledger under ``batch_id``, in place of all rows
    that the ledger has of that batch, whatever their dates.

    Only partitions that are written get replaced, so an empty row (without
    ``seq``, which every send has) goes to each one that the batch has had.
    ``read_ledger`` leaves these out."""
    spark = batch.sparkSession
    dates = []
    if path_exists(spark, path):
        own = spark.read.schema(_STORED_LEDGER).parquet(path).where(F.col("batch_id") == batch_id)
        dates = own.select(*LEDGER_PARTITIONS).distinct().collect()
    empty = spark.createDataFrame(dates, "sent_on date, expires_on date, batch_id string")
    (
        _with_dates(batch.where(F.col("batch_id") == batch_id))
        .unionByName(empty, allowMissingColumns=True)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*LEDGER_PARTITIONS)
        .parquet(path)
    )


def read_ledger(spark: SparkSession, path: str, cooling_on: date | None = None) -> DataFrame:
    """The ledger table in the raw ledger layout (empty if it does not exist).
    With ``cooling_on``, only sends whose cooldown lasts until that day or longer;
    files of expired ones are not opened."""
    if not path_exists(spark, path):
        return read_ledger_table(spark, path)
    stored = spark.read.schema(_STORED_LEDGER).parquet(path).where("seq IS NOT NULL")
    if cooling_on is not None:
        stored = stored.where(F.col("expires_on") >= F.lit(cooling_on))
    return stored.select(*LEDGER_COLUMNS)


#: Parts of a table kept by key; only those that change are written again.
BUCKETS = 64


def upsert(rows: DataFrame, key: str, path: str, buckets: int = BUCKETS) -> DataFrame:
    """Put ``rows`` (one per ``key``) in the table at ``path`` in place of those
    with the same key; return the whole table.

    Rows are kept in buckets by a hash of the key.  A bucket whose rows all stay
    as they were, by their number and the sum of their hashes, isn't written, so
    the same rows again change no file.  What is written is stored beside the
    table first, so a stopped run loses nothing."""
    spark = rows.sparkSession
    new = rows.withColumn("bucket", F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int"))
    if not path_exists(spark, path):
        new.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(path)
        return spark.read.schema(new.schema).parquet(path).select(*rows.columns)
    stored = spark.read.schema(new.schema).parquet(path)
    merged = new.unionByName(stored.join(new.select(key), key, "left_anti"))
    text = F.concat_ws("\x1f", *[F.coalesce(F.col(c).cast("string"), F.lit("\x00")) for c in rows.columns])

    def contents(table: DataFrame, name: str) -> DataFrame:
        total = F.sum(F.xxhash64(text).cast("decimal(38,0)"))
        return table.groupBy("bucket").agg(F.struct(F.count(F.lit(1)), total).alias(name))

    both = contents(merged, "now").join(contents(stored, "before"), "bucket", "left")
    changed = [r["bucket"] for r in both.where(~F.col("now").eqNullSafe(F.col("before"))).select("bucket").collect()]
    if changed:
        beside = write_table(merged.where(F.col("bucket").isin(changed)), f"{new_run_folder(spark, 'upsert')}/rows")
        beside.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(path)
    return spark.read.schema(new.schema).parquet(path).select(*rows.columns)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def write_text_marker(spark: SparkSession, path: str, value: str) -> None:
    """Record a small progress value (such as the last completed date) as a
    one-row table."""
    spark.createDataFrame([(value,)], "value string").coalesce(1).write.mode("overwrite").parquet(path)


def read_text_marker(spark: SparkSession, path: str) -> str | None:
    if not path_exists(spark, path):
        return None
    rows = spark.read.parquet(path).limit(1).collect()
    return rows[0]["value"] if rows else None
