"""Structured Streaming jobs over the analytics hit stream and the order stream.

All three run with an ``availableNow`` trigger: they process what has arrived,
then stop.  With a workspace in the ``RunConfig``, tables and progress stay
there and the next run goes on from them.  Every micro-batch writes only to
folders named by its number, with overwrite, and reads only what earlier ones
stored, so a batch that is run again after a failure changes nothing.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbtide.config import Policy, RunConfig
from ebbtide.functions import columns as C
from ebbtide.operators import attribution as att
from ebbtide.operators import ledger as led
from ebbtide.operators.activity import signed_in
from ebbtide.plans.inputs import RunInputs
from ebbtide.session import new_run_folder
from ebbtide.sources import sinks
from ebbtide.sources.tables import SHOP_ORDERS, SITE_EVENTS


def stream_folder(spark: SparkSession, config: RunConfig | None, name: str) -> str:
    """Where a stream keeps its tables and progress: in the workspace, for the
    next run to go on from, or in a new folder when there is none."""
    workspace = config.workspace if config else None
    return f"{workspace}/{name}" if workspace else new_run_folder(spark, name)


def _run_available(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def table_glob(spark: SparkSession, source_dir: str, name: str) -> str:
    """A glob naming one stored table, which the file stream source accepts
    as a landing location (it rejects a plain file path)."""
    return f"{source_dir.rstrip('/')}/{{{name}.parquet}}"


def hit_stream(spark: SparkSession, source_dir: str, max_files: int | None = None) -> DataFrame:
    """The hit table read as a stream (new files are new arrivals)."""
    reader = spark.readStream.schema(SITE_EVENTS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(table_glob(spark, source_dir, "site_events"))


STORED_HITS = SITE_EVENTS + ", batch bigint, event_date date"


def store_new_hits(hits: DataFrame, batch: int, path: str) -> None:
    """Write the hits of a micro-batch whose event id isn't stored yet.

    Copies of a hit share its event time, so only stored hits of the same days
    are looked through, however late a hit comes.  A batch that is run again
    after a failure replaces what it had written."""
    spark = hits.sparkSession
    new = hits.dropDuplicates(["event_id"]).withColumn("event_date", F.to_date("event_ts"))
    if batch:
        days = [r["event_date"] for r in new.select("event_date").distinct().collect()]
        stored = spark.read.schema(STORED_HITS).parquet(path)
        stored = stored.where((F.col("batch") < batch) & F.col("event_date").isin(days))
        new = new.join(stored.select("event_id"), "event_id", "left_anti")
    new.write.mode("overwrite").partitionBy("event_date").parquet(f"{path}/batch={batch}")


def event_dedup_stream(
    spark: SparkSession, source_dir: str, config: RunConfig | None = None, max_files: int | None = None
) -> DataFrame:
    """Write every hit of the hit stream once; return the stored table.

    With a workspace in ``config`` the table and the stream's progress stay
    there, and the next run reads only files that are new."""
    folder = stream_folder(spark, config, "event-dedup")
    out = f"{folder}/hits"
    hits = hit_stream(spark, source_dir, max_files)
    _run_available(hits.writeStream.foreachBatch(lambda df, n: store_new_hits(df, n, out)), f"{folder}/checkpoint")
    stored = spark.read.schema(STORED_HITS).parquet(out)
    return stored.select(*[c.split()[0] for c in SITE_EVENTS.split(", ")])


# --- rolling three-day activity ------------------------------------------------


def rollup_for_windows(hits: DataFrame, window_ends: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Per (window_end, user, stream): three-day activity over stored,
    deduplicated hits, for the given window-end dates only."""
    days = policy.lookback_days
    clean = signed_in(hits).withColumn("event_date", F.to_date("event_ts"))
    fanned = clean.select(
        "*", F.explode(F.sequence(F.col("event_date"), F.date_add("event_date", days - 1))).alias("window_end")
    ).join(F.broadcast(window_ends), "window_end", "left_semi")
    is_purchase = F.col("event_name") == policy.purchase_event_name
    per_session = fanned.groupBy("window_end", "user_id", "stream_name", "session_id").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_if(F.col("event_name").isin(*policy.key_event_names)).alias("key_events"),
        F.sum(F.when(is_purchase, F.coalesce("revenue", F.lit(0.0)).cast("decimal(30,10)"))).alias("revenue"),
    )
    per_user = per_session.groupBy("window_end", "user_id", "stream_name").agg(
        F.sum("hits").alias("event_count"),
        F.count(F.lit(1)).alias("sessions"),
        F.sum("key_events").alias("key_events"),
        F.sum("revenue").alias("revenue"),
    )
    transactions = (
        fanned.where(is_purchase & F.col("transaction_id").isNotNull())
        .select("window_end", "user_id", "stream_name", "transaction_id")
        .distinct()
        .groupBy("window_end", "user_id", "stream_name")
        .agg(F.count(F.lit(1)).alias("transactions"))
    )
    return per_user.join(transactions, ["window_end", "user_id", "stream_name"], "left").select(
        "window_end",
        "user_id",
        "stream_name",
        F.col("event_count").cast("bigint"),
        F.col("sessions").cast("bigint"),
        F.col("key_events").cast("bigint"),
        F.coalesce("transactions", F.lit(0)).cast("bigint").alias("transactions"),
        F.coalesce(F.round("revenue", 2), F.lit(0)).cast(C.MONEY).alias("purchase_revenue"),
    )


def _latest_per_key(versions: DataFrame, key: str) -> DataFrame:
    """Rows of the newest batch that rewrote each key."""
    newest = versions.groupBy(key).agg(F.max("batch").alias("batch"))
    return versions.join(newest, [key, "batch"], "left_semi")


def streaming_activity_rollup(
    spark: SparkSession, source_dir: str, config: RunConfig | None = None, max_files: int | None = None
) -> DataFrame:
    """Keep per-user rolling three-day activity current as hits arrive.

    Each micro-batch stores its new hits and recomputes the windows that their
    days fall in, reading only the stored days of those windows.  A late hit
    therefore updates every window it belongs to.  The result is the newest
    version of each window.
    """
    policy = (config or RunConfig()).policy
    folder = stream_folder(spark, config, "activity-stream")
    hits_dir, rollup_dir = f"{folder}/hits", f"{folder}/rollup"
    span = [timedelta(days=n) for n in range(policy.lookback_days)]

    def absorb(batch: DataFrame, batch_id: int) -> None:
        store_new_hits(batch, batch_id, hits_dir)
        stored = spark.read.schema(STORED_HITS).parquet(hits_dir)
        new_days = stored.where((F.col("batch") == batch_id) & F.col("event_date").isNotNull()).select("event_date")
        ends = {row["event_date"] + n for row in new_days.distinct().collect() for n in span}
        if not ends:
            return
        days = {end - n for end in ends for n in span}
        hits = stored.where((F.col("batch") <= batch_id) & F.col("event_date").isin(days))
        touched = spark.createDataFrame([(end,) for end in ends], "window_end date")
        rollup_for_windows(hits, touched, policy).write.mode("overwrite").parquet(f"{rollup_dir}/batch={batch_id}")

    writer = hit_stream(spark, source_dir, max_files).writeStream.foreachBatch(absorb)
    _run_available(writer, f"{folder}/checkpoint")
    if not sinks.path_exists(spark, rollup_dir):
        return spark.createDataFrame([], _ROLLUP_SCHEMA)
    versions = spark.read.schema(_ROLLUP_SCHEMA + ", batch long").parquet(rollup_dir)
    return _latest_per_key(versions, "window_end").drop("batch")


_ROLLUP_SCHEMA = (
    "window_end date, user_id string, stream_name string, event_count bigint, sessions bigint, "
    "key_events bigint, transactions bigint, purchase_revenue decimal(18,2)"
)


# --- attribution as orders arrive ----------------------------------------------


_ORDER_SCHEMA = (
    "order_id bigint, customer_name string, email string, amount decimal(18,2), email_key string, "
    "name_key string, batch bigint, order_date date"
)
_CONVERSION_SCHEMA = (
    "batch_id string, seq bigint, order_id bigint, send_date date, order_date date, days_to_convert int, "
    "full_name string, email string, phone string, tier string, value_band string, "
    "order_amount decimal(18,2), match_method string"
)


def streaming_attribution(
    spark: SparkSession,
    source_dir: str,
    config: RunConfig | None = None,
    max_files: int | None = None,
    ended: bool = True,
) -> DataFrame:
    """Attribute orders to sends as orders arrive.

    A send's rows, by email or else by name, are stored once its window has
    closed: an order of a later date than the window's last day has arrived.
    An order that comes later than that decides the closed sends of its days
    anew, and the newest rows of a send count.  With ``ended`` the result also
    has the rows of the sends whose windows are still open, as if no more orders
    came; these are not stored, so a later run with more orders can still decide
    them.
    """
    inputs = RunInputs(spark, source_dir, config)
    policy = inputs.policy
    folder = stream_folder(spark, config, "attribution-stream")
    orders_dir, latest_dir, conversions_dir = (f"{folder}/{name}" for name in ("orders", "latest", "conversions"))
    deduped = led.ledger_dedup(inputs.ledger)
    sends = led.dated_sends(deduped, led.batch_anchor_date(deduped)).persist()
    tests = inputs.test_accounts
    last_day = F.date_add("send_date", policy.attribution_days)

    def latest_order(before_batch: int | None = None) -> date | None:
        """Latest order date that had arrived before a micro-batch, or so far."""
        if not sinks.path_exists(spark, latest_dir):
            return None
        seen = spark.read.schema("latest date, batch bigint").parquet(latest_dir)
        if before_batch is not None:
            seen = seen.where(F.col("batch") < before_batch)
        return seen.agg(F.max("latest")).first()[0]

    def attributed(
        open_since: date | None, closed_by: date | None, batch_id: int | None = None, late: frozenset[date] = frozenset()
    ) -> DataFrame:
        """Rows of the sends whose last day lies from ``open_since`` up to the
        day before ``closed_by``, or whose window has one of the ``late`` days,
        from the stored orders of their windows."""
        orders = spark.read.schema(_ORDER_SCHEMA).parquet(orders_dir)
        chosen = sends
        if batch_id is not None:
            orders = orders.where(F.col("batch") <= batch_id)
        if open_since is not None:
            window = range(policy.attribution_days + 1)
            reopened = {day - timedelta(days=n) for day in late for n in window}
            chosen = chosen.where((last_day >= F.lit(open_since)) | F.col("send_date").isin(reopened))
            first = min([open_since - timedelta(days=policy.attribution_days), *reopened])
            orders = orders.where(F.col("order_date") >= F.lit(first))
        if closed_by is not None:
            chosen = chosen.where(last_day < F.lit(closed_by))
            orders = orders.where(F.col("order_date") < F.lit(closed_by))
        return att.attribution_with_fallback(chosen, orders, policy).select(*att.CONVERSION_COLUMNS)

    def absorb(batch: DataFrame, batch_id: int) -> None:
        typed = att.eligible_orders(
            batch.select(
                "order_id", "order_date", "customer_name", "email",
                C.lenient_money("amount").alias("amount"), "status",
                C.match_key("email").alias("email_key"), C.match_key("customer_name").alias("name_key"),
            ),
            tests,
        )
        typed.write.mode("overwrite").partitionBy("order_date").parquet(f"{orders_dir}/batch={batch_id}")
        arrived = spark.read.schema(_ORDER_SCHEMA).parquet(orders_dir).where(F.col("batch") == batch_id)
        arrived.agg(F.max("order_date").alias("latest")).write.mode("overwrite").parquet(f"{latest_dir}/batch={batch_id}")
        before, now = latest_order(batch_id), latest_order(batch_id + 1)
        late = frozenset()
        if before is not None:
            days = arrived.where(F.col("order_date") < F.lit(before)).select("order_date").distinct()
            late = frozenset(row["order_date"] for row in days.collect())
        if now is not None and (now != before or late):
            attributed(before, now, batch_id, late).write.mode("overwrite").parquet(f"{conversions_dir}/batch={batch_id}")

    stream = spark.readStream.schema(SHOP_ORDERS)
    if max_files:
        stream = stream.option("maxFilesPerTrigger", max_files)
    orders = stream.parquet(table_glob(spark, source_dir, "shop_orders"))
    _run_available(orders.writeStream.foreachBatch(absorb), f"{folder}/checkpoint")
    sends.unpersist()
    rows = spark.createDataFrame([], _CONVERSION_SCHEMA)
    if sinks.path_exists(spark, conversions_dir):
        versions = spark.read.schema(_CONVERSION_SCHEMA + ", batch bigint").parquet(conversions_dir)
        newest = F.max("batch").over(Window.partitionBy("batch_id", "seq"))
        rows = versions.withColumn("newest", newest).where("batch = newest").select(*att.CONVERSION_COLUMNS)
    if ended and sinks.path_exists(spark, orders_dir):
        rows = rows.unionByName(attributed(latest_order(), None))
    return rows
