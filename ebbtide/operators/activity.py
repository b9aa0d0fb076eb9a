"""Web activity: from export rows (or raw hits) to tiered, non-buying visitors."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.config import Policy
from ebbtide.functions import columns as C


def valid_id_filter(activity: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Rows whose trimmed visitor id is a shop customer id (24 lowercase hex).
    Upper-case ids, device ids, blanks and the export's total row fail.
    ``user_id`` comes out trimmed; repeated users stay."""
    trimmed = C.trim_ws("user_id")
    return activity.where(trimmed.rlike(policy.id_pattern)).withColumn("user_id", trimmed)


def stream_filter(valid: DataFrame, stream_token: str) -> DataFrame:
    """Rows of the shop's own stream: case-sensitive substring match; a null
    stream never matches."""
    return valid.where(F.col("stream_name").contains(stream_token))


def non_purchasers(rows: DataFrame) -> DataFrame:
    """Rows with zero revenue and zero transactions.  Each row is judged on
    its own, so a user's other buying row does not remove this one."""
    return rows.where((F.col("purchase_revenue") == 0) & (F.col("transactions") == 0))


def intent_tier(rows: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Grade each row A, B or C; rows below tier C are dropped."""
    tier = C.intent_tier("event_count", "key_events", policy)
    return rows.withColumn("tier", tier).where(F.col("tier").isNotNull())


def tiered_visitors(activity: DataFrame, stream_token: str, policy: Policy = Policy()) -> DataFrame:
    """valid_id_filter, stream_filter, non_purchasers and intent_tier in order."""
    return intent_tier(non_purchasers(stream_filter(valid_id_filter(activity, policy), stream_token)), policy)


TIERS = ("A", "B", "C")


def tier_counts(tiered: DataFrame, export_dates: DataFrame) -> DataFrame:
    """Tiered rows per export date and tier.  Every date of ``export_dates``
    gets all three tiers, with 0 where nothing was tiered."""
    grid = export_dates.select("export_date").distinct().select(
        "export_date", F.explode(F.array(*[F.lit(t) for t in TIERS])).alias("tier")
    )
    counts = tiered.groupBy("export_date", "tier").agg(F.count(F.lit(1)).alias("rows"))
    return grid.join(counts, ["export_date", "tier"], "left").select(
        "export_date", "tier", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )


def _window_bounds(as_of: date, days: int):
    start = as_of - timedelta(days=days - 1)
    return start, as_of + timedelta(days=1)


def dedup_hits(hits: DataFrame) -> DataFrame:
    """One row per event id.  Copies of a hit are identical, so any copy will
    do; the shuffle is on the (near-unique) event id, so no key is hot."""
    return hits.dropDuplicates(["event_id"])


def signed_in(hits: DataFrame) -> DataFrame:
    """Hits with a non-blank user id, the id trimmed (case kept)."""
    uid = C.trim_ws("user_id")
    return hits.where(F.col("user_id").isNotNull() & (uid != "")).withColumn("user_id", uid)


def activity_rollup(hits: DataFrame, as_of: date, policy: Policy = Policy()) -> DataFrame:
    """Per-user activity over the three days ending ``as_of``, computed from
    raw hits the way the analytics export reports it.

    The event-time window is a range predicate on ``event_ts``, so it reaches
    the Parquet scan.  Metrics are aggregated per session first and then per
    user, both with map-side partial aggregation, so a user holding a large
    share of all hits does not overload one task.  Distinct transactions are
    counted by a separate distinct-then-count over (user, stream, id).
    """
    start, end = _window_bounds(as_of, policy.lookback_days)
    in_window = hits.where(
        (F.col("event_ts") >= F.lit(start).cast("timestamp_ntz")) & (F.col("event_ts") < F.lit(end).cast("timestamp_ntz"))
    )
    clean = signed_in(dedup_hits(in_window))
    is_purchase = F.col("event_name") == policy.purchase_event_name
    per_session = clean.groupBy("user_id", "stream_name", "session_id").agg(
        F.count(F.lit(1)).alias("hits"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
        F.count_if(F.col("event_name").isin(*policy.key_event_names)).alias("key_events"),
        F.sum(F.when(is_purchase, F.coalesce(F.col("revenue"), F.lit(0.0)).cast("decimal(30,10)"))).alias("revenue"),
    )
    per_user = per_session.groupBy("user_id", "stream_name").agg(
        F.sum("hits").alias("event_count"),
        F.count(F.lit(1)).alias("sessions"),
        # Whole microseconds add up to the same in any order of rows.
        (F.sum(F.timestamp_diff("MICROSECOND", "first_ts", "last_ts")) / F.count(F.lit(1)) / 1_000_000.0).alias(
            "avg_session_duration"
        ),
        F.sum("revenue").alias("revenue"),
        F.sum("key_events").alias("key_events"),
    )
    transactions = (
        clean.where(is_purchase & F.col("transaction_id").isNotNull())
        .select("user_id", "stream_name", "transaction_id")
        .distinct()
        .groupBy("user_id", "stream_name")
        .agg(F.count(F.lit(1)).alias("transactions"))
    )
    return per_user.join(transactions, ["user_id", "stream_name"], "left").select(
        "user_id",
        "stream_name",
        F.col("event_count").cast("bigint").alias("event_count"),
        F.col("sessions").cast("bigint").alias("sessions"),
        F.col("avg_session_duration").cast("double").alias("avg_session_duration"),
        F.coalesce(F.round("revenue", 2), F.lit(0)).cast(C.MONEY).alias("purchase_revenue"),
        F.coalesce("transactions", F.lit(0)).cast("bigint").alias("transactions"),
        F.lit(1).cast("bigint").alias("active_users"),
        F.col("key_events").cast("bigint").alias("key_events"),
    )
