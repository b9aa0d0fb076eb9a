"""Send ledger: cooldowns, deduplicated sends, batch dates and audits.

The ledger is append-only history.  Nothing here needs the rows of one key
together: per-key choices are partial ``min`` aggregates over structs, and
per-phone sequences are first collapsed to one row per (phone, day).
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.config import Policy
from ebbtide.functions import columns as C


def in_cooldown(as_of: date) -> F.Column:
    """A send blocks its phone through its recorded expiry date, inclusive;
    an expiry that does not parse blocks nothing."""
    return F.coalesce(F.col("cooldown_until_parsed") >= F.lit(as_of), F.lit(False))


def active_cooldown(ledger: DataFrame, as_of: date, policy: Policy = Policy()) -> DataFrame:
    """Ledger rows still cooling down on ``as_of``, ignoring the batch that
    the run for ``as_of`` builds, so a rerun does not block itself."""
    own_batch = C.batch_label_text(as_of, policy)
    return ledger.where(in_cooldown(as_of) & (F.col("batch_id") != F.lit(own_batch))).select(
        "batch_id", "seq", "phone_clean", "cooldown_until_parsed"
    )


DEDUP_COLUMNS = [
    "batch_id",
    "seq",
    "send_date_parsed",
    "phone",
    "phone_clean",
    "full_name",
    "email",
    "email_key",
    "name_key",
    "tier",
    "value_band",
    "customer_id",
    "event_count",
]


def ledger_dedup(ledger: DataFrame) -> DataFrame:
    """One send per (batch, cleaned phone): the row with the smallest seq.
    Rows without a usable phone are each kept."""
    payload = [c for c in DEDUP_COLUMNS if c not in ("batch_id", "phone_clean", "seq")]
    with_phone = (
        ledger.where(F.col("phone_clean").isNotNull())
        .groupBy("batch_id", "phone_clean")
        .agg(F.min(F.struct("seq", *payload)).alias("r"))
        .select("batch_id", "phone_clean", "r.*")
    )
    without_phone = ledger.where(F.col("phone_clean").isNull())
    return with_phone.select(*DEDUP_COLUMNS).unionByName(without_phone.select(*DEDUP_COLUMNS))


def batch_anchor_date(sends: DataFrame) -> DataFrame:
    """Per batch: the send date of its first row (smallest seq), even when
    that date does not parse, and the number of sends."""
    return sends.groupBy("batch_id").agg(
        F.min(F.struct("seq", "send_date_parsed")).getField("send_date_parsed").alias("anchor_date"),
        F.count(F.lit(1)).alias("sent"),
    )


def dated_sends(sends: DataFrame, anchors: DataFrame) -> DataFrame:
    """Sends with ``send_date`` = their batch's anchor date."""
    return sends.join(anchors.select("batch_id", F.col("anchor_date").alias("send_date")), "batch_id", "inner")


def cooldown_status(ledger: DataFrame, as_of: date) -> DataFrame:
    """Active rows per batch (batches with at least one) and a total row that
    is always present."""
    active = ledger.where(in_cooldown(as_of))
    per_batch = active.groupBy("batch_id").agg(F.count(F.lit(1)).alias("active_rows")).select(
        "batch_id", F.lit(False).alias("is_total"), "active_rows"
    )
    total = ledger.agg(F.count_if(in_cooldown(as_of)).alias("active_rows")).select(
        F.lit(None).cast("string").alias("batch_id"), F.lit(True).alias("is_total"), "active_rows"
    )
    return per_batch.unionByName(total).select("batch_id", "is_total", F.col("active_rows").cast("bigint"))


LOG_COLUMNS = [
    "batch_id",
    "seq",
    "send_date",
    "cooldown_until",
    "full_name",
    "phone",
    "email",
    "tier",
    "value_band",
    "customer_id",
    "note",
]


def ledger_log(ledger: DataFrame, as_of: date) -> DataFrame:
    """Every ledger row as recorded, flagged when still in cooldown."""
    return ledger.select(*LOG_COLUMNS, in_cooldown(as_of).alias("in_cooldown"))


def day_offsets(ledger: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Expected expiry and attribution window end of each send, and the
    cooldown length the ledger actually recorded."""
    sent = F.col("send_date_parsed")
    return ledger.select(
        "batch_id",
        "seq",
        "send_date_parsed",
        F.date_add(sent, policy.cooldown_days).alias("expected_cooldown_until"),
        F.date_add(sent, policy.attribution_days).alias("window_end"),
        F.datediff("cooldown_until_parsed", sent).cast("int").alias("recorded_cooldown_days"),
    )


def batch_labels(ledger: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """The batch label of every distinct parsed send date."""
    return (
        ledger.where(F.col("send_date_parsed").isNotNull())
        .select(F.col("send_date_parsed").alias("send_date"))
        .distinct()
        .select("send_date", C.batch_label("send_date", policy).alias("batch_label"))
    )


def previous_send_days(sends: DataFrame) -> DataFrame:
    """Per (cleaned phone, parsed send day): the phone's previous send day and
    the first (batch, seq) sent on it (null for a phone's first day).

    Sends are first collapsed to one row per (phone, day) keeping the first
    (batch, seq) of that day; the day rows of a phone are bounded by the
    calendar, so the per-phone window over them stays small however many
    sends the phone has.
    """
    dated = sends.where(F.col("send_date_parsed").isNotNull() & F.col("phone_clean").isNotNull())
    days = dated.groupBy("phone_clean", "send_date_parsed").agg(F.min(F.struct("batch_id", "seq")).alias("first"))
    by_day = Window.partitionBy("phone_clean").orderBy("send_date_parsed")
    return days.select(
        "phone_clean",
        "send_date_parsed",
        F.lag("send_date_parsed").over(by_day).alias("previous_send_date"),
        F.lag("first").over(by_day).alias("previous"),
    )


def cooldown_violations(sends: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Sends to a phone that an earlier send (strictly earlier date) still
    had in cooldown: this date <= earlier date + cooldown days.  The latest
    earlier day is the previous day row of ``previous_send_days``."""
    dated = sends.where(F.col("send_date_parsed").isNotNull() & F.col("phone_clean").isNotNull())
    previous = previous_send_days(sends).where(F.col("previous_send_date").isNotNull())
    return (
        dated.join(previous, ["phone_clean", "send_date_parsed"], "inner")
        .where(F.col("send_date_parsed") <= F.date_add("previous_send_date", policy.cooldown_days))
        .select(
            "batch_id",
            "seq",
            F.col("phone_clean").alias("phone"),
            F.col("send_date_parsed").alias("send_date"),
            F.col("previous.batch_id").alias("previous_batch_id"),
            "previous_send_date",
            F.datediff("send_date_parsed", "previous_send_date").cast("int").alias("days_since"),
        )
    )


def optout_violations(sends: DataFrame, optout_phones: DataFrame) -> DataFrame:
    """Sends whose cleaned phone is on the opt-out list."""
    return sends.join(
        optout_phones.select(F.col("phone").alias("phone_clean")), "phone_clean", "left_semi"
    ).select(
        "batch_id",
        "seq",
        F.col("phone_clean").alias("phone"),
        F.col("send_date_parsed").alias("send_date"),
        "customer_id",
        "full_name",
    )
