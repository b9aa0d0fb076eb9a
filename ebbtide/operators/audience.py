"""Today's audience: match tiered visitors to customers, add new members,
remove whoever must not be messaged, and keep one row per phone.

Suppressions are anti joins on the phone (or on the order match keys), so a
null key never matches and a suppression list never has to fit in memory.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.config import Policy
from ebbtide.functions import columns as C
from ebbtide.operators.sequencing import number_rows

AUDIENCE_COLUMNS = [
    "phone",
    "customer_id",
    "full_name",
    "email",
    "tier",
    "value_band",
    "message_type",
    "event_count",
    "key_events",
    "sessions",
    "lifetime_spend_raw",
    "order_count",
    "source",
]

MATCH_COLUMNS = [
    "file_name",
    "line_no",
    "export_date",
    "tier",
    "event_count",
    "key_events",
    "customer_id",
    "full_name",
    "email",
    "contact_phone",
    "member_phone",
    "recipient_phone",
    "lifetime_spend_raw",
    "order_count",
]

PHONE_COLUMNS = ("contact_phone", "member_phone", "recipient_phone")


def customer_match(tiered: DataFrame, customers: DataFrame) -> DataFrame:
    """Inner join of tiered rows to snapshot rows on the trimmed customer id.
    Repeated rows on either side multiply, as in the snapshot export.
    ``sessions`` of the tiered row is carried along for the audience."""
    snapshot = customers.select(
        C.trim_ws("customer_id").alias("customer_id"),
        "full_name",
        "email",
        *PHONE_COLUMNS,
        "lifetime_spend_raw",
        "order_count",
    )
    visitors = tiered.select(
        "file_name", "line_no", "export_date", "tier", "event_count", "key_events", "sessions",
        F.col("user_id").alias("customer_id"),
    )
    return visitors.join(snapshot, "customer_id", "inner").select(*MATCH_COLUMNS, "sessions")


def unmatched_visitors(tiered: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct (export_date, user_id) of tiered rows with no snapshot record,
    with the user's best tier of that date.  Found before any phone check."""
    ids = customers.select(C.trim_ws("customer_id").alias("user_id"))
    return (
        tiered.join(ids, "user_id", "left_anti")
        .groupBy("export_date", "user_id")
        .agg(F.min("tier").alias("tier"))
    )


def reachable_filter(matched: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Matched rows whose first filled-in phone column cleans to a valid
    number.  The phone is picked before it is validated, so a bad first
    choice hides a good later column."""
    phone = C.clean_phone(C.best_phone(*PHONE_COLUMNS), policy)
    return matched.withColumn("phone", phone).where(F.col("phone").isNotNull())


def matched_candidates(reachable: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Reachable matched rows in the audience layout (source ``match``)."""
    spend = C.money_amount("lifetime_spend_raw", policy)
    band = C.value_band(spend, policy)
    return reachable.select(
        "phone",
        "customer_id",
        "full_name",
        "email",
        "tier",
        band.alias("value_band"),
        C.message_type(band, policy).alias("message_type"),
        "event_count",
        "key_events",
        "sessions",
        "lifetime_spend_raw",
        "order_count",
        F.lit("match").alias("source"),
    )


def new_member_backfill(
    unmatched: DataFrame, tiered: DataFrame, members: DataFrame, policy: Policy = Policy()
) -> DataFrame:
    """Unmatched visitors who are new members with a usable phone and no
    orders (a null count is not 0) join the audience as tier B prospects.

    Activity figures come from the visitor's tiered row with the most events
    (ties: lowest line number, then file name), chosen by a partial ``min``
    over a struct, so no visitor's rows are gathered in one place.
    """
    member = (
        members.select(
            C.trim_ws("customer_id").alias("user_id"),
            C.clean_phone("phone", policy).alias("phone"),
            "full_name",
            "email",
            "order_count",
        )
        .where(F.col("phone").isNotNull() & (F.col("order_count") == 0))
        .groupBy("user_id")
        .agg(F.min(F.struct("phone", "full_name", "email")).alias("m"))
    )
    best_row = tiered.groupBy("user_id").agg(
        F.min(
            F.struct(
                (-F.col("event_count")).alias("neg_events"),
                F.col("line_no"),
                F.col("file_name"),
                F.col("event_count"),
                F.col("key_events"),
                F.col("sessions"),
            )
        ).alias("r")
    )
    band = F.lit("prospect")
    return (
        unmatched.select("user_id")
        .distinct()
        .join(member, "user_id")
        .join(best_row, "user_id")
        .select(
            F.col("m.phone").alias("phone"),
            F.col("user_id").alias("customer_id"),
            F.col("m.full_name").alias("full_name"),
            F.col("m.email").alias("email"),
            F.lit("B").alias("tier"),
            band.alias("value_band"),
            C.message_type(band, policy).alias("message_type"),
            F.col("r.event_count").alias("event_count"),
            F.col("r.key_events").alias("key_events"),
            F.col("r.sessions").alias("sessions"),
            F.lit(None).cast("string").alias("lifetime_spend_raw"),
            F.lit(0).cast("bigint").alias("order_count"),
            F.lit("backfill").alias("source"),
        )
    )


def cooldown_suppression(candidates: DataFrame, active_cooldown: DataFrame) -> DataFrame:
    """Candidates whose phone is not under an active cooldown."""
    blocked = active_cooldown.select(F.col("phone_clean").alias("phone")).where(F.col("phone").isNotNull())
    return candidates.join(blocked, "phone", "left_anti")


def optout_suppression(candidates: DataFrame, optout_phones: DataFrame) -> DataFrame:
    """Candidates whose normalised phone is not on the opt-out list."""
    return candidates.join(optout_phones.select("phone"), "phone", "left_anti")


def suppression_reasons(candidates: DataFrame, active_cooldown: DataFrame, optout_phones: DataFrame) -> DataFrame:
    """Candidates with ``drop_reason``: ``cooldown`` when the phone is in an
    active cooldown, else ``optout`` when it is on the opt-out list, else
    null.  A row counts against the first rule that removes it.

    Left joins to the *distinct* blocked and opted-out phones keep every
    candidate row exactly once, so ``drop_reason IS NULL`` selects the same
    rows as the two anti joins, and the funnel can count every removal from
    this one frame.
    """
    blocked = (
        active_cooldown.select(F.col("phone_clean").alias("phone"))
        .where(F.col("phone").isNotNull())
        .distinct()
        .withColumn("_cooldown", F.lit(True))
    )
    opted_out = optout_phones.select("phone").distinct().withColumn("_optout", F.lit(True))
    reason = F.when(F.col("_cooldown"), F.lit("cooldown")).when(F.col("_optout"), F.lit("optout"))
    return (
        candidates.join(blocked, "phone", "left")
        .join(opted_out, "phone", "left")
        .withColumn("drop_reason", reason)
        .drop("_cooldown", "_optout")
    )


def _best_first_key() -> Column:
    """Sort key of the best candidate for a phone: tier A, B, C; more events;
    customer id; then name, email and spend text (nulls first); the remaining
    columns make the choice total."""
    return F.struct(
        C.tier_rank("tier").alias("k_tier"),
        F.when(F.col("event_count").isNull(), 1).otherwise(0).alias("k_null_events"),
        (-F.col("event_count")).alias("k_events"),
        *[F.col(c).alias(f"k_{c}") for c in ("customer_id", "full_name", "email", "lifetime_spend_raw")],
        *[F.col(c) for c in AUDIENCE_COLUMNS],
    )


def phone_dedup(candidates: DataFrame) -> DataFrame:
    """One row per phone: the best-ranked candidate.  A partial ``min`` over
    a struct, so a phone shared by many rows never lands in one task whole."""
    best = candidates.groupBy("phone").agg(F.min(_best_first_key()).alias("best"))
    return best.select(*[F.col(f"best.{c}").alias(c) for c in AUDIENCE_COLUMNS])


def orders_on(orders: DataFrame, as_of: date) -> DataFrame:
    """Orders of any status placed on ``as_of``, with match keys."""
    return orders.where(F.col("order_date") == F.lit(as_of)).select(
        "order_id", "order_date", "status", "email_key", "name_key"
    )


def _audience_keys(audience: DataFrame) -> DataFrame:
    return audience.withColumn("email_key", C.match_key("email")).withColumn("name_key", C.match_key("full_name"))


def _same_person(match: str) -> list[list[str]]:
    """Sets of keys of which one has to agree."""
    ways = {"both": [["email_key", "name_key"]], "either": [["email_key"], ["name_key"]]}
    if match not in ways:
        raise ValueError(f"match is {match!r}; it has to be 'both' or 'either'")
    return ways[match]


def same_day_suppression(audience: DataFrame, orders_today: DataFrame, match: str = "both") -> DataFrame:
    """Remove recipients who already ordered today (any status), matched on
    both email and name keys, or on either; a null key never matches."""
    left = _audience_keys(audience)
    for keys in _same_person(match):
        left = left.join(orders_today.select(*keys).dropna().distinct(), keys, "left_anti")
    return left.select(*AUDIENCE_COLUMNS)


def same_day_removals(audience: DataFrame, orders_today: DataFrame, match: str = "both") -> DataFrame:
    """Log of recipients removed by ``same_day_suppression``: one row per
    (recipient, matching order)."""
    found = None
    for keys in _same_person(match):
        orders = orders_today.select("order_id", "order_date", "status", *keys)
        pairs = _audience_keys(audience).join(orders, keys, "inner")
        pairs = pairs.select("phone", "customer_id", "full_name", "email", "order_id", "order_date", "status")
        found = pairs if found is None else found.unionByName(pairs).distinct()
    return found


def priority_order_keys() -> list[Column]:
    """Sending priority: tier A, B, C, more events first, customer id, phone."""
    return [
        C.tier_rank("tier").asc(),
        F.col("event_count").desc_nulls_last(),
        F.col("customer_id").asc_nulls_last(),
        F.col("phone").asc(),
    ]


def priority_order(audience: DataFrame) -> DataFrame:
    """Number the audience 1..n in sending priority (distributed numbering)."""
    return number_rows(audience, priority_order_keys(), "priority")
