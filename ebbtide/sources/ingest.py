"""Ingest: raw shop tables to typed, cleaned tables.

Each function takes the raw DataFrame and returns the typed one; nothing is
collected.  Cleaning follows the column rules in ``ebbtide.functions``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.config import Policy
from ebbtide.functions import columns as C

# Field names of an analytics "user explorer" export line, by position.
EXPORT_FIELDS = [
    "user_id",
    "stream_name",
    "namespace_id",
    "event_count",
    "sessions",
    "avg_session_duration",
    "purchase_revenue",
    "transactions",
    "active_users",
    "key_events",
    "label",
]
_EXPORT_LINE_SCHEMA = ", ".join(f"{name} string" for name in EXPORT_FIELDS)
_CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}

ACTIVITY_COLUMNS = [
    "export_date",
    "file_name",
    "line_no",
    "user_id",
    "stream_name",
    "namespace_id",
    "event_count",
    "sessions",
    "avg_session_duration",
    "purchase_revenue",
    "transactions",
    "active_users",
    "key_events",
    "label",
]


def is_comment_or_blank(line) -> F.Column:
    """Lines that carry no record: blank after trimming, or starting with '#'."""
    line = F.col(line) if isinstance(line, str) else line
    return (C.trim_ws(line) == "") | line.startswith("#")


# Most export files whose header positions are broadcast to every task.  One
# row per file (name and line number) stays within a few tens of megabytes.
HEADER_BROADCAST_FILES = 200_000


def export_data_lines(lines: DataFrame, broadcast_files: int = HEADER_BROADCAST_FILES) -> DataFrame:
    """Record lines of each export file: comment and blank lines dropped, and
    the first remaining line of every file (its header) removed.

    The header position comes from a per-file ``min(line_no)``, a partial
    aggregate of one row per file, so a file of any size is never gathered
    into one task.  The header rows are counted first: up to
    ``broadcast_files`` of them are broadcast, so the export text is never
    shuffled to drop one line per file; beyond that the anti join shuffles.
    """
    content = lines.where(~is_comment_or_blank("line"))
    headers = content.groupBy("file_name").agg(F.min("line_no").alias("line_no"))
    if headers.count() <= broadcast_files:
        headers = F.broadcast(headers)
    return content.join(headers, ["file_name", "line_no"], "left_anti")


def parse_export_fields(data_lines: DataFrame) -> DataFrame:
    """Split each record line as CSV (double-quote quoting, doubled quotes
    inside) into the eleven positional text fields.  Missing trailing fields
    are null; fields past the eleventh are ignored."""
    parsed = F.from_csv(F.col("line"), _EXPORT_LINE_SCHEMA, _CSV_OPTIONS)
    return data_lines.select("export_date", "file_name", "line_no", "line", F.inline(F.array(parsed)))


def type_export_fields(fields: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Typed activity rows: counts keep the whole part of the lenient number,
    revenue is rounded to cents, text fields stay as parsed.  The parse and
    the number cleanup run once per line (``evaluate_once``) however many
    filters later read the typed columns.  ``carry`` names extra columns
    passed through unchanged."""
    return C.evaluate_once(
        fields,
        ["export_date", "file_name", "line_no", *carry],
        [
            F.col("user_id"),
            F.col("stream_name"),
            F.col("namespace_id"),
            C.lenient_count("event_count").alias("event_count"),
            C.lenient_count("sessions").alias("sessions"),
            C.lenient_double("avg_session_duration").alias("avg_session_duration"),
            C.lenient_money("purchase_revenue").alias("purchase_revenue"),
            C.lenient_count("transactions").alias("transactions"),
            C.lenient_count("active_users").alias("active_users"),
            C.lenient_count("key_events").alias("key_events"),
            F.col("label"),
        ],
    )


def activity_export_ingest(lines: DataFrame) -> DataFrame:
    """One typed activity row per record line, across all export files."""
    return type_export_fields(parse_export_fields(export_data_lines(lines)))


def customer_snapshot_ingest(customers: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Typed, contactable customers: exact repeated rows collapse; id trimmed;
    phone is the cleaned best phone; spend parsed and banded; match keys."""
    distinct_rows = customers.dropDuplicates()
    spend = C.money_amount("lifetime_spend_raw", policy)
    return distinct_rows.select(
        C.trim_ws("customer_id").alias("customer_id"),
        "full_name",
        "email",
        C.clean_phone(C.best_phone("contact_phone", "member_phone", "recipient_phone"), policy).alias("phone"),
        "lifetime_spend_raw",
        spend.alias("lifetime_spend"),
        C.value_band(spend, policy).alias("value_band"),
        C.message_type(C.value_band(spend, policy), policy).alias("message_type"),
        "order_count",
        C.match_key("email").alias("email_key"),
        C.match_key("full_name").alias("name_key"),
    )


def optout_ingest(optouts: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Distinct normalised phones that must never be messaged.  Title rows,
    junk and short numbers clean to nothing and are left out."""
    return (
        optouts.select(C.clean_phone("phone", policy).alias("phone"))
        .where(F.col("phone").isNotNull())
        .distinct()
    )


def orders_ingest(orders: DataFrame) -> DataFrame:
    """Orders with a lenient amount (unreadable text is 0) and match keys."""
    return orders.select(
        "order_id",
        "order_date",
        "customer_name",
        "email",
        C.lenient_money("amount").alias("amount"),
        "status",
        C.match_key("email").alias("email_key"),
        C.match_key("customer_name").alias("name_key"),
    )


LEDGER_TYPED_COLUMNS = [
    "batch_id",
    "seq",
    "send_date",
    "send_date_parsed",
    "cooldown_until",
    "cooldown_until_parsed",
    "full_name",
    "phone",
    "phone_clean",
    "email",
    "email_key",
    "name_key",
    "tier",
    "value_band",
    "event_count",
    "lifetime_spend_raw",
    "customer_id",
    "note",
]


def ledger_ingest(ledger: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Typed send history, one row per ledger row: parsed dates, cleaned
    phone and match keys next to the text as recorded."""
    return ledger.select(
        "batch_id",
        "seq",
        "send_date",
        C.lenient_date("send_date").alias("send_date_parsed"),
        "cooldown_until",
        C.lenient_date("cooldown_until").alias("cooldown_until_parsed"),
        "full_name",
        "phone",
        C.clean_phone("phone", policy).alias("phone_clean"),
        "email",
        C.match_key("email").alias("email_key"),
        C.match_key("full_name").alias("name_key"),
        "tier",
        "value_band",
        "event_count",
        "lifetime_spend_raw",
        "customer_id",
        "note",
    )
