"""What the send-history and ingest queries return, stated in DuckDB SQL over
the raw tables (views named after the tables), as of 2025-04-30."""

from __future__ import annotations

from ebbtide.plans import sql_text as S

AS_OF = "DATE '2025-04-30'"

TYPED_LEDGER_SQL = f"""
SELECT batch_id, seq, send_date, {S.ledger_date('send_date')} AS send_date_parsed, cooldown_until,
  {S.ledger_date('cooldown_until')} AS cooldown_until_parsed, full_name, phone, {S.phone('phone')} AS phone_clean,
  email, {S.key('email')} AS email_key, {S.key('full_name')} AS name_key, tier, value_band, event_count,
  lifetime_spend_raw, customer_id, note
FROM send_ledger"""

ACTIVE_COOLDOWN_SQL = f"""
SELECT batch_id, seq, phone_clean, cooldown_until_parsed FROM ({TYPED_LEDGER_SQL})
WHERE cooldown_until_parsed >= {AS_OF} AND batch_id <> '30Apr2025_Batch1'"""

COOLDOWN_STATUS_SQL = f"""
WITH l AS ({TYPED_LEDGER_SQL})
SELECT batch_id, false AS is_total, count(*) AS active_rows FROM l WHERE cooldown_until_parsed >= {AS_OF}
GROUP BY batch_id
UNION ALL
SELECT NULL, true, count(*) FILTER (WHERE cooldown_until_parsed >= {AS_OF}) FROM l"""

LEDGER_LOG_SQL = f"""
SELECT batch_id, seq, send_date, cooldown_until, full_name, phone, email, tier, value_band, customer_id, note,
  COALESCE(cooldown_until_parsed >= {AS_OF}, false) AS in_cooldown
FROM ({TYPED_LEDGER_SQL})"""

LENIENT_DATES_SQL = f"SELECT batch_id, seq, send_date_parsed, cooldown_until_parsed FROM ({TYPED_LEDGER_SQL})"

OPTOUT_PHONES_SQL = f"""
SELECT DISTINCT {S.phone('phone')} AS phone FROM optout_rows WHERE {S.phone('phone')} IS NOT NULL"""

TYPED_ORDERS_SQL = f"""
SELECT order_id, order_date, customer_name, email, {S.lenient_money('amount')} AS amount, status,
  {S.key('email')} AS email_key, {S.key('customer_name')} AS name_key
FROM shop_orders"""

ORDER_AMOUNTS_SQL = f"SELECT order_id, amount AS amount_text, {S.lenient_double('amount')} AS amount FROM shop_orders"

ORDER_MATCH_KEYS_SQL = (
    f"SELECT order_id, {S.key('email')} AS email_key, {S.key('customer_name')} AS name_key FROM shop_orders"
)

LIFETIME_SPEND_SQL = (
    f"SELECT customer_id, lifetime_spend_raw, {S.spend('lifetime_spend_raw')} AS lifetime_spend FROM shop_customers"
)

VALUE_BANDS_SQL = f"""
SELECT customer_id, lifetime_spend_raw, {S.spend('lifetime_spend_raw')} AS lifetime_spend,
  {S.band(S.spend('lifetime_spend_raw'))} AS value_band
FROM shop_customers"""

MESSAGE_TYPES_SQL = f"""
SELECT customer_id, {S.band(S.spend('lifetime_spend_raw'))} AS value_band,
  {S.message(S.band(S.spend('lifetime_spend_raw')))} AS message_type
FROM shop_customers"""

BEST_PHONES_SQL = f"""
SELECT customer_id, {S.best_phone('contact_phone', 'member_phone', 'recipient_phone')} AS best_phone,
  CASE WHEN {S.present('contact_phone')} THEN 'contact_phone' WHEN {S.present('member_phone')} THEN 'member_phone'
       WHEN {S.present('recipient_phone')} THEN 'recipient_phone' END AS source_column
FROM shop_customers"""

CLEAN_PHONES_SQL = f"""
SELECT customer_id, {S.phone('contact_phone')} AS contact_clean, {S.phone('member_phone')} AS member_clean,
  {S.phone('recipient_phone')} AS recipient_clean
FROM shop_customers"""

CUSTOMER_SNAPSHOT_SQL = f"""
SELECT {S.trim('customer_id')} AS customer_id, full_name, email,
  {S.phone(S.best_phone('contact_phone', 'member_phone', 'recipient_phone'))} AS phone, lifetime_spend_raw,
  {S.spend('lifetime_spend_raw')} AS lifetime_spend, {S.band(S.spend('lifetime_spend_raw'))} AS value_band,
  {S.message(S.band(S.spend('lifetime_spend_raw')))} AS message_type, order_count,
  {S.key('email')} AS email_key, {S.key('full_name')} AS name_key
FROM (SELECT DISTINCT * FROM shop_customers)"""

CUSTOMER_BANDS_SQL = f"""
SELECT value_band, count(DISTINCT customer_id) AS customers, count(DISTINCT customer_id) FILTER (phone IS NOT NULL) AS reachable,
  sum(lifetime_spend) AS lifetime_spend
FROM ({CUSTOMER_SNAPSHOT_SQL}) GROUP BY value_band"""

ACTIVITY_ROLLUP_SQL = """
WITH hits AS (
  SELECT DISTINCT ON (event_id) * FROM site_events
  WHERE event_ts >= TIMESTAMP '2025-04-28' AND event_ts < TIMESTAMP '2025-05-01'
),
signed AS (
  SELECT * REPLACE (""" + S.trim("user_id") + """ AS user_id) FROM hits
  WHERE user_id IS NOT NULL AND """ + S.trim("user_id") + """ <> ''
),
per_session AS (
  SELECT user_id, stream_name, session_id, count(*) AS hits,
    epoch_us(max(event_ts)) - epoch_us(min(event_ts)) AS dur_us
  FROM signed GROUP BY ALL
)
SELECT p.user_id, p.stream_name, p.event_count, p.sessions, p.avg_session_duration,
  CAST(COALESCE(round(x.rev, 2), 0) AS DECIMAL(18,2)) AS purchase_revenue,
  COALESCE(x.transactions, 0) AS transactions, CAST(1 AS BIGINT) AS active_users, x.key_events
FROM (
  SELECT user_id, stream_name, sum(hits) AS event_count, count(*) AS sessions,
    avg(dur_us / 1000000.0) AS avg_session_duration
  FROM per_session GROUP BY ALL
) p JOIN (
  SELECT user_id, stream_name,
    sum(CASE WHEN event_name = 'purchase' THEN CAST(COALESCE(revenue, 0) AS DECIMAL(30,10)) END) AS rev,
    count(DISTINCT CASE WHEN event_name = 'purchase' THEN transaction_id END) AS transactions,
    count(*) FILTER (WHERE event_name IN ('add_to_cart', 'begin_checkout')) AS key_events
  FROM signed GROUP BY ALL
) x USING (user_id, stream_name)"""

LATE_EVENT_AUDIT_SQL = """
WITH hits AS (SELECT event_id, min(event_ts) AS event_ts, min(received_ts) AS received_ts FROM site_events GROUP BY 1)
SELECT CAST(event_ts AS DATE) AS event_date, count(*) AS hits,
  count(*) FILTER (WHERE epoch_us(received_ts) - epoch_us(event_ts) > 3600000000) AS late_1h,
  count(*) FILTER (WHERE epoch_us(received_ts) - epoch_us(event_ts) > 86400000000) AS late_1d,
  max((epoch_us(received_ts) - epoch_us(event_ts)) / 1000000.0) AS max_delay_seconds
FROM hits GROUP BY 1"""
