"""What the audience queries return, stated in DuckDB SQL over the raw tables
(views named after the tables), for the default run: as of 2025-04-30, the
shop's web stream ``www.larkspur-pantry.example``, default policy."""

from __future__ import annotations

from ebbtide.plans import sql_text as S

AS_OF = "DATE '2025-04-30'"
STREAM = "www.larkspur-pantry.example"
LABEL = "30Apr2025_Batch1"

_FIELDS = S.csv_fields("line")

EXPORT_ROWS_CTE = f"""
content AS (
  SELECT * FROM activity_export
  WHERE NOT ({S.trim('line')} = '' OR starts_with(line, '#'))
),
headers AS (SELECT file_name, min(line_no) AS line_no FROM content GROUP BY file_name),
data AS (
  SELECT c.*, {_FIELDS} AS f FROM content c
  WHERE NOT EXISTS (SELECT 1 FROM headers h WHERE h.file_name = c.file_name AND h.line_no = c.line_no)
),
activity AS (
  SELECT export_date, file_name, line_no,
    f[1] AS user_id, f[2] AS stream_name, f[3] AS namespace_id,
    {S.lenient_count('f[4]')} AS event_count,
    {S.lenient_count('f[5]')} AS sessions,
    {S.lenient_double('f[6]')} AS avg_session_duration,
    {S.lenient_money('f[7]')} AS purchase_revenue,
    {S.lenient_count('f[8]')} AS transactions,
    {S.lenient_count('f[9]')} AS active_users,
    {S.lenient_count('f[10]')} AS key_events,
    f[11] AS label
  FROM data
),
valid AS (
  SELECT * REPLACE ({S.trim('user_id')} AS user_id) FROM activity
  WHERE regexp_full_match({S.trim('user_id')}, '[0-9a-f]{{24}}')
),
streamed AS (SELECT * FROM valid WHERE contains(stream_name, '{STREAM}')),
buyers_out AS (SELECT * FROM streamed WHERE purchase_revenue = 0 AND transactions = 0),
tiered AS (
  SELECT *, {S.tier('event_count', 'key_events')} AS tier FROM buyers_out
  WHERE {S.tier('event_count', 'key_events')} IS NOT NULL
),
snapshot AS (SELECT * REPLACE ({S.trim('customer_id')} AS customer_id) FROM shop_customers),
matched AS (
  SELECT t.file_name, t.line_no, t.export_date, t.tier, t.event_count, t.key_events, t.sessions,
    s.customer_id, s.full_name, s.email, s.contact_phone, s.member_phone, s.recipient_phone,
    s.lifetime_spend_raw, s.order_count
  FROM tiered t JOIN snapshot s ON s.customer_id = t.user_id
),
unmatched AS (
  SELECT export_date, user_id, min(tier) AS tier FROM tiered t
  WHERE NOT EXISTS (SELECT 1 FROM snapshot s WHERE s.customer_id = t.user_id)
  GROUP BY export_date, user_id
),
reachable AS (
  SELECT *, {S.phone(S.best_phone('contact_phone', 'member_phone', 'recipient_phone'))} AS phone FROM matched
  WHERE {S.phone(S.best_phone('contact_phone', 'member_phone', 'recipient_phone'))} IS NOT NULL
)
"""

TODAY_CTE = f"""
{EXPORT_ROWS_CTE},
tiered_today AS (SELECT * FROM tiered WHERE export_date = {AS_OF}),
members AS (
  SELECT {S.trim('customer_id')} AS user_id, {S.phone('phone')} AS phone, full_name, email, order_count
  FROM new_members
),
best_row AS (
  SELECT user_id, arg_min(struct_pack(event_count := event_count, key_events := key_events, sessions := sessions),
                          struct_pack(a := -event_count, b := line_no, c := file_name)) AS r
  FROM tiered_today GROUP BY user_id
),
backfill AS (
  SELECT m.phone, u.user_id AS customer_id, m.full_name, m.email, 'B' AS tier, 'prospect' AS value_band,
    'brand_intro_first_order_code' AS message_type, b.r.event_count AS event_count, b.r.key_events AS key_events,
    b.r.sessions AS sessions, CAST(NULL AS VARCHAR) AS lifetime_spend_raw, CAST(0 AS BIGINT) AS order_count,
    'backfill' AS source
  FROM (SELECT DISTINCT user_id FROM unmatched WHERE export_date = {AS_OF}) u
  JOIN members m ON m.user_id = u.user_id
  JOIN best_row b ON b.user_id = u.user_id
  WHERE m.phone IS NOT NULL AND m.order_count = 0
),
candidates AS (
  SELECT phone, customer_id, full_name, email, tier,
    {S.band(S.spend('lifetime_spend_raw'))} AS value_band,
    {S.message(S.band(S.spend('lifetime_spend_raw')))} AS message_type,
    event_count, key_events, sessions, lifetime_spend_raw, order_count, 'match' AS source
  FROM reachable WHERE export_date = {AS_OF}
  UNION ALL SELECT * FROM backfill
),
ledger AS (
  SELECT batch_id, {S.phone('phone')} AS phone_clean, {S.ledger_date('cooldown_until')} AS cooldown_until_parsed
  FROM send_ledger
),
blocked AS (
  SELECT phone_clean FROM ledger
  WHERE cooldown_until_parsed >= {AS_OF} AND batch_id <> '{LABEL}' AND phone_clean IS NOT NULL
),
after_cooldown AS (SELECT * FROM candidates c WHERE NOT EXISTS (SELECT 1 FROM blocked b WHERE b.phone_clean = c.phone)),
optouts AS (SELECT DISTINCT {S.phone('phone')} AS phone FROM optout_rows WHERE {S.phone('phone')} IS NOT NULL),
after_optout AS (SELECT * FROM after_cooldown c WHERE NOT EXISTS (SELECT 1 FROM optouts o WHERE o.phone = c.phone)),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY phone
    ORDER BY CASE tier WHEN 'A' THEN 1 WHEN 'B' THEN 2 WHEN 'C' THEN 3 ELSE 4 END, event_count DESC,
      customer_id, full_name NULLS FIRST, email NULLS FIRST, lifetime_spend_raw NULLS FIRST,
      value_band NULLS FIRST, message_type NULLS FIRST, key_events NULLS FIRST, sessions NULLS FIRST,
      order_count NULLS FIRST, source
  ) AS rn FROM after_optout
),
deduped AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1),
orders_today AS (
  SELECT {S.key('email')} AS email_key, {S.key('customer_name')} AS name_key FROM shop_orders
  WHERE order_date = {AS_OF}
),
final AS (
  SELECT * FROM deduped d WHERE NOT EXISTS (
    SELECT 1 FROM orders_today o
    WHERE o.email_key = {S.key('d.email')} AND o.name_key = {S.key('d.full_name')}
  )
),
prioritised AS (
  SELECT *, CAST(row_number() OVER (
    ORDER BY CASE tier WHEN 'A' THEN 1 WHEN 'B' THEN 2 WHEN 'C' THEN 3 ELSE 4 END, event_count DESC, customer_id, phone
  ) AS INTEGER) AS priority FROM final
)
"""

_AUDIENCE = (
    "phone, customer_id, full_name, email, tier, value_band, message_type, event_count, key_events, "
    "sessions, lifetime_spend_raw, order_count, source"
)

VALID_ID_ROWS_SQL = f"WITH {EXPORT_ROWS_CTE} SELECT export_date, file_name, line_no, user_id FROM valid"
SHOP_STREAM_ROWS_SQL = (
    f"WITH {EXPORT_ROWS_CTE} SELECT export_date, file_name, line_no, user_id, stream_name FROM streamed"
)
NON_PURCHASER_ROWS_SQL = (
    f"WITH {EXPORT_ROWS_CTE} SELECT export_date, file_name, line_no, user_id, event_count, key_events, sessions "
    "FROM buyers_out"
)
TIERED_ROWS_SQL = (
    f"WITH {EXPORT_ROWS_CTE} SELECT export_date, file_name, line_no, user_id, event_count, key_events, sessions, tier "
    "FROM tiered"
)
TIER_COUNTS_SQL = f"""WITH {EXPORT_ROWS_CTE}
SELECT d.export_date, t.tier, CAST(count(x.tier) AS BIGINT) AS rows
FROM (SELECT DISTINCT export_date FROM activity_export) d
CROSS JOIN (VALUES ('A'), ('B'), ('C')) t(tier)
LEFT JOIN tiered x ON x.export_date = d.export_date AND x.tier = t.tier
GROUP BY d.export_date, t.tier"""
CUSTOMER_MATCH_ROWS_SQL = f"""WITH {EXPORT_ROWS_CTE}
SELECT file_name, line_no, export_date, tier, event_count, key_events, customer_id, full_name, email,
  contact_phone, member_phone, recipient_phone, lifetime_spend_raw, order_count FROM matched"""
UNMATCHED_VISITORS_SQL = f"WITH {EXPORT_ROWS_CTE} SELECT export_date, user_id, tier FROM unmatched"
REACHABLE_ROWS_SQL = f"""WITH {EXPORT_ROWS_CTE}
SELECT file_name, line_no, export_date, tier, event_count, customer_id, phone FROM reachable"""
NEW_MEMBER_BACKFILL_SQL = f"WITH {TODAY_CTE} SELECT {_AUDIENCE} FROM backfill"
AFTER_COOLDOWN_SQL = f"WITH {TODAY_CTE} SELECT {_AUDIENCE} FROM after_cooldown"
AFTER_OPTOUT_SQL = f"WITH {TODAY_CTE} SELECT {_AUDIENCE} FROM after_optout"
ONE_PER_PHONE_SQL = f"WITH {TODAY_CTE} SELECT {_AUDIENCE} FROM deduped"
AFTER_SAME_DAY_SQL = f"WITH {TODAY_CTE} SELECT {_AUDIENCE} FROM final"
PRIORITY_ORDER_SQL = f"WITH {TODAY_CTE} SELECT phone, tier, event_count, customer_id, priority FROM prioritised"
DAILY_AUDIENCE_SQL = f"WITH {TODAY_CTE} SELECT {_AUDIENCE}, priority FROM prioritised"
REVIEW_LIST_SQL = f"""WITH {TODAY_CTE}
SELECT full_name, phone, email, tier, value_band, event_count, key_events, sessions, lifetime_spend_raw,
  order_count, message_type, customer_id FROM prioritised"""
UPLOAD_LIST_SQL = f"WITH {TODAY_CTE} SELECT '852' AS country_code, phone FROM prioritised"
AUDIENCE_FUNNEL_SQL = f"""WITH {TODAY_CTE},
counts AS (
  SELECT
    (SELECT count(*) FROM activity WHERE export_date = {AS_OF}) AS raw_rows,
    (SELECT count(*) FROM streamed WHERE export_date = {AS_OF}) AS valid_rows,
    (SELECT count(*) FROM tiered_today WHERE tier = 'A') AS tier_a,
    (SELECT count(*) FROM tiered_today WHERE tier = 'B') AS tier_b,
    (SELECT count(*) FROM tiered_today WHERE tier = 'C') AS tier_c,
    (SELECT count(*) FROM unmatched WHERE export_date = {AS_OF}) AS unmatched_ids,
    (SELECT count(*) FROM matched WHERE export_date = {AS_OF}) AS matched,
    (SELECT count(*) FROM reachable WHERE export_date = {AS_OF}) AS reachable,
    (SELECT count(*) FROM backfill) AS backfilled,
    (SELECT count(*) FROM candidates) AS candidates,
    (SELECT count(*) FROM after_cooldown) AS after_cooldown,
    (SELECT count(*) FROM after_optout) AS after_optout,
    (SELECT count(*) FROM deduped) AS after_dedup,
    (SELECT count(*) FROM final) AS final
)
SELECT stage, CAST(rows AS BIGINT) AS rows FROM counts,
LATERAL (VALUES
  ('raw_rows', raw_rows), ('valid_rows', valid_rows), ('tier_a', tier_a), ('tier_b', tier_b), ('tier_c', tier_c),
  ('unmatched_ids', unmatched_ids), ('matched', matched), ('no_phone', matched - reachable),
  ('backfilled', backfilled), ('candidates', candidates), ('removed_cooldown', candidates - after_cooldown),
  ('removed_optout', after_cooldown - after_optout), ('removed_duplicate_phone', after_optout - after_dedup),
  ('removed_same_day', after_dedup - final), ('final', final)
) v(stage, rows)"""
