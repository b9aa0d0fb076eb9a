"""What the engagement queries return, stated in DuckDB SQL over the raw tables,
for a run on 30 April 2025."""

from __future__ import annotations

from ebbtide.plans import sql_text as S
from ebbtide.plans.audience_sql import STREAM, TODAY_CTE
from ebbtide.plans.measurement_sql import SENDS_CTE

_VISITS = f"""
visits AS (
  SELECT event_ts, CAST(event_ts AS DATE) AS day, event_name, lower({S.trim('user_id')}) AS user_id FROM site_events
  WHERE contains(stream_name, '{STREAM}') AND regexp_full_match(lower({S.trim('user_id')}), '[0-9a-f]{{24}}')
),
cart_hits AS (SELECT * FROM visits WHERE event_name IN ('add_to_cart', 'begin_checkout')),
purchases AS (SELECT * FROM visits WHERE event_name = 'purchase')
"""

CART_RECOVERY_SQL = f"""
WITH {SENDS_CTE}, {_VISITS},
carts AS (SELECT user_id, day, max(event_ts) AS last_hit FROM cart_hits WHERE day <= DATE '2025-04-27' GROUP BY 1, 2),
open_carts AS (
  SELECT * FROM carts c
  WHERE NOT EXISTS (SELECT 1 FROM purchases p WHERE p.user_id = c.user_id AND p.day = c.day AND p.event_ts >= c.last_hit)
),
cart_sends AS (
  SELECT c.user_id, c.day, s.send_date FROM open_carts c JOIN sends s ON {S.key('s.customer_id')} = c.user_id
  WHERE s.send_date - c.day BETWEEN 0 AND 2
),
cart_purchases AS (
  SELECT c.user_id, c.day, p.day AS bought_on FROM open_carts c JOIN purchases p USING (user_id) WHERE p.day - c.day BETWEEN 1 AND 3
),
figures AS (
  SELECT c.day AS cart_date, count(*) AS carts, count(o.user_id) AS abandoned,
    count(*) FILTER ((c.user_id, c.day) IN (SELECT (user_id, day) FROM cart_sends)) AS messaged,
    count(*) FILTER ((c.user_id, c.day) IN (SELECT (user_id, day) FROM cart_purchases)) AS recovered,
    count(*) FILTER ((c.user_id, c.day) IN (
      SELECT (user_id, day) FROM cart_purchases JOIN cart_sends USING (user_id, day) WHERE bought_on >= send_date)) AS recovered_after_message
  FROM carts c LEFT JOIN open_carts o USING (user_id, day) GROUP BY c.day
)
SELECT *, recovered / nullif(abandoned, 0)::DOUBLE * 100 AS recovery_rate FROM figures
"""

MESSAGE_RESPONSE_SQL = f"""
WITH {SENDS_CTE}, {_VISITS},
dated AS (
  SELECT batch_id, tier, send_date, {S.key('customer_id')} AS user_id, CAST(n AS INTEGER) AS day, send_date + CAST(n AS INTEGER) AS on_day
  FROM sends, range(-3, 4) r(n) WHERE send_date IS NOT NULL
)
SELECT batch_id, tier, day, send_date, count(*) AS sent,
  count(*) FILTER ((user_id, on_day) IN (SELECT (user_id, day) FROM visits)) AS visited,
  count(*) FILTER ((user_id, on_day) IN (SELECT (user_id, day) FROM cart_hits)) AS carted,
  count(*) FILTER ((user_id, on_day) IN (SELECT (user_id, day) FROM purchases)) AS bought
FROM dated GROUP BY ALL
"""

SEND_HOUR_PLAN_SQL = f"""
WITH {TODAY_CTE}, {_VISITS},
scores AS (
  SELECT user_id, CAST(hour(event_ts) AS INTEGER) AS send_hour, count(DISTINCT day) AS score
  FROM visits WHERE hour(event_ts) BETWEEN 9 AND 20 GROUP BY 1, 2
),
best AS (SELECT * FROM scores QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY score DESC, send_hour) = 1),
busiest AS (SELECT send_hour FROM scores GROUP BY 1 ORDER BY sum(score) DESC, send_hour LIMIT 1)
SELECT phone, customer_id, priority, coalesce(b.send_hour, (SELECT send_hour FROM busiest), 9) AS send_hour,
  b.user_id IS NOT NULL AS own_visits
FROM prioritised p LEFT JOIN best b ON b.user_id = {S.key('p.customer_id')}
"""

CUSTOMER_OVERVIEW_SQL = f"""
WITH {SENDS_CTE},
members AS (
  SELECT {S.trim('customer_id')} AS customer_id, full_name, email, phone, NULL AS lifetime_spend_raw FROM new_members
  QUALIFY row_number() OVER (PARTITION BY {S.trim('customer_id')} ORDER BY full_name NULLS FIRST, email NULLS FIRST, phone NULLS FIRST) = 1
),
snapshot AS (
  SELECT {S.trim('customer_id')} AS customer_id, full_name, email,
    {S.best_phone('contact_phone', 'member_phone', 'recipient_phone')} AS phone, lifetime_spend_raw
  FROM shop_customers
  QUALIFY row_number() OVER (PARTITION BY {S.trim('customer_id')}
    ORDER BY registered_at DESC NULLS FIRST, full_name NULLS LAST, email NULLS LAST, phone NULLS FIRST, lifetime_spend_raw NULLS FIRST) = 1
),
records AS (
  SELECT * FROM members
  UNION ALL SELECT * FROM snapshot s WHERE NOT EXISTS (SELECT 1 FROM members m WHERE m.customer_id = s.customer_id)
),
people AS (
  SELECT customer_id, full_name, email, {S.phone('phone')} AS phone, {S.band(S.spend('lifetime_spend_raw'))} AS value_band,
    {S.key('customer_id')} AS k
  FROM records
),
visited AS (
  SELECT {S.key('user_id')} AS k, CAST(max(event_ts) AS DATE) AS last_visit FROM site_events
  WHERE contains(stream_name, '{STREAM}') GROUP BY 1
),
bought AS (
  SELECT k, count(*) AS orders, sum(amount) AS revenue, max(order_date) AS last_order
  FROM (SELECT DISTINCT order_id, {S.key('customer_id')} AS k FROM order_accounts) JOIN eligible USING (order_id) GROUP BY 1
),
sent AS (
  SELECT {S.key('customer_id')} AS k, count(*) AS sends, max(send_date) AS last_sent,
    sum((SELECT count(*) FROM conversions c WHERE c.batch_id = s.batch_id AND c.seq = s.seq)) AS conversions
  FROM sends s GROUP BY 1
)
SELECT customer_id, full_name, email, phone, value_band, last_visit, coalesce(orders, 0) AS orders, coalesce(revenue, 0) AS revenue,
  last_order, coalesce(sends, 0) AS sends, last_sent, CAST(coalesce(conversions, 0) AS BIGINT) AS conversions,
  phone IS NOT NULL AND EXISTS (
    SELECT 1 FROM send_ledger l WHERE {S.phone('l.phone')} = p.phone
      AND {S.ledger_date('l.cooldown_until')} >= DATE '2025-04-30' AND l.batch_id <> '30Apr2025_Batch1') AS in_cooldown,
  phone IS NOT NULL AND EXISTS (SELECT 1 FROM optout_rows o WHERE {S.phone('o.phone')} = p.phone) AS opted_out
FROM people p LEFT JOIN visited USING (k) LEFT JOIN bought USING (k) LEFT JOIN sent USING (k)
"""
