"""What the measurement queries return, stated in DuckDB SQL over the raw
tables (views named after the tables), with the default 3-day window."""

from __future__ import annotations

from ebbtide.plans import sql_text as S

#: Paid orders of customers.
ELIGIBLE_CTE = f"""
orders AS (
  SELECT order_id, order_date, customer_name, email, {S.lenient_money('amount')} AS amount, status,
    {S.key('email')} AS email_key, {S.key('customer_name')} AS name_key
  FROM shop_orders
),
eligible AS (
  SELECT order_id, order_date, customer_name, email, amount, email_key, name_key FROM orders o
  WHERE status = 'paid'
    AND NOT EXISTS (SELECT 1 FROM test_accounts t WHERE {S.key('t.email')} = o.email_key)
    AND NOT EXISTS (SELECT 1 FROM test_accounts t WHERE {S.key('t.account_name')} = o.name_key)
)
"""

SENDS_CTE = f"""
{ELIGIBLE_CTE},
ledger AS (
  SELECT batch_id, seq, {S.ledger_date('send_date')} AS send_date_parsed, phone, {S.phone('phone')} AS phone_clean,
    full_name, email, {S.key('email')} AS email_key, {S.key('full_name')} AS name_key, tier, value_band,
    customer_id, event_count
  FROM send_ledger
),
deduped AS (
  SELECT * FROM ledger WHERE phone_clean IS NULL
  UNION ALL
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_id, phone_clean ORDER BY seq) AS rn
    FROM ledger WHERE phone_clean IS NOT NULL
  ) WHERE rn = 1
),
anchors AS (
  SELECT batch_id, (list(send_date_parsed ORDER BY seq))[1] AS anchor_date, count(*) AS sent
  FROM deduped GROUP BY batch_id
),
sends AS (SELECT d.*, a.anchor_date AS send_date FROM deduped d JOIN anchors a USING (batch_id)),
by_email AS (
  SELECT s.batch_id, s.seq, o.order_id, s.send_date, o.order_date,
    CAST(o.order_date - s.send_date AS INTEGER) AS days_to_convert, s.full_name, s.email, s.phone, s.tier,
    s.value_band, o.amount AS order_amount, 'email' AS match_method
  FROM sends s JOIN eligible o ON o.email_key = s.email_key
  WHERE o.order_date BETWEEN s.send_date AND s.send_date + INTERVAL 3 DAY
),
by_name AS (
  SELECT s.batch_id, s.seq, o.order_id, s.send_date, o.order_date,
    CAST(o.order_date - s.send_date AS INTEGER) AS days_to_convert, s.full_name, s.email, s.phone, s.tier,
    s.value_band, o.amount AS order_amount, 'name' AS match_method
  FROM sends s JOIN eligible o ON o.name_key = s.name_key
  WHERE o.order_date BETWEEN s.send_date AND s.send_date + INTERVAL 3 DAY
    AND NOT EXISTS (SELECT 1 FROM by_email e WHERE e.batch_id = s.batch_id AND e.seq = s.seq)
),
conversions AS (SELECT * FROM by_email UNION ALL SELECT * FROM by_name),
per_batch AS (
  SELECT batch_id, count(*) AS converted, count(DISTINCT seq) AS converted_recipients, sum(order_amount) AS revenue
  FROM conversions GROUP BY batch_id
),
batch_rows AS (
  SELECT a.batch_id, false AS is_total, a.anchor_date AS send_date, a.sent,
    COALESCE(p.converted, 0) AS converted, COALESCE(p.converted_recipients, 0) AS converted_recipients,
    COALESCE(p.revenue, 0) AS revenue
  FROM anchors a LEFT JOIN per_batch p USING (batch_id)
),
summary AS (
  SELECT batch_id, is_total, send_date, sent, converted, converted_recipients,
    CASE WHEN sent = 0 THEN 0.0 ELSE converted::DOUBLE / sent * 100 END AS cvr,
    CASE WHEN sent = 0 THEN 0.0 ELSE converted_recipients::DOUBLE / sent * 100 END AS recipient_cvr,
    CAST(revenue AS DECIMAL(18,2)) AS revenue
  FROM (
    SELECT * FROM batch_rows
    UNION ALL
    SELECT NULL, true, NULL, COALESCE(sum(sent), 0), COALESCE(sum(converted), 0),
      COALESCE(sum(converted_recipients), 0), COALESCE(sum(revenue), 0) FROM batch_rows
  )
)
"""

_CONVERSION = (
    "batch_id, seq, order_id, send_date, order_date, days_to_convert, full_name, email, phone, tier, "
    "value_band, order_amount, match_method"
)

ELIGIBLE_ORDERS_SQL = f"WITH {SENDS_CTE} SELECT * FROM eligible"
LEDGER_DEDUP_SQL = f"""WITH {SENDS_CTE}
SELECT batch_id, seq, send_date_parsed, phone_clean, full_name, email, email_key, name_key, tier, value_band,
  customer_id FROM deduped"""
BATCH_ANCHOR_DATES_SQL = f"WITH {SENDS_CTE} SELECT batch_id, anchor_date, sent FROM anchors"
EMAIL_ATTRIBUTION_SQL = f"WITH {SENDS_CTE} SELECT {_CONVERSION} FROM by_email"
ATTRIBUTION_WITH_FALLBACK_SQL = f"WITH {SENDS_CTE} SELECT {_CONVERSION} FROM conversions"
NON_CONVERTERS_SQL = f"""WITH {SENDS_CTE},
converted_keys AS (
  SELECT DISTINCT s.email_key FROM sends s
  WHERE EXISTS (SELECT 1 FROM conversions c WHERE c.batch_id = s.batch_id AND c.seq = s.seq)
)
SELECT batch_id, seq, send_date, full_name, phone, email, tier, value_band FROM sends s
WHERE NOT EXISTS (SELECT 1 FROM converted_keys k WHERE k.email_key IS NOT DISTINCT FROM s.email_key)"""
BATCH_SUMMARY_SQL = f"WITH {SENDS_CTE} SELECT * FROM summary"
CAMPAIGN_KPIS_SQL = f"""WITH {SENDS_CTE}
SELECT sent, converted, converted_recipients, revenue, cvr,
  CASE WHEN converted = 0 THEN NULL ELSE revenue::DOUBLE / converted END AS revenue_per_conversion,
  CASE WHEN sent = 0 THEN NULL ELSE revenue::DOUBLE / sent END AS revenue_per_send
FROM summary WHERE is_total"""
CONVERSIONS_BY_TIER_SQL = f"""WITH {SENDS_CTE}
SELECT tier, count(full_name) AS conversions, CAST(sum(order_amount) AS DECIMAL(18,2)) AS revenue,
  avg(order_amount::DOUBLE) AS avg_order
FROM conversions WHERE tier IS NOT NULL GROUP BY tier"""
CONVERSIONS_BY_VALUE_SQL = f"""WITH {SENDS_CTE}
SELECT value_band, count(full_name) AS conversions, CAST(sum(order_amount) AS DECIMAL(18,2)) AS revenue
FROM conversions WHERE value_band IS NOT NULL GROUP BY value_band"""
CONVERSION_LAG_SQL = f"""WITH {SENDS_CTE}
SELECT d.days_to_convert, count(c.order_id) AS conversions,
  CAST(COALESCE(sum(c.order_amount), 0) AS DECIMAL(18,2)) AS revenue,
  CASE WHEN (SELECT count(*) FROM conversions) = 0 THEN NULL
       ELSE count(c.order_id)::DOUBLE / (SELECT count(*) FROM conversions) END AS share
FROM (VALUES (0), (1), (2), (3)) d(days_to_convert)
LEFT JOIN conversions c ON c.days_to_convert = d.days_to_convert
GROUP BY d.days_to_convert"""
SEGMENT_CVR_LIFT_SQL = f"""WITH {SENDS_CTE},
outcomes AS (
  SELECT s.*, EXISTS (SELECT 1 FROM conversions c WHERE c.batch_id = s.batch_id AND c.seq = s.seq) AS converted
  FROM sends s
),
overall AS (SELECT sum(converted::INT)::DOUBLE / count(*) * 100 AS cvr FROM outcomes),
seg AS (
  SELECT 'tier' AS dimension, tier AS segment, count(*) AS sent, sum(converted::INT) AS converted
  FROM outcomes WHERE tier IS NOT NULL GROUP BY tier
  UNION ALL
  SELECT 'value_band', value_band, count(*), sum(converted::INT) FROM outcomes WHERE value_band IS NOT NULL
  GROUP BY value_band
)
SELECT dimension, segment, sent, converted, converted::DOUBLE / sent * 100 AS cvr,
  CASE WHEN overall.cvr = 0 THEN NULL ELSE (converted::DOUBLE / sent * 100) / overall.cvr END AS lift
FROM seg, overall"""
TIER_THRESHOLD_BACKTEST_SQL = f"""WITH {SENDS_CTE},
outcomes AS (
  SELECT s.*, EXISTS (SELECT 1 FROM conversions c WHERE c.batch_id = s.batch_id AND c.seq = s.seq) AS converted
  FROM sends s
)
SELECT CAST(t AS INTEGER) AS threshold, count(o.seq) AS sent, COALESCE(sum(o.converted::INT), 0) AS converted,
  CASE WHEN count(o.seq) = 0 THEN NULL ELSE COALESCE(sum(o.converted::INT), 0)::DOUBLE / count(o.seq) * 100 END AS cvr
FROM range(5, 61, 5) r(t) LEFT JOIN outcomes o ON o.event_count >= r.t
GROUP BY t"""
_OUTCOMES_CTE = """
outcomes AS (
  SELECT s.*, EXISTS (SELECT 1 FROM conversions c WHERE c.batch_id = s.batch_id AND c.seq = s.seq) AS converted
  FROM sends s
)"""
COOLDOWN_LENGTH_BACKTEST_SQL = f"""WITH {SENDS_CTE}, {_OUTCOMES_CTE},
gaps AS (
  SELECT o.converted, CAST(o.send_date_parsed - (
    SELECT max(e.send_date_parsed) FROM sends e
    WHERE e.phone_clean = o.phone_clean AND e.send_date_parsed < o.send_date_parsed
  ) AS INTEGER) AS gap
  FROM outcomes o
),
tried AS (
  SELECT CAST(n AS INTEGER) AS cooldown_days, count(*) AS sends, count(*) FILTER (WHERE converted) AS converted_sends,
    count(*) FILTER (WHERE gap <= n) AS suppressed_sends,
    count(*) FILTER (WHERE gap <= n AND converted) AS suppressed_converted
  FROM range(3, 22) r(n), gaps GROUP BY n
)
SELECT cooldown_days, sends, suppressed_sends, sends - suppressed_sends AS kept_sends, suppressed_converted,
  CASE WHEN converted_sends = 0 THEN NULL ELSE round(suppressed_converted * 100.0 / converted_sends, 2) END
    AS lost_conversion_pct,
  CASE WHEN suppressed_sends = 0 THEN NULL ELSE round(suppressed_converted * 100.0 / suppressed_sends, 2) END
    AS suppressed_cvr_pct
FROM tried"""
TIER_TRANSITION_SQL = f"""WITH {SENDS_CTE}, {_OUTCOMES_CTE},
dated AS (SELECT * FROM outcomes WHERE phone_clean IS NOT NULL AND send_date_parsed IS NOT NULL),
firsts AS (
  SELECT phone_clean, send_date_parsed, tier AS previous_tier, value_band AS previous_band FROM (
    SELECT *, row_number() OVER (
      PARTITION BY phone_clean, send_date_parsed ORDER BY batch_id NULLS FIRST, seq NULLS FIRST) AS rn
    FROM dated
  ) WHERE rn = 1
),
repeats AS (
  SELECT d.tier, d.value_band, d.converted, f.previous_tier, f.previous_band
  FROM dated d JOIN firsts f ON f.phone_clean = d.phone_clean AND f.send_date_parsed = (
    SELECT max(e.send_date_parsed) FROM dated e
    WHERE e.phone_clean = d.phone_clean AND e.send_date_parsed < d.send_date_parsed
  )
)
SELECT previous_tier, tier, previous_band, value_band AS band, count(*) AS sends,
  count(*) FILTER (WHERE converted) AS converted, round(count(*) FILTER (WHERE converted) * 100.0 / count(*), 2) AS cvr_pct
FROM repeats GROUP BY previous_tier, tier, previous_band, value_band"""

CONVERSION_DETAIL_SQL = f"""WITH {SENDS_CTE}
SELECT batch_id, seq, order_id, send_date, order_date, full_name, phone, tier, value_band, order_amount, match_method,
  CASE WHEN order_date = send_date THEN 'same day' ELSE '+' || (order_date - send_date) || ' days' END AS lag_label
FROM conversions"""
NON_CONVERTER_PROFILE_SQL = f"SELECT tier, value_band, count(*) AS sends FROM ({NON_CONVERTERS_SQL}) GROUP BY ALL"
REVENUE_CONCENTRATION_SQL = f"""WITH bands AS ({CONVERSIONS_BY_VALUE_SQL}),
shares AS (SELECT *, revenue::DOUBLE / nullif((SELECT sum(revenue) FROM bands), 0) AS share FROM bands)
SELECT value_band, revenue, share, CAST(row_number() OVER best AS INTEGER) AS rank, sum(share) OVER best AS cumulative_share
FROM shares WINDOW best AS (ORDER BY revenue DESC, value_band ROWS UNBOUNDED PRECEDING)"""
DAILY_TREND_SQL = f"""WITH {SENDS_CTE},
days AS (
  SELECT send_date, sum(sent) AS sent, sum(converted) AS converted, sum(revenue) AS revenue
  FROM summary WHERE NOT is_total AND send_date IS NOT NULL GROUP BY 1
)
SELECT send_date, CAST(sent AS BIGINT) AS sent, CAST(converted AS BIGINT) AS converted, revenue,
  (SELECT sum(w.converted)::DOUBLE / sum(w.sent) * 100 FROM days w WHERE d.send_date - w.send_date BETWEEN 0 AND 6) AS cvr_7d
FROM days d"""
TIER_RATES_BY_BATCH_SQL = f"""WITH {SENDS_CTE},
outcomes AS (
  SELECT batch_id, tier, (SELECT count(*) FROM conversions c WHERE c.batch_id = s.batch_id AND c.seq = s.seq) AS orders FROM sends s
)
SELECT batch_id, tier, count(*) AS sent, count(*) FILTER (orders > 0) AS converted, CAST(sum(orders) AS BIGINT) AS orders,
  count(*) FILTER (orders > 0) / count(*)::DOUBLE * 100 AS cvr
FROM outcomes GROUP BY 1, 2"""
SENDS_PER_PHONE_SQL = f"""WITH {SENDS_CTE},
credit AS (SELECT batch_id, seq, count(*) AS n, sum(order_amount) AS revenue FROM conversions GROUP BY 1, 2)
SELECT phone_clean AS phone, count(*) AS sends, count(DISTINCT batch_id) AS batches, min(send_date_parsed) AS first_send,
  max(send_date_parsed) AS last_send, CAST(coalesce(sum(n), 0) AS BIGINT) AS conversions, coalesce(sum(revenue), 0) AS revenue
FROM deduped LEFT JOIN credit USING (batch_id, seq) WHERE phone_clean IS NOT NULL GROUP BY 1"""
CAMPAIGN_HEALTH_SQL = f"""WITH {SENDS_CTE},
outcomes AS (
  SELECT tier, EXISTS (SELECT 1 FROM conversions c WHERE c.batch_id = s.batch_id AND c.seq = s.seq) AS converted FROM sends s
),
figures AS (
  SELECT (SELECT cvr FROM summary WHERE is_total) AS cvr,
    (SELECT avg(CAST(converted AS INTEGER)) FILTER (tier = 'A') / nullif(avg(CAST(converted AS INTEGER)), 0) FROM outcomes) AS tier_a_lift,
    (SELECT avg(CAST(days_to_convert = 0 AS INTEGER)) FROM conversions) AS same_day,
    (SELECT avg(CAST(days_to_convert >= 2 AS INTEGER)) FROM conversions) AS late
)
SELECT cvr, CASE WHEN cvr > 10 THEN 'excellent' WHEN cvr >= 5 THEN 'good' ELSE 'review' END AS grade, tier_a_lift,
  coalesce(tier_a_lift > 1.5, false) AS tier_a_lift_ok, same_day AS same_day_share, late AS late_share
FROM figures"""
OPTOUT_VIOLATIONS_SQL = f"""WITH {SENDS_CTE}
SELECT batch_id, seq, phone_clean AS phone, send_date_parsed AS send_date, customer_id, full_name FROM deduped
WHERE phone_clean IN (SELECT {S.phone('phone')} FROM optout_rows WHERE {S.phone('phone')} IS NOT NULL)"""
DAY_OFFSETS_SQL = f"""
SELECT batch_id, seq, sent AS send_date_parsed, CAST(sent + INTERVAL 10 DAY AS DATE) AS expected_cooldown_until,
  CAST(sent + INTERVAL 3 DAY AS DATE) AS window_end, CAST(until - sent AS INTEGER) AS recorded_cooldown_days
FROM (SELECT batch_id, seq, {S.ledger_date('send_date')} AS sent, {S.ledger_date('cooldown_until')} AS until FROM send_ledger)"""
