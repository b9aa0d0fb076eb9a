"""What the follow-up and recovery queries return, stated in DuckDB SQL over the
raw tables, for their default dates."""

from __future__ import annotations

from ebbtide.plans import sql_text as S
from ebbtide.plans.measurement_sql import SENDS_CTE

FOLLOW_UP_AUDIENCE_SQL = f"""
WITH {SENDS_CTE},
blocked AS (
  SELECT {S.phone('phone')} AS phone FROM send_ledger
  WHERE {S.ledger_date('cooldown_until')} >= DATE '2025-04-30' AND batch_id <> '30Apr2025_Batch1'
  UNION SELECT {S.phone('phone')} FROM optout_rows
),
open_sends AS (
  SELECT * FROM sends s WHERE phone_clean IS NOT NULL AND send_date BETWEEN DATE '2025-03-31' AND DATE '2025-04-19'
    AND NOT EXISTS (SELECT 1 FROM orders o WHERE o.email_key = s.email_key AND o.order_date BETWEEN s.send_date AND DATE '2025-04-30')
    AND NOT EXISTS (SELECT 1 FROM orders o WHERE o.name_key = s.name_key AND o.order_date BETWEEN s.send_date AND DATE '2025-04-30')
    AND NOT EXISTS (SELECT 1 FROM blocked b WHERE b.phone = s.phone_clean)
)
SELECT phone_clean AS phone, customer_id, full_name, email, tier, value_band,
  CASE value_band WHEN 'vip' THEN 'VIP客戶' WHEN 'key' THEN '重要客戶' WHEN 'active' THEN '活躍客戶'
    WHEN 'regular' THEN '一般客戶' WHEN 'prospect' THEN '潛在新客' END AS value_label,
  CASE WHEN value_band IN ('vip', 'key') THEN 'VIP關懷問候 + 專屬優惠' WHEN value_band = 'active' THEN '新品推薦 + 回購優惠'
    WHEN value_band = 'regular' THEN '產品推薦 + 滿額免運' ELSE '品牌介紹 + 首購優惠碼' END AS message_label,
  send_date AS last_sent
FROM open_sends QUALIFY row_number() OVER (PARTITION BY phone_clean ORDER BY send_date DESC, batch_id, seq) = 1
"""

RECOVERED_REVENUE_SHARE_SQL = f"""
WITH {SENDS_CTE},
flagged AS (
  SELECT order_date, amount, order_id IN (
    SELECT order_id FROM conversions WHERE send_date BETWEEN DATE '2025-04-01' AND DATE '2025-04-27') AS recovered
  FROM eligible WHERE order_date BETWEEN DATE '2025-04-01' AND DATE '2025-04-30'
),
figures AS (
  SELECT order_date, grouping(order_date) = 1 AS is_total, count(*) AS orders, coalesce(sum(amount), 0) AS revenue,
    count(*) FILTER (recovered) AS recovered_orders, coalesce(sum(amount) FILTER (recovered), 0) AS recovered_revenue
  FROM flagged GROUP BY GROUPING SETS ((order_date), ())
)
SELECT *, recovered_revenue / nullif(revenue, 0)::DOUBLE * 100 AS revenue_share, revenue / nullif(orders, 0)::DOUBLE AS average_order,
  recovered_revenue / nullif(recovered_orders, 0)::DOUBLE AS recovered_average_order
FROM figures
"""
