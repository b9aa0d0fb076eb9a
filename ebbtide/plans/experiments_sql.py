"""What the lift report returns, stated in DuckDB SQL over the raw tables."""

from __future__ import annotations

from ebbtide.plans import sql_text as S
from ebbtide.plans.measurement_sql import ELIGIBLE_CTE

INCREMENTAL_LIFT_SQL = f"""
WITH {ELIGIBLE_CTE},
outcomes AS (
  SELECT tier, value_band, held_out AS held,
    EXISTS (SELECT 1 FROM eligible o WHERE o.email_key = {S.key('c.email')}
      AND o.order_date BETWEEN c.batch_date AND c.batch_date + INTERVAL 3 DAY)
    OR EXISTS (SELECT 1 FROM eligible o WHERE o.name_key = {S.key('c.full_name')}
      AND o.order_date BETWEEN c.batch_date AND c.batch_date + INTERVAL 3 DAY) AS converted
  FROM batch_candidates c WHERE held_out IS NOT NULL
),
parts AS (
  SELECT 'tier' AS dimension, tier AS segment, held, converted FROM outcomes WHERE tier IS NOT NULL
  UNION ALL SELECT 'value_band', value_band, held, converted FROM outcomes WHERE value_band IS NOT NULL
),
counts AS (
  SELECT 'all' AS dimension, 'all' AS segment, count(*) FILTER (NOT held) AS n,
    count(*) FILTER (NOT held AND converted) AS a, count(*) FILTER (held) AS m, count(*) FILTER (held AND converted) AS b
  FROM outcomes
  UNION ALL
  SELECT dimension, segment, count(*) FILTER (NOT held), count(*) FILTER (NOT held AND converted),
    count(*) FILTER (held), count(*) FILTER (held AND converted) FROM parts GROUP BY 1, 2
),
rates AS (SELECT *, a / nullif(n, 0) AS p, b / nullif(m, 0) AS q FROM counts),
lifts AS (SELECT *, 100 * (p - q) AS lift, 196 * sqrt(p * (1 - p) / nullif(n, 0) + q * (1 - q) / nullif(m, 0)) AS spread FROM rates)
SELECT dimension, segment, n AS sent, a AS sent_converted, m AS held_out, b AS held_out_converted, 100 * p AS sent_cvr,
  100 * q AS held_out_cvr, lift, lift - spread AS lift_low, lift + spread AS lift_high, lift / 100 * n AS extra_conversions
FROM lifts
"""
