"""What the cart queries return, stated in DuckDB SQL over the raw hits, for
carts of 28 to 30 April 2025."""

from __future__ import annotations

from ebbtide.plans import sql_text as S

_CARTS = f"""
WITH hits AS (
  SELECT DISTINCT ON (event_id) event_ts, event_name, lower({S.trim('user_id')}) AS user_id,
    CASE WHEN page_path LIKE '/products/%' THEN split_part(page_path, '?', 1) END AS product
  FROM site_events WHERE contains(stream_name, 'www.larkspur-pantry.example')
),
visitor AS (SELECT * FROM hits WHERE regexp_full_match(user_id, '[0-9a-f]{{24}}')),
recent AS (SELECT * FROM visitor WHERE event_ts >= DATE '2025-04-28' AND event_ts < DATE '2025-05-01'),
open_hits AS (
  SELECT * FROM recent r WHERE event_name IN ('add_to_cart', 'begin_checkout') AND NOT EXISTS (
    SELECT 1 FROM recent p WHERE p.event_name = 'purchase' AND p.user_id = r.user_id AND p.event_ts >= r.event_ts)
),
carts AS (
  SELECT user_id, max(event_ts) AS abandoned_at, count(*) AS cart_hits,
    CASE WHEN bool_or(event_name = 'begin_checkout') THEN 'checkout' ELSE 'cart' END AS stage,
    coalesce(list_sort(list(DISTINCT product) FILTER (event_name = 'add_to_cart' AND product IS NOT NULL)), []) AS products
  FROM open_hits GROUP BY user_id
)
"""

ABANDONED_CARTS_SQL = f"{_CARTS} SELECT * FROM carts"

CART_RECOMMENDATIONS_SQL = f"""{_CARTS},
views AS (SELECT DISTINCT user_id, product FROM visitor WHERE event_name = 'view_item' AND product IS NOT NULL),
together AS (
  SELECT a.product, b.product AS other, count(*) AS users FROM views a JOIN views b USING (user_id) GROUP BY 1, 2
),
items AS (SELECT user_id, products, unnest(products) AS product FROM carts),
scores AS (
  SELECT user_id, other AS product, CAST(sum(users) AS BIGINT) AS score
  FROM items JOIN together USING (product) WHERE NOT list_contains(products, other) GROUP BY 1, 2
)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product) AS INTEGER) AS rank, product, score
FROM scores QUALIFY rank <= 3
"""
