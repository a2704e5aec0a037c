"""Reference SQL (DuckDB dialect) for the reports on the way to an order: plain joins of every row."""

from __future__ import annotations

from marketlake.plans.behavior_sql import clean_cte

ORDER_VIEW_ATTRIBUTION_SQL = f"""WITH {clean_cte(3, 'clean_views')},
views AS (SELECT user_id, goods_id, make_timestamp(acttime * 1000) AS at FROM clean_views
          WHERE user_id IS NOT NULL AND goods_id IS NOT NULL AND acttime IS NOT NULL),
buyers AS (SELECT order_id, user_id, order_date FROM user_order WHERE order_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY update_time DESC, order_status DESC,
                                      pay_id DESC NULLS LAST, order_date DESC, user_id DESC) = 1),
lines AS (SELECT DISTINCT order_id, goods_id FROM order_item WHERE order_id IS NOT NULL)
SELECT l.order_id, l.goods_id, b.user_id, b.order_date, count(v.at)::BIGINT AS views_before, max(v.at) AS last_view
FROM lines l JOIN buyers b USING (order_id)
LEFT JOIN views v ON v.user_id = b.user_id AND v.goods_id = l.goods_id AND v.at < b.order_date
GROUP BY ALL"""

GOODS_BOUGHT_TOGETHER_SQL = """WITH lines AS (SELECT DISTINCT order_id, goods_id FROM order_item
               WHERE order_id IS NOT NULL AND goods_id IS NOT NULL),
totals AS (SELECT goods_id, count(*) AS orders FROM lines GROUP BY 1),
pairs AS (SELECT a.goods_id, b.goods_id AS related_goods_id, count(*)::BIGINT AS together
          FROM lines a JOIN lines b ON a.order_id = b.order_id AND a.goods_id <> b.goods_id GROUP BY 1, 2)
SELECT goods_id, related_goods_id,
  (row_number() OVER (PARTITION BY goods_id ORDER BY together DESC, related_goods_id))::INT AS rank,
  together, orders, together / orders AS share
FROM pairs JOIN totals USING (goods_id) QUALIFY rank <= 10"""

PURCHASE_STEPS_DAILY_SQL = f"""WITH {clean_cte(1, 'clean_launches')}, {clean_cte(3, 'clean_views')},
launches AS (SELECT user_id, make_timestamp(acttime * 1000) AS moment FROM clean_launches
             WHERE user_id IS NOT NULL AND acttime IS NOT NULL),
views AS (SELECT user_id, make_timestamp(acttime * 1000) AS moment FROM clean_views
          WHERE user_id IS NOT NULL AND acttime IS NOT NULL),
started AS (SELECT user_id, CAST(moment AS DATE) AS dt, min(moment) AS launched_at FROM launches GROUP BY 1, 2),
viewed AS (SELECT f.user_id, f.dt, min(v.moment) AS viewed_at FROM started f JOIN views v
           ON v.user_id = f.user_id AND CAST(v.moment AS DATE) = f.dt AND v.moment >= f.launched_at GROUP BY 1, 2),
bought AS (SELECT v.user_id, v.dt, o.order_id, o.order_date FROM viewed v JOIN user_order o
           ON o.user_id = v.user_id AND CAST(o.order_date AS DATE) = v.dt AND o.order_date >= v.viewed_at
           WHERE o.order_id IS NOT NULL)
SELECT f.dt, count(DISTINCT f.user_id)::BIGINT AS launched, count(DISTINCT v.user_id)::BIGINT AS viewed,
  count(DISTINCT b.user_id)::BIGINT AS ordered, count(DISTINCT b.user_id) FILTER (p.order_id IS NOT NULL)::BIGINT AS paid
FROM started f LEFT JOIN viewed v USING (user_id, dt) LEFT JOIN bought b USING (user_id, dt)
LEFT JOIN payment_flow p ON p.order_id = b.order_id AND p.pay_time >= b.order_date
GROUP BY f.dt"""
