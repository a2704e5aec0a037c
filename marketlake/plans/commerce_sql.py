"""Reference SQL (DuckDB dialect) for the commerce reports, over views named after the sources."""

from __future__ import annotations

from marketlake.plans.behavior_sql import clean_cte

CLEAN_ORDER_DIMENSIONS_SQL = "SELECT * FROM goods_info WHERE goods_id IS NOT NULL"

CLEAN_ORDER_FACTS_SQL = """SELECT order_id, goods_id, goods_amount, curr_price, create_time,
  CAST(strptime(dt, '%Y%m%d') AS DATE) AS dt FROM order_item WHERE order_id IS NOT NULL"""

USER_PROFILE_SQL = """SELECT u.user_id, u.user_name, u.user_gender, u.user_birthday, u.e_mail, u.mobile,
  u.register_time, u.is_blacklist, e.is_pregnant_woman, e.is_have_children, e.is_have_car,
  e.phone_brand, e.phone_cnt, e.change_phone_cnt, e.weight, e.height
FROM shop_user u JOIN user_extend e ON u.user_id = e.user_id"""

_WIDE = """wide AS (
  SELECT i.order_id, i.goods_id, i.goods_amount, i.curr_price AS order_curr_price, i.create_time,
    CAST(strptime(i.dt, '%Y%m%d') AS DATE) AS dt, g.goods_no, g.goods_name,
    g.curr_price AS goods_curr_price, g.third_category_id, c.third_category_name,
    c.second_category_id, c.second_catery_name AS second_category_name, c.first_category_id,
    c.first_category_name, g.goods_desc
  FROM order_item i JOIN goods_info g ON i.goods_id = g.goods_id
  JOIN category_code c ON g.third_category_id = c.third_category_id
  WHERE i.order_id IS NOT NULL)"""

ORDER_GOODS_WIDE_SQL = f"WITH {_WIDE} SELECT * FROM wide"

_LATEST = """latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY update_time DESC,
      order_status DESC, pay_id DESC NULLS LAST, order_date DESC, user_id DESC, order_money DESC,
      order_type DESC) AS rn
    FROM user_order WHERE order_id IS NOT NULL) WHERE rn = 1)"""

DAILY_GMV_SQL = f"""WITH {_LATEST}
SELECT CAST(order_date AS DATE) AS dt, CAST(sum(order_money) AS DECIMAL(38,2)) AS gmv FROM latest GROUP BY 1"""

GOODS_SALES_SQL = f"""WITH {_WIDE}
SELECT dt, goods_name, first_category_name, count(*)::BIGINT AS order_total,
  CAST(sum(goods_amount * order_curr_price) AS DECIMAL(38,2)) AS price_total
FROM wide GROUP BY 1, 2, 3"""

TOP_CATEGORIES_SQL = f"""WITH {_WIDE},
per_cat AS (SELECT dt, first_category_name, count(*)::BIGINT AS order_total FROM wide GROUP BY 1, 2)
SELECT * FROM (
  SELECT dt, first_category_name, order_total,
    CAST(row_number() OVER (PARTITION BY dt ORDER BY order_total DESC, first_category_name ASC) AS INTEGER) AS rank
  FROM per_cat) WHERE rank <= 10"""


def _half_up(num: str, den: str) -> str:
    return (f"CASE WHEN {num} IS NULL OR {den} IS NULL OR {den} = 0 THEN NULL "
            f"ELSE ((200 * {num} + {den}) // (2 * {den})) / 100.0 END")


CONVERSION_FUNNEL_SQL = f"""WITH {clean_cte(1, 'launches')}, {clean_cte(3, 'views')},
days AS (SELECT CAST(unnest(generate_series(min(dt), max(dt), INTERVAL 1 DAY)) AS DATE) AS dt FROM launches),
active AS (SELECT dt, count(DISTINCT xaid) AS n FROM launches GROUP BY dt),
viewed AS (SELECT dt, count(DISTINCT goods_id) AS n FROM views GROUP BY dt),
per_order AS (
  SELECT o.order_id, o.dt, arg_max(v.order_status, (v.update_time, v.order_status)) FILTER (
      WHERE v.update_time < CAST(o.dt + INTERVAL 1 DAY AS TIMESTAMP)) AS st
  FROM (SELECT DISTINCT order_id, CAST(order_date AS DATE) AS dt FROM user_order
        WHERE order_id IS NOT NULL AND order_date IS NOT NULL) o JOIN user_order v USING (order_id) GROUP BY 1, 2),
ordered AS (SELECT dt, count(*) AS n, count(*) FILTER (WHERE st IS NOT NULL AND st <> 0) AS p
            FROM per_order GROUP BY dt),
f AS (
  SELECT d.dt, coalesce(a.n, 0)::BIGINT AS active_num, coalesce(v.n, 0)::BIGINT AS item_num,
    coalesce(o.n, 0)::BIGINT AS order_num, CASE WHEN coalesce(o.n, 0) > 0 THEN o.p END::BIGINT AS pay_num
  FROM days d LEFT JOIN active a USING (dt) LEFT JOIN viewed v USING (dt) LEFT JOIN ordered o USING (dt))
SELECT dt, active_num, item_num, order_num, pay_num,
  {_half_up('item_num', 'active_num')} AS active_to_item_ratio,
  {_half_up('order_num', 'item_num')} AS item_to_order_ratio,
  {_half_up('pay_num', 'order_num')} AS order_to_pay_ratio
FROM f"""

GOODS_VIEW_SALES_SQL = f"""WITH {clean_cte(3, 'views')},
v AS (SELECT goods_id, count(*)::BIGINT AS views FROM views WHERE goods_id IS NOT NULL GROUP BY 1),
l AS (SELECT goods_id, count(*)::BIGINT AS order_lines FROM order_item
      WHERE order_id IS NOT NULL AND goods_id IS NOT NULL GROUP BY 1)
SELECT coalesce(v.goods_id, l.goods_id) AS goods_id, v.views, l.order_lines
FROM v FULL OUTER JOIN l ON v.goods_id = l.goods_id"""

ORDERS_WITH_BUYER_SQL = """SELECT o.order_id, o.user_id, o.order_status, o.update_time, u.user_name, u.is_blacklist
FROM user_order o LEFT JOIN shop_user u ON o.user_id = u.user_id"""

ORDER_DELIVERY_DAILY_SQL = """SELECT CAST(create_time AS DATE) AS dt, addr_id, count(*)::BIGINT AS deliveries,
  CAST(sum(carriage_money) AS DECIMAL(38,2)) AS carriage_money
FROM (SELECT DISTINCT order_id, addr_id, user_id, carriage_money, create_time FROM order_delivery
      WHERE order_id IS NOT NULL) GROUP BY 1, 2"""

_STATES = """states AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY update_time DESC, order_status DESC,
      pay_id DESC NULLS LAST, order_money DESC, user_id DESC) AS rn
    FROM user_order WHERE order_id IS NOT NULL) WHERE rn = 1)"""

RECONCILE_ORDERS_SQL = f"""WITH {_STATES},
paid AS (SELECT order_id, sum(pay_money) AS money FROM (
  SELECT DISTINCT * EXCLUDE (dt) FROM payment_flow WHERE order_id IS NOT NULL) GROUP BY order_id),
deliveries AS (SELECT DISTINCT * EXCLUDE (dt) FROM order_delivery WHERE order_id IS NOT NULL),
sent AS (SELECT order_id, sum(carriage_money) AS money, bool_or(NOT EXISTS (
  SELECT 1 FROM user_addr a WHERE a.addr_id = d.addr_id AND a.user_id = d.user_id)) AS astray
  FROM deliveries d GROUP BY order_id),
ids AS (SELECT order_id FROM states UNION SELECT order_id FROM order_item WHERE order_id IS NOT NULL
        UNION SELECT order_id FROM paid UNION SELECT order_id FROM sent)
SELECT i.order_id, s.user_id, s.order_money, s.order_status, CAST(p.money AS DECIMAL(38,2)) AS paid_money,
  CAST(d.money AS DECIMAL(38,2)) AS carriage_money,
  list_filter([
    CASE WHEN s.order_id IS NULL THEN 'no_order' END,
    CASE WHEN i.order_id NOT IN (SELECT order_id FROM order_item WHERE order_id IS NOT NULL) THEN 'no_goods' END,
    CASE WHEN s.order_status = 0 AND p.order_id IS NOT NULL THEN 'not_marked_paid' END,
    CASE WHEN s.order_status <> 0 AND p.order_id IS NULL THEN 'no_payment' END,
    CASE WHEN s.order_money <> p.money THEN 'wrong_amount' END,
    CASE WHEN d.order_id IS NOT NULL AND p.order_id IS NULL THEN 'unpaid_delivery' END,
    CASE WHEN d.astray THEN 'unknown_address' END], lambda x: x IS NOT NULL) AS issues
FROM ids i LEFT JOIN states s ON i.order_id = s.order_id LEFT JOIN paid p ON i.order_id = p.order_id
LEFT JOIN sent d ON i.order_id = d.order_id"""

CUSTOMER_SUMMARY_SQL = f"""WITH {_STATES}, {clean_cte(1, 'launches')}, {clean_cte(3, 'views')},
sold AS (SELECT DISTINCT s.user_id, i.order_id, i.goods_id, c.first_category_id AS category
  FROM order_item i JOIN states s ON i.order_id = s.order_id JOIN goods_info g ON i.goods_id = g.goods_id
  JOIN category_code c ON g.third_category_id = c.third_category_id),
favourite AS (SELECT user_id, category, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, category) AS place
  FROM (SELECT user_id, category, count(*) AS n FROM sold GROUP BY user_id, category)),
used AS (SELECT user_id, count(DISTINCT dt) AS days, max(dt) AS last FROM launches GROUP BY user_id),
viewed AS (SELECT user_id, count(DISTINCT goods_id) AS goods FROM views GROUP BY user_id),
ordered AS (SELECT user_id, count(*) AS orders, sum(order_money) FILTER (order_status = 1) AS spent
  FROM states GROUP BY user_id)
SELECT u.user_id, coalesce(l.days, 0) AS active_days, l.last AS last_active, coalesce(v.goods, 0) AS goods_viewed,
  coalesce(o.orders, 0) AS orders, CAST(coalesce(o.spent, 0) AS DECIMAL(38,2)) AS spent, f.category AS top_category_id
FROM (SELECT DISTINCT user_id FROM shop_user WHERE user_id IS NOT NULL) u
LEFT JOIN used l ON u.user_id = l.user_id LEFT JOIN viewed v ON u.user_id = v.user_id
LEFT JOIN ordered o ON u.user_id = o.user_id LEFT JOIN favourite f ON u.user_id = f.user_id AND f.place = 1"""

ORDER_LEAD_TIMES_SQL = """WITH o AS (SELECT order_id, min(order_date) AS created, bool_or(order_status = 2) AS refund
           FROM user_order WHERE order_id IS NOT NULL GROUP BY order_id),
p AS (SELECT order_id, min(pay_time) AS paid_at FROM payment_flow GROUP BY order_id),
d AS (SELECT order_id, min(create_time) AS sent_at FROM order_delivery GROUP BY order_id),
w AS (SELECT CAST(created AS DATE) AS dt, paid_at, sent_at, refund,
        CAST(floor((epoch_us(paid_at) - epoch_us(created)) / 1000000) AS BIGINT) AS pay_wait,
        CAST(floor((epoch_us(sent_at) - epoch_us(paid_at)) / 1000000) AS BIGINT) AS dispatch_wait
      FROM o LEFT JOIN p USING (order_id) LEFT JOIN d USING (order_id) WHERE created IS NOT NULL)
SELECT dt, count(*) AS orders, count(paid_at) AS paid, count(sent_at) AS dispatched,
  count(*) FILTER (refund) AS refunded,
  quantile_disc(pay_wait, 0.5) AS pay_wait_half, quantile_disc(pay_wait, 0.9) AS pay_wait_most,
  quantile_disc(dispatch_wait, 0.5) AS dispatch_wait_half, quantile_disc(dispatch_wait, 0.9) AS dispatch_wait_most
FROM w GROUP BY dt"""

_OWN_TIMES = {"user_order": "update_time", "order_item": "create_time", "payment_flow": "pay_time",
              "order_delivery": "create_time"}
_EXTRACT_COUNTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, dt, count(*) AS row_count,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name}) u WHERE u.dt = t.dt) AS repeated,
  count(*) FILTER (order_id IS NULL) AS unusable,
  count(*) FILTER (CAST({time} AS DATE) <> CAST(strptime(dt, '%Y%m%d') AS DATE)) AS other_day
FROM {name} t GROUP BY dt""" for name, time in _OWN_TIMES.items())
AUDIT_DAILY_EXTRACTS_SQL = f"""WITH lines AS (SELECT dt, CASE WHEN json_valid(log) THEN CAST(log AS JSON) END AS j FROM action_log),
counts AS ({_EXTRACT_COUNTS} UNION ALL
SELECT 'action_log', dt, count(*),
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM action_log) u WHERE u.dt = t.dt),
  count(*) FILTER (coalesce(json_extract_string(j, '$.xaid'), '') = ''),
  count(*) FILTER (CAST(make_timestamp(1000 * TRY_CAST(json_extract_string(j, '$.acttime') AS BIGINT)) AS DATE)
                   <> CAST(strptime(dt, '%Y%m%d') AS DATE))
FROM lines t GROUP BY dt),
days AS (SELECT CAST(unnest(generate_series(min(strptime(dt, '%Y%m%d')), max(strptime(dt, '%Y%m%d')), INTERVAL 1 DAY)) AS DATE)
         AS dt FROM counts)
SELECT n.table_name, d.dt, coalesce(row_count, 0) AS row_count, coalesce(repeated, 0) AS repeated,
  coalesce(unusable, 0) AS unusable, coalesce(other_day, 0) AS other_day
FROM days d, (SELECT unnest(['action_log', 'user_order', 'order_item', 'payment_flow', 'order_delivery']) AS table_name) n
LEFT JOIN counts c ON c.table_name = n.table_name AND strptime(c.dt, '%Y%m%d') = d.dt"""
