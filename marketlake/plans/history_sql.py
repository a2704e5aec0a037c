"""Reference SQL (DuckDB dialect) for the type-2 order history, over the ``user_order`` view.

Unlike the Spark plan, the history here is the day-by-day definition: a version ends the day before
the next change day of its order.
"""

from __future__ import annotations

_CHANGES = """changes AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT order_id, order_date, user_id, order_money, order_type, order_status, pay_id, update_time,
      CAST(strptime(dt, '%Y%m%d') AS DATE) AS day,
      row_number() OVER (PARTITION BY order_id, dt ORDER BY update_time DESC, order_status DESC,
        pay_id DESC NULLS LAST, order_date DESC, user_id DESC, order_money DESC, order_type DESC) AS rn
    FROM user_order WHERE order_id IS NOT NULL) WHERE rn = 1),
history AS (
  SELECT c.order_id, c.order_date, c.user_id, c.order_money, c.order_type, c.order_status, c.pay_id,
    c.update_time, c.day AS start_time,
    coalesce((SELECT min(n.day) FROM changes n WHERE n.order_id = c.order_id AND n.day > c.day)
             - INTERVAL 1 DAY, DATE '9999-12-31')::DATE AS end_time
  FROM changes c)"""

ORDER_HISTORY_BUILD_SQL = f"WITH {_CHANGES} SELECT * FROM history"

ORDER_HISTORY_MERGE_SQL = ORDER_HISTORY_BUILD_SQL

ORDER_HISTORY_CURRENT_SQL = f"WITH {_CHANGES} SELECT * FROM history WHERE end_time = DATE '9999-12-31'"

ORDER_HISTORY_AS_OF_SQL = f"""WITH {_CHANGES}
SELECT * FROM history WHERE start_time <= DATE '2026-03-20' AND DATE '2026-03-20' <= end_time"""

ORDER_HISTORY_TRAIL_SQL = f"""WITH {_CHANGES}
SELECT order_id, CAST(row_number() OVER (PARTITION BY order_id ORDER BY start_time) AS INTEGER) AS version_no,
  order_status, pay_id, update_time, start_time, end_time FROM history"""

ORDER_HISTORY_RECENT_SQL = f"""WITH {_CHANGES}
SELECT * FROM history
WHERE end_time >= CAST((SELECT max(day) FROM changes) - INTERVAL 3 MONTH AS DATE)"""

ORDER_STATUS_CHANGELOG_SQL = """WITH numbered AS (
  SELECT order_id, order_status, pay_id, update_time,
    row_number() OVER (PARTITION BY order_id ORDER BY update_time NULLS FIRST, order_status NULLS FIRST,
      pay_id NULLS FIRST) AS k
  FROM user_order WHERE order_id IS NOT NULL)
SELECT order_id, CAST(2 * k - 1 AS INTEGER) AS seq, true AS is_add, order_status, pay_id, update_time FROM numbered
UNION ALL
SELECT n.order_id, CAST(2 * n.k - 2 AS INTEGER), false, p.order_status, p.pay_id, p.update_time
FROM numbered n JOIN numbered p ON p.order_id = n.order_id AND p.k = n.k - 1"""

ORDERS_CURRENT_UPSERT_SQL = """SELECT * EXCLUDE (rn) FROM (
  SELECT order_id, order_date, user_id, order_money, order_type, order_status, pay_id, update_time,
    row_number() OVER (PARTITION BY order_id ORDER BY update_time DESC, order_status DESC,
      pay_id DESC NULLS LAST, order_date DESC, user_id DESC, order_money DESC, order_type DESC) AS rn
  FROM user_order WHERE order_id IS NOT NULL) WHERE rn = 1"""

ORDER_HISTORY_LATE_CHANGES_SQL = """WITH changes AS (
  SELECT order_id, order_date, user_id, order_money, order_type, order_status, pay_id, update_time,
    CAST(update_time AS DATE) AS day
  FROM user_order WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id, CAST(update_time AS DATE) ORDER BY update_time DESC, order_status DESC,
    pay_id DESC NULLS LAST, order_money DESC, order_date DESC, user_id DESC, order_type DESC) = 1)
SELECT * EXCLUDE (day), day AS start_time,
  coalesce(lead(day) OVER (PARTITION BY order_id ORDER BY day) - 1, DATE '9999-12-31') AS end_time
FROM changes"""
