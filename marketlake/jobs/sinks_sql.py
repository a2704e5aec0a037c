"""Reference SQL (DuckDB dialect) for what the sink jobs leave in their targets."""

from __future__ import annotations

from marketlake.plans.behavior_sql import DAILY_ACTIVE_USERS_SQL, DEVICE_ACTIVITY_SQL
from marketlake.plans.commerce_sql import DAILY_GMV_SQL

IMPORT_USER_SNAPSHOT_SQL = """SELECT user_id, user_name, user_gender, user_birthday, e_mail,
  CASE WHEN mobile IS NOT NULL THEN left(mobile, 3) || '****' || right(mobile, 4) END AS mobile,
  register_time, is_blacklist, DATE '2026-04-05' AS dt FROM shop_user"""

IMPORT_ORDER_INCREMENT_SQL = """SELECT order_id, goods_id, goods_amount, curr_price, create_time,
  CAST(create_time AS DATE) AS load_dt FROM order_item"""

IMPORT_ORDER_CHANGES_SQL = """SELECT * FROM (
  SELECT order_id, order_date, user_id, order_money, order_type, order_status, pay_id, update_time,
    CAST(order_date AS DATE) AS load_dt FROM user_order
  UNION ALL
  SELECT order_id, order_date, user_id, order_money, order_type, order_status, pay_id, update_time,
    CAST(update_time AS DATE) FROM user_order WHERE CAST(update_time AS DATE) <> CAST(order_date AS DATE))
WHERE load_dt BETWEEN DATE '2026-03-02' AND DATE '2026-04-05'"""

GMV_CSV_EXPORT_SQL = f"SELECT * FROM ({DAILY_GMV_SQL}) UNION ALL SELECT * FROM ({DAILY_GMV_SQL})"

DAILY_ACTIVE_KV_SQL = f"""SELECT 'dau:' || strftime(dt, '%Y%m%d') AS key, CAST(num AS VARCHAR) AS value
FROM ({DAILY_ACTIVE_USERS_SQL})"""

PUSH_GIFT_LISTS_SQL = """SELECT 'gifts:' || vid AS list_key, uid AS value FROM gift_record
WHERE vid IS NOT NULL AND uid IS NOT NULL"""

REGISTER_LOG_PARTITIONS_SQL = "SELECT dt, act, count(*)::BIGINT AS lines FROM action_log GROUP BY dt, act"

RERUN_DAYS_OVERWRITE_SQL = DEVICE_ACTIVITY_SQL
