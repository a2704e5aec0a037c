"""Reference SQL (DuckDB dialect) for the user-behaviour reports.

Each constant states, independently of the Spark plan, what one report returns, over views named
after the source tables. Tests run both and compare. The JSON rules mirror the Spark side: a line
that is not valid JSON gives NULL fields, and integer fields accept only integer text.
"""

from __future__ import annotations

from marketlake.plans.behavior import ACTION_FIELDS, COMMON_FIELDS


def _typed(key: str, sql_type: str) -> str:
    raw = f"json_extract_string(j, '$.{key}')"
    if sql_type == "string":
        return raw
    duck = {"bigint": "BIGINT", "tinyint": "TINYINT", "int": "INTEGER"}[sql_type]
    return (f"CASE WHEN regexp_full_match({raw}, '\\s*[+-]?[0-9]+\\s*') "
            f"THEN TRY_CAST(trim({raw}) AS {duck}) END")


def clean_cte(act: int, name: str = "clean") -> str:
    """A CTE ``name`` holding the clean detail rows of one action type."""
    cols = ",\n    ".join(f"{_typed(key, t)} AS {col}" for key, col, t in COMMON_FIELDS + ACTION_FIELDS[act])
    return f"""{name} AS (
  SELECT * FROM (
    SELECT CAST(strptime(dt, '%Y%m%d') AS DATE) AS dt,
    {cols}
    FROM (SELECT dt, CASE WHEN json_valid(log) THEN log END AS j
          FROM (SELECT DISTINCT dt, log FROM action_log WHERE act = '{act}'))
  ) WHERE xaid IS NOT NULL AND xaid <> ''
)"""


def _detail_sql(act: int) -> str:
    return f"WITH {clean_cte(act)}\nSELECT * FROM clean"


CLEAN_LAUNCHES_SQL = _detail_sql(1)
CLEAN_CLICKS_SQL = _detail_sql(2)
CLEAN_ITEM_VIEWS_SQL = _detail_sql(3)
CLEAN_LIST_VIEWS_SQL = _detail_sql(4)
CLEAN_CRASHES_SQL = _detail_sql(5)

_ACTIVITY = f"""{clean_cte(1, 'launches')},
activity AS (SELECT dt, xaid, count(*)::BIGINT AS times FROM launches GROUP BY dt, xaid),
days AS (SELECT CAST(unnest(generate_series(min(dt), max(dt), INTERVAL 1 DAY)) AS DATE) AS dt FROM activity)"""

DEVICE_ACTIVITY_SQL = f"WITH {_ACTIVITY}\nSELECT dt, xaid, times FROM activity"

NEW_DEVICES_SQL = f"WITH {_ACTIVITY}\nSELECT min(dt) AS dt, xaid FROM activity GROUP BY xaid"

DAILY_NEW_USERS_SQL = f"""WITH {_ACTIVITY},
firsts AS (SELECT min(dt) AS dt, xaid FROM activity GROUP BY xaid),
counts AS (SELECT dt, count(*) AS num FROM firsts GROUP BY dt)
SELECT d.dt, coalesce(c.num, 0)::BIGINT AS num FROM days d LEFT JOIN counts c USING (dt)"""

DAILY_ACTIVE_USERS_SQL = f"""WITH {_ACTIVITY},
counts AS (SELECT dt, count(*) AS num FROM activity GROUP BY dt)
SELECT d.dt, coalesce(c.num, 0)::BIGINT AS num FROM days d LEFT JOIN counts c USING (dt)"""


def _growth(counts_sql: str) -> str:
    body = counts_sql.split("SELECT d.dt", 1)
    return f"""{body[0]}, series AS (SELECT d.dt{body[1]})
SELECT s.dt, s.num,
  (s.num - p1.num) / NULLIF(p1.num, 0)::DOUBLE AS day_ratio,
  (s.num - p7.num) / NULLIF(p7.num, 0)::DOUBLE AS week_ratio
FROM series s
LEFT JOIN series p1 ON p1.dt = s.dt - INTERVAL 1 DAY
LEFT JOIN series p7 ON p7.dt = s.dt - INTERVAL 7 DAY"""


NEW_USER_GROWTH_SQL = _growth(DAILY_NEW_USERS_SQL)
ACTIVE_USER_GROWTH_SQL = _growth(DAILY_ACTIVE_USERS_SQL)

WEEKLY_ACTIVE_USERS_SQL = f"""WITH {_ACTIVITY}
SELECT CAST(date_trunc('week', dt) AS DATE) AS week_start, count(DISTINCT xaid)::BIGINT AS num
FROM activity GROUP BY 1"""

MONTHLY_ACTIVE_USERS_SQL = f"""WITH {_ACTIVITY}
SELECT CAST(date_trunc('month', dt) AS DATE) AS month_start, count(DISTINCT xaid)::BIGINT AS num
FROM activity GROUP BY 1"""

CHURNED_DEVICES_SQL = f"""WITH {_ACTIVITY},
churn_days AS (SELECT dt FROM days WHERE dt >= (SELECT min(dt) FROM days) + INTERVAL 7 DAY)
SELECT c.dt, a.xaid
FROM churn_days c JOIN activity a ON a.dt = c.dt - INTERVAL 7 DAY
WHERE NOT EXISTS (SELECT 1 FROM activity b WHERE b.xaid = a.xaid
                  AND b.dt > a.dt AND b.dt <= c.dt)"""

DAILY_CHURN_SQL = f"""WITH {_ACTIVITY},
churn_days AS (SELECT dt FROM days WHERE dt >= (SELECT min(dt) FROM days) + INTERVAL 7 DAY),
churned AS (
  SELECT c.dt, a.xaid
  FROM churn_days c JOIN activity a ON a.dt = c.dt - INTERVAL 7 DAY
  WHERE NOT EXISTS (SELECT 1 FROM activity b WHERE b.xaid = a.xaid AND b.dt > a.dt AND b.dt <= c.dt))
SELECT d.dt, (SELECT count(*) FROM churned x WHERE x.dt = d.dt)::BIGINT AS num FROM churn_days d"""

LAUNCH_TOTALS_SQL = f"""WITH {_ACTIVITY}
SELECT dt, sum(times)::BIGINT AS pv, count(*)::BIGINT AS uv FROM activity GROUP BY dt"""

LAUNCH_FREQUENCY_SQL = f"""WITH {_ACTIVITY}
SELECT dt, count(*) FILTER (WHERE times = 1)::BIGINT AS ts_1,
  count(*) FILTER (WHERE times = 2)::BIGINT AS ts_2,
  count(*) FILTER (WHERE times >= 3)::BIGINT AS ts_3_m
FROM activity GROUP BY dt"""

_LAUNCHES = clean_cte(1, "launches")

PLATFORM_DISTRIBUTION_SQL = f"""WITH {_LAUNCHES}
SELECT dt, CASE platform WHEN 1 THEN 'android' WHEN 2 THEN 'ios' END AS ty, count(*)::BIGINT AS num
FROM launches WHERE platform IN (1, 2) GROUP BY 1, 2"""

ANDROID_VERSION_DISTRIBUTION_SQL = f"""WITH {_LAUNCHES}
SELECT dt, osver AS ty, count(*)::BIGINT AS num FROM launches WHERE platform = 1 GROUP BY 1, 2"""

IOS_VERSION_DISTRIBUTION_SQL = f"""WITH {_LAUNCHES}
SELECT dt, osver AS ty, count(*)::BIGINT AS num FROM launches WHERE platform = 2 GROUP BY 1, 2"""

BRAND_DISTRIBUTION_SQL = f"""WITH {_LAUNCHES}
SELECT dt, brand AS ty, count(*)::BIGINT AS num FROM launches GROUP BY 1, 2"""

MODEL_DISTRIBUTION_SQL = f"""WITH {_LAUNCHES}
SELECT dt, model AS ty, count(*)::BIGINT AS num FROM launches GROUP BY 1, 2"""

_NET_LABEL = ("CASE net WHEN 0 THEN 'unknown' WHEN 1 THEN 'WIFI' WHEN 2 THEN '2G' "
              "WHEN 3 THEN '3G' WHEN 4 THEN '4G' WHEN 5 THEN '5G' END")

NETWORK_DISTRIBUTION_SQL = f"""WITH {_LAUNCHES}
SELECT dt, {_NET_LABEL} AS ty, count(*)::BIGINT AS num FROM launches GROUP BY dt, net"""

ALL_TIME_DISTRIBUTIONS_SQL = f"""WITH {_LAUNCHES},
pairs AS (
  SELECT 'platform' AS dimension, CASE platform WHEN 1 THEN 'android' WHEN 2 THEN 'ios' END AS ty
  FROM launches WHERE platform IN (1, 2)
  UNION ALL SELECT 'android_osver', osver FROM launches WHERE platform = 1
  UNION ALL SELECT 'ios_osver', osver FROM launches WHERE platform = 2
  UNION ALL SELECT 'brand', brand FROM launches
  UNION ALL SELECT 'model', model FROM launches
  UNION ALL SELECT 'net', {_NET_LABEL} FROM launches)
SELECT dimension, ty, count(*)::BIGINT AS num FROM pairs GROUP BY 1, 2"""

PLATFORM_DAILY_GRID_SQL = f"""WITH {_LAUNCHES},
days AS (SELECT CAST(unnest(generate_series(min(dt), max(dt), INTERVAL 1 DAY)) AS DATE) AS dt FROM launches),
grid AS (SELECT dt, ty FROM days, (VALUES ('android'), ('ios')) t(ty)),
counts AS (SELECT dt, CASE platform WHEN 1 THEN 'android' WHEN 2 THEN 'ios' END AS ty, count(*) AS num
           FROM launches WHERE platform IN (1, 2) GROUP BY 1, 2)
SELECT g.dt, g.ty, coalesce(c.num, 0)::BIGINT AS num FROM grid g LEFT JOIN counts c USING (dt, ty)"""

HOURLY_LAUNCHES_LOCAL_SQL = f"""WITH {_LAUNCHES}
SELECT CAST(epoch_ms(acttime + 28800000) AS DATE) AS local_date,
  CAST(hour(epoch_ms(acttime + 28800000)) AS INTEGER) AS local_hour, count(*)::BIGINT AS num
FROM launches WHERE acttime IS NOT NULL GROUP BY 1, 2"""

_CRASHES = clean_cte(5, "crashes")

CRASH_SUMMARY_SQL = f"""WITH {_CRASHES}
SELECT dt, platform, vercode, count(*)::BIGINT AS num FROM crashes WHERE platform IN (1, 2) GROUP BY 1, 2, 3"""

CRASHES_BY_PLATFORM_SQL = f"""WITH {_CRASHES}
SELECT dt, CASE platform WHEN 1 THEN 'android' ELSE 'ios' END AS ty, count(*)::BIGINT AS num
FROM crashes WHERE platform IN (1, 2) GROUP BY 1, 2"""

ANDROID_CRASHES_BY_VERSION_SQL = f"""WITH {_CRASHES}
SELECT dt, vercode AS ty, count(*)::BIGINT AS num FROM crashes WHERE platform = 1 GROUP BY 1, 2"""

IOS_CRASHES_BY_VERSION_SQL = f"""WITH {_CRASHES}
SELECT dt, vercode AS ty, count(*)::BIGINT AS num FROM crashes WHERE platform = 2 GROUP BY 1, 2"""

LINES_PER_DEVICE_SQL = """SELECT CASE WHEN json_valid(log) THEN json_extract_string(log, '$.xaid') END AS xaid,
  count(*)::BIGINT AS lines FROM action_log GROUP BY 1"""

SALTED_LINES_PER_DEVICE_SQL = LINES_PER_DEVICE_SQL

DEVICE_ACTION_LISTS_SQL = """WITH lines AS (SELECT DISTINCT dt, act, log FROM action_log),
parsed AS (
  SELECT CAST(act AS INTEGER) AS act, json_extract_string(j, '$.xaid') AS xaid,
    CASE WHEN regexp_full_match(json_extract_string(j, '$.acttime'), '\\s*[+-]?[0-9]+\\s*')
      THEN TRY_CAST(trim(json_extract_string(j, '$.acttime')) AS BIGINT) END AS acttime
  FROM (SELECT act, CASE WHEN json_valid(log) THEN log END AS j FROM lines))
SELECT xaid, list({'acttime': acttime, 'act': act} ORDER BY acttime NULLS FIRST, act) AS actions
FROM parsed WHERE xaid IS NOT NULL AND xaid <> '' GROUP BY xaid"""

_ACTIONS = f"""actions AS (
  SELECT * FROM (
    SELECT CAST(strptime(dt, '%Y%m%d') AS DATE) AS dt, act, {_typed('xaid', 'string')} AS xaid,
      {_typed('uid', 'bigint')} AS user_id, {_typed('goods_id', 'bigint')} AS goods_id,
      {_typed('acttime', 'bigint')} AS acttime
    FROM (SELECT dt, act, CASE WHEN json_valid(log) THEN log END AS j
          FROM (SELECT DISTINCT dt, act, log FROM action_log)))
  WHERE xaid <> '')"""

DEVICE_SESSIONS_SQL = f"""WITH {_ACTIONS},
gaps AS (SELECT *, acttime - lag(acttime) OVER (PARTITION BY xaid ORDER BY acttime) AS gap
         FROM actions WHERE acttime IS NOT NULL),
numbered AS (SELECT *, count(*) FILTER (gap IS NULL OR gap > 1800000) OVER (PARTITION BY xaid ORDER BY acttime) AS no
             FROM gaps)
SELECT xaid, epoch_ms(min(acttime)) AS session_start, epoch_ms(max(acttime)) AS session_end, count(*) AS actions,
  count(*) FILTER (act = '1') AS launches, count(DISTINCT goods_id) FILTER (act = '3') AS goods_viewed,
  bool_or(act = '5') AS crashed
FROM numbered GROUP BY xaid, no"""

LOAD_ACTIVITY_DAY_SQL = f"""WITH {_ACTIONS},
launches AS (SELECT * FROM actions WHERE act = '1')
SELECT xaid, count(*) AS times, min(dt) = (SELECT max(dt) FROM launches) AS is_new FROM (
  SELECT l.xaid, f.dt FROM launches l JOIN (SELECT xaid, min(dt) AS dt FROM launches GROUP BY xaid) f ON l.xaid = f.xaid
  WHERE l.dt = (SELECT max(dt) FROM launches)) GROUP BY xaid"""

ROLLING_ACTIVE_USERS_SQL = f"""WITH {clean_cte(1)},
days AS (SELECT CAST(unnest(generate_series(min(dt), max(dt), INTERVAL 1 DAY)) AS DATE) AS dt FROM clean)
SELECT d.dt, count(DISTINCT xaid) FILTER (c.dt > d.dt - 7)::BIGINT AS active_7, count(DISTINCT xaid)::BIGINT AS active_28
FROM days d JOIN clean c ON c.dt BETWEEN d.dt - 27 AND d.dt GROUP BY 1"""

_LEVELS = {"all": "", "dt": "dt", "platform": "platform", "dt+platform": "dt, platform",
           "platform+vercode": "platform, vercode", "dt+platform+vercode": "dt, platform, vercode"}
APP_STABILITY_REPORT_SQL = f"""WITH {clean_cte(1, 'launched')}, {clean_cte(5, 'crashed')},
rows AS (SELECT dt, platform, vercode, xaid, 0 AS crash FROM launched WHERE platform IN (1, 2)
         UNION ALL SELECT dt, platform, vercode, xaid, 1 FROM crashed WHERE platform IN (1, 2))
""" + " UNION ALL ".join(f"""SELECT '{name}' AS level, {', '.join(c if c in columns else f'NULL::{t} AS {c}'
    for c, t in (('dt', 'DATE'), ('platform', 'TINYINT'), ('vercode', 'VARCHAR')))},
  count(*) FILTER (crash = 0)::BIGINT AS launches, count(*) FILTER (crash = 1)::BIGINT AS crashes,
  count(DISTINCT xaid)::BIGINT AS devices, count(DISTINCT xaid) FILTER (crash = 1)::BIGINT AS crashed_devices,
  1 - count(DISTINCT xaid) FILTER (crash = 1) / count(DISTINCT xaid) AS crash_free
FROM rows {f'GROUP BY {columns}' if columns else 'HAVING count(*) > 0'}""" for name, columns in _LEVELS.items())
