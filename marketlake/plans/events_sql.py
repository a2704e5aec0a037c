"""Reference SQL (DuckDB dialect) for the event-time jobs, over ``action_log``.

Watermarks are written here as plain window maxima over the whole arrival order.
"""

from __future__ import annotations

_INT = ("CASE WHEN regexp_full_match(json_extract_string(j, '$.{k}'), '\\s*[+-]?[0-9]+\\s*') "
        "THEN TRY_CAST(trim(json_extract_string(j, '$.{k}')) AS BIGINT) END")

_TIMED = f"""timed AS (
  SELECT log, arrived_at, agent_host, json_extract_string(j, '$.xaid') AS xaid, {_INT.format(k='acttime')} AS acttime
  FROM (SELECT *, CASE WHEN json_valid(log) THEN log END AS j FROM action_log))"""

_BEFORE = "RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING"

ARRIVAL_DISORDER_SQL = f"""WITH {_TIMED},
seen AS (SELECT *, max(acttime) OVER (ORDER BY arrived_at {_BEFORE}) AS m FROM timed WHERE acttime IS NOT NULL)
SELECT log, arrived_at, acttime, CASE WHEN m IS NULL THEN 0 ELSE greatest(0, m - acttime) END::BIGINT AS lag_ms
FROM seen"""

_KEPT = f"""{_TIMED},
kept AS (SELECT * FROM timed WHERE acttime IS NOT NULL AND xaid IS NOT NULL AND xaid <> ''),
tagged AS (
  SELECT *, acttime - (acttime % 3000 + 3000) % 3000 AS ws,
    max(acttime) OVER (ORDER BY arrived_at {_BEFORE}) - 10000 AS wm
  FROM kept)"""


def _windows(lateness_ms: int) -> str:
    return f"""WITH {_KEPT}
SELECT xaid, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 3000) * 1000) AS window_end,
  count(*)::BIGINT AS cnt, make_timestamp(min(acttime) * 1000) AS first_time,
  make_timestamp(max(acttime) * 1000) AS last_time
FROM tagged WHERE NOT coalesce(ws + {3000 + lateness_ms} <= wm, false) GROUP BY xaid, ws"""


EVENT_TIME_WINDOWS_SQL = _windows(0)
ALLOWED_LATENESS_WINDOWS_SQL = _windows(2000)

LATE_ACTION_ROWS_SQL = f"""WITH {_KEPT}
SELECT xaid, acttime, arrived_at, make_timestamp(ws * 1000) AS window_start
FROM tagged WHERE coalesce(ws + 3000 <= wm, false)"""

MULTI_SOURCE_WINDOWS_SQL = f"""WITH {_TIMED},
kept AS (SELECT * FROM timed WHERE acttime IS NOT NULL AND xaid IS NOT NULL AND xaid <> ''),
hosts AS (SELECT DISTINCT agent_host AS h FROM action_log),
per_host AS (
  SELECT k.log, k.arrived_at, k.xaid, k.acttime, k.agent_host, h.h,
    (SELECT max(o.acttime) FROM kept o WHERE o.agent_host = h.h AND o.arrived_at < k.arrived_at) AS m
  FROM kept k, hosts h),
wm AS (
  SELECT log, arrived_at, xaid, acttime, agent_host,
    CASE WHEN count(m) = count(*) THEN min(m) - 10000 END AS wm
  FROM per_host GROUP BY ALL),
rows_wm AS (
  SELECT k.*, w.wm FROM (SELECT *, row_number() OVER () AS rid FROM kept) k
  JOIN (SELECT DISTINCT log, arrived_at, xaid, acttime, agent_host, wm FROM wm) w
    USING (log, arrived_at, xaid, acttime, agent_host)),
tagged AS (SELECT *, acttime - (acttime % 3000 + 3000) % 3000 AS ws FROM rows_wm)
SELECT xaid, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 3000) * 1000) AS window_end,
  count(*)::BIGINT AS cnt, make_timestamp(min(acttime) * 1000) AS first_time,
  make_timestamp(max(acttime) * 1000) AS last_time
FROM tagged WHERE NOT coalesce(ws + 3000 <= wm, false) GROUP BY xaid, ws"""

ARRIVAL_TUMBLING_COUNTS_SQL = """SELECT act, time_bucket(INTERVAL 10 SECOND, arrived_at) AS window_start,
  time_bucket(INTERVAL 10 SECOND, arrived_at) + INTERVAL 10 SECOND AS window_end, count(*)::BIGINT AS cnt
FROM action_log GROUP BY 1, 2"""

ARRIVAL_SLIDING_COUNTS_SQL = """WITH starts AS (
  SELECT act, time_bucket(INTERVAL 5 SECOND, arrived_at) AS s FROM action_log
  UNION ALL
  SELECT act, time_bucket(INTERVAL 5 SECOND, arrived_at) - INTERVAL 5 SECOND FROM action_log)
SELECT act, s AS window_start, s + INTERVAL 10 SECOND AS window_end, count(*)::BIGINT AS cnt FROM starts GROUP BY 1, 2"""
