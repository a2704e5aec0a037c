"""Reference SQL (DuckDB dialect) for what the streaming jobs' sinks hold once input is drained."""

from __future__ import annotations

MIRROR_CRASH_STREAM_SQL = """SELECT s.sink, a.log, a.arrived_at FROM action_log a,
  (VALUES ('alert'), ('archive')) s(sink) WHERE a.act = '5'"""

ROUTE_ACTIONS_BY_PLATFORM_SQL = """SELECT CASE
    WHEN p = 1 THEN 'android' WHEN p = 2 THEN 'ios' ELSE 'other' END AS route, log, arrived_at, agent_host
FROM (SELECT *, CASE WHEN json_valid(log) AND regexp_full_match(json_extract_string(log, '$.platform'), '\\s*[+-]?[0-9]+\\s*')
        THEN TRY_CAST(trim(json_extract_string(log, '$.platform')) AS BIGINT) END AS p FROM action_log)"""

LARGE_GIFT_STREAM_SQL = """SELECT uid, vid, CAST(gold AS BIGINT) AS gold, timestamp FROM gift_record
WHERE regexp_full_match(gold, '-?[0-9]+') AND TRY_CAST(gold AS BIGINT) >= 100"""
