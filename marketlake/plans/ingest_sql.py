"""Reference SQL (DuckDB dialect) for the ingestion jobs, over ``beacon_posts``.

Lines are rebuilt with ``json_merge_patch`` (the action's fields over the envelope without
``data``); they compare as parsed JSON.
"""

from __future__ import annotations

_ACTIONS = """posts AS (SELECT DISTINCT ON (post_id) post_id, received_at, body FROM beacon_posts),
valid AS (SELECT * FROM posts WHERE json_valid(body) AND json_type(body) = 'OBJECT'
          AND json_type(body, '$.data') = 'ARRAY'),
actions AS (
  SELECT post_id, received_at, json_merge_patch(body, '{"data": null}') AS env, i,
    json_extract(body, '$.data[' || i || ']') AS a
  FROM (SELECT *, unnest(range(CAST(json_array_length(body, '$.data') AS BIGINT))) AS i FROM valid)),
typed AS (
  SELECT post_id, CAST(i AS INTEGER) AS action_index,
    coalesce(make_timestamp(CASE WHEN regexp_full_match(json_extract_string(a, '$.acttime'), '\\s*[+-]?[0-9]+\\s*')
      THEN TRY_CAST(trim(json_extract_string(a, '$.acttime')) AS BIGINT) END * 1000), received_at) AS event_time,
    json_extract_string(a, '$.act') AS act,
    json_merge_patch(env, a) AS line
  FROM actions)"""

LAND_APP_ACTIONS_SQL = f"""WITH {_ACTIONS}
SELECT post_id, action_index, CAST(event_time AS DATE) AS dt, act, event_time, CAST(line AS VARCHAR) AS line FROM typed"""

FLATTEN_POSTS_SQL = LAND_APP_ACTIONS_SQL

ENVELOPE_DAILY_ACTIVE_USERS_SQL = f"""WITH {_ACTIONS},
launches AS (SELECT CAST(event_time AS DATE) AS dt, json_extract_string(line, '$.xaid') AS xaid
             FROM typed WHERE act = '1'),
kept AS (SELECT * FROM launches WHERE xaid IS NOT NULL AND xaid <> ''),
days AS (SELECT CAST(unnest(generate_series(min(dt), max(dt), INTERVAL 1 DAY)) AS DATE) AS dt FROM kept),
counts AS (SELECT dt, count(DISTINCT xaid) AS num FROM kept GROUP BY dt)
SELECT d.dt, coalesce(c.num, 0)::BIGINT AS num FROM days d LEFT JOIN counts c USING (dt)"""

LAND_RAW_LINES_BY_ROUTE_SQL = """WITH timed AS (
  SELECT *, json_extract_string(CASE WHEN json_valid(log) THEN log END, '$.acttime') AS t FROM action_log)
SELECT CAST(coalesce(make_timestamp(CASE WHEN regexp_full_match(t, '\\s*[+-]?[0-9]+\\s*')
         THEN TRY_CAST(trim(t) AS BIGINT) END * 1000), arrived_at) AS DATE) AS dt,
  nullif(regexp_extract(log, '"act":([0-9])', 1), '') AS act, log
FROM timed"""
