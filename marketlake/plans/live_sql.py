"""Reference SQL (DuckDB dialect) for the gift reports, over ``video_info`` and ``gift_record``.

Sequences are defined here by plain window functions over each video's full order.
"""

from __future__ import annotations

_GOLD = "CASE WHEN regexp_full_match(gold, '-?[0-9]+') THEN TRY_CAST(gold AS BIGINT) END"

_PER_VIDEO = f"""per_vid AS (
  SELECT vid, sum(g) AS gold FROM (SELECT vid, {_GOLD} AS g FROM gift_record) WHERE g IS NOT NULL GROUP BY vid),
joined AS (SELECT v.uid, v.vid, v.area, p.gold FROM video_info v JOIN per_vid p ON v.vid = p.vid)"""


def _board(per_host: str) -> str:
    return f"""WITH {_PER_VIDEO}, per_host AS ({per_host}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY area ORDER BY gold DESC, uid ASC) AS rk FROM per_host)
SELECT area, string_agg(uid || ':' || CAST(gold AS VARCHAR), ',' ORDER BY rk) AS top
FROM ranked WHERE rk <= 3 GROUP BY area"""


REGIONAL_LEADERBOARD_SQL = _board("SELECT uid, sum(gold) AS gold, max(area) AS area FROM joined GROUP BY uid")

REGIONAL_LEADERBOARD_SPLIT_SQL = _board("SELECT uid, area, sum(gold) AS gold FROM joined GROUP BY uid, area")

GIFT_TOTALS_SQL = f"""SELECT CAST(sum({_GOLD}) AS BIGINT) AS total_gold, count(*)::BIGINT AS gifts,
  count({_GOLD})::BIGINT AS counted FROM gift_record"""

TOP_GIFT_GIVERS_SQL = f"""WITH per AS (
  SELECT uid, CAST(sum(g) AS BIGINT) AS gold FROM (SELECT uid, {_GOLD} AS g FROM gift_record)
  WHERE g IS NOT NULL GROUP BY uid)
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY gold DESC, uid ASC) AS INTEGER) AS rank, uid, gold FROM per)
WHERE rank <= 10"""

_ORDER = "timestamp ASC NULLS LAST, uid ASC NULLS LAST, good_id ASC NULLS LAST, gold ASC NULLS LAST"

FIRST_GIFTS_PER_VIDEO_SQL = f"""SELECT vid, seq, uid, good_id, gold, timestamp FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY vid ORDER BY {_ORDER}) AS INTEGER) AS seq FROM gift_record)
WHERE seq <= 3"""

_POSITIONED = f"""pos AS (
  SELECT vid, g, row_number() OVER (PARTITION BY vid ORDER BY {_ORDER}) AS p
  FROM (SELECT *, {_GOLD} AS g FROM gift_record) WHERE g IS NOT NULL)"""

COUNT_WINDOW_GOLD_SQL = f"""WITH {_POSITIONED}
SELECT vid, CAST((p - 1) // 5 + 1 AS BIGINT) AS window_no, CAST(sum(g) AS BIGINT) AS gold_sum
FROM pos GROUP BY 1, 2 HAVING count(*) = 5"""

ROLLING_GIFT_GOLD_SQL = f"""WITH {_POSITIONED}
SELECT vid, CAST(p AS BIGINT) AS seq_no,
  CAST(sum(g) OVER (PARTITION BY vid ORDER BY p ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS BIGINT) AS gold_sum
FROM pos"""

REBALANCE_GIFT_OUTPUT_SQL = "SELECT * FROM gift_record"

PARTITION_GIFTS_BY_RULE_SQL = """SELECT *, CASE WHEN right(vid, 1) IN ('0','2','4','6','8') THEN 0 ELSE 1 END AS part
FROM gift_record"""

ROUTE_GIFTS_SQL = f"""SELECT *, CASE WHEN {_GOLD} IS NULL THEN 'invalid' WHEN {_GOLD} <= 5 THEN 'small' ELSE 'large' END AS route
FROM gift_record"""

_TYPE = "CASE type WHEN 'video_info' THEN 'videoInfo' WHEN 'gift_record' THEN 'giftRecord' ELSE type END"

_START_SECONDS = ("CASE WHEN regexp_full_match(trim(start_time), '[+-]?[0-9]+') "
                  "THEN TRY_CAST(trim(start_time) AS BIGINT) END")

ROUTE_LIVE_LOGS_SQL = f"""SELECT {_TYPE} AS route, CAST(make_timestamp({_START_SECONDS} * 1000000) AS DATE) AS dt,
  vid, uid FROM video_info
UNION ALL
SELECT {_TYPE}, CAST(make_timestamp(timestamp * 1000000) AS DATE), vid, uid FROM gift_record"""

LIVE_ACTIVITY_FEED_SQL = f"""SELECT vid, uid, 'start' AS kind, make_timestamp({_START_SECONDS} * 1000000) AS at
FROM video_info
UNION ALL
SELECT vid, uid, 'gift', make_timestamp(timestamp * 1000000) FROM gift_record"""

LARGE_GIFTS_SQL = f"""SELECT uid, vid, {_GOLD} AS gold, timestamp FROM gift_record WHERE {_GOLD} >= 100"""


def _whole(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '-?[0-9]+') THEN TRY_CAST({text} AS BIGINT) END"


HOST_DAILY_REPORT_SQL = f"""WITH shown AS (
  SELECT *, CAST(to_timestamp(began) AT TIME ZONE 'UTC' AS DATE) AS dt
  FROM (SELECT DISTINCT *, {_whole('start_time')} AS began FROM video_info) WHERE began IS NOT NULL),
hosts AS (SELECT uid, dt, count(DISTINCT vid) AS videos, sum({_whole('end_time')} - began) AS seconds,
  sum(watch_num) AS watches, sum({_whole('share_num')}) AS shares FROM shown GROUP BY uid, dt),
given AS (SELECT v.uid, v.dt, count(*) AS gifts, sum({_whole('g.gold')}) AS gold
  FROM (SELECT DISTINCT uid, dt, vid FROM shown) v JOIN gift_record g ON v.vid = g.vid GROUP BY v.uid, v.dt)
SELECT h.uid, h.dt, CAST(h.videos AS BIGINT) AS videos, CAST(coalesce(h.seconds, 0) AS BIGINT) AS live_seconds,
  CAST(coalesce(h.watches, 0) AS BIGINT) AS watches, CAST(coalesce(h.shares, 0) AS BIGINT) AS shares,
  CAST(coalesce(g.gifts, 0) AS BIGINT) AS gifts, CAST(coalesce(g.gold, 0) AS BIGINT) AS gold
FROM hosts h LEFT JOIN given g ON h.uid = g.uid AND h.dt = g.dt"""

PEAK_LIVE_BROADCASTS_SQL = """WITH shown AS (
  SELECT DISTINCT vid, area, TRY_CAST(start_time AS BIGINT) AS s, TRY_CAST(end_time AS BIGINT) AS e FROM video_info
  WHERE regexp_full_match(start_time, '-?[0-9]+') AND regexp_full_match(end_time, '-?[0-9]+')),
daily AS (SELECT vid, area, day, greatest(s, day * 86400) AS s, e FROM (
  SELECT *, unnest(range(CAST(floor(s / 86400) AS BIGINT), CAST(floor((e - 1) / 86400) AS BIGINT) + 1)) AS day
  FROM shown WHERE e > s)),
moments AS (SELECT a.area, a.day, a.s, count(DISTINCT (b.vid, b.s, b.e)) AS live
            FROM (SELECT DISTINCT area, day, s FROM daily) a JOIN daily b
            ON a.area IS NOT DISTINCT FROM b.area AND a.day = b.day AND b.s <= a.s AND a.s < b.e GROUP BY 1, 2, 3),
totals AS (SELECT area, day, count(*)::BIGINT AS broadcasts FROM daily GROUP BY 1, 2)
SELECT m.area, CAST(make_timestamp(m.day * 86400000000) AS DATE) AS dt, broadcasts, live::BIGINT AS peak,
  make_timestamp(m.s * 1000000) AS peak_at
FROM moments m JOIN totals t ON m.area IS NOT DISTINCT FROM t.area AND m.day = t.day
QUALIFY row_number() OVER (PARTITION BY m.area, m.day ORDER BY live DESC, m.s) = 1"""
