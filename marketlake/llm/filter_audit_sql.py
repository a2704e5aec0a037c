"""Reference SQL of the filter audit: every document meets every order of the five filters."""

DOCUMENT_FILTER_EFFECTS_SQL = r"""
WITH texts AS (
  SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text FROM documents),
split AS (
  SELECT *, list_filter(string_split_regex(text, '[\x20\x09-\x0D]+'), lambda w: w <> '') AS words,
         doc_id > min(doc_id) OVER (PARTITION BY text) AS e
  FROM texts),
failed AS (
  SELECT part, doc_id, {
    'A': len(words) < 100,
    'B': 100 * len(list_distinct(words)) < 80 * len(words),
    'C': 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 10 * length(text),
    'D': regexp_matches(text, '[#$%&*|]'),
    'E': e} AS f
  FROM split),
cells AS (
  SELECT part, [f.A, f.B, f.C, f.D, f.E] AS fails, count(*) AS n,
         count(*) FILTER (quality = 1) AS good, count(*) FILTER (toxic = 1) AS bad
  FROM failed LEFT JOIN labels USING (doc_id) GROUP BY ALL),
letters AS (SELECT unnest([1, 2, 3, 4, 5]) AS x),
orders AS (
  SELECT [a.x, b.x, c.x, d.x, e.x] AS o
  FROM letters a, letters b, letters c, letters d, letters e
  WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5),
steps AS (
  SELECT part, o, s.x AS step, n, good, bad, fails[o[s.x]] AS fails_now,
         list_bool_or([false] || list_transform(o[1:s.x - 1], lambda i: fails[i])) AS gone,
         len(list_filter(fails, lambda v: v)) = 1 AS once
  FROM cells, orders, letters s),
counted AS (
  SELECT part, array_to_string(list_transform(o, lambda i: chr(64 + i)), '') AS filter_order, step::INT AS step,
         chr(64 + o[step]) AS filter,
         coalesce(sum(n) FILTER (NOT gone AND NOT fails_now), 0)::BIGINT AS kept,
         coalesce(sum(n) FILTER (NOT gone AND fails_now), 0)::BIGINT AS removed,
         coalesce(sum(n) FILTER (gone AND fails_now), 0)::BIGINT AS redundant,
         coalesce(sum(n) FILTER (once AND fails_now), 0)::BIGINT AS unique_fails,
         coalesce(sum(good) FILTER (NOT gone AND fails_now), 0)::BIGINT AS good_lost,
         coalesce(sum(bad) FILTER (NOT gone AND fails_now), 0)::BIGINT AS toxic_lost
  FROM steps GROUP BY part, o, step)
SELECT *, sum(removed) OVER (PARTITION BY part, filter)::BIGINT AS shapley FROM counted
"""
