"""Reference SQL (DuckDB dialect) for the document text jobs, over ``documents``."""

from __future__ import annotations

WORD_COUNT_SQL = """WITH lines AS (
  SELECT unnest(string_split(text, chr(10))) AS line FROM documents WHERE text IS NOT NULL),
stripped AS (SELECT line, rtrim(line, ' ') AS s FROM lines),
toks AS (SELECT unnest(string_split(s, ' ')) AS word FROM stripped WHERE NOT (line <> '' AND s = ''))
SELECT word, count(*)::BIGINT AS count FROM toks GROUP BY word"""

TOTAL_TEXT_LENGTH_SQL = """SELECT sum(len(string_split(text, chr(10))))::BIGINT AS lines,
  sum(length(text) - (len(string_split(text, chr(10))) - 1))::BIGINT AS total_chars
FROM documents WHERE text IS NOT NULL"""
