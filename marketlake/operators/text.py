"""Text operators: tokens, word counts, line lengths and skew-aware counting.

Token rule (the one plain ``split(" ")`` users expect from line-oriented word counts): text splits
into lines at ``\\n``; trailing spaces of a line are dropped; a line that had only spaces gives
no token, an empty line gives one empty token; otherwise the line splits at every single space,
so leading and repeated spaces give empty tokens. Tabs and other characters belong to tokens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _line_tokens(line: Column) -> Column:
    stripped = F.rtrim(line)
    only_spaces = (line != F.lit("")) & (stripped == F.lit(""))
    return F.when(only_spaces, F.array().cast("array<string>")).otherwise(F.split(stripped, " ", -1))


def tokens(text: str | Column) -> Column:
    """All tokens of a text, as one array, by the rule above (NULL text gives NULL)."""
    t = F.col(text) if isinstance(text, str) else text
    return F.flatten(F.transform(F.split(t, "\n", -1), _line_tokens))


def tokenize(df: DataFrame, col: str, name: str = "word") -> DataFrame:
    """One row per token; a map-side step with no shuffle."""
    return df.select(F.explode(tokens(col)).alias(name))


def word_count(df: DataFrame, col: str = "text") -> DataFrame:
    """Occurrences of each token, case kept; frequent words are combined map-side first."""
    return tokenize(df, col).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def total_text_length(df: DataFrame, col: str = "text") -> DataFrame:
    """Lines (k newlines make k + 1 lines) and characters in code points, newlines excluded."""
    t = F.col(col)
    lines = F.size(F.split(t, "\n", -1))
    chars = F.char_length(t) - (lines - 1)
    return df.where(t.isNotNull()).agg(F.sum(lines).cast("bigint").alias("lines"),
                                       F.sum(chars).cast("bigint").alias("total_chars"))


def leading_token_count(df: DataFrame, col: str = "value") -> DataFrame:
    """Lines per first space-separated token (the classic skewed count)."""
    first = F.substring_index(F.col(col), " ", 1)
    return df.groupBy(first.alias("key")).agg(F.count(F.lit(1)).alias("count"))


def salted_count(df: DataFrame, key: str | Column, salts: int = 10, name: str = "count") -> DataFrame:
    """Rows per key in two phases: per ``(key, salt)``, then per key.

    The salt is a hash of the whole row modulo ``salts``, so the first phase spreads a hot key
    over ``salts`` tasks deterministically (a retried task puts each row in the same place). The
    result equals a plain grouped count.
    """
    k = F.col(key) if isinstance(key, str) else key
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salts))
    first = df.groupBy(k.alias("key"), salt.alias("salt")).agg(F.count(F.lit(1)).alias("_n"))
    return first.groupBy("key").agg(F.sum("_n").cast("bigint").alias(name))
