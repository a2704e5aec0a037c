"""Running maxima in arrival order, computed without a single global window.

Watermarks are defined per row as "the greatest event time among rows that arrived strictly
earlier". A ``max() over (order by arrived_at)`` without a partition sends every row to one task,
and even one-minute buckets fail when a single minute holds a large share of the rows. Here
arrival time is cut into nested buckets (minute, second, millisecond by default):

1. the maximum of each millisecond is a partial aggregate; seconds and minutes aggregate those;
2. a running maximum over minutes (one row per minute), over the seconds of each minute (at most
   60 rows) and over the milliseconds of each second (at most 1000 rows) gives, for every
   millisecond, what all strictly earlier buckets saw; these three small tables are combined
   into one table keyed by millisecond;
3. the rows join that table once, by millisecond, and a range frame ending one microsecond before
   the row adds the rows of the same millisecond that arrived strictly earlier; the window reuses
   the join's partitioning, so the full table is shuffled once.

Several value columns are carried at once, e.g. one per input source.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window


# Nested bucket widths in microseconds: minute, second, millisecond.
LEVELS_US = (60_000_000, 1_000_000, 1_000)


def epoch_micros(df: DataFrame, col: str) -> Column:
    """Microseconds since the epoch, read as UTC wall clock for ``timestamp_ntz`` columns.

    Built from the wall-clock fields (day number, hour, minute, second with fraction), which do
    not depend on the session time zone; ``timestampdiff`` would go through the session zone and
    collapse times inside a daylight-saving gap.
    """
    c = F.col(col)
    if isinstance(df.schema[col].dataType, T.TimestampNTZType):
        days = F.unix_date(c.cast("date")).cast("bigint")
        clock = (F.hour(c) * 3600 + F.minute(c) * 60).cast("bigint")
        seconds_us = (F.date_part(F.lit("SECOND"), c) * 1_000_000).cast("bigint")
        return days * F.lit(86_400_000_000) + clock * F.lit(1_000_000) + seconds_us
    return F.unix_micros(c)


def _bucket(t: Column, width: int) -> Column:
    return ((t - F.pmod(t, F.lit(width))) / width).cast("bigint")


def max_before(df: DataFrame, order_col: str, values: Mapping[str, Column],
               levels_us: Sequence[int] = LEVELS_US) -> DataFrame:
    """Add, for each ``name -> value``, the greatest value among rows with a strictly smaller
    ``order_col`` (NULL when there is none). Each width in ``levels_us`` must divide the one
    before it."""
    names = list(values)
    k = len(names)
    depth = len(levels_us)
    buckets = [f"_b{j}" for j in range(depth)]
    t = epoch_micros(df, order_col)
    staged = df.select("*", t.alias("_t"), *[values[n].alias(f"_v{i}") for i, n in enumerate(names)])
    staged = staged.select("*", *[_bucket(F.col("_t"), w).alias(b) for w, b in zip(levels_us, buckets)])
    # The joins below leave out rows without an arrival time. Left out here already, they don't make each
    # level's plan filter differently, and all levels share one aggregation of the rows.
    staged = staged.where(" AND ".join(f"{b} IS NOT NULL" for b in buckets))

    # maxima per bucket at every level, finest first (each level aggregates the one below)
    level_max = [staged.groupBy(*buckets).agg(*[F.max(f"_v{i}").alias(f"_m{i}") for i in range(k)])]
    for j in range(depth - 1, 0, -1):
        level_max.insert(0, level_max[0].groupBy(*buckets[:j]).agg(
            *[F.max(f"_m{i}").alias(f"_m{i}") for i in range(k)]))

    # per level, the maximum over strictly earlier buckets under the same parent
    prefixes = []
    for j in range(depth):
        parent = buckets[:j]
        w = (Window.partitionBy(*parent) if parent else Window).orderBy(buckets[j])
        w = w.rowsBetween(Window.unboundedPreceding, -1)
        prefixes.append(level_max[j].select(*buckets[:j + 1],
                                            *[F.max(f"_m{i}").over(w).alias(f"_p{j}_{i}") for i in range(k)]))
    combined = prefixes[-1]
    for j in range(depth - 2, -1, -1):
        combined = combined.join(prefixes[j], buckets[:j + 1])

    finest = buckets[-1]
    joined = staged.join(combined.drop(*buckets[:-1]), finest)
    inside = Window.partitionBy(finest).orderBy("_t").rangeBetween(Window.unboundedPreceding, -1)
    out = []
    for i, n in enumerate(names):
        parts = [F.col(f"_p{j}_{i}") for j in range(depth)] + [F.max(f"_v{i}").over(inside)]
        out.append(F.greatest(*parts).alias(n))
    return joined.select(*[F.col(c) for c in df.columns], *out)
