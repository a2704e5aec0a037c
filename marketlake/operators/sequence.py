"""Positions of rows within a key, and count-based windows over them, without sorting a key in one task.

A plain ``row_number() over (partition by key order by ...)`` sorts every row of a key in a single
task; one hot key (a third of all rows) would then be one huge task. Here the order is split into a
coarse part (for example a timestamp) and a fine part (tie-breaking columns):

1. rows are counted per ``(key, coarse)``, a partial aggregate;
2. a running sum over those counts gives each ``(key, coarse)`` group its offset; this window sees
   one row per distinct coarse value of a key, not one per input row (optionally in two levels,
   outer buckets first, so it sees one row per outer bucket);
3. each row's position is its group's offset plus its number within ``(key, coarse)``.

Count windows then need no ordered pass either: a tumbling block is ``(position - 1) div n``, and a
sliding sum of the last ``n`` rows is a fan-out of each value to the ``n`` positions whose window
contains it, summed per target position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def _asc(c: str | Column, nulls_last: bool) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.asc_nulls_last() if nulls_last else col.asc_nulls_first()


def positions_within_key(df: DataFrame, key: str, coarse: str, fine: Sequence[str],
                         name: str = "position", nulls_last: bool = True,
                         outer_width: int | None = None) -> DataFrame:
    """Add ``name``: 1, 2, ... within ``key`` in ``(coarse, *fine)`` order.

    With ``outer_width`` (for a numeric ``coarse`` such as epoch seconds, e.g. 60 for minutes)
    offsets are built in two steps: a running count over the key's outer buckets, then over the
    coarse values inside each outer bucket, so no window holds more than one row per outer
    bucket of a key or per coarse value of an outer bucket. Rows equal in every ordering column
    get distinct, interchangeable positions.
    """
    groups = df.groupBy(key, coarse).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.unboundedPreceding, -1
    if outer_width:
        outer = F.floor(F.col(coarse) / outer_width).alias("_outer")
        groups = groups.withColumn("_outer", outer)
        outer_counts = groups.groupBy(key, "_outer").agg(F.sum("_n").alias("_on"))
        w_outer = Window.partitionBy(key).orderBy(_asc("_outer", nulls_last)).rowsBetween(*earlier)
        outer_offsets = outer_counts.select(key, "_outer", F.coalesce(F.sum("_on").over(w_outer), F.lit(0)).alias("_oo"))
        w_inner = Window.partitionBy(key, "_outer").orderBy(_asc(coarse, nulls_last)).rowsBetween(*earlier)
        inner = groups.select(key, "_outer", coarse, F.coalesce(F.sum("_n").over(w_inner), F.lit(0)).alias("_io"))
        keys_outer = [inner[key].eqNullSafe(outer_offsets[key]), inner["_outer"].eqNullSafe(outer_offsets["_outer"])]
        offsets = (inner.join(outer_offsets, keys_outer)
                   .select(inner[key], inner[coarse], (F.col("_oo") + F.col("_io")).alias("_offset")))
    else:
        before = Window.partitionBy(key).orderBy(_asc(coarse, nulls_last)).rowsBetween(*earlier)
        offsets = groups.select(key, coarse, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    joined = df.join(offsets, [df[key].eqNullSafe(offsets[key]), df[coarse].eqNullSafe(offsets[coarse])])
    joined = joined.select(df["*"], offsets["_offset"])
    fine_order = [_asc(c, nulls_last) for c in fine] or [F.lit(0)]
    within = Window.partitionBy(key, coarse).orderBy(*fine_order)
    return (joined.withColumn(name, F.col("_offset") + F.row_number().over(within))
            .drop("_offset"))


def tumbling_count_sums(positioned: DataFrame, key: str, value: str, n: int,
                        position: str = "position") -> DataFrame:
    """Sum of ``value`` over each full block of ``n`` consecutive rows per key.

    ``window_no`` counts blocks from 1; an incomplete last block emits nothing.
    """
    block = (F.col(position) - 1).cast("bigint") / n
    blocks = (positioned.groupBy(key, (F.floor(block) + 1).cast("bigint").alias("window_no"))
              .agg(F.sum(value).cast("bigint").alias(f"{value}_sum"), F.count(F.lit(1)).alias("_rows")))
    return blocks.where(F.col("_rows") == n).drop("_rows")


def sliding_count_sums(positioned: DataFrame, key: str, value: str, n: int,
                       position: str = "position", name: str = "seq_no") -> DataFrame:
    """On every row, the sum of ``value`` over the key's last ``n`` rows up to it (fewer at the start).

    Each row contributes to positions ``p .. p + n - 1``; grouping by target position sums exactly
    the rows of each window. Targets past the key's last row are dropped because no row sits there.
    """
    offsets = F.sequence(F.lit(0), F.lit(n - 1))
    fanned = positioned.select(key, F.col(position).alias("_p"), F.col(value).alias("_v"),
                               F.explode(offsets).alias("_k"))
    sums = (fanned.groupBy(key, (F.col("_p") + F.col("_k")).alias(name))
            .agg(F.sum("_v").cast("bigint").alias(f"{value}_sum"),
                 F.max((F.col("_k") == 0).cast("int")).alias("_present")))
    return sums.where(F.col("_present") == 1).drop("_present")
