"""Type-2 ("zipper") order history with closed validity intervals ``[start_time, end_time]``.

A change is one order row of a day (the latest of that day per order). Each change opens a
version that lasts until the day before the order's next change, or to 9999-12-31 while current.
The whole history is built in one pass (``lead`` per order); merging one day into a stored
history gives the same rows, and rerunning the latest day is idempotent.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlake.functions.columns import day_from_key, open_end
from marketlake.plans.commerce import ORDER_COLUMNS, latest_order_versions

HISTORY_COLUMNS = ORDER_COLUMNS + ["start_time", "end_time"]


def _as_date(day: str | _dt.date | Column) -> Column:
    if isinstance(day, Column):
        return day
    return F.lit(str(day)).cast("date")


def daily_changes(orders: DataFrame) -> DataFrame:
    """One change per order and day: the row with the greatest ``update_time`` (ties: greatest
    ``order_status``, then greatest ``pay_id``, NULL lowest). ``day`` is the extract day."""
    rest = [c for c in ORDER_COLUMNS if c not in ("order_id", "update_time", "order_status", "pay_id")]
    best = F.max(F.struct("update_time", "order_status", "pay_id", *rest)).alias("v")
    per_day = (orders.where(F.col("order_id").isNotNull())
               .groupBy("order_id", day_from_key("dt").alias("day")).agg(best))
    return per_day.select("order_id", *[F.col(f"v.{c}").alias(c) for c in ORDER_COLUMNS if c != "order_id"], "day")


def history_build(changes: DataFrame) -> DataFrame:
    """All versions at once: each change ends the day before the order's next change.

    An order has one row per changed day, so its window is small; orders spread over tasks.
    """
    w = Window.partitionBy("order_id").orderBy("day")
    next_day = F.lead("day").over(w)
    return changes.select(
        *ORDER_COLUMNS, F.col("day").alias("start_time"),
        F.coalesce(F.date_sub(next_day, 1), open_end()).alias("end_time"))


def history_merge(history: DataFrame, changes: DataFrame, day: str | _dt.date | Column) -> DataFrame:
    """Merge one day's changes (``changes`` holds that day's rows) into ``history``.

    Open versions of changed orders close on ``day - 1``; the changes open ``[day, 9999-12-31]``.
    ``day`` must be on or after every start in ``history``. A previous merge of the same day is
    rolled back first (its versions removed, the versions it closed reopened), so rerunning the
    latest day gives the same history. An empty history gives the first load.
    """
    d = _as_date(day)
    closed_by_day = F.col("end_time") == F.date_sub(d, 1)
    redone = history.where(F.col("start_time") >= d).select("order_id").distinct().withColumn("_redone", F.lit(True))
    kept = (history.where(F.col("start_time") < d)
            .join(redone, "order_id", "left")
            .select(*ORDER_COLUMNS, "start_time",
                    F.when(F.col("_redone") & closed_by_day, open_end()).otherwise(F.col("end_time")).alias("end_time")))
    changed = changes.select("order_id").distinct().withColumn("_changed", F.lit(True))
    is_open = F.col("end_time") == open_end()
    closed = (kept.join(changed, "order_id", "left")
              .select(*ORDER_COLUMNS, "start_time",
                      F.when(F.col("_changed") & is_open, F.date_sub(d, 1)).otherwise(F.col("end_time")).alias("end_time")))
    opened = changes.select(*ORDER_COLUMNS, d.alias("start_time"), open_end().alias("end_time"))
    return closed.unionByName(opened)


def history_current(history: DataFrame) -> DataFrame:
    return history.where(F.col("end_time") == open_end())


def history_as_of(history: DataFrame, day: str | _dt.date | Column) -> DataFrame:
    d = _as_date(day)
    return history.where((F.col("start_time") <= d) & (d <= F.col("end_time")))


def history_trail(history: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Every version of each order, numbered in start order (optionally only the given orders)."""
    h = history if not keys else history.where(F.col("order_id").isin(*keys))
    w = Window.partitionBy("order_id").orderBy("start_time")
    return h.select("order_id", F.row_number().over(w).alias("version_no"), "order_status", "pay_id",
                    "update_time", "start_time", "end_time")


def history_recent(history: DataFrame, day: str | _dt.date | Column, months: int = 3) -> DataFrame:
    """Versions still valid within the ``months`` before ``day`` (ending on or after its start)."""
    return history.where(F.col("end_time") >= F.add_months(_as_date(day), -months))


def latest_change_day(changes: DataFrame) -> Column:
    """The latest change day, as a scalar subquery (computed once, no join)."""
    return changes.agg(F.max("day")).scalar()


def status_changelog(orders: DataFrame) -> DataFrame:
    """Keyed changelog: per order, in update order, an add for the first row, then for each later
    row a retraction of the previous row and an add of itself.

    Rows of one order are numbered in ``(update_time, order_status, pay_id)`` order, NULLs first;
    an order's rows are few, so each window is small.
    """
    w = Window.partitionBy("order_id").orderBy(
        F.asc_nulls_first("update_time"), F.asc_nulls_first("order_status"), F.asc_nulls_first("pay_id"))
    row = F.struct("order_status", "pay_id", "update_time")
    numbered = (orders.where(F.col("order_id").isNotNull())
                .select("order_id", row.alias("cur"), F.lag(row).over(w).alias("prev"),
                        F.row_number().over(w).alias("k")))
    k = F.col("k")
    add = F.struct((2 * k - 1).cast("int").alias("seq"), F.lit(True).alias("is_add"), F.col("cur").alias("r"))
    retract = F.struct((2 * k - 2).cast("int").alias("seq"), F.lit(False).alias("is_add"), F.col("prev").alias("r"))
    records = F.when(k == 1, F.array(add)).otherwise(F.array(retract, add))
    return (numbered.select("order_id", F.explode(records).alias("e"))
            .select("order_id", "e.seq", "e.is_add", "e.r.order_status", "e.r.pay_id", "e.r.update_time"))


def current_state_upsert(target: DataFrame | None, changes: DataFrame) -> DataFrame:
    """The serving table after upserting ``changes`` by ``order_id``: per key, the latest version
    (greatest ``update_time``, then ``order_status``, then ``pay_id``, NULL lowest) among the
    stored row and the changes. Applying the same changes again gives the same table."""
    rows = changes.select(*ORDER_COLUMNS)
    if target is not None:
        rows = target.select(*ORDER_COLUMNS).unionByName(rows)
    return latest_order_versions(rows)


def dated_changes(orders: DataFrame) -> DataFrame:
    """One change per order and UTC day of its ``update_time``: what the order was at that day's end.

    The columns are those of a stored history without ``end_time``. Rows equal in ``update_time`` are ranked
    by status, payment (NULL lowest), money, order date, buyer and type.
    """
    ranked = ["update_time", "order_status", "pay_id", "order_money", "order_date", "user_id", "order_type"]
    best = F.max(F.struct(*ranked)).alias("v")
    daily = (orders.where(F.col("order_id").isNotNull())
             .groupBy("order_id", F.to_date("update_time").alias("start_time")).agg(best))
    return daily.select("order_id", *[F.col(f"v.{c}").alias(c) for c in ORDER_COLUMNS if c != "order_id"], "start_time")


def with_late_changes(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Stored versions with ``dated_changes`` put in where they belong, however late they come.

    Only orders with a change are looked at again: a version that a change falls into is cut short, and the
    change lasts until the order's next one. A change of a day that has a version already replaces it if it
    ranks higher. All other orders' versions are taken over as stored.
    """
    changed = changes.select("order_id").distinct()
    versions = history.join(changed, "order_id", "left_semi").select(*ORDER_COLUMNS, "start_time").unionByName(changes)
    next_start = F.lead("start_time").over(Window.partitionBy("order_id").orderBy("start_time"))
    cut = dated_changes(versions).select(*ORDER_COLUMNS, "start_time", F.coalesce(F.date_sub(next_start, 1), open_end()).alias("end_time"))
    return history.join(changed, "order_id", "left_anti").select(*HISTORY_COLUMNS).unionByName(cut)
