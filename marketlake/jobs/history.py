"""Type-2 order history jobs over the daily order change extracts."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.jobs import stored
from marketlake.plans import history as h
from marketlake.session import fresh_dir
from marketlake.sources.files import read_source, store

# The day the as-of report looks at.
AS_OF_DAY = _dt.date(2026, 3, 20)
# Successive order ids whose history is stored together.
SLOT_ORDERS = 1_000_000
HISTORY_SCHEMA = ("order_id bigint, order_date timestamp_ntz, user_id bigint, order_money decimal(18,2), order_type int, "
                  "order_status int, pay_id bigint, update_time timestamp_ntz, start_time date, end_time date, slot bigint")


def _changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return h.daily_changes(read_source(spark, source_dir, "user_order"))


def _history(spark: SparkSession, source_dir: str) -> DataFrame:
    return h.history_build(_changes(spark, source_dir))


def order_history_build(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Full history from all daily changes, stored as one table."""
    return stored(spark, _history(spark, source_dir), "order_history", out, partition_by=())


def order_history_merge(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Merge the latest change day into the history of all earlier days; stored to a new folder."""
    changes = _changes(spark, source_dir)
    latest = h.latest_change_day(changes)
    prior = h.history_build(changes.where(F.col("day") < latest))
    merged = h.history_merge(prior, changes.where(F.col("day") == latest), latest)
    return stored(spark, merged, "order_history_merge", out, partition_by=())


def order_history_current(spark: SparkSession, source_dir: str) -> DataFrame:
    return h.history_current(_history(spark, source_dir))


def order_history_as_of(spark: SparkSession, source_dir: str, day: _dt.date = AS_OF_DAY) -> DataFrame:
    return h.history_as_of(_history(spark, source_dir), day)


def order_history_trail(spark: SparkSession, source_dir: str) -> DataFrame:
    return h.history_trail(_history(spark, source_dir))


def order_history_recent(spark: SparkSession, source_dir: str, months: int = 3) -> DataFrame:
    changes = _changes(spark, source_dir)
    return h.history_recent(h.history_build(changes), h.latest_change_day(changes), months)


def order_status_changelog(spark: SparkSession, source_dir: str) -> DataFrame:
    return h.status_changelog(read_source(spark, source_dir, "user_order"))


def orders_current_upsert(spark: SparkSession, source_dir: str, out: str | None = None,
                          target: str | None = None) -> DataFrame:
    """Upsert every order change into the serving table of latest order states (stored).

    ``target`` is the folder of the table as stored before: its orders stay unless a change is newer.
    The result goes to another folder, ``out``, so a failed run leaves the old table whole.
    """
    before = spark.read.parquet(target) if target else None
    table = h.current_state_upsert(before, read_source(spark, source_dir, "user_order"))
    return stored(spark, table, "orders_current", out, partition_by=())


def new_order_history(spark: SparkSession, path: str) -> DataFrame:
    """An empty stored history."""
    return store(spark.createDataFrame([], HISTORY_SCHEMA), path, ["slot"])


def load_order_changes(extract: DataFrame, path: str, slot_orders: int = SLOT_ORDERS) -> DataFrame:
    """Load one extract of ``user_order`` into the history stored under ``path`` and return the history.

    Files lie in folders of ``slot_orders`` successive order ids. Only the folders of changed orders are read
    and written again; changes mostly concern recent orders, so most of a long history stays as it is.
    Extracts may come in any order, and loading one twice changes nothing.
    """
    spark, slot = extract.sparkSession, F.expr(f"order_id div {slot_orders}").alias("slot")
    # Stored once, as the slots, both joins with the history and the new versions all read the changes.
    changes = store(h.dated_changes(extract), fresh_dir(spark, "order_changes"))
    slots = [row.slot for row in changes.select(slot).distinct().collect()]
    table = spark.read.schema(HISTORY_SCHEMA).parquet(path)
    merged = h.with_late_changes(table.where(F.col("slot").isin(slots)), changes)
    return store(merged.select("*", slot), path, ["slot"], dynamic=True).drop("slot")


def order_history_late_changes(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Load every extract in turn; each change counts from the day it happened, not the day it was loaded."""
    out, orders = out or fresh_dir(spark, "order_history_late_changes"), read_source(spark, source_dir, "user_order")
    new_order_history(spark, out)
    for day, in sorted(orders.select("dt").distinct().collect()):
        history = load_order_changes(orders.where(F.col("dt") == day), out)
    return history
