"""Jobs whose point is where the data goes: imports into day partitions, catalog registration,
day reruns, key-value publishing and delimited exports. Each returns what its target then holds."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.jobs import staged, stored
from marketlake.plans import behavior as b
from marketlake.plans import commerce as c
from marketlake.session import fresh_dir
from marketlake.sources import extracts, keyvalue, warehouse
from marketlake.sources.files import read_source, replace_days, store, write_delimited

SNAPSHOT_DAY = _dt.date(2026, 4, 5)
CHANGE_DAYS = (_dt.date(2026, 3, 2), _dt.date(2026, 4, 5))


def _table_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def import_user_snapshot(spark: SparkSession, source_dir: str, out: str | None = None,
                         day: _dt.date = SNAPSHOT_DAY, table: str | None = None) -> DataFrame:
    """Copy the user source into the ``day`` partition with masked phones; loading the day again
    replaces it. Returns the table."""
    users = read_source(spark, source_dir, "shop_user")
    rows = extracts.snapshot_rows(users, day)
    out = out or fresh_dir(spark, "user_snapshot")
    table = table or _table_name("user_snapshot")
    cols = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields)
    warehouse.create_external_table(spark, table, cols, out, partition_by=["dt"])
    warehouse.overwrite_partitions(rows, table, days=[day])
    return spark.table(table).select(*rows.columns)


def import_order_increment(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Load the source's order lines into ``load_dt`` partitions by creation day.

    Each day that the source has lines of is replaced, and all other stored days stay. Returns the stored table.
    """
    items = read_source(spark, source_dir, "order_item").drop("dt")
    rows = extracts.increment_rows(items, "create_time")
    out = out or fresh_dir(spark, "order_increment")
    return store(rows, out, partition_by=["load_dt"], dynamic=True)


def import_order_changes(spark: SparkSession, source_dir: str, out: str | None = None,
                         days: tuple[_dt.date, _dt.date] = CHANGE_DAYS) -> DataFrame:
    """Load order rows created or updated on each day of ``days`` into ``load_dt`` partitions.

    A rerun replaces just those days; one without rows any more is emptied. Returns the stored table.
    """
    orders = read_source(spark, source_dir, "user_order").drop("dt")
    rows = extracts.change_rows(orders, "order_date", "update_time", start=days[0], end=days[1])
    loaded = [days[0] + _dt.timedelta(n) for n in range((days[1] - days[0]).days + 1)]
    return replace_days(rows, out or fresh_dir(spark, "order_changes"), loaded, "load_dt")


def gmv_csv_export(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Write daily GMV as CSV under overwrite, append, ignore and error modes, in that order; the
    error write must fail on the existing folder. Returns the folder read back."""
    gmv = c.daily_gmv(read_source(spark, source_dir, "user_order"))
    out = out or fresh_dir(spark, "gmv_csv")
    for mode in ("overwrite", "append", "ignore"):
        write_delimited(gmv, out, mode=mode)
    try:
        write_delimited(gmv, out, mode="error")
    except AnalysisException:
        pass
    else:
        raise RuntimeError("error mode wrote into an existing folder")
    return spark.read.schema("dt date, gmv decimal(38,2)").option("dateFormat", "yyyy-MM-dd").csv(out)


def daily_active_kv(spark: SparkSession, source_dir: str, out: str | None = None, factory=None) -> DataFrame:
    """Publish ``dau:<yyyyMMdd> -> count`` for every calendar day.

    The pairs are stored as a table that a rerun replaces, and sent to a key-value server if a client
    ``factory`` is given.
    """
    activity = staged(spark, b.device_activity(b.clean_launches(read_source(spark, source_dir, "action_log"))),
                      "device_activity_stage")
    dau = b.daily_active_users(activity)
    pairs = stored(spark, dau.select(F.concat(F.lit("dau:"), F.date_format("dt", "yyyyMMdd")).alias("key"),
                                     F.col("num").cast("string").alias("value")), "daily_active_kv", out, partition_by=())
    if factory:
        keyvalue.write_key_values(pairs, factory)
    return pairs


def push_gift_lists(spark: SparkSession, source_dir: str, out: str | None = None, factory=None) -> DataFrame:
    """Push each gift's giver onto the list ``gifts:<vid>``.

    One row per element is stored, so a list may have any length; the elements are also sent to a
    key-value server if a client ``factory`` is given.
    """
    gifts = read_source(spark, source_dir, "gift_record")
    items = stored(spark, gifts.where(F.col("vid").isNotNull() & F.col("uid").isNotNull()).select(
        F.concat(F.lit("gifts:"), F.col("vid")).alias("list_key"), F.col("uid").alias("value")),
        "gift_lists", out, partition_by=())
    if factory:
        keyvalue.push_to_lists(items, factory, "list_key", "value")
    return items


RAW_LOG_COLUMNS = "log string, arrived_at timestamp_ntz, agent_host string, dt string, act string"


def register_log_partitions(spark: SparkSession, source_dir: str, out: str | None = None,
                            table: str | None = None) -> DataFrame:
    """Land the raw log under ``dt=/act=`` folders, declare the raw table over them and attach every
    folder as a partition; a second registration changes nothing. Returns rows per partition."""
    log = read_source(spark, source_dir, "action_log")
    out = out or fresh_dir(spark, "raw_action_log")
    (log.select("log", "arrived_at", "agent_host", "dt", "act").hint("rebalance", "dt", "act")
     .write.mode("overwrite").partitionBy("dt", "act").parquet(out))
    table = table or _table_name("raw_action_log")
    parts = [({"dt": r.dt, "act": r.act}, f"{out}/dt={r.dt}/act={r.act}")
             for r in log.select("dt", "act").distinct().collect()]
    for _ in range(2):
        warehouse.create_external_table(spark, table, RAW_LOG_COLUMNS, out, partition_by=["dt", "act"])
        warehouse.add_partitions(spark, table, parts)
    rerun_day = max(spec["dt"] for spec, _ in parts)
    rerun_landed_day(spark, log, table, out, rerun_day, [(s, loc) for s, loc in parts if s["dt"] == rerun_day])
    return spark.table(table).groupBy("dt", "act").agg(F.count(F.lit(1)).alias("lines"))


def rerun_landed_day(spark: SparkSession, log: DataFrame, table: str, out: str, day: str,
                     parts: list[tuple[dict, str]]) -> None:
    """Reload one landed day: detach its partitions, replace its folders, attach them again."""
    for spec, _ in parts:
        warehouse.drop_partition(spark, table, spec)
    rows = (log.where(F.col("dt") == F.lit(day)).select("log", "arrived_at", "agent_host", "dt", "act")
            .hint("rebalance", "dt", "act"))
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("dt", "act").parquet(out))
    warehouse.add_partitions(spark, table, parts)


def rerun_days_overwrite(spark: SparkSession, source_dir: str, out: str | None = None,
                         table: str | None = None) -> DataFrame:
    """Store device activity from lines that arrived before the latest day began, then recompute
    every day that received later lines from all lines and overwrite exactly those days."""
    log = read_source(spark, source_dir, "action_log")
    cutoff = log.agg(F.to_timestamp_ntz(F.max("dt"), F.lit("yyyyMMdd"))).scalar()
    out = out or fresh_dir(spark, "device_activity_rerun")
    table = table or _table_name("device_activity")
    warehouse.create_external_table(spark, table, "xaid string, times bigint, dt date", out, partition_by=["dt"])
    first = b.device_activity(b.clean_launches(log.where(F.col("arrived_at") < cutoff)))
    first.select("xaid", "times", "dt").write.insertInto(table, overwrite=True)
    late_days = [r[0] for r in log.where(F.col("arrived_at") >= cutoff)
                 .select(F.to_date("dt", "yyyyMMdd").alias("d")).distinct().collect()]
    redone = b.device_activity(b.clean_launches(log)).where(F.col("dt").isin(*late_days))
    warehouse.overwrite_partitions(redone, table, days=late_days)
    return spark.table(table).select("dt", "xaid", "times")
