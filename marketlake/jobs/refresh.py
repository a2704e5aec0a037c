"""Refresh every stored table of the warehouse for a range of days in one run.

Order of work, each step reading what the previous one stored:

1. detail tables of the five action types, from raw lines of the days in range, de-duplicated
   and parsed once for all types; order facts, the wide order-line table and the sales reports;
2. the device activity summary, device distributions and the crash summary, from the stored details;
3. reports that look back (new devices, growth, churn) from the stored activity of all days, so a
   range run equals running the days one by one. New devices are found by comparing the days in
   range with the stored new devices of earlier days.

Every table but ``all_time_distributions`` is partitioned by day. Exactly the days in range are
replaced, and one without rows any more is emptied, so rerunning a range is idempotent. Independent
writes run as concurrent Spark jobs. The job returns one row per (table, day) with the rows stored.
"""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.columns import day_from_key
from marketlake.plans import behavior as b
from marketlake.plans import commerce as c
from marketlake.session import fresh_dir
from marketlake.sources.files import load_stored, read_source, replace_days, store

DETAIL = {"clean_launches": b.LAUNCH, "clean_clicks": b.CLICK, "clean_item_views": b.ITEM_VIEW,
          "clean_list_views": b.LIST_VIEW, "clean_crashes": b.CRASH}


def _bounds(log: DataFrame, orders: DataFrame, items: DataFrame) -> tuple[_dt.date, _dt.date]:
    """The first and the last day that any source has rows of."""
    days = [df.select(day_from_key("dt").alias("dt")) for df in (log, orders, items)]
    days.append(orders.select(F.to_date("order_date").alias("dt")))
    return tuple(reduce(DataFrame.unionAll, days).agg(F.min("dt"), F.max("dt")).first())


def refresh_reports(spark: SparkSession, source_dir: str, out: str | None = None,
                    start: _dt.date | None = None, end: _dt.date | None = None,
                    parallel_writes: int = 4) -> DataFrame:
    """Refresh every stored table for days ``[start, end]`` (default: all days of the sources).

    The writes of a wave are independent Spark jobs and are submitted ``parallel_writes`` at a time, so
    small report jobs share the executors instead of queueing one after another.
    """
    out = out or fresh_dir(spark, "warehouse")
    log, orders, items, goods, categories = [
        read_source(spark, source_dir, name)
        for name in ("action_log", "user_order", "order_item", "goods_info", "category_code")]
    if start is None or end is None:
        first, last = _bounds(log, orders, items)
        start, end = start or first, end or last
    days = [start + _dt.timedelta(n) for n in range((end - start).days + 1)]
    in_range = lambda df: df.where(F.col("dt").between(start.strftime("%Y%m%d"), end.strftime("%Y%m%d")))
    written: dict[str, DataFrame] = {}

    def wave(tables: dict[str, DataFrame], days: list[_dt.date] = days) -> None:
        with ThreadPoolExecutor(max_workers=max(1, parallel_writes)) as pool:
            put = lambda item: (item[0], replace_days(item[1], f"{out}/{item[0]}", days))
            written.update(pool.map(put, tables.items()))

    cleaned, folder = b.clean_all_actions(in_range(log)), fresh_dir(spark, "actions")
    cleaned.write.partitionBy("_act").parquet(folder)  # each detail table then reads its own type only
    cleaned = load_stored(spark, folder, cleaned.schema)
    sold = c.goods_sold(in_range(items), goods, categories)
    wave({**{name: b.detail_of(cleaned, act) for name, act in DETAIL.items()},
          "order_item": c.clean_order_items(in_range(items)),
          "user_order": c.clean_orders(in_range(orders)),
          "order_goods_wide": c.order_goods_wide(in_range(items), goods, categories),
          "goods_sales": c.goods_sales(sold),
          "top_categories": c.top_categories(sold),
          "daily_gmv": c.daily_gmv(orders)})

    launches = written["clean_launches"]
    wave({"device_activity": b.device_activity(launches),
          "platform_distribution": b.platform_distribution(launches),
          "android_version_distribution": b.android_version_distribution(launches),
          "ios_version_distribution": b.ios_version_distribution(launches),
          "brand_distribution": b.brand_distribution(launches),
          "model_distribution": b.model_distribution(launches),
          "network_distribution": b.network_distribution(launches),
          "crash_summary": b.crash_summary(written["clean_crashes"]),
          "conversion_funnel": c.conversion_funnel(launches, written["clean_item_views"], orders)})

    activity, crashes = written["device_activity"], written["crash_summary"]
    devices = spark.createDataFrame([], activity.select("dt", "xaid").schema)
    known = store(devices, f"{out}/new_devices", ["dt"], mode="append")  # adds nothing but a missing folder
    # These compare days, so a change shows in stored later days too: a device may have been new earlier.
    last = activity.agg(F.max("dt")).first()[0] or end
    following = [start + _dt.timedelta(n) for n in range((max(end, last) - start).days + 1)]
    wave({"new_devices": b.newly_seen(activity.where(F.col("dt") >= start), known.where(F.col("dt") < start)),
          "active_user_growth": b.active_user_growth(activity),
          "churned_devices": b.churned_devices(activity),
          "daily_churn": b.daily_churn(activity)}, following)
    wave({"launch_totals": b.launch_totals(activity),
          "launch_frequency": b.launch_frequency(activity),
          "crashes_by_platform": b.crashes_by_platform(crashes),
          "android_crashes_by_version": b.android_crashes_by_version(crashes),
          "ios_crashes_by_version": b.ios_crashes_by_version(crashes)})
    wave({"new_user_growth": b.new_user_growth(activity, written["new_devices"])}, following)

    totals = store(b.all_time_distributions(launches), f"{out}/all_time_distributions")
    written["all_time_distributions"] = totals.withColumn("dt", F.lit(None).cast("date"))
    return reduce(DataFrame.unionByName, [
        df.where(F.col("dt").isNull() | F.col("dt").between(start, end)).groupBy("dt").agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("table"), "dt", "rows") for name, df in written.items()])


def refresh_days(spark: SparkSession, source_dir: str, out: str, days: list[_dt.date]) -> None:
    """Refresh day by day (for catching up a backlog one day at a time)."""
    for day in days:
        refresh_reports(spark, source_dir, out, day, day)
