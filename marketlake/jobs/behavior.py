"""User-behaviour jobs over the raw ``action_log`` table."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.columns import lenient_json_fields
from marketlake.jobs import staged, stored
from marketlake.operators.text import salted_count
from marketlake.plans import behavior as b
from marketlake.session import fresh_dir
from marketlake.sources.files import read_source, replace_days, store


def _log(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "action_log")


def _activity(spark: SparkSession, source_dir: str) -> DataFrame:
    return b.device_activity(b.unique_actions(_log(spark, source_dir), [], b.LAUNCH))


def _stored_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Device activity stored once, for reports that read it in several branches (a calendar
    and counts, or churn days and their bounds)."""
    return staged(spark, _activity(spark, source_dir), "device_activity_stage")


def _crash_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return b.crash_summary(b.clean_crashes(_log(spark, source_dir)))


# ---------------------------------------------------------------- detail tables

def clean_launches(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Launch detail table, partitioned by day."""
    return stored(spark, b.clean_launches(_log(spark, source_dir)), "clean_launches", out)


def clean_clicks(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Goods-click detail table, partitioned by day."""
    return stored(spark, b.clean_clicks(_log(spark, source_dir)), "clean_clicks", out)


def clean_item_views(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Item-page detail table, partitioned by day."""
    return stored(spark, b.clean_item_views(_log(spark, source_dir)), "clean_item_views", out)


def clean_list_views(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """List-page detail table, partitioned by day."""
    return stored(spark, b.clean_list_views(_log(spark, source_dir)), "clean_list_views", out)


def clean_crashes(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Crash detail table, partitioned by day."""
    return stored(spark, b.clean_crashes(_log(spark, source_dir)), "clean_crashes", out)


# ---------------------------------------------------------------- summaries and reports

def device_activity(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Launches per device and day, the shared summary."""
    return stored(spark, _activity(spark, source_dir), "device_activity", out)


def new_devices(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Each device on its first launch day."""
    return stored(spark, b.new_devices(_activity(spark, source_dir)), "new_devices", out)


def daily_new_users(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    return stored(spark, b.daily_new_users(_stored_activity(spark, source_dir)), "daily_new_users", out)


def new_user_growth(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    return stored(spark, b.new_user_growth(_stored_activity(spark, source_dir)), "new_user_growth", out)


def daily_active_users(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    return stored(spark, b.daily_active_users(_stored_activity(spark, source_dir)), "daily_active_users", out)


def active_user_growth(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    return stored(spark, b.active_user_growth(_stored_activity(spark, source_dir)), "active_user_growth", out)


def weekly_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return b.period_active_users(_activity(spark, source_dir), "week")


def monthly_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return b.period_active_users(_activity(spark, source_dir), "month")


def churned_devices(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    return stored(spark, b.churned_devices(_stored_activity(spark, source_dir)), "churned_devices", out)


def daily_churn(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    return stored(spark, b.daily_churn(_stored_activity(spark, source_dir)), "daily_churn", out)


def launch_totals(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    return stored(spark, b.launch_totals(_activity(spark, source_dir)), "launch_totals", out)


def launch_frequency(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    return stored(spark, b.launch_frequency(_activity(spark, source_dir)), "launch_frequency", out)


def platform_distribution(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    launches = b.clean_launches(_log(spark, source_dir))
    return stored(spark, b.platform_distribution(launches), "platform_distribution", out)


def android_version_distribution(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    launches = b.clean_launches(_log(spark, source_dir))
    return stored(spark, b.android_version_distribution(launches), "android_version_distribution", out)


def ios_version_distribution(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    launches = b.clean_launches(_log(spark, source_dir))
    return stored(spark, b.ios_version_distribution(launches), "ios_version_distribution", out)


def brand_distribution(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    launches = b.clean_launches(_log(spark, source_dir))
    return stored(spark, b.brand_distribution(launches), "brand_distribution", out)


def model_distribution(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    launches = b.clean_launches(_log(spark, source_dir))
    return stored(spark, b.model_distribution(launches), "model_distribution", out)


def network_distribution(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    launches = b.clean_launches(_log(spark, source_dir))
    return stored(spark, b.network_distribution(launches), "network_distribution", out)


def all_time_distributions(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Unpartitioned report, rebuilt whole on every run."""
    launches = b.clean_launches(_log(spark, source_dir))
    return stored(spark, b.all_time_distributions(launches), "all_time_distributions", out, partition_by=())


def platform_daily_grid(spark: SparkSession, source_dir: str) -> DataFrame:
    launches = staged(spark, b.clean_launches(_log(spark, source_dir)).select("dt", "platform"), "launch_stage")
    return b.platform_daily_grid(launches)


def hourly_launches_local(spark: SparkSession, source_dir: str, offset: str = "+08:00") -> DataFrame:
    return b.hourly_launches_local(b.clean_launches(_log(spark, source_dir)), offset)


def crash_summary(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    return stored(spark, _crash_summary(spark, source_dir), "crash_summary", out)


def crashes_by_platform(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    return stored(spark, b.crashes_by_platform(_crash_summary(spark, source_dir)), "crashes_by_platform", out)


def android_crashes_by_version(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    report = b.android_crashes_by_version(_crash_summary(spark, source_dir))
    return stored(spark, report, "android_crashes_by_version", out)


def ios_crashes_by_version(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    report = b.ios_crashes_by_version(_crash_summary(spark, source_dir))
    return stored(spark, report, "ios_crashes_by_version", out)


def lines_per_device(spark: SparkSession, source_dir: str) -> DataFrame:
    return b.lines_per_device(_log(spark, source_dir))


def salted_lines_per_device(spark: SparkSession, source_dir: str, salts: int = 16) -> DataFrame:
    """Raw lines per device counted in two phases over deterministic salts (equals
    ``lines_per_device``); for aggregates that cannot combine map-side, the same salting spreads
    a hot device over ``salts`` tasks."""
    log = _log(spark, source_dir)
    xaid = lenient_json_fields("log", [("xaid", "xaid", "string")])[0]
    return salted_count(log, xaid, salts, "lines").withColumnRenamed("key", "xaid")


def device_action_lists(spark: SparkSession, source_dir: str) -> DataFrame:
    return b.device_action_lists(_log(spark, source_dir))


def new_device_retention(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    retention = b.new_device_retention(_stored_activity(spark, source_dir))
    return stored(spark, retention, "new_device_retention", out, partition_by=())


def device_sessions(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Visits of each device, separated by half an hour without any action."""
    fields = [("acttime", "acttime", "bigint"), ("goods_id", "goods_id", "bigint")]
    actions = staged(spark, b.unique_actions(_log(spark, source_dir), fields), "timed_actions", partition_by=())
    return stored(spark, b.device_sessions(actions), "device_sessions", out, partition_by=())


def rolling_active_users(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Distinct devices of the last 7 and 28 days, for every day."""
    return stored(spark, b.rolling_active_users(_stored_activity(spark, source_dir)), "rolling_active_users", out)


def app_stability_report(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Crashes and crash-free devices at six levels, from all days to a build on a day."""
    fields = [("platform", "platform", "tinyint"), ("vercode", "vercode", "string")]
    actions = b.unique_actions(_log(spark, source_dir), fields, b.LAUNCH, b.CRASH)
    return stored(spark, b.app_stability_report(actions), "app_stability_report", out, partition_by=())


def load_activity_day(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Load the launches of the log's latest day into the stored tables and tell its new devices.

    ``out`` holds ``device_activity`` and ``new_devices`` by day. Of the log, only the loaded day is
    cleaned; its devices are compared with the stored ones of earlier days. Without ``out`` a fresh
    folder first gets those days. Loading a day again replaces it.
    """
    log = _log(spark, source_dir)
    device = lenient_json_fields("log", [("xaid", "xaid", "string")])[0]
    key = log.where((F.col("act") == str(b.LAUNCH)) & b.has_device(device)).agg(F.max("dt")).first()[0]
    if key is None:
        raise ValueError("the log has no launch to load")
    day = _dt.datetime.strptime(key, "%Y%m%d").date()
    activity_of = lambda lines: b.device_activity(b.unique_actions(lines, [], b.LAUNCH))
    if out is None:
        out = fresh_dir(spark, "activity_history")
        earlier = store(activity_of(log.where(F.col("dt") < key)), f"{out}/device_activity", ["dt"])
        store(b.new_devices(earlier), f"{out}/new_devices", ["dt"])
    activity = replace_days(activity_of(log.where(F.col("dt") == key)), f"{out}/device_activity", [day])
    activity = activity.where(F.col("dt") == day)
    devices = spark.createDataFrame([], activity.select("dt", "xaid").schema)
    known = store(devices, f"{out}/new_devices", ["dt"], mode="append").where(F.col("dt") < day)  # adds a missing folder
    new = replace_days(b.newly_seen(activity, known), f"{out}/new_devices", [day]).where(F.col("dt") == day)
    marked = activity.join(new.select("xaid", F.lit(True).alias("found")), "xaid", "left")
    return marked.select("xaid", "times", F.coalesce("found", F.lit(False)).alias("is_new"))
