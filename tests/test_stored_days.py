"""Loading one day leaves the other stored days right."""

from __future__ import annotations

import datetime as dt
import os

from marketlake.jobs import behavior, sinks
from marketlake.jobs.refresh import refresh_reports
from marketlake.sources.files import read_source
from tests import compare

FIRST, MIDDLE, LAST = (dt.date(2026, 3, day) for day in (2, 3, 4))


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_an_increment_keeps_earlier_days(spark, tmp_out):
    items = read_source(spark, compare.data_dir("sf0.001"), "order_item")
    out = os.path.join(tmp_out, "stored")
    for name, rows in {"a": items.where("create_time < '2026-03-05'"), "b": items.where("create_time >= '2026-03-05'")}.items():
        rows.write.parquet(os.path.join(tmp_out, name, "order_item.parquet"))
        stored = sinks.import_order_increment(spark, os.path.join(tmp_out, name), out)
    assert rows_of(stored.drop("load_dt")) == rows_of(items.drop("dt"))


def test_first_load_into_an_empty_folder(spark, tmp_out):
    loaded = behavior.load_activity_day(spark, compare.data_dir("sf0.001"), os.path.join(tmp_out, "new"))
    assert loaded.count() and loaded.where("NOT is_new").isEmpty()


def test_a_day_refreshed_late_corrects_the_days_after_it(spark, tmp_out):
    source, early, late, whole = compare.data_dir("sf0.001"), *(os.path.join(tmp_out, n) for n in ("early", "late", "whole"))
    for name in ("action_log", "user_order", "order_item", "goods_info", "category_code"):
        rows = read_source(spark, source, name)
        (rows.where("dt <> '20260303'") if name == "action_log" else rows).write.parquet(f"{early}/{name}.parquet")
    refresh_reports(spark, early, late, FIRST, LAST)
    refresh_reports(spark, source, late, MIDDLE, MIDDLE)
    refresh_reports(spark, source, whole, FIRST, LAST)
    for table in ("new_devices", "new_user_growth", "active_user_growth", "device_activity"):
        right = spark.read.parquet(os.path.join(whole, table))
        assert rows_of(spark.read.schema(right.schema).parquet(os.path.join(late, table))) == rows_of(right), table
