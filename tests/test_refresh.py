"""A refresh of a range of days equals refreshing them one by one, and a rerun equals a fresh build."""

from __future__ import annotations

import datetime as dt
import os

from marketlake.jobs.refresh import refresh_days, refresh_reports

DAYS = [dt.date(2026, 3, 2), dt.date(2026, 3, 3), dt.date(2026, 3, 4)]


def test_range_run_equals_daily_runs(spark, tmp_out):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    ranged, daily = os.path.join(tmp_out, "ranged"), os.path.join(tmp_out, "daily")
    summary = refresh_reports(spark, source, ranged, DAYS[0], DAYS[-1]).collect()
    refresh_days(spark, source, daily, DAYS)
    tables = sorted({row.table for row in summary})
    assert len(tables) == 28  # within these three days no device churned and no ios app crashed
    for table in tables:
        a = spark.read.parquet(os.path.join(ranged, table))
        b = spark.read.parquet(os.path.join(daily, table)).select(*a.columns)
        assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str), table


def test_rerun_after_rows_left_the_source_equals_a_fresh_build(spark, tmp_out):
    source, less = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), os.path.join(tmp_out, "less")
    for name in ("action_log", "user_order", "order_item", "goods_info", "category_code"):
        rows = spark.read.parquet(f"{source}/{name}.parquet")
        if name == "action_log":
            rows = rows.where("dt <> '20260303' and act <> '2'")
        elif "dt" in rows.columns:
            rows = rows.where("dt <> '20260304'")
        rows.write.parquet(f"{less}/{name}.parquet")
    again, fresh = os.path.join(tmp_out, "again"), os.path.join(tmp_out, "fresh")
    refresh_reports(spark, source, again, DAYS[0], DAYS[-1])
    rerun = refresh_reports(spark, less, again, DAYS[0], DAYS[-1]).collect()
    built = refresh_reports(spark, less, fresh, DAYS[0], DAYS[-1]).collect()
    assert sorted(map(tuple, rerun), key=str) == sorted(map(tuple, built), key=str)
    assert not any(row.table == "clean_clicks" for row in rerun)
    for table in sorted({row.table for row in built}):
        b = spark.read.parquet(os.path.join(fresh, table))
        a = spark.read.schema(b.schema).parquet(os.path.join(again, table))
        assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str), table
