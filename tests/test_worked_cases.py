"""Worked examples with expected rows written by hand: streams over tables of several files, late posts,
gifts with odd gold texts, orders paid under another date, upserts into a stored table, escaped lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from marketlake.functions.columns import strict_int
from marketlake.jobs import commerce, history, ingest, sinks, streams
from marketlake.plans import behavior
from marketlake.plans import commerce as plans
from marketlake.sources.text_lines import read_lines_as, write_lines
from marketlake.streaming.landing import land_actions
from marketlake.streaming.sources import stream_files


def test_streams_read_every_part_of_a_table(spark, sf001, tmp_out):
    for name in ("action_log", "gift_record", "beacon_posts"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(f"{tmp_out}/{name}.parquet")
    assert streams.mirror_crash_stream(spark, tmp_out).count() == streams.mirror_crash_stream(spark, sf001).count() > 0
    assert streams.large_gift_stream(spark, tmp_out).count() == streams.large_gift_stream(spark, sf001).count() > 0
    assert ingest.land_app_actions(spark, tmp_out).count() == ingest.flatten_posts(spark, sf001).count() > 0


def test_posts_of_any_age_land_once(spark, tmp_out):
    schema = "post_id bigint, received_at timestamp_ntz, body string"
    body = '{"xaid":"d","data":[{"act":1,"acttime":1772409600000}]}'  # made up for the test
    for n, (post, day) in enumerate([(1, 1), (9, 9), (2, 2), (9, 9), (3, 3)]):
        rows = spark.createDataFrame([(post, dt.datetime(2026, 3, day), body)], schema)
        rows.coalesce(1).write.mode("append").parquet(f"{tmp_out}/posts")
        posts = stream_files(spark, f"{tmp_out}/posts", "parquet", schema)
        land_actions(posts, f"{tmp_out}/lines", f"{tmp_out}/checkpoint").awaitTermination()
    landed = spark.read.parquet(f"{tmp_out}/lines").select("post_id").collect()
    assert sorted(r.post_id for r in landed) == [1, 2, 3, 9]


def test_gold_is_a_decimal_integer_to_its_end(spark):
    rows = spark.createDataFrame([("5",), ("5\n",), (" 5",), ("-7",), ("",), (None,)], "gold string")
    assert [r[0] for r in rows.select(strict_int("gold")).collect()] == [5, None, None, -7, None, None]


def test_lines_keep_tabs_and_line_ends(spark, tmp_out):
    rows = spark.createDataFrame([("a\tb", 1), ("c\nd\r", 2), ("\\N", 3), ("\\t\\\\n", 4), (None, 5)], "v string, n int")
    write_lines(rows, tmp_out)
    assert spark.read.text(tmp_out).count() == 5
    assert sorted(map(tuple, read_lines_as(spark, tmp_out, rows.schema).collect()), key=lambda r: r[1]) == [
        ("a\tb", 1), ("c\nd\r", 2), ("\\N", 3), ("\\t\\\\n", 4), (None, 5)]


def test_funnel_counts_orders_paid_under_another_date(spark):
    launches = spark.createDataFrame([("d", dt.date(2026, 3, 2))], "xaid string, dt date")
    views = spark.createDataFrame([(7, dt.date(2026, 3, 2))], "goods_id bigint, dt date")
    orders = spark.createDataFrame(
        [(1, dt.datetime(2026, 3, 2, 9), 0, dt.datetime(2026, 3, 2, 9)),
         (1, dt.datetime(2026, 3, 1, 9), 1, dt.datetime(2026, 3, 2, 10))],
        "order_id bigint, order_date timestamp_ntz, order_status int, update_time timestamp_ntz")
    row = plans.conversion_funnel(launches, views, orders).first()
    assert (row.order_num, row.pay_num) == (1, 1)


def test_upsert_keeps_the_stored_orders(spark, sf001, tmp_out):
    orders = spark.read.parquet(f"{sf001}/user_order.parquet").where("order_id is not null")
    for part in (0, 1):
        orders.where(F.col("order_id") % 2 == part).write.parquet(f"{tmp_out}/{part}/user_order.parquet")
    history.orders_current_upsert(spark, f"{tmp_out}/0", out=f"{tmp_out}/first")
    both = history.orders_current_upsert(spark, f"{tmp_out}/1", out=f"{tmp_out}/second", target=f"{tmp_out}/first")
    assert both.count() == orders.select("order_id").distinct().count()


def test_deliveries_extracted_twice_count_once(spark, tmp_out):
    at = dt.datetime(2026, 3, 2, 23)
    rows = [(1, 5, 9, 2.5, at, "20260302"), (1, 5, 9, 2.5, at, "20260303"), (2, 5, 9, 0.0, at, "20260303"),
            (None, 5, 9, 1.0, at, "20260302")]
    schema = "order_id long, addr_id long, user_id long, carriage_money double, create_time timestamp_ntz, dt string"
    frame = spark.createDataFrame(rows, schema).withColumn("carriage_money", F.col("carriage_money").cast("decimal(18,2)"))
    frame.write.parquet(f"{tmp_out}/order_delivery.parquet")
    row, = commerce.order_delivery_daily(spark, tmp_out).collect()
    assert (row.dt, row.addr_id, row.deliveries, float(row.carriage_money)) == (dt.date(2026, 3, 2), 5, 2, 2.5)


def test_devices_that_stay_away_and_come_back(spark):
    day = lambda n: dt.date(2026, 3, n)
    activity = spark.createDataFrame([("a", day(1)), ("a", day(3)), ("b", day(1)), ("c", day(2))], "xaid string, dt date")
    rows = behavior.new_device_retention(activity).orderBy("first_day", "day_number").collect()
    assert [tuple(r)[1:] for r in rows] == [(0, 2, 2, 1.0), (1, 2, 0, 0.0), (2, 2, 1, 0.5), (0, 1, 1, 1.0), (1, 1, 0, 0.0)]


def test_a_day_without_changes_any_more_is_emptied(spark, tmp_out):
    schema = "order_id bigint, order_date timestamp_ntz, update_time timestamp_ntz, dt string"
    day = lambda n: dt.datetime(2026, 3, n, 12)
    for n, days in enumerate([(3, 4, 5), (4,)]):
        rows = [(d, day(d), day(d), "x") for d in days]
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_out}/{n}/user_order.parquet")
    load = lambda n, last: sinks.import_order_changes(spark, f"{tmp_out}/{n}", f"{tmp_out}/changes",
                                                      (dt.date(2026, 3, 3), dt.date(2026, 3, last)))
    assert sorted(r.order_id for r in load(0, 5).collect()) == [3, 4, 5]
    assert sorted(r.order_id for r in load(1, 4).collect()) == [4, 5]  # the 5th was not loaded again
