"""Relational operators, column functions and routing expressions on small rows built here."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from marketlake.functions import columns as c
from marketlake.plans import ingest
from marketlake.streaming import routing


def test_column_functions(spark):
    row = spark.createDataFrame([("13812345678", "20260301", 29, 200, "7,abc,2")],
                                "m string, d string, n int, den int, line string").select(
        c.mask_phone("m").alias("masked"), c.shift_day_key("d", 7).alias("week_later"),
        c.safe_ratio("n", "den", 2).alias("ratio"), c.safe_ratio(F.lit(1), F.lit(0)).alias("by_zero"),
        c.format_pairs(F.lit("u1"), F.lit("60")).alias("pair"),
        *c.split_fields("line", ",", [("a", "int"), ("b", "string"), ("c", "int"), ("d", "int")]),
        c.decode_codes(F.lit(7), {0: "unknown", 1: "WIFI"}).alias("label")).first()
    assert row.masked == "138****5678" and row.week_later == "20260308"
    assert row.ratio == 0.15 and row.by_zero is None and row.pair == "u1:60"
    assert (row.a, row.b, row.c, row.d) == (7, "abc", 2, None) and row.label is None


def test_lenient_json_fields(spark):
    # made-up action lines: a quoted number, an out-of-range tinyint, a truncated line
    lines = spark.createDataFrame([('{"uid":"12","platform":300,"brand":" X "}',), ('{"uid":1',)], "log string")
    fields = [("uid", "user_id", "bigint"), ("platform", "platform", "tinyint"), ("brand", "brand", "string")]
    got = [tuple(row) for row in c.with_json_fields(lines, "log", fields).collect()]
    assert got == [(12, None, " X "), (None, None, None)]


def test_log_rules(spark):
    df = spark.createDataFrame([("video_info", '{"act":1,"acttime":"1000"}', "2026-03-02 00:00:00"),
                                ("gift_record x", '{"act":2}', "2026-03-02 00:00:05")],
                               "type string, line string, arrived string").withColumn(
        "arrived", F.col("arrived").cast("timestamp_ntz"))
    out = df.select(ingest.normalize_log_types("type", [("video_info", "videoInfo"), ("gift_record", "giftRecord")]).alias("t"),
                    ingest.extract_route_key("line", r'"act":(\d)').alias("act"),
                    ingest.assign_event_time("line", "acttime", "arrived").alias("at")).collect()
    assert [(o.t, o.act) for o in out] == [("videoInfo", "1"), ("giftRecord x", "2")]
    assert str(out[0].at) == "1970-01-01 00:00:01" and str(out[1].at) == "2026-03-02 00:00:05"


def test_routing_expressions(spark):
    df = spark.createDataFrame([(i,) for i in range(1, 11)], "v int")
    routes = df.select("v", routing.side_output_routes(F.col("v"), [
        (F.col("v") % 2 == 0, [(F.col("v") <= 5, "even_low"), (F.lit(True), "even_high")]),
        (F.lit(True), "odd")]).alias("route"))
    got = {row.v: row.route for row in routes.collect()}
    assert [v for v, rt in sorted(got.items()) if rt == "even_low"] == [2, 4]
    split = routing.stream_split(df, even=F.col("v") % 2 == 0, odd=F.col("v") % 2 == 1)
    assert split["even"].count() == 5 and split["odd"].count() == 5
    lines = spark.createDataFrame([('{"platform":"2"}',), ("bad",), ('{"platform":1}',)], "log string")
    assert [row.r for row in lines.select(routing.platform_route("log").alias("r")).collect()] == ["ios", "other", "android"]
