"""Equivalences: skew-safe operators equal their plain forms; reruns equal single runs."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlake.operators.arrival import max_before
from marketlake.operators.sequence import positions_within_key, sliding_count_sums
from marketlake.operators.text import leading_token_count, salted_count
from marketlake.sources import warehouse


def test_salted_count_equals_plain_count(spark):
    # made-up skewed lines: most start with "5", as in a hot-key word count
    rnd = random.Random(7)
    lines = [f"{5 if rnd.random() < 0.9 else rnd.randint(0, 9)} filler{rnd.randint(0, 3)}" for _ in range(3000)]
    df = spark.createDataFrame([(x,) for x in lines], "value string")
    plain = {r.key: r["count"] for r in leading_token_count(df).collect()}
    salted = {r.key: r["count"] for r in salted_count(df, F.substring_index("value", " ", 1), salts=10).collect()}
    assert plain == salted and sum(plain.values()) == 3000


def test_positions_equal_row_number_with_hot_key_and_ties(spark):
    rnd = random.Random(3)
    rows = [("hot" if rnd.random() < 0.5 else f"k{rnd.randint(0, 20)}", rnd.randint(0, 30),
             rnd.choice(["a", "b", None]), rnd.randint(1, 9)) for _ in range(2000)]
    df = spark.createDataFrame(rows, "k string, ts bigint, u string, v bigint")
    got = positions_within_key(df, "k", "ts", ["u", "v"])
    nested = positions_within_key(df, "k", "ts", ["u", "v"], outer_width=7)
    w = Window.partitionBy("k").orderBy(F.col("ts").asc_nulls_last(), F.col("u").asc_nulls_last(),
                                        F.col("v").asc_nulls_last())
    want = df.withColumn("position", F.row_number().over(w))
    key = ["k", "ts", "u", "v", "position"]
    expected = sorted(map(tuple, want.select(*key).collect()), key=str)
    assert sorted(map(tuple, got.select(*key).collect()), key=str) == expected
    assert sorted(map(tuple, nested.select(*key).collect()), key=str) == expected


def test_sliding_sums_equal_window_frame(spark):
    rnd = random.Random(5)
    rows = [(f"k{rnd.randint(0, 3)}", i, rnd.randint(-5, 50)) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, ts bigint, v bigint")
    positioned = positions_within_key(df, "k", "ts", [])
    got = {(r.k, r.seq_no): r.v_sum for r in sliding_count_sums(positioned, "k", "v", 5).collect()}
    w = Window.partitionBy("k").orderBy("position").rowsBetween(-4, 0)
    want = {(r.k, r.position): r.s for r in positioned.select("k", "position", F.sum("v").over(w).alias("s")).collect()}
    assert got == want


def test_max_before_equals_brute_force(spark):
    rnd = random.Random(11)
    base = dt.datetime(2026, 3, 1)
    rows = [(base + dt.timedelta(seconds=rnd.randint(0, 600)), rnd.randint(0, 10_000)) for _ in range(400)]
    df = spark.createDataFrame(rows, "arrived_at timestamp_ntz, v bigint")
    got = sorted((r.arrived_at, r.v, r.m) for r in max_before(df, "arrived_at", {"m": F.col("v")}).collect())
    want = sorted((a, v, max([w for b, w in rows if b < a], default=None)) for a, v in rows)
    assert got == want


def test_max_before_with_one_hot_second_and_millisecond(spark):
    # made-up arrivals: most rows inside one second, many inside one millisecond, plus spread rows
    rnd = random.Random(13)
    base = dt.datetime(2026, 3, 1, 12, 0, 0)
    rows = ([(base + dt.timedelta(microseconds=rnd.randint(0, 999_999)), rnd.randint(0, 10_000)) for _ in range(300)]
            + [(base + dt.timedelta(microseconds=500_000 + rnd.randint(0, 999)), rnd.randint(0, 10_000)) for _ in range(200)]
            + [(base + dt.timedelta(seconds=rnd.randint(-300, 300)), rnd.randint(0, 10_000)) for _ in range(100)])
    df = spark.createDataFrame(rows, "arrived_at timestamp_ntz, v bigint")
    got = sorted((r.arrived_at, r.v, r.m) for r in max_before(df, "arrived_at", {"m": F.col("v")}).collect())
    want = sorted((a, v, max([w for b, w in rows if b < a], default=None)) for a, v in rows)
    assert got == want


def test_overwrite_partitions_keeps_other_days_and_empties_listed_ones(spark, tmp_out):
    warehouse.create_external_table(spark, "t_overwrite", "xaid string, times bigint, dt date", tmp_out, ["dt"])
    d1, d2, d3 = dt.date(2026, 3, 1), dt.date(2026, 3, 2), dt.date(2026, 3, 3)
    first = spark.createDataFrame([("a", 1, d1), ("b", 2, d2), ("c", 3, d3)], "xaid string, times bigint, dt date")
    first.write.insertInto("t_overwrite", overwrite=True)
    redo = spark.createDataFrame([("b", 9, d2)], "xaid string, times bigint, dt date")
    for _ in range(2):
        warehouse.overwrite_partitions(redo, "t_overwrite", days=[d2, d3])
    assert sorted(map(tuple, spark.table("t_overwrite").collect())) == [("a", 1, d1), ("b", 9, d2)]


def test_upsert_day_by_day_equals_all_at_once_and_rerun(spark):
    from decimal import Decimal

    from marketlake.plans.history import current_state_upsert
    schema = ("order_id bigint, order_date timestamp_ntz, user_id bigint, order_money decimal(18,2), "
              "order_type int, order_status int, pay_id bigint, update_time timestamp_ntz, dt string")
    t = dt.datetime(2026, 3, 1, 9, 0)
    rows = [(1, t, 7, Decimal("5.00"), 1, 0, None, t, "20260301"),
            (1, t, 7, Decimal("5.00"), 1, 1, 11, t + dt.timedelta(days=1), "20260302"),
            (2, t, 8, Decimal("9.00"), 1, 0, None, t, "20260301"),
            (2, t, 8, Decimal("9.00"), 1, 0, None, t, "20260301"),
            (3, t, 9, Decimal("1.00"), 1, 1, 12, t + dt.timedelta(days=2), "20260303"),
            (3, t, 9, Decimal("1.00"), 1, 2, 12, t + dt.timedelta(days=2), "20260303")]
    changes = spark.createDataFrame(rows, schema)
    at_once = current_state_upsert(None, changes)
    target = None
    for day in ("20260301", "20260302", "20260303"):
        target = current_state_upsert(target, changes.where(F.col("dt") == day))
        target = spark.createDataFrame(target.collect(), at_once.schema)
    again = current_state_upsert(target, changes)
    norm = lambda df: sorted(map(tuple, df.collect()))
    assert norm(at_once) == norm(target) == norm(again)
    assert {r.order_id: r.order_status for r in at_once.collect()} == {1: 1, 2: 0, 3: 2}


def test_max_before_aggregates_the_rows_once_for_all_levels(spark, tmp_out):
    rows = [(dt.datetime(2026, 3, 1, 8, n % 3, n % 5, n * 1000), n) for n in range(40)]
    rows += [(None, 99), (dt.datetime(2026, 3, 1, 9), None), rows[0]]
    spark.createDataFrame(rows, "arrived_at timestamp_ntz, v int").write.parquet(f"{tmp_out}/rows")
    seen = max_before(spark.read.parquet(f"{tmp_out}/rows"), "arrived_at", {"m": F.col("v")})
    known = [row for row in rows if row[0]]
    expected = [(t, v, max((w for s, w in known if s < t and w is not None), default=None)) for t, v in known]
    assert sorted(map(tuple, seen.collect()), key=str) == sorted(expected, key=str)  # without the row that has no time
    plan = seen._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("FileScan") == 2  # once for the maxima, once for the rows


def test_arrival_micros_ignore_the_session_time_zone(spark):
    from marketlake.operators.arrival import epoch_micros
    df = spark.createDataFrame([(dt.datetime(2026, 3, 8, 2, 56, 52, 345678),), (dt.datetime(1969, 12, 31, 23, 59, 59, 500000),)],
                               "t timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")  # 02:56 on that day lies in a DST gap there
    try:
        got = [r.us for r in df.select(epoch_micros(df, "t").alias("us")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [1_772_938_612_345_678, -500_000]


def test_bucketed_tables_join_without_a_shuffle(spark, tmp_out):
    import os

    from marketlake.sources.warehouse import store_bucketed
    lines = spark.range(2000).select((F.col("id") % 97).alias("goods_id"), F.col("id").alias("line"))
    goods = spark.range(97).select(F.col("id").alias("goods_id"), (F.col("id") * 2).alias("price"))
    a = store_bucketed(lines, "lines_bucketed", os.path.join(tmp_out, "lines"), ["goods_id"], 8)
    b = store_bucketed(goods, "goods_bucketed", os.path.join(tmp_out, "goods"), ["goods_id"], 8)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = a.join(b, "goods_id")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert joined.count() == 2000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" in plan and "Exchange" not in plan
