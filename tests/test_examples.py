"""Worked examples with known answers, on small rows built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from marketlake.operators.sequence import positions_within_key, sliding_count_sums, tumbling_count_sums
from marketlake.operators.text import word_count
from marketlake.plans import behavior as b
from marketlake.plans import events as ev
from marketlake.plans import history as h


def D(day: int, month: int = 2) -> dt.date:
    return dt.date(2026, month, day)


def test_word_count_two_lines(spark):
    docs = spark.createDataFrame([("hello you",), ("hello me",)], "text string")
    got = {r.word: r["count"] for r in word_count(docs).collect()}
    assert got == {"hello": 2, "me": 1, "you": 1}


def test_word_count_spacing_rules(spark):
    docs = spark.createDataFrame([(" a  b \n\n   \nc\t d",), (None,)], "text string")
    got = {r.word: r["count"] for r in word_count(docs).collect()}
    # leading and repeated spaces give empty tokens, the empty line gives one, the spaces-only
    # line gives none, trailing spaces give none, and a tab belongs to its token
    assert got == {"": 3, "a": 1, "b": 1, "c\t": 1, "d": 1}


def _activity(spark, rows):
    return spark.createDataFrame(rows, "dt date, xaid string").withColumn("times", F.lit(1).cast("bigint"))


def test_new_devices_first_day(spark):
    rows = [(D(1), x) for x in ("a1", "b1", "c1", "d1")] + [(D(2), x) for x in ("a1", "b1", "x1", "y1", "z1")]
    new = b.new_devices(_activity(spark, rows))
    assert sorted(r.xaid for r in new.where(F.col("dt") == D(2)).collect()) == ["x1", "y1", "z1"]
    counts = {r.dt: r.num for r in b.daily_new_users(_activity(spark, rows)).collect()}
    assert counts == {D(1): 4, D(2): 3}


def test_churn_on_the_ninth(spark):
    rows = [(D(1), "a1"), (D(5), "a1"), (D(1), "b1"), (D(2), "b1"), (D(3), "c1"), (D(9), "z1")]
    churned = b.churned_devices(_activity(spark, rows)).collect()
    assert [(r.dt, r.xaid) for r in churned] == [(D(9), "b1")]
    daily = {r.dt: r.num for r in b.daily_churn(_activity(spark, rows)).collect()}
    assert daily == {D(8): 0, D(9): 1}


def test_no_churn_days_in_a_short_span(spark):
    rows = [(D(1), "a1"), (D(3), "b1")]
    assert b.daily_churn(_activity(spark, rows)).count() == 0
    assert b.churned_devices(_activity(spark, rows)).count() == 0


def test_growth_ratios_and_zero_base(spark):
    counts = spark.createDataFrame([(D(d), n) for d, n in [(1, 0), (2, 4), (3, 2), (8, 6), (9, 1)]],
                                   "dt date, num bigint")
    days = b.calendar(counts)
    series = b.with_growth(b.on_calendar(days, counts))
    got = {r.dt: (r.num, r.day_ratio, r.week_ratio) for r in series.collect()}
    assert got[D(2)] == (4, None, None)          # previous day is 0
    assert got[D(3)] == (2, -0.5, None)          # a week before lies outside the calendar
    assert got[D(8)][2] is None                  # 7 days earlier had 0
    assert got[D(9)] == (1, -5 / 6, -0.75)


def _orders(spark, rows):
    schema = ("order_id bigint, order_date timestamp_ntz, user_id bigint, order_money decimal(18,2), "
              "order_type int, order_status int, pay_id bigint, update_time timestamp_ntz, dt string")
    t = dt.datetime(2026, 3, 1, 10, 0)
    return spark.createDataFrame(
        [(o, t, 10096, Decimal("200.00"), 1, s, p, t + dt.timedelta(days=day - 1), f"2026030{day}")
         for day, o, s, p in rows], schema)


HISTORY_CHANGES = [(1, 30001, 0, None), (1, 30002, 0, None), (1, 30003, 1, 40001),
                   (2, 30002, 1, 40002), (2, 30004, 0, None), (2, 30005, 1, 40003),
                   (3, 30001, 1, 40004), (3, 30004, 1, 40005), (3, 30006, 1, 40006), (3, 30007, 0, None)]
OPEN = dt.date(9999, 12, 31)
HISTORY_EXPECTED = {
    (30001, 0, None, D(1, 3), D(2, 3)), (30002, 0, None, D(1, 3), D(1, 3)),
    (30003, 1, 40001, D(1, 3), OPEN), (30002, 1, 40002, D(2, 3), OPEN),
    (30004, 0, None, D(2, 3), D(2, 3)), (30005, 1, 40003, D(2, 3), OPEN),
    (30001, 1, 40004, D(3, 3), OPEN), (30004, 1, 40005, D(3, 3), OPEN),
    (30006, 1, 40006, D(3, 3), OPEN), (30007, 0, None, D(3, 3), OPEN)}


def _hist_rows(df):
    return {(r.order_id, r.order_status, r.pay_id, r.start_time, r.end_time) for r in df.collect()}


def test_history_ten_rows_and_merge_equals_build(spark):
    changes = h.daily_changes(_orders(spark, HISTORY_CHANGES))
    built = h.history_build(changes)
    assert _hist_rows(built) == HISTORY_EXPECTED
    merged = None
    for day in (D(1, 3), D(2, 3), D(3, 3)):
        todays = changes.where(F.col("day") == day)
        merged = h.history_merge(merged if merged is not None else built.limit(0), todays, day)
        merged = spark.createDataFrame(merged.collect(), built.schema)
    assert _hist_rows(merged) == HISTORY_EXPECTED
    assert len(h.history_as_of(built, D(1, 3)).collect()) == 3
    assert len(h.history_as_of(built, D(2, 3)).collect()) == 5


def test_history_merge_rerun_is_idempotent(spark):
    changes = h.daily_changes(_orders(spark, HISTORY_CHANGES))
    prior = h.history_build(changes.where(F.col("day") < D(3, 3)))
    day3 = changes.where(F.col("day") == D(3, 3))
    once = spark.createDataFrame(h.history_merge(prior, day3, D(3, 3)).collect(), prior.schema)
    twice = h.history_merge(once, day3, D(3, 3))
    assert _hist_rows(twice) == _hist_rows(once) == HISTORY_EXPECTED


def test_count_windows_seven_ones(spark):
    rows = spark.createDataFrame([("k", i, 1) for i in range(1, 8)], "k string, ts bigint, v bigint")
    positioned = positions_within_key(rows, "k", "ts", [])
    blocks = tumbling_count_sums(positioned, "k", "v", 5).collect()
    assert [(r.window_no, r.v_sum) for r in blocks] == [(1, 5)]
    sliding = sorted((r.seq_no, r.v_sum) for r in sliding_count_sums(positioned, "k", "v", 5).collect())
    assert [s for _, s in sliding] == [1, 2, 3, 4, 5, 5, 5]


def test_late_rows_example(spark):
    # made-up log lines: one device, action times 1, 13, 2, 2, 20, 21, 2 seconds, arriving in that order
    secs = [1, 13, 2, 2, 20, 21, 2]
    base = dt.datetime(2026, 3, 2)
    log = spark.createDataFrame(
        [(f'{{"xaid":"d1","acttime":{s * 1000}}}', base + dt.timedelta(seconds=i), "h1", "1")
         for i, s in enumerate(secs)], "log string, arrived_at timestamp_ntz, agent_host string, act string")
    late = ev.late_action_rows(log).collect()
    assert sorted(r.acttime for r in late) == [2000, 2000, 2000]
    windows = {r.window_start: r.cnt for r in ev.event_time_windows(log).collect()}
    assert sum(windows.values()) == 4
