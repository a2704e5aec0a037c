"""Streams: a stream equals its batch form, restarts neither lose nor repeat rows, and the keyed
state operators give the scripted results. Inputs are small files written here, one per batch."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter

import pandas as pd
from pyspark.sql import functions as F

from marketlake.jobs import events, ingest
from marketlake.jobs.ingest import LANDED_SCHEMA
from marketlake.plans.ingest import flatten_actions
from marketlake.streaming import stateful, windows
from marketlake.streaming.landing import land_actions
from marketlake.streaming.routing import replicate
from marketlake.streaming.sources import stream_files

POST_SCHEMA = "post_id bigint, received_at timestamp_ntz, body string"


def _write_batches(folder: str, batches: list[pd.DataFrame]) -> None:
    os.makedirs(folder, exist_ok=True)
    for i, frame in enumerate(batches):
        frame.to_parquet(os.path.join(folder, f"part-{i:04d}.parquet"), index=False,
                         coerce_timestamps="us", allow_truncated_timestamps=True)


def _posts(rows):
    return pd.DataFrame(rows, columns=["post_id", "received_at", "body"])


def test_landing_equals_batch_across_restart(spark, tmp_out):
    # made-up collector bodies: a copy of post 1, a bad body, an empty data array, quoted numbers
    t = pd.Timestamp("2026-03-02 10:00:00")
    first = _posts([
        (1, t, '{"uid":1,"xaid":"a","data":[{"act":1,"acttime":1772445600000},{"act":3,"goods_id":"7"}]}'),
        (1, t, '{"uid":1,"xaid":"a","data":[{"act":1,"acttime":1772445600000},{"act":3,"goods_id":"7"}]}'),
        (2, t, '{"uid":2,"xaid":"b","data":[')])
    second = _posts([
        (3, t, '{"uid":"3","xaid":"c","data":[]}'),
        (4, t, '{"uid":4,"xaid":"d","data":[{"act":"1","acttime":"1772532000000","uid":5}]}')])
    src = os.path.join(tmp_out, "src")
    _write_batches(src, [first])
    out, ckpt = os.path.join(tmp_out, "lines"), os.path.join(tmp_out, "ckpt")
    land_actions(stream_files(spark, src, "parquet", POST_SCHEMA), out, ckpt).awaitTermination()
    _write_batches(os.path.join(tmp_out, "src2"), [second])
    os.replace(os.path.join(tmp_out, "src2", "part-0000.parquet"), os.path.join(src, "part-0001.parquet"))
    for _ in range(2):
        land_actions(stream_files(spark, src, "parquet", POST_SCHEMA), out, ckpt).awaitTermination()
    landed = spark.read.schema(LANDED_SCHEMA).parquet(out).select("post_id", "action_index", "dt", "act", "line")
    batch = flatten_actions(spark.read.schema(POST_SCHEMA).parquet(src)).select(
        "post_id", "action_index", "dt", "act", "line")
    got, want = sorted(map(tuple, landed.collect()), key=str), sorted(map(tuple, batch.collect()), key=str)
    assert got == want
    assert [(r[0], r[1]) for r in sorted(got)] == [(1, 0), (1, 1), (4, 0)]
    merged = {r[0]: r[4] for r in got if r[0] == 4}[4]
    assert '"uid":5' in merged and '"act":"1"' in merged


def test_raw_lines_land_by_route_across_restart(spark, tmp_out):
    # made-up lines: quoted and spaced action types, a truncated one, a repeat, no time, a carriage return
    day, later = pd.Timestamp("2026-03-02 23:59:00"), pd.Timestamp("2026-03-03 00:01:00")
    good = '{"act":1,"acttime":1772445600000}'
    first = [(good, later), (good, later), ('{"act":"3","acttime":"1772532000000"}', day), ('{"act": 3,"x":{"act":5}}', later)]
    second = [('{"act":4,"acttime":17724', day), ('{"note":"a\\rb","act":2}', day), ("not\rjson", later), ('{"act":x,"act":7}', day)]
    folder = os.path.join(tmp_out, "action_log.parquet")
    job = lambda: ingest.land_raw_lines_by_route(spark, tmp_out, os.path.join(tmp_out, "out")).collect()
    frame = lambda rows: pd.DataFrame(rows, columns=["log", "arrived_at"])
    _write_batches(folder, [frame(second)])
    assert len(job()) == 4
    _write_batches(os.path.join(tmp_out, "later"), [frame(first)])
    os.replace(os.path.join(tmp_out, "later", "part-0000.parquet"), os.path.join(folder, "part-0001.parquet"))
    job()
    d2, d3 = dt.date(2026, 3, 2), dt.date(2026, 3, 3)
    places = [(d2, "1"), (d2, "1"), (d3, None), (d3, "5"), (d2, "4"), (d2, "2"), (d3, None), (d2, "7")]
    expected = [(*place, line) for place, (line, _) in zip(places, first + second, strict=True)]
    assert sorted(map(tuple, job()), key=str) == sorted(expected, key=str)


def test_replicate_writes_each_row_once_per_sink_across_restart(spark, tmp_out):
    src = os.path.join(tmp_out, "src")
    _write_batches(src, [pd.DataFrame({"v": [1, 2, 2]}), pd.DataFrame({"v": [3]})])
    sinks = {"alert": os.path.join(tmp_out, "alert"), "archive": os.path.join(tmp_out, "archive")}
    for _ in range(2):
        replicate(stream_files(spark, src, "parquet", "v bigint"), sinks, os.path.join(tmp_out, "ck")).awaitTermination()
    for path in sinks.values():
        assert sorted(r.v for r in spark.read.parquet(path).collect()) == [1, 2, 2, 3]


def _run_memory(df, name, mode="append"):
    q = df.writeStream.format("memory").queryName(name).outputMode(mode).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def test_count_windows_on_a_stream(spark, tmp_out):
    src = os.path.join(tmp_out, "src")
    _write_batches(src, [pd.DataFrame({"k": ["a"] * 3, "seq": [3, 1, 2], "v": [1, 1, 1]}),
                         pd.DataFrame({"k": ["a"] * 4, "seq": [4, 5, 6, 7], "v": [1, 1, 1, 1]})])
    stream = stream_files(spark, src, "parquet", "k string, seq bigint, v bigint", max_files_per_trigger=1)
    _run_memory(stateful.count_tumbling(stream, "k", "v", "seq", 5), "tumbling_out")
    assert [(r.window_no, r.total) for r in spark.table("tumbling_out").collect()] == [(1, 5)]
    stream = stream_files(spark, src, "parquet", "k string, seq bigint, v bigint", max_files_per_trigger=1)
    _run_memory(stateful.count_sliding(stream, "k", "v", "seq", 5), "sliding_out")
    assert [r.total for r in spark.table("sliding_out").orderBy("seq_no").collect()] == [1, 2, 3, 4, 5, 5, 5]


def test_late_rows_tagged_on_a_stream(spark, tmp_out):
    src = os.path.join(tmp_out, "src")
    secs = [1, 13, 2, 2, 20, 21, 2]
    _write_batches(src, [pd.DataFrame({"xaid": ["d1"], "acttime": [s * 1000], "seq": [i]}) for i, s in enumerate(secs)])
    stream = stream_files(spark, src, "parquet", "xaid string, acttime bigint, seq bigint", max_files_per_trigger=1)
    stream = windows.with_event_time(stream).withWatermark("event_time", "10 seconds")
    _run_memory(stateful.tag_late_rows(stream, "xaid", "acttime", 3000, "seq"), "late_out")
    late = sorted(r.seq for r in spark.table("late_out").where("late").collect())
    assert late == [2, 3, 6]


def test_keyed_changelog_on_a_stream(spark, tmp_out):
    src = os.path.join(tmp_out, "src")
    _write_batches(src, [pd.DataFrame({"order_id": ["o1", "o1"], "seq": [1, 2], "status": [0, 1]}),
                         pd.DataFrame({"order_id": ["o1"], "seq": [3], "status": [2]})])
    stream = stream_files(spark, src, "parquet", "order_id string, seq bigint, status bigint", max_files_per_trigger=1)
    _run_memory(stateful.keyed_changelog(stream, "order_id", "seq", ["status"], "status long"), "changelog_out")
    got = [(r.seq_no, r.is_add, r.status) for r in spark.table("changelog_out").orderBy("seq_no").collect()]
    assert got == [(1, True, 0), (2, False, 0), (3, True, 1), (4, False, 1), (5, True, 2)]


def test_event_windows_stream_final_rows(spark, tmp_out):
    src = os.path.join(tmp_out, "src")
    base = 1_772_445_600_000
    times = [0, 1000, 2500, 4000, 30_000]
    _write_batches(src, [pd.DataFrame({"xaid": ["d1"], "acttime": [base + t]}) for t in times])
    stream = windows.with_event_time(stream_files(spark, src, "parquet", "xaid string, acttime bigint",
                                                  max_files_per_trigger=1))
    _run_memory(windows.event_windows(stream, "xaid", 3000, 10_000), "windows_out")
    got = sorted((r.window_start, r.cnt) for r in spark.table("windows_out").collect())
    start = dt.datetime(2026, 3, 2, 10, 0)
    assert got == [(start, 3), (start + dt.timedelta(seconds=3), 1)]
    assert spark.table("windows_out").where(F.col("cnt") > 0).count() == 2


def test_allowed_lateness_revises_a_window(spark, tmp_out):
    src = os.path.join(tmp_out, "src")
    base = 1_772_445_600_000
    # the last row is late for a 10 s delay but within 2 s of grace; the row before it lets Spark's
    # late-row filter, which uses the previous batch's watermark, catch up
    times = [1000, 13_500, 14_000, 2000]
    _write_batches(src, [pd.DataFrame({"xaid": ["d1"], "acttime": [base + t]}) for t in times])

    def stream():
        return windows.with_event_time(stream_files(spark, src, "parquet", "xaid string, acttime bigint",
                                                    max_files_per_trigger=1))

    _run_memory(windows.event_windows(stream(), "xaid", 3000, 10_000), "strict_out")
    start = dt.datetime(2026, 3, 2, 10, 0)
    assert [(r.window_start, r.cnt) for r in spark.table("strict_out").where(F.col("window_start") == start).collect()] == [(start, 1)]
    out, ckpt = os.path.join(tmp_out, "revisions"), os.path.join(tmp_out, "ckpt")
    windows.write_windows(windows.event_windows(stream(), "xaid", 3000, 10_000, grace_ms=2000), out, ckpt,
                          mode="update").awaitTermination()
    final = windows.final_revisions(spark.read.parquet(out))
    assert [(r.window_start, r.cnt) for r in final.where(F.col("window_start") == start).collect()] == [(start, 2)]


def test_slowest_input_holds_windows_open(spark, tmp_out):
    base = 1_772_445_600_000
    fast, slow = os.path.join(tmp_out, "fast"), os.path.join(tmp_out, "slow")
    _write_batches(fast, [pd.DataFrame({"xaid": ["d1"], "acttime": [base]}),
                          pd.DataFrame({"xaid": ["d1"], "acttime": [base + 30_000]})])
    _write_batches(slow, [pd.DataFrame({"xaid": ["d2"], "acttime": [base + 1000]})])

    def stream(folder):
        return windows.with_event_time(stream_files(spark, folder, "parquet", "xaid string, acttime bigint",
                                                    max_files_per_trigger=1))

    _run_memory(windows.multi_input_windows([stream(fast)], "xaid", 3000, 10_000), "one_input_out")
    assert spark.table("one_input_out").count() == 1          # the fast input alone closes [0 s, 3 s)
    _run_memory(windows.multi_input_windows([stream(fast), stream(slow)], "xaid", 3000, 10_000), "two_inputs_out")
    assert spark.table("two_inputs_out").count() == 0         # the slow input keeps it open


def test_keyed_changelog_on_the_order_stream_equals_the_batch_changelog(spark):
    from pyspark.sql import functions as F

    from marketlake.plans.history import status_changelog
    from marketlake.sources.files import read_source
    from marketlake.streaming.sources import stream_table_file
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    orders = stream_table_file(spark, source, "user_order").where(F.col("order_id").isNotNull())
    log = stateful.keyed_changelog(orders, "order_id", ["update_time", "order_status", "pay_id"],
                                   ["order_status", "pay_id", "update_time"],
                                   "order_status int, pay_id long, update_time timestamp_ntz", nulls="first")
    _run_memory(log, "order_changelog_out")
    got = sorted(map(tuple, spark.table("order_changelog_out").collect()), key=str)
    want = sorted(map(tuple, status_changelog(read_source(spark, source, "user_order")).collect()), key=str)
    assert got == want and got


def test_per_batch_word_counts_add_up_to_the_whole_count(spark):
    from pyspark.sql import functions as F

    from marketlake.jobs import streams, text
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    per_batch = streams.batch_word_count(spark, source)
    summed = per_batch.groupBy("word").agg(F.sum("count").alias("count"))
    whole = text.word_count(spark, source)
    assert sorted(map(tuple, summed.collect())) == sorted(map(tuple, whole.collect()))
    assert per_batch.select("batch_id").distinct().count() >= 1


def test_live_windows_count_what_they_must_and_nothing_too_late(spark, tmp_out):
    rng = random.Random(2)
    start, rows = 1_772_409_600_000, []  # made-up actions over five arrival days, many of them late
    for day in (0, 1, 3, 4, 5):
        for _ in range(80):
            arrived = start + day * 86_400_000 + rng.randrange(0, 86_400_000, 500)
            rows.append((arrived, rng.choice("ab"), arrived - rng.choice([0, 2000, 9000, 40_000, 90_000_000, 200_000_000])))
    rows.sort()
    log = pd.DataFrame([(pd.Timestamp(at, unit="ms"), f'{{"xaid":"{device}","acttime":{t}}}', "1", "h") for at, device, t in rows],
                       columns=["arrived_at", "log", "act", "agent_host"])
    _write_batches(os.path.join(tmp_out, "action_log.parquet"), [log])
    got = {(r.xaid, r.window_end): r.cnt for r in events.stream_event_windows_live(spark, tmp_out).collect()}
    days = sorted({at // 86_400_000 for at, _, _ in rows})
    least, most = Counter(), Counter()
    for at, device, t in rows:
        end = t - t % 3000 + 3000
        window = device, dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=end)
        day_before = max((d for d in days if d < at // 86_400_000), default=0)
        closed = max((u for a, _, u in rows if a // 86_400_000 < day_before), default=0) - 10_000
        least[window] += end > max(u for a, _, u in rows if a <= at) - 10_000
        most[window] += end > closed
    assert set(got) <= {w for w, n in most.items() if n} and sum(least.values()) < sum(most.values()) < len(rows)
    assert all(least[w] <= got.get(w, 0) <= most[w] for w in most)


def test_live_windows_keep_no_more_parts_of_state_than_their_rows_need(spark, tmp_out):
    start = 1_772_409_600_000  # made-up actions on two days
    log = pd.DataFrame([(pd.Timestamp(start + t, unit="ms"), f'{{"xaid":"a{t % 7}","acttime":{start + t}}}', "1", "h")
                        for day in (0, 86_400_000) for t in range(day, day + 50_000, 1000)], columns=["arrived_at", "log", "act", "agent_host"])
    _write_batches(os.path.join(tmp_out, "action_log.parquet"), [log])
    cores, key = spark.sparkContext.defaultParallelism, "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(cores + 5))
    try:
        counted = events.stream_event_windows_live(spark, tmp_out, f"{tmp_out}/out").collect()
        assert spark.conf.get(key) == str(cores + 5)
    finally:
        spark.conf.set(key, before)
    assert sum(r.cnt for r in counted) == 100
    assert len([d for d in os.listdir(f"{tmp_out}/out/checkpoint/state/0") if d.isdigit()]) == cores
    assert events.state_partitions(10 ** 7, 12, 200) == 40 and events.state_partitions(10 ** 9, 12, 200) == 200
