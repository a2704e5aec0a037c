"""Topic helpers without a broker: start options, stable keys, record encoding and decoding."""

from __future__ import annotations

import datetime as dt

import pytest

from marketlake.streaming.sources import kafka_start_options
from marketlake.streaming.topics import cleaned_action_records, decode_action_records, next_offsets, record_key


def test_start_options():
    assert kafka_start_options("earliest") == {"startingOffsets": "earliest"}
    assert kafka_start_options({"actions": {"0": 42}}) == {"startingOffsets": '{"actions": {"0": 42}}'}
    assert kafka_start_options(1772445600000) == {"startingTimestamp": "1772445600000"}
    with pytest.raises(ValueError):
        kafka_start_options("yesterday")


def test_records_have_stable_distinct_keys(spark):
    # made-up raw lines: a repeated line on one day, the same line on another day, a line without device
    rows = [('{"xaid":"d1","act":1,"acttime":5}', "20260302", "1"), ('{"xaid":"d1","act":1,"acttime":5}', "20260302", "1"),
            ('{"xaid":"d1","act":1,"acttime":5}', "20260303", "1"), ('{"act":1}', "20260302", "1")]
    log = spark.createDataFrame(rows, "log string, dt string, act string")
    first = sorted(r.key for r in cleaned_action_records(log).collect())
    again = sorted(r.key for r in cleaned_action_records(log).collect())
    assert first == again and len(first) == 2 and len(set(first)) == 2
    key = spark.createDataFrame([("a", None)], "x string, y string").select(record_key("x", "y").alias("k")).first().k
    assert len(key) == 64


def test_decode_and_resume_offsets(spark):
    t = dt.datetime(2026, 3, 2, 10, 0)
    records = spark.createDataFrame(
        [("actions", 0, 0, bytearray(b'{"act":3,"acttime":1772445600000}'), t),
         ("actions", 0, 1, bytearray(b'{"act":2}'), t), ("actions", 1, 0, bytearray(b"not json"), t)],
        "topic string, partition int, offset long, value binary, timestamp timestamp_ntz")
    lines = {(r.partition, r.offset): (r.dt, r.act) for r in decode_action_records(records).collect()}
    assert lines[(0, 0)] == (dt.date(2026, 3, 2), "3") and lines[(1, 0)] == (dt.date(2026, 3, 2), None)
    assert sorted(map(tuple, next_offsets(records).collect())) == [("actions", 0, 2), ("actions", 1, 1)]


def test_instant_record_times_land_as_utc_wall_clock(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        records = spark.sql("SELECT 'actions' AS topic, 0 AS partition, 0L AS offset, "
                            "CAST('{\"act\":2}' AS BINARY) AS value, TIMESTAMP'2026-03-02 08:30:00' AS timestamp")
        row = decode_action_records(records).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row.arrived_at == dt.datetime(2026, 3, 2, 0, 30) and row.dt == dt.date(2026, 3, 2)
