"""The action-line cleaning rule on small made-up lines, odd ones included."""

from __future__ import annotations

import datetime as dt

from marketlake.plans import behavior as b

# made-up raw log lines for the test
LINES = [
    ('{"uid":1,"xaid":"d1","platform":1,"act":1,"acttime":1000,"ad_status":1,"loading_time":5}', "20260302"),
    ('{"uid":1,"xaid":"d1","platform":1,"act":1,"acttime":1000,"ad_status":1,"loading_time":5}', "20260302"),
    ('{"uid": 1, "xaid": "d1", "platform": 1, "act": 1, "acttime": 1000, "ad_status": 1, "loading_time": 5}', "20260302"),
    ('{"uid":1,"xaid":"d1","platform":1,"act":1,"acttime":1000,"ad_status":1,"loading_time":5}', "20260303"),
    ('{"uid":"7","xaid":" D2 ","platform":"300","brand":"星河","act":1,"acttime":"2000","ad_status":"x"}', "20260302"),
    ('{"uid":3,"xaid":"","act":1}', "20260302"),
    ('{"uid":4,"act":1}', "20260302"),
    ('{"uid":5,"xaid":"d5","act":1,"acttime":30', "20260302"),
]


def test_clean_launches_rule(spark):
    log = spark.createDataFrame([(line, day, "1") for line, day in LINES], "log string, dt string, act string")
    rows = b.clean_launches(log).collect()
    got = sorted((r.dt, r.xaid, r.user_id, r.platform, r.brand, r.acttime, r.ad_status) for r in rows)
    d2, d3 = dt.date(2026, 3, 2), dt.date(2026, 3, 3)
    assert got == [
        (d2, " D2 ", 7, None, "星河", 2000, None),   # quoted numbers read; 300 is out of tinyint range
        (d2, "d1", 1, 1, None, 1000, 1),              # exact repeat removed
        (d2, "d1", 1, 1, None, 1000, 1),              # same content, other spacing: a distinct line
        (d3, "d1", 1, 1, None, 1000, 1),              # the same line on another day stays
    ]
    activity = {(r.dt, r.xaid): r.times for r in b.device_activity(b.clean_launches(log)).collect()}
    assert activity == {(d2, "d1"): 2, (d2, " D2 "): 1, (d3, "d1"): 1}
