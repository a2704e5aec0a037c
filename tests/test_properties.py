"""Property tests: Spark results equal direct Python renderings of the same rules on random input."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marketlake.operators.text import total_text_length, word_count

TEXT = st.text(alphabet=st.sampled_from([" ", "a", "b", "\n", "\t", "\r", "é"]), max_size=30)


def python_word_count(texts):
    counts = Counter()
    for text in texts:
        if text is None:
            continue
        for line in text.split("\n"):
            stripped = line.rstrip(" ")
            if line and not stripped:
                continue
            counts.update(stripped.split(" "))
    return dict(counts)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), TEXT), min_size=1, max_size=6))
def test_word_count_matches_the_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = {r.word: r["count"] for r in word_count(df).collect()}
    assert got == python_word_count(texts)
    size = total_text_length(df).first()
    real = [t for t in texts if t is not None]
    assert (size.lines or 0) == sum(len(t.split("\n")) for t in real)
    assert (size.total_chars or 0) == sum(len(t) - t.count("\n") for t in real)


DAYS = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(min_value=0, max_value=20)),
                min_size=1, max_size=25)


def python_churn(pairs):
    import datetime as dt
    active = {(x, d) for x, d in pairs}
    lo, hi = min(d for _, d in active), max(d for _, d in active)
    churned = set()
    for day in range(lo + 7, hi + 1):
        for x in {x for x, _ in active}:
            if (x, day - 7) in active and not any((x, d) in active for d in range(day - 6, day + 1)):
                churned.add((dt.date(2026, 3, 1) + dt.timedelta(days=day), x))
    return churned


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(DAYS)
def test_churn_matches_the_definition(spark, pairs):
    import datetime as dt

    from pyspark.sql import functions as F

    from marketlake.plans.behavior import churned_devices
    rows = sorted({(dt.date(2026, 3, 1) + dt.timedelta(days=d), x) for x, d in pairs})
    activity = spark.createDataFrame(rows, "dt date, xaid string").withColumn("times", F.lit(1).cast("bigint"))
    got = {(r.dt, r.xaid) for r in churned_devices(activity).collect()}
    assert got == python_churn(pairs)
