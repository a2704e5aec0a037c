"""Event-time windows over the action log, replayed in arrival order.

A log shipper delivers action lines out of event-time order. A window ``[s, s + size)`` closes
once the watermark ``W`` passes its end, where ``W`` for a row is the greatest event time among
rows that arrived strictly earlier, minus the allowed disorder. Rows for closed windows are late.
These plans compute that outcome exactly over a stored log: the final result of replaying it in
arrival order. ``marketlake.streaming.windows`` runs the same windows on a live stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.columns import epoch_ms_to_utc, with_json_fields
from marketlake.operators.arrival import max_before


def timed_actions(action_log: DataFrame, need_device: bool = True) -> DataFrame:
    """Action rows with a numeric event time (``acttime``, quoted allowed), repeats kept.

    With ``need_device`` rows without a device id are dropped too.
    """
    rows = with_json_fields(action_log, "log", [("xaid", "xaid", "string"), ("acttime", "acttime", "bigint")],
                            keep=["log", "arrived_at", "agent_host", "act"])
    rows = rows.where(F.col("acttime").isNotNull())
    if need_device:
        rows = rows.where(F.col("xaid").isNotNull() & (F.col("xaid") != F.lit("")))
    return rows


def arrival_disorder(action_log: DataFrame, timed: DataFrame | None = None) -> DataFrame:
    """How far each row's event time lags the latest event time seen before it arrived.

    ``timed`` may pass the stored ``timed_actions(action_log, need_device=False)`` rows.
    """
    rows = timed if timed is not None else timed_actions(action_log, need_device=False)
    seen = max_before(rows, "arrived_at", {"_m": F.col("acttime")})
    lag = F.when(F.col("_m").isNull(), F.lit(0)).otherwise(F.greatest(F.lit(0), F.col("_m") - F.col("acttime")))
    return seen.select("log", "arrived_at", "acttime", lag.cast("bigint").alias("lag_ms"))


def _window_start_ms(size_ms: int) -> Column:
    t = F.col("acttime")
    return t - F.pmod(t, F.lit(size_ms))


def with_watermark(rows: DataFrame, delay_ms: int, sources: Sequence[str] | None = None,
                   source_col: str = "agent_host") -> DataFrame:
    """Add ``watermark`` (epoch ms) per row; NULL while no watermark exists.

    With ``sources`` the watermark is the least over the sources of each one's greatest event
    time so far, so the slowest input holds windows open; it stays NULL until every source has
    delivered a row.
    """
    if not sources:
        seen = max_before(rows, "arrived_at", {"_m": F.col("acttime")})
        return seen.withColumn("watermark", F.col("_m") - F.lit(delay_ms)).drop("_m")
    per_source = {f"_m{i}": F.when(F.col(source_col) == F.lit(s), F.col("acttime")) for i, s in enumerate(sources)}
    seen = max_before(rows, "arrived_at", per_source)
    cols = [F.col(c) for c in per_source]
    any_missing = F.lit(False)
    for c in cols:
        any_missing = any_missing | c.isNull()
    slowest = cols[0] if len(cols) == 1 else F.least(*cols)
    wm = F.when(any_missing, F.lit(None).cast("bigint")).otherwise(slowest - F.lit(delay_ms))
    return seen.withColumn("watermark", wm).drop(*per_source)


def tag_late(rows: DataFrame, size_ms: int, lateness_ms: int = 0) -> DataFrame:
    """Add ``window_start_ms`` and ``late``: the window's end plus allowed lateness is at or
    before the row's watermark."""
    start = _window_start_ms(size_ms)
    late = F.coalesce((start + F.lit(size_ms + lateness_ms)) <= F.col("watermark"), F.lit(False))
    return rows.withColumn("window_start_ms", start).withColumn("late", late)


def window_counts(accepted: DataFrame, size_ms: int, key: str = "xaid") -> DataFrame:
    """Per key and window: accepted rows, and their least and greatest event times."""
    agg = (accepted.groupBy(key, "window_start_ms")
           .agg(F.count(F.lit(1)).alias("cnt"), F.min("acttime").alias("_first"), F.max("acttime").alias("_last")))
    return agg.select(key, epoch_ms_to_utc("window_start_ms").alias("window_start"),
                      epoch_ms_to_utc(F.col("window_start_ms") + F.lit(size_ms)).alias("window_end"),
                      "cnt", epoch_ms_to_utc("_first").alias("first_time"),
                      epoch_ms_to_utc("_last").alias("last_time"))


def tagged_actions(timed: DataFrame, size_ms: int = 3000, delay_ms: int = 10_000,
                   lateness_ms: int = 0, sources: Sequence[str] | None = None) -> DataFrame:
    """Timed action rows (``timed_actions``) with their watermark, window start and late flag.

    The watermark reads the timed rows several times (once per bucket level and once for the
    rows); jobs store the timed rows first so the log is parsed once.
    """
    return tag_late(with_watermark(timed, delay_ms, sources), size_ms, lateness_ms)


def accepted_windows(tagged: DataFrame, size_ms: int = 3000) -> DataFrame:
    return window_counts(tagged.where(~F.col("late")), size_ms)


def late_rows(tagged: DataFrame) -> DataFrame:
    return tagged.where(F.col("late")).select("xaid", "acttime", "arrived_at",
                                              epoch_ms_to_utc("window_start_ms").alias("window_start"))


def event_time_windows(action_log: DataFrame, size_ms: int = 3000, delay_ms: int = 10_000,
                       lateness_ms: int = 0) -> DataFrame:
    """Per device, accepted actions per event-time window; late rows are dropped."""
    return accepted_windows(tagged_actions(timed_actions(action_log), size_ms, delay_ms, lateness_ms), size_ms)


def late_action_rows(action_log: DataFrame, size_ms: int = 3000, delay_ms: int = 10_000) -> DataFrame:
    """The side output: rows that arrived after their window closed."""
    return late_rows(tagged_actions(timed_actions(action_log), size_ms, delay_ms))


def multi_source_windows(action_log: DataFrame, sources: Sequence[str], size_ms: int = 3000,
                         delay_ms: int = 10_000) -> DataFrame:
    """Event-time windows where the slowest of ``sources`` (shipper hosts) closes windows."""
    return accepted_windows(tagged_actions(timed_actions(action_log), size_ms, delay_ms, sources=sources), size_ms)


def arrival_window_counts(action_log: DataFrame, size: str = "10 seconds", slide: str | None = None) -> DataFrame:
    """Lines per action type in tumbling (or sliding) windows of arrival time."""
    w = F.window("arrived_at", size, slide) if slide else F.window("arrived_at", size)
    counts = action_log.groupBy("act", w.alias("w")).agg(F.count(F.lit(1)).alias("cnt"))
    return counts.select("act", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "cnt")
