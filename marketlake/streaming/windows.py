"""Windowed aggregation on live streams.

* processing-time tumbling and sliding windows (keyed sums over arrival time);
* event-time windows with a watermark (allowed disorder), final rows emitted when the watermark
  passes the window end (append mode);
* allowed lateness: the watermark trails by disorder plus grace and windows are emitted in update
  mode, so a row within the grace revises its window and the last update is the final value;
* several inputs, each with its own watermark; Spark advances the query's watermark by the
  slowest input (the default ``min`` policy).

Spark moves a watermark once per micro-batch, while the batch plans in
``marketlake.plans.events`` move it per row; on an ordered replay with one row per batch the two
agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlake.functions.columns import epoch_ms_to_utc


def _ms(ms: int) -> str:
    return f"{ms} milliseconds"


def processing_time_windows(df: DataFrame, keys: Sequence[str], size: str, slide: str | None = None,
                            value: str | None = None, time_col: Column | None = None) -> DataFrame:
    """Keyed sums (or counts) over windows of arrival time; ``time_col`` defaults to now."""
    t = time_col if time_col is not None else F.current_timestamp()
    w = F.window(t, size, slide) if slide else F.window(t, size)
    agg = F.sum(value).alias("total") if value else F.count(F.lit(1)).alias("total")
    return df.groupBy(w.alias("window"), *keys).agg(agg)


def with_event_time(df: DataFrame, ms_col: str = "acttime", name: str = "event_time") -> DataFrame:
    """Event time as a ``timestamp`` column (what watermarks need) from epoch milliseconds."""
    return df.withColumn(name, F.timestamp_millis(F.col(ms_col)))


def event_windows(df: DataFrame, key: str, size_ms: int, delay_ms: int, grace_ms: int = 0,
                  time_col: str = "event_time", ms_col: str = "acttime") -> DataFrame:
    """Per key and event-time window: count, first and last event time, window bounds."""
    watermarked = df.withWatermark(time_col, _ms(delay_ms + grace_ms))
    grouped = watermarked.groupBy(key, F.window(time_col, _ms(size_ms)).alias("w"))
    agg = grouped.agg(F.count(F.lit(1)).alias("cnt"), F.min(ms_col).alias("_first"), F.max(ms_col).alias("_last"))
    start_ms = F.unix_millis(F.col("w.start"))
    return agg.select(key, epoch_ms_to_utc(start_ms).alias("window_start"),
                      epoch_ms_to_utc(start_ms + F.lit(size_ms)).alias("window_end"), "cnt",
                      epoch_ms_to_utc("_first").alias("first_time"), epoch_ms_to_utc("_last").alias("last_time"))


def write_windows(windows: DataFrame, out: str, checkpoint: str, mode: str = "append",
                  available_now: bool = True) -> StreamingQuery:
    """Append mode writes final windows to files; update mode goes through ``foreachBatch`` and
    keeps every revision with its batch id, the last one being the final value."""
    if mode == "append":
        writer = (windows.writeStream.format("parquet").option("path", out)
                  .option("checkpointLocation", checkpoint).outputMode("append"))
    else:
        def write_batch(batch: DataFrame, batch_id: int) -> None:
            (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
             .write.mode("overwrite").parquet(f"{out}/batch={batch_id}"))
        writer = (windows.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
                  .outputMode("update"))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def final_revisions(revisions: DataFrame, keys: Sequence[str] = ("xaid", "window_start")) -> DataFrame:
    """The last revision of each window from an update-mode output."""
    best = F.max_by(F.struct(*[c for c in revisions.columns if c not in keys and c != "batch_id"]), "batch_id")
    return revisions.groupBy(*keys).agg(best.alias("r")).select(*keys, "r.*")


def multi_input_windows(streams: Sequence[DataFrame], key: str, size_ms: int, delay_ms: int,
                        time_col: str = "event_time", ms_col: str = "acttime") -> DataFrame:
    """Windows over several inputs, each with its own watermark; the slowest closes windows."""
    marked = [s.withWatermark(time_col, _ms(delay_ms)) for s in streams]
    union = marked[0]
    for s in marked[1:]:
        union = union.unionByName(s)
    grouped = union.groupBy(key, F.window(time_col, _ms(size_ms)).alias("w"))
    agg = grouped.agg(F.count(F.lit(1)).alias("cnt"), F.min(ms_col).alias("_first"), F.max(ms_col).alias("_last"))
    start_ms = F.unix_millis(F.col("w.start"))
    return agg.select(key, epoch_ms_to_utc(start_ms).alias("window_start"),
                      epoch_ms_to_utc(start_ms + F.lit(size_ms)).alias("window_end"), "cnt",
                      epoch_ms_to_utc("_first").alias("first_time"), epoch_ms_to_utc("_last").alias("last_time"))
