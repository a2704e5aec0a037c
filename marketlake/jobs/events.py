"""Event-time and arrival-time window jobs over ``action_log``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.plans import events as ev
from marketlake.session import fresh_dir
from marketlake.sources.files import read_source, store
from marketlake.streaming.landing import ROCKSDB
from marketlake.streaming.sources import stream_files
from marketlake.streaming.windows import event_windows, final_revisions, with_event_time, write_windows

# Rows of a micro-batch for each part of the state.
STATE_ROWS = 250_000


def _log(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "action_log")


def _timed(spark: SparkSession, source_dir: str, need_device: bool = True, keep_line: bool = False) -> DataFrame:
    """Timed action rows, parsed once and stored in the shared folder: the watermark reads them
    once per bucket level, and a stored table also cuts the lineage. The raw line is kept only
    when the result shows it."""
    rows = ev.timed_actions(_log(spark, source_dir), need_device)
    if not keep_line:
        rows = rows.drop("log")
    return store(rows, fresh_dir(spark, "timed_actions"))


def arrival_disorder(spark: SparkSession, source_dir: str) -> DataFrame:
    log = _log(spark, source_dir)
    return ev.arrival_disorder(log, _timed(spark, source_dir, need_device=False, keep_line=True))


def event_time_windows(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """3-second windows per device with 10 seconds of disorder; typed window rows are stored."""
    windows = ev.accepted_windows(ev.tagged_actions(_timed(spark, source_dir)))
    return store(windows, out or fresh_dir(spark, "event_time_windows"))


def allowed_lateness_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    """As ``event_time_windows``, with rows accepted up to 2 seconds after a window fires."""
    return ev.accepted_windows(ev.tagged_actions(_timed(spark, source_dir), lateness_ms=2000))


def late_action_rows(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Write late rows and accepted windows to separate outputs; return the late rows.

    Tagged rows are stored once for both outputs, so a lost executor doesn't cost them.
    """
    out = out or fresh_dir(spark, "late_action_rows")
    tagged = store(ev.tagged_actions(_timed(spark, source_dir)), fresh_dir(spark, "tagged_actions"))
    store(ev.accepted_windows(tagged), f"{out}/windows")
    return store(ev.late_rows(tagged), f"{out}/late")


def multi_source_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Windows closed by the slowest shipper host; the host list is the table's distinct hosts."""
    log = _log(spark, source_dir)
    hosts = sorted(r[0] for r in log.select("agent_host").distinct().collect())
    return ev.accepted_windows(ev.tagged_actions(_timed(spark, source_dir), sources=hosts))


def arrival_tumbling_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return ev.arrival_window_counts(_log(spark, source_dir), "10 seconds")


def arrival_sliding_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return ev.arrival_window_counts(_log(spark, source_dir), "10 seconds", "5 seconds")


def state_partitions(rows: int, cores: int, most: int) -> int:
    """Parts of a stream's state for micro-batches of up to ``rows`` rows: one a core, more if they get too large."""
    return max(1, min(most, max(cores, -(-rows // STATE_ROWS))))


def stream_event_windows_live(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Event-time windows as a live stream counts them: 3 seconds per device, 10 seconds of disorder.

    The log is replayed as it came in: each day's arrivals land in a folder, then the stream takes them as
    one micro-batch and stops until the next day. Spark moves the watermark between micro-batches, so a row
    is only dropped when an earlier day has closed its window, never because of rows of its own batch.
    Every change of a window is written; the last one is returned, for windows still open at the end too.
    """
    root = out or fresh_dir(spark, "stream_event_windows_live")
    rows = _timed(spark, source_dir).select("xaid", "acttime", F.to_date("arrived_at").alias("day"))
    arrivals = store(rows, f"{root}/arrivals", ["day"])
    days = sorted(map(tuple, arrivals.groupBy("day").count().collect()))
    conf = spark.conf
    settings = {
        # A day's own batch moves the watermark soon enough; an empty batch after each would take half as long again.
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
        # Every day opens and stores each part of the state anew, so there are only as many as its rows need.
        "spark.sql.shuffle.partitions": str(state_partitions(
            max((rows for _, rows in days), default=0), spark.sparkContext.defaultParallelism,
            int(conf.get("spark.sql.shuffle.partitions")))),
        # Opening it there reads the windows still open, not all changes since the first day.
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB,
    }
    before = {key: conf.get(key) for key in settings}
    for key, value in settings.items():
        conf.set(key, value)
    try:
        for day, _ in days:
            landed = arrivals.where(F.col("day") == day).drop("day")
            landed.write.mode("append").parquet(f"{root}/landed")
            stream = with_event_time(stream_files(spark, f"{root}/landed", "parquet", landed.schema))
            windows = event_windows(stream, "xaid", size_ms=3000, delay_ms=10_000)
            write_windows(windows, f"{root}/windows", f"{root}/checkpoint", mode="update").awaitTermination()
    finally:
        for key, value in before.items():
            conf.set(key, value)
    return final_revisions(spark.read.parquet(f"{root}/windows").drop("batch"))
