"""Streaming jobs over stored tables replayed as streams: mirroring, routing, continuous SQL,
per-batch word counts and topic publishing. Each runs to the end of its input, runs again to show a
restart adds nothing, and returns what its sinks hold."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.session import fresh_dir
from marketlake.sources.files import read_source
from marketlake.streaming import routing, topics
from marketlake.streaming.sources import stream_table_file


def _run(start, times: int = 2) -> None:
    for _ in range(times):
        start().awaitTermination()


def mirror_crash_stream(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Copy every raw crash line to an alert sink and an archive sink; union of what they hold."""
    root = out or fresh_dir(spark, "mirror_crash_stream")
    sinks = {"alert": f"{root}/alert", "archive": f"{root}/archive"}

    def start():
        crashes = (stream_table_file(spark, source_dir, "action_log")
                   .where(F.col("act") == F.lit("5")).select("log", "arrived_at"))
        return routing.replicate(crashes, sinks, f"{root}/checkpoint")

    _run(start)
    held = [spark.read.parquet(path).select(F.lit(name).alias("sink"), "log", "arrived_at")
            for name, path in sinks.items()]
    return held[0].unionByName(held[1])


def route_actions_by_platform(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Route each raw action line to an android, ios or other sink by its platform field."""
    root = out or fresh_dir(spark, "route_actions_by_platform")

    def start():
        lines = stream_table_file(spark, source_dir, "action_log")
        routed = lines.select(routing.platform_route("log").alias("route"), "log", "arrived_at", "agent_host")
        return routing.write_routes(routed, f"{root}/routes", f"{root}/checkpoint")

    _run(start)
    return spark.read.parquet(f"{root}/routes").select("route", "log", "arrived_at", "agent_host")


LARGE_GIFTS_SQL = r"""SELECT uid, vid, try_cast(gold AS BIGINT) AS gold, timestamp
FROM {view}
WHERE gold RLIKE '^-?[0-9]+\\z' AND try_cast(gold AS BIGINT) >= {min_gold}"""


def large_gift_stream(spark: SparkSession, source_dir: str, out: str | None = None,
                      min_gold: int = 100) -> DataFrame:
    """Continuous SQL selection of large gifts from the gift stream, appended to a sink."""
    root = out or fresh_dir(spark, "large_gift_stream")
    view = f"gift_stream_{uuid.uuid4().hex[:8]}"

    def start():
        gifts = stream_table_file(spark, source_dir, "gift_record")
        selected = routing.stream_sql(spark, LARGE_GIFTS_SQL.format(view=view, min_gold=min_gold), **{view: gifts})
        return (selected.writeStream.format("parquet").option("path", f"{root}/large")
                .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())

    _run(start)
    spark.catalog.dropTempView(view)
    return spark.read.schema("uid string, vid string, gold bigint, timestamp bigint").parquet(f"{root}/large")


def batch_word_count(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Word counts of each micro-batch of arriving document text, stored per batch id."""
    root = out or fresh_dir(spark, "batch_word_count")

    def start():
        docs = stream_table_file(spark, source_dir, "documents").select("text")
        return routing.batch_word_counts(docs, f"{root}/counts", f"{root}/checkpoint")

    _run(start)
    return spark.read.parquet(f"{root}/counts").select("batch_id", "word", "count")


def publish_action_topic(spark: SparkSession, source_dir: str, servers: str | None = None,
                         topic: str = "app-actions") -> DataFrame:
    """Cleaned action lines as keyed topic records; sent to ``topic`` when ``servers`` is given."""
    records = topics.cleaned_action_records(read_source(spark, source_dir, "action_log"))
    if servers:
        topics.publish(records, servers, topic)
    return records
