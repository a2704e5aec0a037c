"""Ingestion jobs: collector bodies to landed action lines and straight to daily actives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.plans import ingest
from marketlake.jobs import staged
from marketlake.session import fresh_dir
from marketlake.sources.files import load_stored, read_source
from marketlake.streaming.landing import land, land_actions
from marketlake.streaming.sources import stream_table_file

LANDED_SCHEMA = "post_id bigint, action_index int, event_time timestamp_ntz, line string, dt date, act string"


def land_app_actions(spark: SparkSession, source_dir: str, out: str | None = None,
                     restarts: int = 1) -> DataFrame:
    """Stream new collector bodies into ``dt=/act=`` folders; run, stop and resume ``restarts``
    more times (later runs find nothing new), then read the landed lines back."""
    root = out or fresh_dir(spark, "land_app_actions")
    for _ in range(1 + restarts):
        query = land_actions(stream_table_file(spark, source_dir, "beacon_posts"),
                             f"{root}/lines", f"{root}/checkpoint")
        query.awaitTermination()
    landed = load_stored(spark, f"{root}/lines", spark.createDataFrame([], LANDED_SCHEMA).schema)
    return landed.select("post_id", "action_index", "dt", "act", "event_time", "line")


def land_raw_lines_by_route(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Stream raw action lines into text files under ``dt=/act=`` folders and return what has landed.

    Each run takes the lines that arrived since the last one into the same ``out``; the checkpoint there
    keeps a stopped run from losing or repeating any.
    """
    root = out or fresh_dir(spark, "land_raw_lines_by_route")
    lines = ingest.routed_lines(stream_table_file(spark, source_dir, "action_log").select("log", "arrived_at"))
    lines = lines.withColumn("dt", F.col("dt").cast("string"))  # text files take no date columns
    land(lines, f"{root}/lines", f"{root}/checkpoint", fmt="text").awaitTermination()
    # Only \n ends a line: a carriage return inside one stays there.
    landed = spark.read.schema("log string, dt string, act string").option("lineSep", "\n").text(f"{root}/lines")
    return landed.select(F.col("dt").cast("date").alias("dt"), "act", "log")


def flatten_posts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Batch form of the landing job's result."""
    return ingest.flatten_actions(read_source(spark, source_dir, "beacon_posts"))


def envelope_daily_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily active devices from collector bodies; the day's launches are stored once because the
    calendar and the counts both read them."""
    launches = staged(spark, ingest.envelope_launches(read_source(spark, source_dir, "beacon_posts")),
                      "envelope_launch_stage")
    return ingest.daily_active_from_launches(launches)
