"""Message topics: publish cleaned action lines with a stable key, and land consumed records.

Spark's Kafka sink delivers at least once. Each record carries a key derived from its content
(day, action type and raw line), so a consumer can drop redelivered copies by key. Consumed
records are landed under ``dt=/act=`` folders through the file sink; the source offsets live in
the checkpoint, so a restart resumes where the last committed batch ended.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlake.functions.columns import day_from_key, epoch_ms_to_utc, utc_wall_clock, with_json_fields
from marketlake.plans.behavior import ACTION_FIELDS, COMMON_FIELDS, has_device

KAFKA_FORMAT = "kafka"


def record_key(*cols: str | Column) -> Column:
    """A stable 256-bit hex key of the given columns (NULL-safe)."""
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("\u0000")) for c in cols]
    return F.sha2(F.concat_ws("\u0001", *parts), 256)


def cleaned_action_records(action_log: DataFrame) -> DataFrame:
    """Every action type cleaned (one row per distinct day, type and line; device required) and
    encoded as ``key``/``value`` JSON records for a topic."""
    fields = {key: (key, name, t) for act in ACTION_FIELDS
              for key, name, t in COMMON_FIELDS + ACTION_FIELDS[act]}
    lines = action_log.select("dt", "act", "log").distinct()
    parsed = with_json_fields(lines, "log", fields.values(), keep=["dt", "act", "log"])
    clean = parsed.where(has_device())
    body = F.struct(day_from_key("dt").alias("dt"), F.col("act").try_cast("int").alias("act"),
                    *[F.col(name) for _, name, _ in fields.values()])
    return clean.select(record_key("dt", "act", "log").alias("key"), F.to_json(body).alias("value"))


def publish(records: DataFrame, servers: str, topic: str, checkpoint: str | None = None) -> StreamingQuery | None:
    """Send ``key``/``value`` records to ``topic``: a stream through a checkpointed query, a table
    through one batch write. Needs the Spark Kafka connector."""
    if records.isStreaming:
        return (records.writeStream.format(KAFKA_FORMAT).option("kafka.bootstrap.servers", servers)
                .option("topic", topic).option("checkpointLocation", checkpoint).start())
    records.write.format(KAFKA_FORMAT).option("kafka.bootstrap.servers", servers).option("topic", topic).save()
    return None


def decode_action_records(records: DataFrame) -> DataFrame:
    """Topic records (``value`` bytes or text, record ``timestamp``) to raw action lines routed by
    event day and action type: the day comes from ``acttime``, else the record time."""
    lines = records.select("topic", "partition", "offset", F.col("value").cast("string").alias("log"),
                           utc_wall_clock(records, "timestamp").alias("arrived_at"))
    parsed = with_json_fields(lines, "log", [("act", "act", "int"), ("acttime", "acttime", "bigint")],
                              keep=lines.columns)
    event_time = F.coalesce(epoch_ms_to_utc("acttime"), F.col("arrived_at"))
    return parsed.select("topic", "partition", "offset", "log", "arrived_at", F.to_date(event_time).alias("dt"),
                         F.col("act").cast("string").alias("act"))


def land_records(records: DataFrame, out: str, checkpoint: str | None = None) -> StreamingQuery | None:
    """Land decoded records under ``dt=/act=`` (a few files per folder); a stream is checkpointed,
    a table overwrites."""
    lines = decode_action_records(records)
    if lines.isStreaming:
        return (lines.repartition("dt", "act").writeStream.format("parquet").option("path", out)
                .option("checkpointLocation", checkpoint).partitionBy("dt", "act").trigger(availableNow=True).start())
    lines.hint("rebalance", "dt", "act").write.mode("overwrite").partitionBy("dt", "act").parquet(out)
    return None


def next_offsets(records: DataFrame) -> DataFrame:
    """Per topic partition, the offset to resume from after these records (last + 1)."""
    return records.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next_offset"))
