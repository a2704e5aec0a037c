"""Streaming landing jobs: flatten collector bodies and land lines by day and route.

Landing writes through Spark's file sink: each micro-batch's files are committed in the sink's
log together with the source offsets in the checkpoint, so a restarted job neither loses nor
repeats lines, and readers of the folder only see committed files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlake.plans.ingest import flatten_actions


# Tasks that write a folder of one micro-batch.
FILES_PER_FOLDER = 4
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def dedupe_posts(posts: DataFrame) -> DataFrame:
    """Keep the first copy of each post (``post_id``), however late the others or the post itself arrive.

    The stream remembers every ``post_id``: one key per post, in a state store on disk.
    """
    return posts.dropDuplicates(["post_id"])


def land(df: DataFrame, out: str, checkpoint: str, partition_by: Sequence[str] = ("dt", "act"),
         fmt: str = "parquet", max_records_per_file: int = 0, available_now: bool = True,
         interval: str | None = None, files_per_folder: int = FILES_PER_FOLDER) -> StreamingQuery:
    """Write a stream into ``<out>/<col>=<value>/...`` folders.

    Each micro-batch is repartitioned by the folder columns and a hash of the row (the same on every
    retry), so a batch writes at most ``files_per_folder`` files into a folder and a busy folder is
    written by as many tasks. A batch's size is bounded by the trigger and the source's per-trigger
    limits. ``available_now`` processes what is there and stops (a scheduled run); otherwise the query
    keeps running with a trigger ``interval``, which with ``max_records_per_file`` sizes files.
    """
    if partition_by:
        df = df.repartition(*partition_by, F.pmod(F.xxhash64(*df.columns), F.lit(files_per_folder)))
    writer = (df.writeStream.format(fmt).option("path", out).option("checkpointLocation", checkpoint)
              .partitionBy(*partition_by).outputMode("append"))
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval or "1 minute")
    return writer.start()


def land_actions(posts: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Collector bodies (a stream of ``post_id, received_at, body``) to landed action lines.

    Seen posts are kept in RocksDB, so the state may outgrow the executors' memory.
    """
    conf, key = posts.sparkSession.conf, "spark.sql.streaming.stateStore.providerClass"
    before = conf.get(key)
    conf.set(key, ROCKSDB)
    try:
        return land(flatten_actions(dedupe_posts(posts), dedupe=False), out, checkpoint, available_now=available_now)
    finally:
        conf.set(key, before)
