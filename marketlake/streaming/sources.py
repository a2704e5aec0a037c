"""Streaming sources: new files in a folder, sockets and message topics.

File streams stand in for tailed logs and finite test streams: each micro-batch takes the files
that appeared since the last one, and the checkpoint records which files were taken, so a restart
neither skips nor repeats a file. Files must be complete when they appear (write, then rename).
"""

from __future__ import annotations

import json
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

KAFKA_FORMAT = "kafka"


def stream_files(spark: SparkSession, path: str, fmt: str, schema: T.StructType | str,
                 max_files_per_trigger: int | None = None, with_path: bool = False,
                 name_pattern: str | None = None) -> DataFrame:
    """New files under the folder ``path`` (optionally only names matching ``name_pattern``)."""
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if name_pattern:
        reader = reader.option("pathGlobFilter", name_pattern)
    df = reader.load(path)
    if with_path:
        df = df.withColumn("source_file", F.col("_metadata.file_path"))
    return df


def stream_table_file(spark: SparkSession, source_dir: str, name: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """Replay the stored table ``<source_dir>/<name>.parquet`` as a stream of its rows.

    A table stored as a folder is streamed part by part, and parts that land there later join the
    stream. A table that is a single file is found by its name in the source folder. A micro-batch
    takes at most ``max_files_per_trigger`` files.
    """
    path = f"{source_dir.rstrip('/')}/{name}.parquet"
    table = spark.read.parquet(path)
    single = [unquote(f).rsplit("/", 1)[-1] for f in table.inputFiles()[:1]] == [f"{name}.parquet"]
    return stream_files(spark, source_dir if single else path, "parquet", table.schema, max_files_per_trigger,
                        name_pattern=f"{name}.parquet" if single else None)


def stream_socket(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a socket (column ``value``); for demos, as it has no replay on restart."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load()


def kafka_start_options(start: str | dict | int) -> dict[str, str]:
    """Reader options for where to begin: ``earliest``, ``latest``, a per-partition offset map
    (saved offsets, as JSON ``{"topic": {"0": 42}}``) or a timestamp in epoch ms."""
    if isinstance(start, int):
        return {"startingTimestamp": str(start)}
    if isinstance(start, dict):
        return {"startingOffsets": json.dumps(start)}
    if start in ("earliest", "latest"):
        return {"startingOffsets": start}
    raise ValueError(f"unknown start {start!r}")


def stream_from_kafka(spark: SparkSession, servers: str, topics: str, start: str | dict | int = "latest",
                      extra: dict | None = None) -> DataFrame:
    """Records of ``topics`` as ``key``/``value`` strings plus topic, partition, offset, timestamp.

    After the first run the checkpoint's offsets decide where to resume; ``start`` applies only to
    a fresh checkpoint. Needs the Spark Kafka connector on the classpath.
    """
    reader = (spark.readStream.format(KAFKA_FORMAT).option("kafka.bootstrap.servers", servers)
              .option("subscribe", topics))
    for key, value in {**kafka_start_options(start), **(extra or {})}.items():
        reader = reader.option(key, value)
    return reader.load().selectExpr("CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value",
                                    "topic", "partition", "offset", "timestamp")
