"""Pack many small files into a few container files of ``(file_name, content)`` records.

Small files cost a task and a metadata lookup each. Packing reads them once (Spark's
``binaryFile`` source) and writes a few Parquet containers; ``pack_sorted`` range-partitions by
name and sorts inside each container, so each holds a contiguous name range and Parquet's min/max
statistics let a name lookup skip the other containers. ``to_sequence_file`` writes Hadoop
SequenceFiles for tools that expect them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

RECORD_SCHEMA = "file_name string, content binary, n_bytes bigint"


def read_small_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Small files of a folder as ``(file_name, content, n_bytes)`` records."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    name = F.element_at(F.split(F.col("path"), "/"), -1)
    return files.select(name.alias("file_name"), "content", F.col("length").alias("n_bytes"))


def as_records(df: DataFrame) -> DataFrame:
    return df.select("file_name", "content", F.octet_length("content").cast("bigint").alias("n_bytes"))


def pack(records: DataFrame, out: str, containers: int) -> None:
    """Write records round-robin into ``containers`` Parquet files."""
    as_records(records).repartition(containers).write.mode("overwrite").parquet(out)


def pack_sorted(records: DataFrame, out: str, containers: int) -> None:
    """Write records into ``containers`` files, each a contiguous, sorted range of names."""
    (as_records(records).repartitionByRange(containers, "file_name").sortWithinPartitions("file_name")
     .write.mode("overwrite").parquet(out))


def read_packed(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RECORD_SCHEMA).parquet(path)


def read_packed_with_positions(spark: SparkSession, path: str) -> DataFrame:
    """Packed sorted records with ``position``, each name's rank 1..n in byte order.

    Containers hold contiguous ranges, so a name's rank is the number of names in containers
    with smaller names plus its rank inside its own container; only one row per container
    meets in a single task.
    """
    recs = read_packed(spark, path).withColumn("_file", F.col("_metadata.file_path"))
    per_file = recs.groupBy("_file").agg(F.min("file_name").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_first").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.select("_file", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("_file").orderBy("file_name")
    return (recs.join(offsets, "_file")
            .select("file_name", "content", "n_bytes",
                    (F.col("_offset") + F.row_number().over(inside)).cast("bigint").alias("position")))


def names_in_range(spark: SparkSession, path: str, first: str, last: str) -> DataFrame:
    """Records whose names fall in ``[first, last]``; the filter reaches the Parquet scan."""
    return read_packed(spark, path).where(F.col("file_name").between(first, last))


def to_sequence_file(records: DataFrame, out: str) -> None:
    """Write ``(file_name, content)`` as a Hadoop SequenceFile of Text keys and bytes values."""
    pairs = records.select("file_name", "content").rdd.map(lambda r: (r[0], bytearray(r[1])))
    pairs.saveAsSequenceFile(out)


def read_sequence_file(spark: SparkSession, path: str) -> DataFrame:
    rdd = spark.sparkContext.sequenceFile(path).map(lambda kv: (kv[0], bytes(kv[1])))
    return as_records(spark.createDataFrame(rdd, "file_name string, content binary"))


def container_count(path_size_bytes: int, target_bytes: int = 128 * 1024 * 1024) -> int:
    """Containers for a given input size: about one per ``target_bytes``, at least one."""
    return max(1, -(-path_size_bytes // target_bytes))
