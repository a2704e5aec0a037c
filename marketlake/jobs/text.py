"""Document text jobs over ``documents``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.plans import text
from marketlake.session import fresh_dir
from marketlake.sources.files import read_source


def word_count(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Word counts, written as ``word<TAB>count`` text lines (old output replaced) and read back.

    Words may hold tabs or carriage returns, so lines are split only at ``\\n`` and the count is
    the digits after the last tab.
    """
    counts = text.document_word_count(read_source(spark, source_dir, "documents"))
    out = out or fresh_dir(spark, "word_count")
    line = F.concat(F.col("word"), F.lit("\t"), F.col("count").cast("string"))
    counts.select(line.alias("value")).write.mode("overwrite").option("lineSep", "\n").text(out)
    back = spark.read.option("lineSep", "\n").text(out)
    pattern = r"(?s)^(.*)\t([0-9]+)$"
    return back.select(F.regexp_extract("value", pattern, 1).alias("word"),
                       F.regexp_extract("value", pattern, 2).cast("bigint").alias("count"))


def total_text_length(spark: SparkSession, source_dir: str) -> DataFrame:
    return text.document_text_length(read_source(spark, source_dir, "documents"))


def pack_small_files(spark: SparkSession, folder: str, out: str | None = None,
                     containers: int | None = None) -> DataFrame:
    """Pack the small files of ``folder`` into containers (about 128 MiB each) and read them back."""
    from marketlake.sources import packing
    records = packing.read_small_files(spark, folder)
    out = out or fresh_dir(spark, "packed_files")
    if containers is None:
        containers = packing.container_count(records.agg(F.sum("n_bytes")).first()[0] or 0)
    packing.pack(records, out, containers)
    return packing.read_packed(spark, out)
