"""A training corpus from raw documents: filter, deduplicate, decontaminate, mask secrets, pack.

Every stage takes the documents that the stage before it kept, as read back from storage, and works on
all of them. All but the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.llm import decontamination, packing, secrets, simhash, toxicity
from marketlake.llm.common import small_batches, staged
from marketlake.llm.tokens import tokenizer_path
from marketlake.sources.files import read_source


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier, trained on the labelled ones, doesn't reject as toxic."""
    small_batches(spark)
    return toxicity.without_toxic(docs, read_source(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints differ in two bits at most."""
    small_batches(spark)
    return simhash.one_per_group(spark, docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return decontamination.without_leaks(spark, docs, read_source(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials in their texts masked."""
    small_batches(spark)
    return secrets.without_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as token pieces, each with its place in a training sequence."""
    small_batches(spark)
    return packing.pack(spark, packing.pieces(docs, tokenizer_path()))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, storing what each returns for the next one."""
    docs = read_source(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(spark, stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
