"""Dealing documents out to shards through a lookup table that permutations fill."""

from __future__ import annotations

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.session import fresh_dir
from marketlake.sources.files import read_source

TABLE_SLOTS = 65_537  # prime, so that every step visits all slots
SHARDS = tuple(f"shard-{n:04d}" for n in range(256))


def lookup_table(shards: tuple[str, ...], slots: int = TABLE_SLOTS) -> list[int]:
    """The shard that owns each slot, as its place in ``shards``.

    Each shard prefers the slots in an order of its own (a start and a step from its name). Shards
    take turns; each claims its first preferred slot that is still free. So shares differ by one slot
    at most, and adding or removing a shard moves few slots between the others.
    """
    if not 0 < len(shards) <= slots:
        raise ValueError("there must be a shard, and a slot for each")
    owner, at, step, claimed = [-1] * slots, [], [], 0
    for name in shards:
        at.append(xxhash.xxh64_intdigest(name, 1) % slots)
        step.append(xxhash.xxh64_intdigest(name, 2) % (slots - 1) + 1)
    while True:
        for shard in range(len(shards)):
            while owner[at[shard]] >= 0:
                at[shard] = (at[shard] + step[shard]) % slots
            owner[at[shard]] = shard
            claimed += 1
            if claimed == slots:
                return owner


def place(df: DataFrame, key: str | Column, shards: tuple[str, ...] = SHARDS, slots: int = TABLE_SLOTS) -> DataFrame:
    """Add ``slot`` and ``shard`` to each row by a hash of its key.

    The table has ``slots`` rows whatever the data, and is broadcast. Rows with the same key, NULL
    included, go to the same shard. Columns of the input called ``slot`` or ``shard`` are replaced.
    """
    table = pd.DataFrame({"slot": range(slots), "shard": [shards[n] for n in lookup_table(shards, slots)]})
    owners = F.broadcast(df.sparkSession.createDataFrame(table, "slot long, shard string"))
    hashed = df.withColumn("slot", F.pmod(F.xxhash64(key), F.lit(slots)))
    return hashed.drop("shard").join(owners, "slot").select(*[c for c in df.columns if c not in ("slot", "shard")],
                                                            "slot", "shard")


def write_shards(df: DataFrame, key: str, out: str, shards: tuple[str, ...] = SHARDS) -> None:
    """Store rows in one folder per shard (``shard=...``); a large shard has several files."""
    placed = place(df, key, shards).drop("slot")
    placed.hint("rebalance", "shard").write.partitionBy("shard").parquet(out)


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store all documents by shard, dealt out by their id, and return where each one lies."""
    out = fresh_dir(spark, "document_shards")
    docs = read_source(spark, source_dir, "documents")
    write_shards(docs, "doc_id", out)
    placed = T.StructType([docs.schema["doc_id"], T.StructField("shard", T.StringType())])
    return spark.read.schema(placed).parquet(out)
