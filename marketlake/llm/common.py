"""Shared steps of the corpus operators: staged tables, connected components, removing documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.session import fresh_dir

# A table of a few numbers per row is broadcast up to this many rows (some tens of megabytes).
BROADCAST_ROWS = 500_000


def staged(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a table to the session's shared folder and return it as read back.

    What was computed survives lost executors, is computed once, and starts a short lineage.
    """
    out = fresh_dir(spark, name)
    df.write.parquet(out)
    return spark.read.schema(df.schema).parquet(out)


def small_batches(spark: SparkSession, rows: int = 2000) -> None:
    """From now on, hand rows to Python ``rows`` at a time: Spark's 10,000 take much memory when rows are texts."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))


def bounded_broadcast(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a staged table for broadcast if it has at most ``rows`` rows; larger ones are shuffled."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores put before it until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def text_key(text: str | Column = "text") -> Column:
    """A 64-bit key of a whole text; a NULL text counts as empty."""
    return F.xxhash64(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))


def without_listed(docs: DataFrame, listed: DataFrame) -> DataFrame:
    """Documents whose id and text are not in ``listed(doc_id, text_key)``, all columns kept.

    Rows that share an id are told apart by their text, and NULL ids compare equal. A short list is
    broadcast; a long one is joined by shuffle.
    """
    key, other_id, other_key = (free_name(docs, n) for n in ("text_key", "listed_id", "listed_key"))
    listed = bounded_broadcast(listed.select(F.col("doc_id").alias(other_id), F.col("text_key").alias(other_key)))
    keyed = docs.withColumn(key, text_key(docs["text"]))
    same = keyed["doc_id"].eqNullSafe(listed[other_id]) & (keyed[key] == listed[other_key])
    return keyed.join(listed, same, "left_anti").select(*[keyed[f"`{c}`"] for c in docs.columns])


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Connected components of ``links(a, b)``: each linked number and the least one reachable.

    Alternates two star steps (every node hands the least neighbour it knows first to its larger
    and then to its smaller neighbours) until nothing changes, which takes a number of passes that
    grows with the logarithm of the longest chain. All passes are grouped minima and joins; a node
    with very many neighbours is combined before the shuffle. Returns ``(node, component)``; numbers
    without a link to another are left out.
    """
    high, low = F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    pairs = staged(spark, links.where("a <> b").select(high, low).distinct(), "components")
    state = None
    while True:
        new = pairs.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if new == state or not new[0]:
            return pairs.select(F.col("high").alias("node"), F.col("low").alias("component"))
        state = new
        both = pairs.select(F.col("high").alias("node"), F.col("low").alias("near")).unionAll(
            pairs.select(F.col("low").alias("node"), F.col("high").alias("near")))
        least = both.groupBy("near").agg(F.least(F.min("node"), F.col("near")).alias("least"))
        larger = both.where("node > near").join(least, "near").select(
            F.col("node").alias("high"), F.col("least").alias("low")).distinct()
        smaller = larger.groupBy("high").agg(F.min("low").alias("least"))
        down = larger.join(smaller, "high").where("low <> least").select(F.col("low").alias("high"),
                                                                       F.col("least").alias("low"))
        up = smaller.select("high", F.col("least").alias("low"))
        pairs = staged(spark, down.unionAll(up).distinct(), "components")


def fold(folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo ``folds``. A NULL id counts as empty."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, training: Column, rows: int) -> pd.DataFrame:
    """About ``rows`` labelled texts for training a model, as pandas ``(text, label)``.

    Documents are drawn by a hash of their id from the rows where ``training`` holds and the label is
    known, so a rerun draws the same ones; with fewer than ``rows`` all are taken. Rows are ordered by
    id and text, which makes training repeatable.
    """
    known = labels.where(training & F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).alias("label"))
    share = min(1.0, rows / max(known.count(), 1))
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003)
    chosen = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").toPandas()
    chosen["text"] = chosen["text"].fillna("")
    return chosen.sort_values(["doc_id", "text"], ignore_index=True)[["text", "label"]]


def score_texts(docs: DataFrame, score: Callable[[str], float]) -> DataFrame:
    """Add ``score``, computed from each whole text alone; a NULL text counts as empty."""
    @F.pandas_udf("double")
    def scores(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([score(t or "") for t in batch], dtype=float)

    return docs.withColumn("score", scores("text"))
