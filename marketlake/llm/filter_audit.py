"""How document filters act on each other: what each one removes in every order of applying them.

A document's fate depends only on the set of filters that it fails. Documents are therefore counted by
that set first; each of the few cells is then folded through all orders.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlake.llm.common import staged
from marketlake.sources.files import read_source

WHITE_SPACE = " \t\n\x0b\f\r"
# Letters of the filters in ``failures``: short, repetitive, shouting, markup, copy.
FILTERS = "ABCDE"
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def text_failures(text: Column) -> list[Column]:
    """Which filters a text fails by itself.

    Short: under 100 words. Repetitive: under 80 distinct words in a hundred. Shouting: over a tenth of
    the characters are capitals A to Z. Markup: any of ``#$%&*|``.
    """
    # A text without words splits into one empty word, for which the first two tests come out the same.
    words = F.split(F.btrim(text, F.lit(WHITE_SPACE)), r"[\x20\x09-\x0D]+")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return [F.size(words) < 100, 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
            100 * capitals > 10 * F.length(text), text.rlike("[#$%&*|]")]


def failures(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per ``part`` and ``mask``: bit n is set where a document fails the n-th filter.

    ``part`` is the language, ``good`` and ``toxic`` count the documents labelled so. The last filter
    finds copies: documents whose text equals that of one with a smaller id. NULL texts and languages are
    empty, and a NULL id is smaller than all others. Rows that repeat an id and a text don't make each
    other copies, and an id labelled twice takes the greater labels.
    """
    text = F.coalesce("text", F.lit(""))
    mask = sum((F.when(fails, 1 << n).otherwise(0) for n, fails in enumerate(text_failures(text))), F.lit(0))
    keyed = staged(spark, docs.select(
        F.coalesce("doc_id", F.lit(-2 ** 63)).alias("doc_id"), F.coalesce("lang", F.lit("")).alias("part"),
        F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"), mask.alias("mask")), "filter_masks")
    # Joined on the text and the id, so that the copies of a frequent text don't meet in one task.
    firsts = keyed.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    known = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    copy = F.when(F.col("first").isNull(), 1 << len(FILTERS) - 1).otherwise(0)
    return (keyed.join(firsts, ["digest", "doc_id"], "left").join(known, "doc_id", "left")
            .groupBy("part", (F.col("mask") + copy).alias("mask"))
            .agg(F.count(F.lit(1)).alias("documents"), F.count_if(F.col("quality") == 1).alias("good"),
                 F.count_if(F.col("toxic") == 1).alias("toxic")))


def fates(order: Column) -> Column:
    """Fold a cell of ``failures`` through one order of filters: an array with a struct of counts per step."""
    documents, none = F.col("documents"), F.lit(0).cast("long")

    def step(done: Column, number: Column) -> Column:
        left = F.coalesce(F.try_element_at(done, F.lit(-1))["kept"], documents)
        fails = F.getbit("mask", number) == 1
        goes = fails & (left > 0)
        counts = (F.when(fails, none).otherwise(left), F.when(goes, documents), F.when(fails & ~goes, documents),
                  F.when(fails & (F.bit_count("mask") == 1), documents), F.when(goes, F.col("good")),
                  F.when(goes, F.col("toxic")))
        return F.concat(done, F.array(F.struct(*[F.coalesce(c, none).alias(n) for c, n in zip(counts, COUNTS)])))

    empty = F.array().cast(f"array<struct<{','.join(f'{name}:bigint' for name in COUNTS)}>>")
    return F.aggregate(order, empty, step)


def filter_effects(cells: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What each filter does at each step of every order, per part, from the cells of ``failures``.

    Returns ``part``, ``filter_order``, ``step`` (from 1), ``filter`` and the documents ``kept`` after the
    step, ``removed`` by it, ``redundant`` (failing, but gone before), ``unique_fails`` (failing this filter
    alone), ``good_lost`` and ``toxic_lost`` (removed with that label), and ``shapley``: what the filter
    removes, summed over all orders. All orders go out with the plan as one constant array.
    """
    numbers = list(permutations(range(len(filters))))
    folded = F.flatten(F.transform(F.lit([list(order) for order in numbers]), fates))
    names = F.lit(["".join(filters[n] for n in order) for order in numbers])
    summed = (cells.select("part", F.posexplode(folded).alias("at", "counts"))
              .groupBy("part", "at").agg(*[F.sum(f"counts.{name}").alias(name) for name in COUNTS]))
    step = F.col("at") % len(filters) + 1
    named = summed.select("part", F.get(names, F.expr(f"int(at div {len(filters)})")).alias("filter_order"),
                          step.cast("int").alias("step"), *COUNTS)
    named = named.withColumn("filter", F.substring("filter_order", F.col("step"), F.lit(1)))
    total = F.sum("removed").over(Window.partitionBy("part", "filter"))
    return named.select("part", "filter_order", "step", "filter", *COUNTS, total.alias("shapley"))


def document_filter_effects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit five filters over all documents, per language."""
    return filter_effects(failures(spark, read_source(spark, source_dir, "documents"),
                                   read_source(spark, source_dir, "labels")))
