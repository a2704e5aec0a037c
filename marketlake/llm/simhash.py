"""Near-duplicate documents by fingerprints that differ in few bits.

Fingerprints are compared through vantage-point trees: a node splits its fingerprints by their
Hamming distance to a vantage point, and by the triangle inequality two fingerprints that differ in
at most r bits have distances at most r apart. So it is enough to hand those outside a node's radius
by up to r bits to the inner branch as well: every close pair then meets in a leaf.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import components, free_name, staged, text_key, without_listed
from marketlake.sources.files import read_source

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
# Fingerprints that plan the shards (a sample), in one shard (about), and compared with all others at once.
SAMPLE, SHARD, LEAF = 50_000, 16_384, 512


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included.

    A-Z are lower-cased and words end at ASCII white space. A bit is set if it is set in over half
    of the shingles' hashes. A text of fewer words is one shingle; without words it is 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    whole, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words])
    starts = (ends - np.fromiter(map(len, words), np.int64, len(words)) - 1).tolist()
    digest, seed = xxhash.xxh64_intdigest, HASH_SEED
    last = (ends[min(shingle, len(words)) - 1:] - 1).tolist()
    hashes = np.array([digest(whole[a:b], seed) for a, b in zip(starts, last)], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 4096):
        ones += np.unpackbits(hashes[at:at + 4096].view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, text_key, fingerprint)`` of each document, from its whole text."""
    @F.pandas_udf("long")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(np.array([fingerprint(t, shingle) for t in batch], np.uint64).view(np.int64))

    return docs.select("doc_id", text_key().alias("text_key"), of("text").alias("fingerprint"))


@dataclass
class Node:
    """A split: fingerprints within ``radius`` bits of ``vantage`` go inside. Leaves have a number."""
    vantage: int = 0
    radius: int = 0
    inside: Node | None = None
    outside: Node | None = None
    leaf: int = -1


def _distances(points: np.ndarray, to: int | np.integer) -> np.ndarray:
    return np.bitwise_count(points ^ np.uint64(to))


def choose_split(points: np.ndarray, bits: int) -> tuple[int, int] | None:
    """A vantage point and a radius that leave the least in the larger branch, or None.

    Tries a few points spread over the array. The inner branch is counted with those that lie up to
    ``bits`` outside the radius; a split must spare each branch a tenth of the points.
    """
    best, found = 0.9 * len(points), None
    for vantage in points[np.linspace(0, len(points) - 1, 8).astype(int)]:
        up_to = np.cumsum(np.bincount(_distances(points, vantage), minlength=65 + bits))
        larger = np.maximum(up_to[bits:], len(points) - up_to[:len(up_to) - bits])
        if larger.min() < best:
            best, found = larger.min(), (int(vantage), int(larger.argmin()))
    return found


def plan_shards(sample: np.ndarray, total: int, bits: int = MAX_BITS, shard: int = SHARD) -> Node:
    """The top of the tree, from a sample of ``total`` fingerprints; its leaves are the shards."""
    leaves = 0

    def grow(points: np.ndarray) -> Node:
        nonlocal leaves
        if len(points) * total <= shard * len(sample) or len(points) < 32 or not (split := choose_split(points, bits)):
            leaves += 1
            return Node(leaf=leaves - 1)
        away = _distances(points, split[0])
        return Node(*split, grow(points[away <= split[1] + bits]), grow(points[away > split[1]]))

    return grow(sample)


def shards_of(points: np.ndarray, tree: Node, bits: int = MAX_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``points`` and the shards they go to: their own, and others whose border is near."""
    rows, shards, todo = [], [], [(tree, np.arange(len(points)))]
    while todo:
        node, own = todo.pop()
        if node.leaf >= 0:
            rows.append(own)
            shards.append(np.full(len(own), node.leaf))
        elif len(own):
            away = _distances(points[own], node.vantage)
            todo += [(node.inside, own[away <= node.radius + bits]), (node.outside, own[away > node.radius])]
    return np.concatenate(rows), np.concatenate(shards)


def _least_linked(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``size`` items the least item reachable through the links ``a``-``b``."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def _around(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect just the points at most 2 bits apart, in linear space.

    Two such points have a common neighbour at most one bit from each, and all points within one bit
    of the same value are at most 2 bits apart: it links the points that meet at each value.
    """
    flips = np.concatenate([[np.uint64(0)], np.uint64(1) << np.arange(64, dtype=np.uint64)])
    links = [], []
    for top in range(16):  # values are handled in sixteen parts by their leading bits
        values = (points[:, None] ^ flips).ravel()
        own = np.flatnonzero(values >> np.uint64(60) == top)
        own = own[np.argsort(values[own], kind="stable")]
        same = np.flatnonzero(values[own[1:]] == values[own[:-1]])
        links[0].append(own[same] // 65)
        links[1].append(own[same + 1] // 65)
    return np.concatenate(links[0]), np.concatenate(links[1])


def close_links(points: np.ndarray, bits: int = MAX_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Rows of distinct fingerprints with the least row reachable through links inside this shard.

    The shard is split on by a vantage-point tree down to small leaves that are compared in full. Where
    a crowd is so dense that no split spares anything, it is linked through shared neighbours.
    """
    first, second, todo = [], [], [np.arange(len(points))]
    while todo:
        own = todo.pop()
        if len(own) > LEAF and (split := choose_split(points[own], bits)):
            away = _distances(points[own], split[0])
            todo += [own[away <= split[1] + bits], own[away > split[1]]]
        elif len(own) > 8 * LEAF and bits == 2:
            a, b = _around(points[own])
            first.append(own[a])
            second.append(own[b])
        else:
            for at in range(0, len(own), LEAF):
                a, b = np.nonzero(np.bitwise_count(points[own[at:at + LEAF], None] ^ points[own]) <= bits)
                first.append(own[a + at])
                second.append(own[b])
    least = _least_linked(len(points), np.concatenate(first), np.concatenate(second)) if first else np.arange(0)
    linked = np.flatnonzero(least != np.arange(len(points)))
    return linked, least[linked]


def near_groups(spark: SparkSession, prints: DataFrame, bits: int = MAX_BITS) -> DataFrame:
    """Groups of ``prints(doc_id, fingerprint)`` connected by fingerprints at most ``bits`` apart.

    Equal fingerprints are combined first, so copies cost one comparison. A bounded sample plans the
    shards; every fingerprint goes to its own shard and to those whose border is near; each shard
    returns a link for each fingerprint that has one, never all pairs, and links are joined across
    shards. Returns ``(fingerprint, component_id)`` for every distinct fingerprint, where
    ``component_id`` is the least ``doc_id`` of the group (NULL if it has NULL ids only).
    """
    distinct = staged(spark, prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    total = distinct.count()
    rank = F.xxhash64("fingerprint", F.lit("sample"))
    share = min(1.0, 1.2 * SAMPLE / max(total, 1))
    chosen = distinct.where(rank <= F.lit(int(-2 ** 63 + share * (2 ** 64 - 1)) if share < 1 else 2 ** 63 - 1))
    sample = chosen.select("fingerprint").toPandas()["fingerprint"].to_numpy(np.int64).view(np.uint64)
    tree = plan_shards(np.sort(sample), total, bits)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("fingerprint").to_numpy()
            rows, shards = shards_of(values.view(np.uint64), tree, bits)
            yield pa.RecordBatch.from_arrays([pa.array(shards, pa.int64()), pa.array(values[rows])],
                                             names=["shard", "fingerprint"])

    def link(table: pa.Table) -> pa.Table:
        values = table.column("fingerprint").to_numpy()
        a, b = close_links(values.view(np.uint64), bits)
        return pa.table({"a": values[a], "b": values[b]})

    dealt = distinct.select("fingerprint").mapInArrow(deal, "shard long, fingerprint long")
    links = dealt.groupBy("shard").applyInArrow(link, "a long, b long")
    roots = components(spark, links).withColumnRenamed("node", "fingerprint")
    grouped = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("component", "fingerprint"))
    grouped = staged(spark, grouped.select("fingerprint", "root", "first_id"), "fingerprint_groups")
    least = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return grouped.join(least, "root").select("fingerprint", "component_id")


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    A NULL text is empty. Repeated rows and documents without words are grouped like any others.
    """
    prints = staged(spark, fingerprints(read_source(spark, source_dir, "documents")), "document_prints")
    shown = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    groups = near_groups(spark, prints)
    return prints.join(groups, "fingerprint").select("doc_id", shown, "component_id")


def one_per_group(spark: SparkSession, docs: DataFrame, shingle: int = SHINGLE_WORDS,
                  bits: int = MAX_BITS) -> DataFrame:
    """Documents with one of each near-duplicate group, all columns kept.

    The document with the least id stays, NULL ids after all others, then the one with the least key
    of its text. Rows that repeat both id and text are one document, of which one row stays.
    """
    prints = staged(spark, fingerprints(docs, shingle), "document_prints")
    groups = near_groups(spark, prints.withColumn("doc_id", F.xxhash64("fingerprint")), bits)
    grouped = prints.join(groups.withColumnRenamed("component_id", "group"), "fingerprint")
    rows = staged(spark, grouped.groupBy("group", "doc_id", "text_key").agg(F.count("*").alias("n")), "group_members")
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_key")
    first = rows.groupBy("group").agg(F.min(order).alias("first"))
    marked = rows.join(first, "group").withColumn("kept", order.eqNullSafe(F.col("first")))
    marked = staged(spark, marked.where("not kept or n > 1").select("doc_id", "text_key", "kept"), "group_rest")
    single = without_listed(docs, marked)
    repeated = marked.where("kept")
    if repeated.isEmpty():
        return single
    id_, key, other = (free_name(docs, n) for n in ("listed_id", "text_key", "listed_key"))
    keyed = docs.withColumn(key, text_key(docs["text"]))
    listed = repeated.select(F.col("doc_id").alias(id_), F.col("text_key").alias(other))
    same = keyed["doc_id"].eqNullSafe(listed[id_]) & (keyed[key] == listed[other])
    again = keyed.join(listed, same, "left_semi").dropDuplicates(["doc_id", key]).drop(key)
    return single.unionByName(again)
