"""Near-duplicate vectors: groups of embeddings linked by cosine similarity.

Three kinds of vectors are told apart, so that no large group of copies is ever compared pair by pair:

* equal vectors are combined first;
* crowds, around vectors that a sample finds many others close to: whoever is within half the linking
  angle of such a leader is linked to all others there, by the triangle inequality of angles. Only
  vectors at a crowd's border are compared with its members;
* the rest, dealt out to overlapping clusters. Each cluster builds a neighbour graph, the neighbour lists
  of a vector's clusters are united, and a search that begins at the cluster's medoid finds its links.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import graph
from marketlake.llm.common import components, staged
from marketlake.sources.files import read_source

MIN_COSINE = 0.9
SAMPLE, CLUSTER = 4096, 2000  # vectors that plan crowds and clusters; vectors per cluster, about
CROWD = 8  # sampled vectors that make a crowd
OVERLAP, MIN_RECALL, AUDITED = 2, 0.95, 200


def usable(vector: str | Column) -> Column:
    """Whether a vector can be compared: not NULL, all components finite, not all zero."""
    v = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(v, lambda x: x != 0), F.lit(False))


def matrix(column: pa.Array) -> np.ndarray:
    """Unit vectors in double precision from a column of equally long lists."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True, initial=0)  # keeps squares of extreme values finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


@dataclass
class Plan:
    """Crowd leaders and cluster centres, with the cosines that bound a crowd and its border."""
    leaders: np.ndarray
    centres: np.ndarray
    inner: float
    border: float


def plan(sample: np.ndarray, total: int, least: float = MIN_COSINE) -> Plan:
    """Find crowds and cluster centres in a sample of ``total`` vectors."""
    angle = np.arccos(least)
    inner, leaders, left = np.cos(angle / 2) + 1e-9, [], sample
    close = sample @ sample.T >= inner
    free = np.ones(len(sample), bool)
    while free.any() and (mates := (close & free).sum(1) * free).max() >= CROWD:
        leaders.append(sample[mates.argmax()])
        free &= ~close[mates.argmax()]
    left = sample[free] if free.any() else sample
    centres = left[:min(len(left), max(1, round(total / CLUSTER)))]
    for _ in range(8 if len(centres) > 1 else 0):
        nearest = (left @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, left)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 0, sums / np.maximum(length, 1e-12), centres)
    return Plan(np.array(leaders).reshape(-1, sample.shape[1]), centres, inner, np.cos(min(1.5 * angle, np.pi)))


def _placed(vectors: DataFrame, p: Plan, overlap: int) -> DataFrame:
    """Each vector's crowd (or -1), the other crowds it borders on, and the clusters of the rest."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = matrix(batch.column("embedding"))
                crowd, borders = np.full(len(x), -1), [[]] * len(x)
                if len(p.leaders):
                    to = x @ p.leaders.T
                    crowd = np.where(to.max(1) >= p.inner, to.argmax(1), -1)
                    near = to >= p.border - 1e-9
                    near[np.arange(len(x)), crowd] &= crowd < 0
                    borders = [np.flatnonzero(row).tolist() for row in near]
                clusters = np.argsort(-(x @ p.centres.T), axis=1, kind="stable")[:, :overlap]
                own = [c.tolist() if k < 0 else [] for c, k in zip(clusters, crowd)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), batch.column("copies"), batch.column("embedding"), pa.array(crowd, pa.int64()),
                     pa.array(borders, pa.list_(pa.int64())), pa.array(own, pa.list_(pa.int64()))],
                    names=["id", "copies", "embedding", "crowd", "borders", "clusters"])

    kind = vectors.schema["embedding"].dataType.simpleString()
    return vectors.mapInArrow(place, f"id long, copies long, embedding {kind}, crowd long, borders array<long>, "
                                     "clusters array<long>")


def _crowd_links(placed: DataFrame, least: float) -> DataFrame:
    """Links of crowd members: with the whole crowd, by its size, and with border vectors, compared one by one."""
    members = placed.where("crowd >= 0").select("id", "copies", "embedding", "crowd")
    crowds = members.groupBy("crowd").agg(F.sum("copies").alias("size"), F.min("id").alias("first"))
    inner = members.join(F.broadcast(crowds), "crowd").select(
        "id", F.col("first").alias("other"), (F.col("size") - F.col("copies")).alias("links"))
    outer = placed.select(F.explode("borders").alias("crowd"), F.col("id").alias("other"), (F.col("crowd") >= 0).alias(
        "crowded"), F.col("copies").alias("other_copies"), F.col("embedding").alias("other_embedding"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = matrix(batch.column("embedding")), matrix(batch.column("other_embedding"))
                linked = pa.array(np.einsum("nd,nd->n", a, b) >= least)
                yield batch.select(["id", "copies", "other", "crowded", "other_copies"]).filter(linked)

    found = members.join(outer, "crowd").mapInArrow(
        compare, "id long, copies long, other long, crowded boolean, other_copies long")
    found = staged(found.sparkSession, found, "border_links")
    return inner.unionAll(found.selectExpr("id", "other", "other_copies")).unionAll(
        found.where("not crowded").selectExpr("other", "id", "copies"))  # crowded ones are compared from their side too


def _graph_links(spark: SparkSession, placed: DataFrame, least: float) -> DataFrame:
    """Links among vectors outside crowds, found through the clusters' united neighbour graphs."""
    dealt = placed.where("crowd < 0").select("id", "copies", "embedding", F.posexplode("clusters").alias("rank", "cluster"))

    def build(table: pa.Table) -> pa.Table:
        ids, x = table.column("id").to_numpy(), matrix(table.column("embedding"))
        near = [ids[row[row >= 0]].tolist() for row in graph.build(x)]
        return pa.table({"id": ids, "near": pa.array(near, pa.list_(pa.int64()))})

    lists = dealt.groupBy("cluster").applyInArrow(build, "id long, near array<long>")
    united = lists.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))

    def link(table: pa.Table) -> pa.Table:
        ids, copies, x = table.column("id").to_numpy(), table.column("copies").to_numpy(), matrix(table.column("embedding"))
        order, lists = np.argsort(ids), table.column("near").combine_chunks()
        other, owner = lists.flatten().to_numpy(zero_copy_only=False), np.repeat(np.arange(len(ids)), lists.value_lengths())
        place = np.minimum(np.searchsorted(ids, other, sorter=order), len(ids) - 1)
        here = ids[order[place]] == other  # neighbours in other clusters are left out
        owner, other = owner[here], order[place[here]]
        sizes = np.bincount(owner, minlength=len(ids))
        near = np.full((len(ids), max(1, sizes.max())), -1)
        near[owner, np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = other
        home = np.flatnonzero(table.column("rank").to_numpy() == 0)
        found = graph.within(x, near, graph.medoid(x), x[home], least)
        a, b = np.repeat(home, list(map(len, found))), np.concatenate([*found, np.empty(0, np.int64)]).astype(np.int64)
        a, b = a[a != b], b[a != b]
        return pa.table({"id": ids[a], "other": ids[b], "copies": copies[a], "other_copies": copies[b]})

    found = dealt.join(united, "id").groupBy("cluster").applyInArrow(
        link, "id long, other long, copies long, other_copies long")
    # A link found from one end counts for both.
    both = found.selectExpr("id", "other", "other_copies as links").unionAll(found.selectExpr("other", "id", "copies"))
    return both.distinct()


def recall(placed: DataFrame, links: DataFrame, least: float, queries: int = AUDITED) -> float:
    """The share of its links that the graph found for a vector outside crowds, on average over some of them.

    They are compared with all others outside crowds. Links with crowds need no graph, and there are so
    many that they would hide lost ones. Vectors without links say nothing and are left out.
    """
    lone = placed.where("crowd < 0").select("id", "embedding")
    chosen = lone.orderBy(F.xxhash64("id", F.lit("audit"))).limit(queries).toArrow()
    if not chosen.num_rows:
        return 1.0
    ids, x = chosen.column("id").to_numpy(), matrix(chosen.column("embedding"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                own = batch.column("id").to_numpy()
                close = (matrix(batch.column("embedding")) @ x.T >= least) & (own[:, None] != ids)
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(close.sum(0))], names=["id", "links"])

    true = lone.mapInArrow(count, "id long, links long").groupBy("id").agg(F.sum("links").alias("links")).where("links > 0")
    found = links.where(F.col("id").isin(ids.tolist())).groupBy("id").agg(F.count("*").alias("found"))
    share = true.join(found, "id", "left").agg(F.avg(F.coalesce("found", F.lit(0)) / F.col("links"))).first()[0]
    return 1.0 if share is None else share


def link_vectors(spark: SparkSession, vectors: DataFrame, least: float = MIN_COSINE) -> DataFrame:
    """Links and groups of ``vectors(vec_id, embedding)``: ``(vec_id, n_links, component_id, kept)``.

    Two vectors are linked if their cosine is at least ``least``; ``n_links`` counts the others linked
    directly, ``component_id`` is the least id reachable, and ``kept`` marks the vector that has it.
    Vectors that are NULL, zero or hold NULL or non-finite components are linked with nothing, and so
    are those of another length than most. After linking, recall is measured against brute force for
    some vectors outside crowds; if it is too low, clusters overlap twice as much the next time.
    """
    vectors = vectors.select("vec_id", F.when(usable("embedding"), F.col("embedding")).alias("embedding"))
    length = vectors.groupBy(F.size("embedding").alias("n")).count().where("n > 0").orderBy(F.desc("count"), "n").first()
    fit = F.size("embedding") == (length["n"] if length else -1)
    distinct = staged(spark, vectors.where(fit & F.col("vec_id").isNotNull()).groupBy("embedding").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")), "distinct_vectors")
    total = distinct.count()
    drawn = distinct.where(F.pmod(F.xxhash64("id"), F.lit(1_000_003)) < 1_000_003 * min(1, SAMPLE / max(total, 1)))
    sample = drawn.orderBy("id").select("embedding").toArrow()
    if not sample.num_rows:
        sample = distinct.limit(1).select("embedding").toArrow()
    links = None
    if total:
        p, overlap = plan(matrix(sample.column("embedding")), total, least), OVERLAP
        while True:
            placed = staged(spark, _placed(distinct, p, overlap), "placed_vectors")
            found = staged(spark, _graph_links(spark, placed, least), "graph_links")
            if overlap >= len(p.centres) or recall(placed, found, least) >= MIN_RECALL:
                break
            overlap *= 2
        links = staged(spark, _crowd_links(placed, least), "crowd_links").unionAll(found)
    own = vectors.select("vec_id", F.when(fit, F.col("embedding")).alias("embedding"))
    if links is None:
        return own.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                          F.lit(True).alias("kept"))
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    groups = components(spark, links.select(F.col("id").alias("a"), F.col("other").alias("b")))
    known = distinct.join(counts, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))
    joined = own.join(known, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"))
    return joined.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def vector_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings, whatever their labels."""
    return link_vectors(spark, read_source(spark, source_dir, "embeddings"))
