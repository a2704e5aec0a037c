"""Ranked lexical search: the best documents for each of many short queries, exact and in integers.

Terms are runs of letters and digits. A term is worth more the rarer it is, and a document's score for
it grows ever slower with repeats and shrinks with the document's length. Documents are read in shards.
In each, a score is first built from the rarer terms; frequent ones are only looked up for documents
that can still reach the best ten, also of the shards read before. How much frequent terms can add is bounded by pairs: the most that two
of them give together in any document is less than the sum of what each gives at most.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain, groupby, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlake.llm.common import staged
from marketlake.sources.files import read_source

TOP = 10
# Queries answered in one pass, by the characters of their different terms and four for each use of a term in a
# query: this bounds the vocabulary and the queries that go to each task.
PASS_CHARS = 10_000_000
SHARD_DOCUMENTS = 30_000
SHARD_POSTINGS = 4_000_000
FREQUENT_TERMS = 128
# So few documents get all their frequent terms at once.
FEW_ROWS = 500

# ASCII characters other than letters and digits become spaces, and A to Z small letters; the bytes of all
# other characters belong to terms.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))

HIT_SCHEMA = "item_id long, doc_id long, score long"


def split_terms(text: bytes | None) -> list[bytes]:
    """A UTF-8 text's terms in order; none if it is NULL."""
    return (text or b"").translate(_LETTERS).split()


def term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document: ``length`` in terms, the numbers of its ``terms`` in the vocabulary, and their ``counts``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = [split_terms(text) for text in part.column("text").to_pylist()]
                lengths = np.array([len(terms) for terms in found], np.int64)
                numbers = np.fromiter(map(vocabulary.get, chain.from_iterable(found), repeat(-1)), np.int64, lengths.sum())
                keys = (np.repeat(np.arange(len(found)), lengths) << 32 | numbers)[numbers >= 0]
                keys, counts = np.unique(keys, return_counts=True)
                starts = pa.array(np.searchsorted(keys, np.arange(len(found) + 1) << 32).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(lengths),
                     pa.ListArray.from_arrays(starts, pa.array((keys & 0xFFFFFFFF).astype(np.int32))),
                     pa.ListArray.from_arrays(starts, pa.array(counts.astype(np.int32)))],
                    names=["doc_id", "length", "terms", "counts"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(count, "doc_id long, length long, terms array<int>, counts array<int>")


class Shard:
    """An inverted index of some documents: postings by term, and joint maxima for pairs of frequent terms."""

    def __init__(self, table: pa.Table, weights: np.ndarray, documents: int, total: int):
        """``documents`` with a term and the ``total`` of all lengths are those of the whole collection."""
        table = table.combine_chunks()
        self.ids = table.column("doc_id").combine_chunks()
        self.order = self.ids.fill_null(-2 ** 63).to_numpy()
        terms, counts = (table.column(name).combine_chunks() for name in ("terms", "counts"))
        sizes = np.diff(terms.offsets.to_numpy())
        terms, tf = terms.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64)
        rows = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        spread = 10 + 90 * table.column("length").to_numpy() * documents // max(total, 1)
        order = np.argsort(terms, kind="stable")
        self.rows = rows[order]
        # Whole numbers far below 2 ** 53, which doubles add exactly.
        self.gains = (weights[terms] * (1_000_000_000 * tf // (1000 * tf + 8 * spread[rows])))[order].astype(float)
        self.starts = np.searchsorted(terms[order], np.arange(len(weights) + 1))
        holding = np.diff(self.starts)
        frequent = np.argsort(-holding, kind="stable")[:FREQUENT_TERMS]
        self.place = np.full(len(weights), -1)
        self.place[frequent] = np.arange(len(frequent))
        self.dense = np.zeros((len(frequent), len(self.ids)))
        for at, term in enumerate(frequent):
            self.dense[at, self.rows[self.starts[term]:self.starts[term + 1]]] = self.gains[self.starts[term]:self.starts[term + 1]]
        self.most = self.dense.max(axis=1, initial=0)
        self.joint = np.zeros((len(frequent), len(frequent)))
        for at, one in enumerate(self.dense):
            self.joint[at:, at] = self.joint[at, at:] = (self.dense[at:] + one).max(axis=1, initial=0)

    def bounds(self, places: np.ndarray) -> np.ndarray:
        """The most that the frequent terms from each place of the list on can add to a score."""
        back = places[::-1]
        pairs = np.concatenate([[0], np.cumsum(self.joint[back[:len(back) // 2 * 2:2], back[1::2]])])
        left = np.arange(len(places), -1, -1)
        return pairs[left // 2] + np.where(left % 2, np.append(self.most[places], 0), 0)

    def best(self, terms: np.ndarray, top: int = TOP, least: float = 1) -> tuple[np.ndarray, np.ndarray]:
        """Rows and scores of the ``top`` documents for a query's terms, equal scores by ascending id.

        Documents with a score below ``least`` are left out.
        """
        places = self.place[terms]
        rare = [slice(self.starts[t], self.starts[t + 1]) for t in terms[places < 0]]
        places = places[places >= 0]
        places = places[np.argsort(-self.most[places], kind="stable")]
        scores = np.zeros(len(self.ids))
        if rare:
            # Added, not assigned: without any posting, bincount gives whole numbers in spite of its weights.
            scores += np.bincount(np.concatenate([self.rows[s] for s in rare]),
                                  np.concatenate([self.gains[s] for s in rare]), len(self.ids))
        bounds, done = self.bounds(places), 0

        def raised(scores: np.ndarray) -> float:
            return max(np.partition(scores, -top)[-top], least) if len(scores) >= top else least

        if bounds[0] >= least:
            least = raised(scores)
        while done < len(places) and bounds[done] >= least:
            scores += self.dense[places[done:done + 4]].sum(axis=0)
            done = min(done + 4, len(places))
            least = raised(scores)
        rows = np.flatnonzero(scores + bounds[done] >= least)
        scores = scores[rows]
        while done < len(places) and len(rows) > FEW_ROWS:
            scores += self.dense[places[done], rows]
            done += 1
            least = raised(scores)
            able = scores + bounds[done] >= least
            rows, scores = rows[able], scores[able]
        scores += self.dense[places[done:, None], rows].sum(axis=0)
        able = scores >= raised(scores)
        rows, scores = rows[able], scores[able]
        first = np.lexsort((self.order[rows], -scores))[:top]
        return rows[first], scores[first]


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, postings = [], 0
    for batch in batches:
        held.append(batch)
        postings += len(batch.column("terms").flatten())
        if postings >= SHARD_POSTINGS or sum(b.num_rows for b in held) >= SHARD_DOCUMENTS:
            yield pa.Table.from_batches(held)
            held, postings = [], 0
    if held:
        yield pa.Table.from_batches(held)


def search(spark: SparkSession, docs: DataFrame, items: DataFrame, top: int = TOP,
           pass_chars: int = PASS_CHARS) -> DataFrame:
    """Rank documents ``(doc_id, text)`` for each query of ``items(item_id, text)``.

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``: up to ``top`` documents with a score
    above 0, equal scores by ascending id. NULL texts have no terms. Rows that share an ``item_id`` are one
    query; rows that share a ``doc_id`` are ranked each. Very many queries are answered in several passes
    over the documents. An item without a match has no row.
    """
    hits = None
    for vocabulary, queries in query_passes(items, pass_chars):
        found = best_matches(spark, docs, vocabulary, queries, top)
        hits = found if hits is None else hits.unionAll(found)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_first("doc_id"))
    ranked = hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("item_id", "rank", "doc_id", "score")


def query_passes(items: DataFrame, pass_chars: int) -> Iterator[tuple[dict[bytes, int], dict[int | None, np.ndarray]]]:
    """Portions of the queries: the numbers of their terms, and by ``item_id`` the terms as numbers."""
    keyed = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("binary").alias("text"))
    vocabulary: dict[bytes, int] = {}
    queries: dict[int | None, np.ndarray] = {}
    held = 0
    for item_id, rows in groupby(keyed.orderBy("item_id").toLocalIterator(), itemgetter(0)):
        terms = {term for _, text in rows for term in split_terms(bytes(text or b""))}
        if held >= pass_chars:
            yield vocabulary, queries
            vocabulary, queries, held = {}, {}, 0
        held += sum(4 if term in vocabulary else 4 + len(term) for term in terms)
        if terms:
            queries[item_id] = np.array(sorted(vocabulary.setdefault(term, len(vocabulary)) for term in terms), np.int32)
    yield vocabulary, queries


def best_matches(spark: SparkSession, docs: DataFrame, vocabulary: dict[bytes, int],
                 queries: dict[int | None, np.ndarray], top: int) -> DataFrame:
    """Good documents of every shard for each query, among them the best ones of all."""
    index = staged(spark, term_counts(docs, vocabulary), "term_counts")
    documents, total = index.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    holding = dict(map(tuple, index.select(F.explode("terms").alias("term")).groupBy("term").count().collect()))
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * holding.get(term, 0) + 1)))
                        for term in range(len(vocabulary))], np.int64)
    item_ids, wanted = pa.array(list(queries), pa.int64()), list(queries.values())

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A document below the last of the best ones in an earlier shard can't be among the best of all.
        least = np.ones(len(wanted))
        for table in _shards(batches):
            shard = Shard(table, weights, documents, total)
            found = []
            for at, terms in enumerate(wanted):
                rows, scores = shard.best(terms, top, least[at])
                found.append((np.full(len(rows), at), rows, scores))
                if len(rows) == top:
                    least[at] = scores[-1]
            if found:
                numbers, rows, scores = map(np.concatenate, zip(*found))
                yield pa.RecordBatch.from_arrays([item_ids.take(pa.array(numbers)), shard.ids.take(pa.array(rows)),
                                                  pa.array(scores.astype(np.int64))], names=["item_id", "doc_id", "score"])

    return index.mapInArrow(answer, HIT_SCHEMA)


def benchmark_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(spark, read_source(spark, source_dir, "documents"), read_source(spark, source_dir, "benchmark"))
