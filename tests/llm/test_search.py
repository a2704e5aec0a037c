"""Ranked search against its reference SQL, with tiny shards, and on odd rows made up for the test."""

from __future__ import annotations

import random

import pytest

from marketlake.llm import search, search_sql
from tests import compare

DOCS = "doc_id long, text string, terms string, length int, item_id long"
ITEMS = "item_id long, text string, doc_id long"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_equal_scoring_all(spark, scale):
    source = compare.data_dir(scale)
    got = search.benchmark_matches(spark, source)
    assert compare.diff(got, compare.duck(source), search_sql.BENCHMARK_MATCHES_SQL) is None


def test_pruning_and_passes_change_nothing(spark, monkeypatch):
    rng = random.Random(5)
    words = [f"w{n}" for n in range(40)]
    frequency = [1 / (n + 1) for n in range(40)]
    text = lambda: " ".join(rng.choices(words, frequency, k=rng.randint(1, 40)))
    docs = spark.createDataFrame([(n, text(), "t", 1, 1) for n in range(600)], DOCS).repartition(3)
    items = spark.createDataFrame([(n, text(), 1) for n in range(30)], ITEMS)
    con = compare.duckdb.connect()
    con.register("documents", docs.toPandas())
    con.register("benchmark", items.toPandas())
    assert compare.diff(search.search(spark, docs, items, pass_chars=900), con, search_sql.BENCHMARK_MATCHES_SQL) is None
    assert compare.diff(search.search(spark, docs, items), con, search_sql.BENCHMARK_MATCHES_SQL) is None


def test_pair_bounds_hold_and_are_tighter(spark):
    """No score gained from the terms after a place exceeds the bound there; pairs bring bounds below term sums."""
    docs = spark.createDataFrame([(n, "aa " * (n % 7) + "bb " * (6 - n % 7) + "cc", "", 0, 0) for n in range(50)], DOCS)
    index = search.term_counts(docs, {b"aa": 0, b"bb": 1, b"cc": 2}).toArrow()
    shard = search.Shard(index, search.np.array([900, 800, 100]), 50, 350)
    for terms in ([0, 1], [0, 1, 2], [2, 0, 1]):
        places = shard.place[search.np.array(terms)]
        bounds = shard.bounds(places)
        for at in range(len(terms) + 1):
            assert shard.dense[places[at:]].sum(axis=0).max(initial=0) <= bounds[at] <= shard.most[places[at:]].sum()
    assert bounds[0] < shard.most[places].sum()


def test_a_least_score_only_leaves_out_lower_ones(spark):
    rng = random.Random(6)
    words = {f"w{n}".encode(): n for n in range(300)}
    docs = spark.createDataFrame([(n, " ".join(f"w{int(300 * rng.random() ** 3)}" for _ in range(30)), "", 0, 0)
                                  for n in range(2000)], DOCS)
    shard = search.Shard(search.term_counts(docs, words).toArrow(), search.np.arange(100, 400), 2000, 60_000)
    for _ in range(50):
        terms = search.np.array(sorted(rng.sample(range(300), 12)))
        rows, scores = shard.best(terms)
        for least in (scores[0] + 1, scores[4], scores[-1], scores[-1] - 1):
            kept, same = shard.best(terms, least=least)
            assert (kept.tolist(), same.tolist()) == (rows[scores >= least].tolist(), scores[scores >= least].tolist())


def test_rows_of_an_item_stay_in_one_pass(spark):
    items = spark.createDataFrame([(n % 20, f"aa b{n}", 0) for n in range(60)] + [(None, "aa", 0), (3, None, 0)], ITEMS)
    passes = list(search.query_passes(items.repartition(4), 100))
    assert len(passes) > 2
    found = [(item, {term for term, number in words.items() if number in terms}) for words, queries in passes
             for item, terms in queries.items()]
    assert found == [(None, {b"aa"})] + [(n, {b"aa", *(f"b{n + more}".encode() for more in (0, 20, 40))}) for n in range(20)]


def test_odd_rows(spark):
    rows = [(3, "Straße 12", "", 0, 0), (1, "STRAßE-12!", "", 0, 0), (1, "STRAßE-12!", "", 0, 0), (None, "straße", "", 0, 0),
            (7, None, "", 0, 0), (8, "", "", 0, 0), (9, "other " * 50_000, "", 0, 0)]
    items = [(1, "straße 12", 0), (1, "12 12", 0), (2, None, 0), (3, "", 0), (None, "other", 0), (5, "nowhere", 0)]
    got = search.search(spark, spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, ITEMS)).collect()
    assert [(r.rank, r.doc_id) for r in got if r.item_id == 1] == [(1, 1), (2, 1), (3, 3), (4, None)]
    assert [(r.item_id, r.doc_id) for r in got if r.item_id != 1] == [(None, 9)]


def test_rare_terms_that_no_document_has(spark):
    """An item may join frequent terms with ones that are missing from the documents, or from a part of them."""
    words = [f"w{n}" for n in range(search.FREQUENT_TERMS + 50)]
    docs = spark.createDataFrame([(n, " ".join(words), "", 0, 0) for n in range(3)], DOCS)
    items = spark.createDataFrame([(1, "w0 w1 nowhere", 0), (2, " ".join(words), 0), (3, "nowhere", 0)], ITEMS)
    con = compare.duckdb.connect()
    con.register("documents", docs.toPandas())
    con.register("benchmark", items.toPandas())
    got = search.search(spark, docs, items)
    assert compare.diff(got, con, search_sql.BENCHMARK_MATCHES_SQL) is None
    assert {(r.item_id, r.doc_id) for r in got.collect()} == {(item, doc) for item in (1, 2) for doc in range(3)}


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a", "", 0, 0)], DOCS), spark.createDataFrame([(1, "a", 0)], ITEMS)
    assert search.search(spark, docs.limit(0), items).count() == 0
    assert search.search(spark, docs, items.limit(0)).count() == 0
