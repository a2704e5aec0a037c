"""Vector links against brute force, with crowds, copies and vectors that cannot be compared."""

from __future__ import annotations

import numpy as np

from marketlake.llm import embeddings
from marketlake.llm.embeddings import link_vectors


def test_links_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(700, 16))
    vectors[100:300] = vectors[0] + rng.normal(size=(200, 16)) * 0.15  # a crowd with a border
    vectors[300:320] = vectors[1] * 3
    vectors[320:340] = vectors[2] + rng.normal(size=(20, 16)) * 0.35
    rows = [(n, v.tolist()) for n, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [1.0]), (905, [])]
    found = {r.vec_id: r for r in link_vectors(spark, spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.9
    got = np.array([found[n].n_links for n in range(700)])
    assert (got <= close.sum(1) - 1).all() and got.sum() >= 0.95 * (close.sum() - 700)
    assert all(found[n].component_id <= n and found[n].kept == (found[n].component_id == n) for n in range(700))
    assert all((found[n].n_links, found[n].component_id, found[n].kept) == (0, n, True) for n, _ in odd)
    assert link_vectors(spark, spark.createDataFrame([], "vec_id long, embedding array<double>")).isEmpty()


def test_a_crowd_does_not_hide_links_lost_outside_it(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "CLUSTER", 20)  # many small clusters, so that links cross their borders
    monkeypatch.setattr(embeddings, "OVERLAP", 1)
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(780, 4))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[180:] = vectors[0] + rng.normal(size=(600, 4)) * 0.01
    rows = spark.createDataFrame([(n, v.tolist()) for n, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {r.vec_id: r.n_links for r in link_vectors(spark, rows).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.9
    lone = [n for n in range(180) if close[n].sum() > 1 and not close[n, 180:].any()]
    assert len(lone) > 100 and np.mean([found[n] / (close[n].sum() - 1) for n in lone]) >= 0.94
