"""The neighbour graph: what its lists hold, and how much is compared to get them."""

from __future__ import annotations

import numpy as np

from marketlake.llm import graph


def _unit(count: int, seed: int = 3) -> np.ndarray:
    vectors = np.random.default_rng(seed).normal(size=(count, 16))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_back_links_compare_few_pairs(monkeypatch):
    vectors, prune, pairs = _unit(1500), graph.prune, 0

    def counted(points, own, candidates, degree=graph.DEGREE):
        nonlocal pairs
        pairs += candidates.shape[0] * candidates.shape[1] ** 2
        return prune(points, own, candidates, degree)

    monkeypatch.setattr(graph, "prune", counted)
    graph.build(vectors)
    assert pairs < 12_000 * len(vectors)


def test_back_links_give_the_lists_that_pruning_all_of_them_gives():
    vectors = _unit(600)
    vectors[500:520] = vectors[0]  # a row many others link to, and its copies
    near = graph.build(vectors)
    own = np.arange(len(vectors))
    assert (graph.prune(vectors, own, graph._merged(near[:, :0], near)) == near).all()
    assert all(len(set(row[row >= 0])) == (row >= 0).sum() and n not in row for n, row in enumerate(near))


def test_few_vectors():
    assert (graph.build(_unit(1)) == -1).all()
    assert sorted(graph.build(_unit(3))[0])[-2:] == [1, 2]
