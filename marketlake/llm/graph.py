"""A flat neighbour graph over unit vectors: built with robust pruning, searched greedily.

Vectors are rows of a matrix, similarity is their dot product, and ``near`` lists each row's neighbours
(-1 fills up short lists). Many searches advance together, one step for each at a time.
"""

from __future__ import annotations

import numpy as np

DEGREE, WIDTH, SPREAD = 16, 32, 1.2


def medoid(vectors: np.ndarray) -> int:
    """The row nearest to the mean."""
    return int(np.argmax(vectors @ vectors.mean(0)))


def _merged(rows: np.ndarray, near: np.ndarray) -> np.ndarray:
    """Candidates with the repeated ones in a row made -1."""
    both = np.sort(np.hstack([rows, near]), axis=1)
    both[:, 1:][both[:, 1:] == both[:, :-1]] = -1
    return both


def search(vectors: np.ndarray, near: np.ndarray, start: int, queries: np.ndarray,
           width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` best rows found for each query and their similarity, best first.

    Each search begins at ``start`` and visits the neighbours of the best row it has not visited yet,
    until all of its best rows are visited.
    """
    count = len(queries)
    rows, likeness = np.full((count, width), -1), np.full((count, width), -2.0)
    visited = np.ones((count, width), bool)
    rows[:, 0], likeness[:, 0], visited[:, 0] = start, queries @ vectors[start], False
    active = np.arange(count)
    while len(active):
        at = np.argmin(visited[active], axis=1)  # lists are sorted: the first one not visited is the best
        visited[active, at] = True
        found = near[rows[active, at]]
        new = np.einsum("qd,qnd->qn", queries[active], vectors[found])
        new[(found < 0) | (found[:, :, None] == rows[active][:, None, :]).any(2)] = -2
        everything = np.hstack([likeness[active], new])
        order = np.argsort(-everything, axis=1, kind="stable")[:, :width]
        likeness[active] = np.take_along_axis(everything, order, 1)
        rows[active] = np.take_along_axis(np.hstack([rows[active], found]), order, 1)
        visited[active] = np.take_along_axis(np.hstack([visited[active], new == -2]), order, 1)
        active = active[~visited[active].all(1)]
    return rows, likeness


def within(vectors: np.ndarray, near: np.ndarray, start: int, queries: np.ndarray, least: float,
           width: int = WIDTH) -> list[np.ndarray]:
    """For each query the rows of at least the given similarity that the graph leads to.

    Searches that end with their whole list in range are run again with a list four times as long.
    """
    result, todo = [np.empty(0, np.int64)] * len(queries), np.arange(len(queries))
    while len(todo):
        full = []
        step = max(1, 16_384 // width)
        for at in range(0, len(todo), step):
            part = todo[at:at + step]
            rows, likeness = search(vectors, near, start, queries[part], width)
            for n, own, close in zip(part, rows, likeness >= least):
                result[n] = own[close]
                if close.all() and width < len(vectors):
                    full.append(n)
        todo, width = np.array(full, np.int64), 4 * width
    return result


def prune(vectors: np.ndarray, own: np.ndarray, candidates: np.ndarray, degree: int = DEGREE) -> np.ndarray:
    """Neighbours for the rows ``own``: near candidates that no nearer neighbour already stands for."""
    valid = (candidates >= 0) & (candidates != own[:, None])
    points = vectors[candidates]
    away = 1 - np.einsum("bcd,bd->bc", points, vectors[own])
    between = 1 - np.matmul(points, points.transpose(0, 2, 1))
    chosen, row = np.full((len(own), degree), -1), np.arange(len(own))
    for n in range(degree):
        best = np.where(valid, away, np.inf).argmin(1)
        there = valid[row, best]
        chosen[there, n] = candidates[row, best][there]
        valid &= SPREAD * between[row, best] > away
        valid[row, best] = False
    return chosen


def build(vectors: np.ndarray, degree: int = DEGREE, seed: int = 0, block: int = 256) -> np.ndarray:
    """The neighbour lists: from random ones, each row's is replaced with what a search for it meets."""
    count, rng = len(vectors), np.random.default_rng(seed)
    near, start = rng.integers(0, count, (count, degree)), medoid(vectors)
    for pruned in (False, True):  # after the first pass every list has been pruned
        order = rng.permutation(count)
        for at in range(0, count, block):
            own = order[at:at + block]
            rows, _ = search(vectors, near, start, vectors[own])
            near[own] = prune(vectors, own, _merged(rows, near[own]), degree)
            source, target = np.repeat(own, degree), near[own].ravel()
            source, target = source[target >= 0], target[target >= 0]
            by_target = np.argsort(target, kind="stable")
            source, target = source[by_target], target[by_target]
            nodes, first, sizes = np.unique(target, return_index=True, return_counts=True)
            for low in range(0, sizes.max(initial=0), degree):  # back links, a bounded number at a time
                few = sizes <= low + degree // 2  # most rows: compared apart, with half the room for links
                for some, room in ((sizes > low) & few, degree // 2), (~few, degree):
                    to, place = nodes[some], first[some, None] + low + np.arange(room)
                    inside = low + np.arange(room) < sizes[some, None]
                    back = np.where(inside, source[np.minimum(place, len(source) - 1)], -1)
                    if pruned:  # such a list stays the same unless a link is new to it
                        new = (inside & (back[:, :, None] != near[to][:, None, :]).all(2)).any(1)
                        to, back = to[new], back[new]
                    near[to] = prune(vectors, to, _merged(back, near[to]), degree)
    return near
