"""Approximate nearest neighbours by cosine: robust-pruned proximity graphs.

Each block of vectors becomes a directed graph. A vector's neighbours are proposed by a
greedy search in the graph built so far, and relaxed pruning keeps a few that lie in
different directions, so that a walk can both leap and close in. A query walks every
block's graph with a beam of the best vectors seen; the best of all blocks are returned
with their exact cosines. Vectors of the same direction share one place in the graph, so
that copies neither hide each other nor use up the edges.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from voltstack.llm.vectors import Search, best_matches

BLOCK_ROWS = 4096
DEGREE = 32
BEAM = 128
BUILD_BEAM = 64
# How much closer a kept neighbour must be to a candidate to make it superfluous.
RELAXATION = 1.2
AT_ONCE = 256
STEPS_AT_ONCE = 4


class Graph:
    """A proximity graph over unit vectors; ``links`` holds row numbers, -1 where there is none."""

    def __init__(self, vectors: np.ndarray, seed: int = 0):
        self.vectors = vectors.astype(np.float32)
        n = len(vectors)
        self.links = np.full((n, DEGREE), -1, np.int32)
        self.start = int(np.argmax(self.vectors @ self.vectors.mean(0)))
        order = np.random.default_rng(seed).permutation(n)
        order = np.r_[self.start, order[order != self.start]]
        at = 1
        while at < n:  # each round adds at most as many as there are
            added = order[at : at + min(at, AT_ONCE)]
            seen = self.walk(self.vectors[added], BUILD_BEAM)[0]
            # The first vectors can hardly find each other in a tiny graph; they are proposed all.
            if at <= 2 * DEGREE:
                seen = np.hstack([seen, np.broadcast_to(order[: at + len(added)], (len(added), at + len(added)))])
            self.links[added] = self.prune(added, seen)
            self._link_back(added)
            at += len(added)

    def walk(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Greedy search of all ``queries`` at once: the ``beam`` best rows seen by each, and their products."""
        q = np.arange(len(queries))[:, None]
        rows = np.full((len(queries), beam), -1)
        near = np.full((len(queries), beam), -np.inf, np.float32)
        open_ = np.zeros((len(queries), beam), bool)
        seen = np.zeros((len(queries), len(self.vectors) + 1), bool)  # the last column stands for -1
        seen[:, -1] = True
        rows[:, 0], near[:, 0], open_[:, 0] = self.start, queries @ self.vectors[self.start], True
        seen[:, self.start] = True
        while open_.any():
            best = np.argsort(np.where(open_, -near, np.inf), axis=1)[:, :STEPS_AT_ONCE]
            from_ = np.where(open_[q, best], rows[q, best], -1)
            open_[q, best] = False
            found = np.where((from_ >= 0)[:, :, None], self.links[from_], -1).reshape(len(queries), -1)
            found = np.sort(found, axis=1)
            fresh = ~seen[q, found]
            fresh[:, 1:] &= found[:, 1:] != found[:, :-1]
            seen[q, found] = True
            products = np.full(found.shape, -np.inf, np.float32)
            at, column = np.nonzero(fresh)
            products[at, column] = np.einsum("ij,ij->i", self.vectors[found[at, column]], queries[at])
            all_rows, all_near = np.hstack([rows, found]), np.hstack([near, products])
            all_open = np.hstack([open_, fresh])
            top = np.argpartition(-all_near, beam - 1, axis=1)[:, :beam]
            rows, near, open_ = all_rows[q, top], all_near[q, top], all_open[q, top]
            rows[np.isneginf(near)] = -1
        return rows, near

    def prune(self, rows: np.ndarray, proposed: np.ndarray) -> np.ndarray:
        """Up to ``DEGREE`` of the ``proposed`` neighbours for each of ``rows``: the nearest first, and
        none to which a kept one is much closer than the row itself."""
        q = np.arange(len(rows))[:, None]
        proposed = np.sort(np.where(proposed == rows[:, None], -1, proposed), axis=1)
        proposed[:, 1:][proposed[:, 1:] == proposed[:, :-1]] = -1
        vectors = self.vectors[proposed]
        away = 1 - np.einsum("qcd,qd->qc", vectors, self.vectors[rows])
        away[proposed < 0] = np.inf
        order = np.argsort(away, axis=1)
        proposed, away, vectors = proposed[q, order], away[q, order], vectors[q, order]
        kept = np.full((len(rows), DEGREE), -1, np.int32)
        for place in range(DEGREE):
            first = np.argmax(np.isfinite(away), axis=1)
            left = np.isfinite(away[q[:, 0], first])
            if not left.any():
                break
            kept[left, place] = proposed[q[:, 0], first][left]
            between = 1 - np.einsum("qcd,qd->qc", vectors, vectors[q[:, 0], first])
            away[RELAXATION * between <= away] = np.inf
            away[q[:, 0], first] = np.inf
        return kept

    def _link_back(self, added: np.ndarray) -> None:
        """Let the neighbours of new rows know them; those with too many links are pruned again."""
        target, source = self.links[added].ravel(), np.repeat(added, DEGREE)
        target, source = target[target >= 0], source[target >= 0]
        order = np.argsort(target, kind="stable")
        target, source = target[order], source[order]
        rows, first, count = np.unique(target, return_index=True, return_counts=True)
        incoming = np.full((len(rows), count.max(initial=0)), -1)
        incoming[np.repeat(np.arange(len(rows)), count), np.arange(len(target)) - np.repeat(first, count)] = source
        for i in range(0, len(rows), AT_ONCE):
            some = rows[i : i + AT_ONCE]
            self.links[some] = self.prune(some, np.hstack([self.links[some], incoming[i : i + AT_ONCE]]))


def smallest_ids(place: np.ndarray, ids: np.ndarray, places: int, most: int) -> np.ndarray:
    """Per place, the rows with its ``most`` smallest ids, -1 where there are fewer; a repeated id counts once."""
    order = np.lexsort((ids, place))
    order = order[np.r_[True, (np.diff(place[order]) != 0) | (np.diff(ids[order]) != 0)]]
    own = place[order]
    number = np.arange(len(own)) - np.searchsorted(own, own)
    members = np.full((places, most), -1)
    members[own[number < most], number[number < most]] = order[number < most]
    return members


def block_search(vectors: np.ndarray, ids: np.ndarray, k: int, beam: int = BEAM) -> Search:
    """The graph search of one block."""
    lengths = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    # Adding 0 turns -0 into 0.
    directions, place = np.unique((vectors / lengths[:, None]).astype(np.float32) + 0, axis=0, return_inverse=True)
    graph, members = Graph(directions), smallest_ids(place.ravel(), ids, len(directions), k + 1)

    def search(queries: np.ndarray, query_ids: np.ndarray):
        found = []
        for i in range(0, len(queries), AT_ONCE):
            some, own = queries[i : i + AT_ONCE], query_ids[i : i + AT_ONCE, None]
            norms = np.sqrt(np.einsum("ij,ij->i", some, some))
            places, near = graph.walk((some / norms[:, None]).astype(np.float32), max(beam, k + 1))
            rows = np.where((places >= 0)[:, :, None], members[places], -1).reshape(len(some), -1)
            near = np.where((rows >= 0) & (ids[rows] != own), np.repeat(near, members.shape[1], 1), -np.inf)
            rows = np.take_along_axis(rows, np.argsort(-near, axis=1, kind="stable")[:, : places.shape[1]], 1)
            cosine = np.einsum("qcd,qd->qc", vectors[rows], some) / (lengths[rows] * norms[:, None])
            real = (rows >= 0) & (ids[rows] != own)
            cosine[~real] = -np.inf
            best = np.lexsort((ids[rows], -cosine), axis=1)[:, :k]
            row, column = np.nonzero(np.take_along_axis(real, best, 1))
            column = best[row, column]
            found.append((row + i, ids[rows[row, column]], cosine[row, column]))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    return search


def nearest(base: DataFrame, queries: DataFrame, k: int, block_rows: int = BLOCK_ROWS, beam: int = BEAM) -> DataFrame:
    """About the ``k`` vectors with the largest cosine for each query, never the query's own id.

    Both sides have ``id`` and ``vector`` as :func:`voltstack.llm.vectors.usable` returns them
    with ``nonzero``. Every vector is indexed. Returns ``query_id``, ``rank``, ``id`` and the
    exact cosine as ``score``; a wider ``beam`` finds more of the true neighbours.
    """
    return best_matches(base, queries, k, block_rows, lambda v, i: block_search(v, i, k, beam), "double")
