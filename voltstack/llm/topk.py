"""Exact top-k search by inner product with multi-resolution segment statistics.

Vectors are cut into segments, few at first and more at each finer level. From the means
and deviations of two vectors' segments follows a lower bound of their distance, and with
it an upper bound of their inner product. A candidate that cannot reach a query's k-th
best known score even by its bound is dropped; the exact product is computed only for
those that survive all levels. The result is that of comparing everything.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from voltstack.llm.vectors import Search, best_matches, top_rows

BLOCK_ROWS = 32_768
QUERIES_AT_ONCE = 64
LEVELS = (2, 8, 32)


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each vector's segments, scaled so that products of two rows bound the vectors' product.

    For segments of length n, ``q . x <= sum(n * (mean_q * mean_x + dev_q * dev_x))``.
    """
    parts = np.array_split(vectors, min(segments, vectors.shape[1]), axis=1)
    scale = np.sqrt([p.shape[1] for p in parts])
    means = np.stack([p.mean(1) for p in parts], 1)
    return np.hstack([means * scale, np.stack([p.std(1) for p in parts], 1) * scale])


def block_search(vectors: np.ndarray, ids: np.ndarray, k: int) -> Search:
    """The exact search of one block of whole-number vectors."""
    levels = [segment_statistics(vectors, s) for s in LEVELS]

    def search(queries: np.ndarray, query_ids: np.ndarray):
        found = [_search(queries[i : i + QUERIES_AT_ONCE], query_ids[i : i + QUERIES_AT_ONCE], i) for i in range(0, len(queries), QUERIES_AT_ONCE)]
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    def _search(queries: np.ndarray, query_ids: np.ndarray, offset: int):
        # A first guess: exact scores of those with the best coarse bounds.
        stats = segment_statistics(queries, LEVELS[0])
        bounds = stats @ levels[0].T
        tried = min(k + 1, len(ids))
        guess = np.argpartition(-bounds, tried - 1, axis=1)[:, :tried]
        scores = np.einsum("qd,qcd->qc", queries, vectors[guess])
        scores[ids[guess] == query_ids[:, None]] = -np.inf
        least = np.sort(scores, axis=1)[:, -k] if tried >= k else np.full(len(queries), -np.inf)
        # Rounding must not push a bound below the product that it bounds.
        least = least - 1e-6 * (1 + np.abs(bounds).max(1))
        alive = np.flatnonzero((bounds >= least[:, None]).any(0))
        for segments, level in zip(LEVELS[1:], levels[1:], strict=True):
            bounds = segment_statistics(queries, segments) @ level[alive].T
            alive = alive[(bounds >= least[:, None]).any(0)]
        scores = queries @ vectors[alive].T
        own = ids[alive] == query_ids[:, None]
        scores[own] = -np.inf
        row, column = top_rows(scores, ids[alive], k) if len(alive) else (np.empty(0, int),) * 2
        real = ~own[row, column]
        row, column = row[real], column[real]
        return row + offset, ids[alive[column]], scores[row, column].astype(np.int64)

    return search


def top_k(base: DataFrame, queries: DataFrame, k: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, never the query's own id.

    Both sides have ``id`` and ``vector`` as :func:`voltstack.llm.vectors.usable` returns them,
    with whole-number components small enough that products sum up exactly in a double.
    Returns ``query_id``, ``rank``, ``id`` and ``score``; fewer rows if there are fewer candidates.
    """
    return best_matches(base, queries, k, block_rows, lambda v, i: block_search(v, i, k), "long")
