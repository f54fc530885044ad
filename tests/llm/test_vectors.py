"""Vector searches against comparing everything."""

from __future__ import annotations

import numpy as np
import pytest

from voltstack.llm import ann, topk
from voltstack.llm.vectors import usable


def made_up_vectors(n: int, size: int, seed: int = 0) -> list[tuple[int, list[float] | None]]:
    """Random vectors with copies, ties and rows that take no part."""
    rng = np.random.default_rng(seed)
    rows = [(i, v) for i, v in enumerate(rng.normal(0, 0.3, (n, size)).tolist())]
    rows += [(n + i, rows[3][1]) for i in range(40)]
    odd = [None, [], [None] + [0.5] * (size - 1), [float("nan")] * size, [float("inf")] + [0.0] * (size - 1), [1.0], [0.5] * (size + 1)]
    return rows + [(10_000 + i, v) for i, v in enumerate(odd)] + [(None, rows[0][1])]


def expected(rows, score, step, k):
    out = set()
    for q, a in rows[::1]:
        if q % step == 0:
            best = sorted(((-score(a, b), i) for i, b in rows if i != q))[:k]
            out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    return out


@pytest.mark.parametrize("block_rows", [1000, 90])
def test_exact_top_k(spark, block_rows):
    rows = made_up_vectors(300, 12)
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    vectors = usable(df, "vec_id", "embedding")
    whole = vectors.selectExpr("id", "transform(vector, x -> double(floor(64 * x))) vector")
    got = {tuple(r) for r in topk.top_k(whole, whole.where("id % 20 = 0"), 20, block_rows).collect()}
    usual = [(i, np.floor(64 * np.array(v))) for i, v in rows if i is not None and i < 10_000]
    assert got == expected(usual, lambda a, b: int(a @ b), 20, 20)


def test_few_candidates_and_none(spark):
    df = spark.createDataFrame([(0, [1.0, 2.0]), (1, [3.0, 4.0]), (1, [3.0, 4.0])], "id long, vector array<double>")
    assert [tuple(r) for r in topk.top_k(df.limit(2), df.where("id = 0"), 5).collect()] == [(0, 1, 1, 11)]
    empty = usable(df.limit(0), "id", "vector")
    assert topk.top_k(empty, empty, 5).count() == 0
    assert ann.nearest(empty, empty, 5).count() == 0


def test_neighbours_found_over_several_blocks(spark):
    rows = [r for r in made_up_vectors(1500, 24, 1)] + [(20_000, [0.0] * 24)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    vectors = usable(df, "vec_id", "embedding", nonzero=True)
    got = ann.nearest(vectors, vectors.where("id % 10 = 0"), 5, block_rows=600).collect()
    usual = [(i, np.array(v) / np.linalg.norm(v)) for i, v in rows if i is not None and i < 10_000]
    truth = expected(usual, lambda a, b: round(float(a @ b), 9), 10, 5)
    by_query = {}
    for q, _, i, s in truth:
        by_query.setdefault(q, {})[i] = s
    assert {r.query_id for r in got} == set(by_query) and len(got) == len(truth)
    hits = sum(r.score >= min(by_query[r.query_id].values()) - 1e-8 for r in got)
    assert hits >= 0.95 * len(truth)


@pytest.mark.parametrize("scale", [1.0, 3.0])
def test_neighbours_inside_and_outside_a_large_group_of_copies(scale):
    rng = np.random.default_rng(4)
    vectors = rng.normal(0, 0.3, (1500, 24))
    copies = rng.permutation(1500)[:500]
    vectors[copies] = vectors[copies[0]]
    vectors[copies[::2]] *= scale
    ids = np.arange(1500)
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    search = ann.block_search(vectors, ids, 5)
    for asked in (copies[:100], np.setdiff1d(ids, copies)[:300]):
        row, match, score = search(vectors[asked], asked)
        assert (np.bincount(row, minlength=len(asked)) == 5).all() and (asked[row] != match).all()
        cosine = unit[asked] @ unit.T
        cosine[np.arange(len(asked)), asked] = -np.inf
        fifth = np.sort(cosine, axis=1)[:, -5]
        assert np.mean(score >= fifth[row] - 1e-8) >= 0.95
