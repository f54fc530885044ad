"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np

from voltstack.llm import simhash
from voltstack.llm.components import connected_components


def brute_force(prints: list[int], max_bits: int) -> dict[int, int]:
    """Smallest fingerprint reachable from each one."""
    root = {p: p for p in prints}
    while True:
        before = dict(root)
        for a in root:
            for b in root:
                if (a ^ b).bit_count() <= max_bits:
                    root[a] = min(root[a], root[b])
        if root == before:
            return root


def made_up_prints(seed: int, size: int) -> list[int]:
    rng = random.Random(seed)
    out = [0, 1, (1 << 63) - 1]
    while len(out) < size:
        base = rng.choice(out) if rng.random() < 0.7 else rng.getrandbits(63)
        for bit in rng.sample(range(63), rng.randint(0, 6)):
            base ^= 1 << bit
        out.append(base)
    return sorted(set(out))


def test_links_connect_what_brute_force_connects(spark, monkeypatch):
    prints = made_up_prints(1, 250)
    expected = brute_force(prints, 4)
    df = spark.createDataFrame([(p,) for p in prints], "f long")
    for block in (simhash.BUCKET_BLOCK, 3):  # the second cuts most buckets into blocks
        monkeypatch.setattr(simhash, "BUCKET_BLOCK", block)
        got = {r.node: r.root for r in connected_components(simhash.close_pairs(df)).collect()}
        assert {p: got.get(p, p) for p in prints} == expected


def test_dense_group_gives_a_forest():
    rng = np.random.default_rng(0)
    prints = np.unique(np.uint64(1) << rng.integers(0, 63, 500).astype(np.uint64))
    a, _ = simhash._forest(prints, 4)
    assert len(a) == len(prints) - 1


def test_odd_documents(spark):
    text = "One two three four five six seven eight nine ten eleven twelve"
    rows = [(5, text), (3, text.upper()), (9, None), (8, ""), (7, " \n"), (2, "short"), (2, "short"), (None, text), (6, "x " * 100_000)]
    df = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, component_id int")
    got = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(df).collect()}
    assert got == {(5, 3), (3, 3), (9, 7), (8, 7), (7, 7), (2, 2), (None, 3), (6, 6)}
    kept = simhash.keep_first(df)
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 6, 7]
    assert simhash.near_duplicates(df.limit(0)).count() == 0


def test_one_of_each_group_stays_when_ids_repeat_or_lack(spark):
    rows = [(1, "red green blue"), (1, "one two three"), (1, "one two three"), (4, "ONE two three"), (None, "nobody knows"), (None, "nobody knows"), (None, "red green blue")]
    df = spark.createDataFrame([(i, t, t) for i, t in rows], "doc_id long, text string, content string")
    kept = simhash.keep_first(df)
    assert kept.columns == df.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, "nobody knows"), (1, "one two three"), (1, "red green blue")]
    assert simhash.keep_first(df.limit(0)).count() == 0


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501)], "x long, y long")
    got = {r.node: r.root for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(201)}, 500: 500, 501: 500}
