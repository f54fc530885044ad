"""Ranked lexical search against a direct computation of all scores. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from voltstack.llm import lexical

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return [t.translate(SMALL) for t in TERM.findall(text or "")]


def expected(docs, items, k=10):
    held = [(i, Counter(terms(text))) for i, text in docs]
    n_docs, n_terms = sum(1 for _, c in held if c), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    rows = []
    for item, text in items:
        scores = []
        for i, c in held:
            length = 10 + 90 * sum(c.values()) * n_docs // n_terms if n_terms else 0
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * length))
                for t in set(terms(text)) & set(c)
            )
            if score > 0 and i is not None:
                scores.append((-score, i))
        rows += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows)


def found(spark, docs, items):
    frames = spark.createDataFrame(docs, "doc_id long, text string, score int"), spark.createDataFrame(items, "item_id long, text string")
    return sorted(tuple(r) for r in lexical.search(*frames).collect())


def texts():
    pick = random.Random(5)
    vocabulary = [f"w{i}" for i in range(60)]
    weights = [1 / (i + 1) for i in range(60)]
    docs = [(i, " ".join(pick.choices(vocabulary, weights, k=pick.randint(0, 80)))) for i in range(400)]
    docs += [(1000 + i, "W1 w2, w7-w30 w31!") for i in range(200)]  # a third of all documents are copies
    docs += [(2000, None), (2001, ""), (2002, "ÄÖ Größe w59 K"), (None, "w3 w4 w50"), (3, "w58 w58 w57"), (2003, "w40 " * 20000)]
    return docs, [(i, " ".join(pick.choices(vocabulary, k=12))) for i in range(25)]


def test_equals_a_direct_computation(spark, monkeypatch):
    docs, items = texts()
    items += [(100, "w1 w2 w7 w30 w31"), (101, "Größe ÄÖ"), (102, None), (103, "unknown"), (100, "w57"), (104, "w1 W1 w1")]
    monkeypatch.setattr(lexical, "INDEX_ENTRIES", 500)
    assert found(spark, [(*row, 1) for row in docs], items) == expected(docs, items)


def test_many_items_are_searched_in_blocks(spark, monkeypatch):
    docs, items = texts()
    monkeypatch.setattr(lexical, "ITEM_BYTES", 400)
    assert found(spark, [(*row, 1) for row in docs], items) == expected(docs, items)


def test_empty_tables(spark):
    assert found(spark, [], [(1, "a")]) == found(spark, [(1, "a", 1)], []) == found(spark, [(1, None, 1)], [(1, "a")]) == []


def test_blocks_rule_documents_out():
    """Of two groups of documents that share a frequent word, only the one with the item's other words is scored."""
    n = 480
    terms_of_docs = np.array([[0, 1, 2] if i < n // 2 else [0, 3, 4] for i in range(n)])
    shard = lexical._Shard(np.arange(n), np.arange(0, 3 * n + 1, 3), terms_of_docs.ravel(), np.full(3 * n, 10), 5)
    (chosen,) = shard.candidates([np.array([0, 1, 2])], np.array([25]))
    assert chosen.tolist() == list(range(n // 2))
