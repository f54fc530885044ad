"""Removal of repeated passages against a count of all windows. All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from voltstack.llm.fm_index import RepeatIndex, WaveletMatrix
from voltstack.llm import repeats


def expected(docs, window):
    split = [(i, (text or "").encode().split()) for i, text in docs]
    count = Counter(tuple(w[s : s + window]) for _, w in split for s in range(len(w) - window + 1))
    rows = []
    for i, w in split:
        gone = {k for s in range(len(w) - window + 1) if count[tuple(w[s : s + window])] > 1 for k in range(s, s + window)}
        rows.append((i, len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode()))
    return sorted(rows, key=repr)


def texts():
    pick = random.Random(3)
    some = lambda low, high: " ".join(pick.choice("abcd") for _ in range(pick.randint(low, high)))
    passage = some(300, 300)
    docs = [(i % 37 if i % 9 else None, some(0, 60)) for i in range(150)]
    docs += [(900 + i, f"{some(0, 20)}  {passage[4 * (i % 50) :][:160]}\n{some(20, 20)}") for i in range(200)]
    return docs + [(5000, "a b " * 60), (5001, None), (5002, ""), (5003, "é ü x " * 9), (5003, "é ü x " * 9)]


@pytest.mark.parametrize(("window", "piece"), [(8, 20_000), (8, 10), (35, 3), (3, 20_000), (12, 1)])
def test_equals_a_count_of_all_windows(spark, window, piece):
    docs = texts()
    frame = spark.createDataFrame([(*row, 0) for row in docs], "doc_id long, text string, start int")
    found = repeats.remove_repeats(frame, window, piece_segments=piece).collect()
    assert sorted((tuple(r) for r in found), key=repr) == expected(docs, window)


def test_long_documents_are_read_in_parts(monkeypatch):
    """Every window lies in exactly one segment, whatever is read at once."""
    words = [b"%d" % (i * i % 97) for i in range(1000)]
    monkeypatch.setattr(repeats, "WORDS_AT_ONCE", 64)
    parts = list(repeats.segments(words, 20))
    covered = np.concatenate([s + np.arange(n) for start, count, _, _ in parts for s, n in zip(start, count, strict=True)])
    assert covered.tolist() == list(range(981))


def test_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_ranks_of_the_wavelet_matrix():
    values = np.random.default_rng(1).integers(0, 11, 500)
    symbols, ends = np.random.default_rng(2).integers(0, 11, 300), np.random.default_rng(3).integers(0, 501, 300)
    assert WaveletMatrix(values, 11).rank(symbols, ends).tolist() == [int((values[:e] == s).sum()) for s, e in zip(symbols, ends, strict=True)]


@pytest.mark.parametrize("seed", range(20))
def test_longest_repeats(seed):
    pick = np.random.default_rng(seed)
    sequences = [pick.integers(1, 3 + seed % 4, pick.integers(1, 30)) for _ in range(pick.integers(1, 12))] + [np.array([1, 1])]
    known = Counter(tuple(s[i:j]) for s in sequences for i in range(len(s)) for j in range(i + 1, len(s) + 1))
    for s, reach in zip(sequences, RepeatIndex(sequences).repeats(np.arange(len(sequences))), strict=True):
        assert reach.tolist() == [max((j - i for j in range(i + 1, len(s) + 1) if known[tuple(s[i:j])] > 1), default=0) for i in range(len(s))]
