"""The mix against its promise: never a block away from the targets, and no row lost."""

from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from voltstack.llm import mixing


@settings(max_examples=60, deadline=None)
@given(st.dictionaries(st.text("abcdef", min_size=1, max_size=3), st.floats(0.001, 100), min_size=1, max_size=9))
def test_less_than_one_block_from_target_at_any_time(weights):
    parts = mixing.whole_parts(weights, 64)
    period, slots = sum(parts.values()), mixing.schedule(parts)
    order = {slot: s for s, own in slots.items() for slot in own}
    assert sorted(order) == list(range(period))
    given_out = Counter()
    for slot in range(period):
        given_out[order[slot]] += 1
        for s, n in parts.items():
            assert abs(given_out[s] * period - n * (slot + 1)) < period


def test_all_rows_stay_and_sources_alternate(spark):
    rows = [(i, "x" * 10, "big" if i % 10 else None) for i in range(2000)] + [(5, "x", "big")] * 3 + [(None, None, "big")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumnRenamed("text", "text")
    got = mixing.mix(df, {"big": 1, "": 1}, blocks=100).collect()
    assert Counter((r.doc_id, r.text, r.source) for r in got) == Counter(rows)
    slots = [r.slot for r in got]
    assert slots == sorted(slots)
    early = {(r.slot, r.source) for r in got if r.slot < 10}
    assert abs(sum(s is None for _, s in early) - sum(s == "big" for _, s in early)) <= 1


def test_missing_weight_and_empty_table(spark):
    df = spark.createDataFrame([(1, "a", "s")], "doc_id long, text string, source string")
    with pytest.raises(Exception, match="no weight for source s"):
        mixing.mix(df, {"other": 1}).collect()
    assert mixing.tempered_weights(df.limit(0)) == {}
    assert mixing.mix(df.limit(0), {}).count() == 0


def test_rows_that_share_an_id_or_are_copies_are_spread(spark):
    rows = [(None if i % 3 else i, "copy" if i % 3 else f"text {i}", "ab"[i % 2]) for i in range(3000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix(df, {"a": 1, "b": 1}, blocks=50).collect()
    assert Counter((r.doc_id, r.text, r.source) for r in got) == Counter(rows)
    assert max(Counter(r.slot for r in got).values()) < 200


def test_blocks_do_not_grow_with_the_corpus(spark):
    df = spark.range(2000).selectExpr("id doc_id", "repeat('x', 99) text", "'s' source")
    slots = Counter(r.slot for r in mixing.mix(df, {"s": 1}, blocks=2, block_chars=5000).collect())
    assert len(slots) >= 30 and max(slots.values()) < 150
