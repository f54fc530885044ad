"""Shards against the plain rule: every row once, even counts, the same place each time."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from voltstack.llm import sharding


@pytest.mark.parametrize("n", [1, 2, 3, 7, 24, 25, 1000, 4097])
def test_permutation_hits_every_number_once(spark, n):
    got = spark.range(n).select(sharding.permuted(F.col("id"), n, seed=3).alias("p")).collect()
    assert sorted(r.p for r in got) == list(range(n))


def test_even_shards_with_hot_and_null_keys(spark):
    keys = [7] * 400 + [None] * 50 + list(range(300))
    df = spark.createDataFrame([(k, "x", i) for i, k in enumerate(keys)], "k long, shard string, tie int").repartition(5)
    got = sharding.shuffle_into_shards(df, 6, ["k", "tie"]).collect()
    slots = {}
    for r in got:
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(got) == len(keys) and len(slots) == 6
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    again = sharding.shuffle_into_shards(df.repartition(3), 6, ["k", "tie"]).collect()
    assert {(r.tie, r.shard, r.slot) for r in got} == {(r.tie, r.shard, r.slot) for r in again}


def test_empty_table(spark):
    got = sharding.shuffle_into_shards(spark.range(0), 4, ["id"])
    assert got.columns == ["id", "shard", "slot"] and got.count() == 0
