"""Reproducible shuffle into shards: a keyed permutation of global row numbers.

Rows get gapless global numbers in key order. A Feistel network permutes the number
range ``[0, n)``; numbers that leave the range are permuted again until they fall back
into it (cycle walking). The permuted number alone gives shard and slot, so any row's
place can be computed without looking at another row, and every shard holds
``n / shards`` rows, give or take one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltstack.llm.storage import written

# A walk step leaves the range with probability below 1/sqrt(n), so a longer walk does not occur.
MAX_WALK = 64


def number_rows(df: DataFrame, order_by: list[str], name: str = "row_number") -> DataFrame:
    """Add gapless global numbers from 0 in the order of ``order_by``.

    Rows are range-partitioned and sorted; a row's number is its position in its
    partition plus the sizes of the partitions before. Rows equal in ``order_by`` may
    be split over partitions, so a key that holds a large share of all rows does not
    load one task. No step brings all rows into one task: only one count per partition.
    """
    taken = set(df.columns)
    tie, at = _free("tie", taken), _free("at", taken)
    keyed = df.withColumn(tie, F.monotonically_increasing_id())
    placed = keyed.repartitionByRange(*[F.col(f"`{c}`") for c in order_by], F.col(tie)).sortWithinPartitions(
        *[F.col(f"`{c}`") for c in order_by], F.col(tie)
    )
    # The id holds the partition in its upper bits and the position in its lower 33.
    placed = written(placed.drop(tie).withColumn(at, F.monotonically_increasing_id()), "numbered")
    part, before = _free("part", taken), _free("before", taken)
    placed = placed.withColumn(part, F.shiftright(at, 33))
    sizes = placed.groupBy(part).agg(F.count(F.lit(1)).alias("size"))
    earlier = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(part, F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias(before))
    # One row per partition of the write: as small as the task list itself.
    return placed.join(F.broadcast(starts), part).select(
        *[F.col(f"`{c}`") for c in df.columns],
        (F.col(before) + F.col(at).bitwiseAND(F.lit((1 << 33) - 1))).alias(name),
    )


def permuted(number: Column, n: int, seed: int = 0, rounds: int = 4) -> Column:
    """A permutation of ``[0, n)`` as a column expression; the same for the same ``n`` and ``seed``.

    Numbers are split into ``(left, right)`` digits of a ``width x height`` grid that
    barely covers the range. Each round adds a keyed hash of one digit to the other, which
    can be undone, so distinct numbers stay distinct.
    """
    if n <= 1:
        return number
    width = math.isqrt(n - 1) + 1
    height = -(-n // width)

    def step(x: Column) -> Column:
        start = F.struct((x % width).alias("l"), F.floor(x / width).cast("long").alias("r"))
        keys = F.array(*[F.lit(r) for r in range(rounds)])

        def mix(pair: Column, key: Column) -> Column:
            left = (pair["l"] + F.pmod(F.xxhash64(pair["r"], key, F.lit(seed)), F.lit(width))) % width
            right = (pair["r"] + F.pmod(F.xxhash64(left, key, F.lit(~seed)), F.lit(height))) % height
            return F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))

        return F.aggregate(keys, start, mix, lambda pair: pair["r"] * width + pair["l"])

    walk = F.aggregate(
        F.sequence(F.lit(1), F.lit(MAX_WALK)), step(number), lambda x, _: F.when(x < n, x).otherwise(step(x))
    )
    return F.when(walk < n, walk).otherwise(F.raise_error(F.lit("permutation walk too long; use another seed")))


def shuffle_into_shards(df: DataFrame, shards: int, order_by: list[str], seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot`` (gapless from 0 in each shard) to every row.

    The place depends only on the rows' order by ``order_by``, the row count and ``seed``,
    not on files, partitions or cluster. Null keys sort first; rows alike in all of
    ``order_by`` are interchangeable. An empty table gives an empty result. Columns of the
    input named ``shard`` or ``slot`` are replaced.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    taken = set(df.columns)
    number, place = _free("number", taken), _free("place", taken)
    numbered = number_rows(df.drop("shard", "slot"), order_by, number)
    n = numbered.count()
    placed = numbered.withColumn(place, permuted(F.col(number), n, seed))
    return placed.select(
        *[F.col(f"`{c}`") for c in numbered.columns if c != number],
        (F.col(place) % shards).cast("int").alias("shard"),
        F.floor(F.col(place) / shards).cast("long").alias("slot"),
    )


def _free(name: str, taken: set[str]) -> str:
    while name in taken:
        name = f"_{name}"
    taken.add(name)
    return name
