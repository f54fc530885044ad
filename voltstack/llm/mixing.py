"""Interleave sources by target weight with Pfair scheduling.

Each source is cut into blocks. Its k-th block may not come before its fair time and has to
come before the next one's: release and deadline follow from the weight. Taking the released
block with the earliest deadline, slot by slot, meets all deadlines, so after any number of
slots every source is less than one block away from its target share. Weights are whole parts
of a period, after which the order repeats; one period is scheduled, and all blocks of any
corpus take their slot from it by arithmetic.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltstack.llm.columns import free_name
from voltstack.llm.storage import written
from voltstack.operators.joins import bounded_broadcast

PERIOD = 4096
# At least so many blocks, none much larger than so many characters.
BLOCKS = 1024
BLOCK_CHARS = 1 << 19
# Each source is dealt to hash buckets; a block is a run of about so many.
BUCKETS_A_BLOCK = 4
# Buckets whose sizes one task adds up.
BUCKETS_A_RUN = 1024
MAX_BROADCAST_ROWS = 1_000_000


def whole_parts(weights: Mapping[str, float], period: int = PERIOD) -> dict[str, int]:
    """Each source's slots in a period: at least one, and as near to its weight as whole numbers allow."""
    if not weights or min(weights.values()) <= 0:
        raise ValueError("every source needs a weight above 0")
    period, total = max(period, 4 * len(weights)), sum(weights.values())
    exact = {s: w / total * period for s, w in weights.items()}
    parts = {s: max(1, int(x)) for s, x in exact.items()}
    by_need = sorted(exact, key=lambda s: (parts[s] - exact[s], s))
    for s in by_need[: max(0, period - sum(parts.values()))]:
        parts[s] += 1
    return parts


def schedule(parts: Mapping[str, int]) -> dict[str, list[int]]:
    """The slots of each source's blocks in one period, by earliest deadline among the released."""
    period = sum(parts.values())
    jobs = sorted((k * period // n, -(-(k + 1) * period // n), s) for s, n in parts.items() for k in range(n))
    slots: dict[str, list[int]] = {s: [] for s in parts}
    waiting, at = [], 0
    for slot in range(period):
        while at < len(jobs) and jobs[at][0] <= slot:
            heapq.heappush(waiting, jobs[at][1:])
            at += 1
        slots[heapq.heappop(waiting)[1]].append(slot)
    return slots


def tempered_weights(df: DataFrame, power: float = 0.7, source: str = "source", text: str = "text") -> dict[str, float]:
    """Target weights between the sources' shares of all characters (``power`` 1) and equal ones (0)."""
    sizes = df.groupBy(F.coalesce(F.col(source).cast("string"), F.lit("")).alias("s")).agg(
        F.sum(F.coalesce(F.length(text), F.lit(0)) + 1).alias("n")
    )
    return {r["s"]: float(r["n"]) ** power for r in sizes.collect()}


def mix(
    df: DataFrame, weights: Mapping[str, float], id_column: str = "doc_id", source: str = "source", text: str = "text",
    blocks: int = BLOCKS, slot: str = "slot", seed: int = 0, block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """All rows of ``df`` in mixed order, with their ``slot``; the rows come sorted by it.

    The corpus is cut into blocks of equal numbers of characters, each from one source in
    random order: about ``blocks`` of them, or more if they would exceed ``block_chars``.
    Every row stays: when a source runs out, the others go on in the slots that are theirs.
    A null source counts as the source ''. A source missing from ``weights`` raises an error.
    Rows are placed one by one, also those that share an id or are copies; the order depends
    on ``seed`` and on how the rows lie in partitions. An existing column named ``slot`` is
    replaced.
    """
    if not weights:
        return df.drop(slot).withColumn(slot, F.lit(None).cast("long"))
    spark = df.sparkSession
    key = F.coalesce(F.col(source).cast("string"), F.lit(""))
    place = F.xxhash64(F.lit(seed), id_column, text, F.monotonically_increasing_id())
    # Written, as a row must have the same place when it is counted and when it is sorted.
    names = {c: free_name(f"mixed-{i}", df.columns) for i, c in enumerate(df.drop(slot).columns)}
    rows = df.drop(slot).select(*[F.col(f"`{c}`").alias(name) for c, name in names.items()], key.alias("_source"), place.alias("_place"))
    rows = written(rows, "mixing")
    size = F.coalesce(F.length(F.col(f"`{names[text]}`")), F.lit(0)) + 1
    totals = {r["_source"]: r["n"] for r in rows.groupBy("_source").agg(F.sum(size).alias("n")).collect()}
    if missing := sorted(totals.keys() - weights.keys()):
        raise ValueError(f"no weight for source {', '.join(missing)}")
    block_size = max(1.0, min(block_chars, sum(totals.values()) / blocks))
    times = schedule(whole_parts(weights))
    period = sum(map(len, times.values()))
    buckets = {s: int(BUCKETS_A_BLOCK * totals.get(s, 0) / block_size) + 1 for s in times}
    sources = F.broadcast(spark.createDataFrame([(s, t, buckets[s]) for s, t in times.items()], "_source string, times array<int>, _buckets long"))
    rows = rows.join(sources.drop("times"), "_source").withColumn("_bucket", F.pmod("_place", "_buckets")).drop("_buckets")
    sizes = rows.groupBy("_source", "_bucket").agg(F.sum(size).alias("n"))
    sizes = sizes.withColumn("_run", F.floor(F.col("_bucket") / BUCKETS_A_RUN))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    runs = sizes.groupBy("_source", "_run").agg(F.sum("n").alias("n"))
    runs = runs.select("_source", "_run", F.sum("n").over(earlier.partitionBy("_source").orderBy("_run")).alias("earlier"))
    sizes = sizes.join(runs, ["_source", "_run"])
    within = F.sum("n").over(earlier.partitionBy("_source", "_run").orderBy("_bucket"))
    block = F.floor((F.coalesce("earlier", F.lit(0)) + F.coalesce(within, F.lit(0))) / F.lit(block_size)).cast("long")
    placed = sizes.withColumn("block", block).join(sources, "_source")
    turn = F.floor(F.col("block") / F.size("times")) * period + F.element_at("times", (F.col("block") % F.size("times") + 1).cast("int"))
    # A few rows per block; above the bound the planner shuffles instead.
    placed = bounded_broadcast(placed.select("_source", "_bucket", turn.cast("long").alias(slot)), MAX_BROADCAST_ROWS)
    mixed = rows.join(placed, ["_source", "_bucket"])
    order = [F.col(slot), F.xxhash64(F.lit(~seed), "_place")]
    mixed = mixed.repartitionByRange(*order).sortWithinPartitions(*order)
    return mixed.select(*[F.col(f"`{name}`").alias(c) for c, name in names.items()], slot)
