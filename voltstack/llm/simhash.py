"""Near-duplicate groups by SimHash fingerprints and multi-index hashing.

A text's fingerprint sums up its word shingles in 64 bits; texts that share most
shingles differ in few bits. Each fingerprint is cut into segments. If two fingerprints
differ in few bits, at least one segment differs in very few, so every fingerprint looks
up the small Hamming ball around each of its segments in a table of all segments, and the
fingerprints found there are compared over all 64 bits. No close pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltstack.llm.columns import add_column
from voltstack.llm.components import connected_components
from voltstack.llm.lookups import with_facts
from voltstack.llm.storage import written

BITS = 64
HASH_SEED = 42
# Hashes whose bits are unpacked at once; bounds the memory that one long text takes.
HASHES_AT_ONCE = 1 << 16
# Fingerprints with one segment value that are compared in one task.
BUCKET_BLOCK = 20_000


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text's word shingles; 0 for a text without words.

    Words are separated by ASCII white space and compared without regard to the case of
    A-Z. A text with fewer words than a shingle is one shingle. A bit is set if it is set
    in more than half of the shingles' hashes, repeats included.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(joined, HASH_SEED)
    starts = np.cumsum([0, *[len(w) + 1 for w in words]]).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[a : b - 1], HASH_SEED) for a, b in zip(starts, starts[shingle_words:], strict=False)], "<u8"
    )
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), HASHES_AT_ONCE):
        part = hashes[at : at + HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprint(df: DataFrame, text: str = "text", shingle_words: int = 4, name: str = "fingerprint") -> DataFrame:
    """Replace the column ``text`` by ``name``: the fingerprint as a signed 64-bit integer."""

    def convert(column: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_py(), shingle_words) for t in column], np.uint64).view(np.int64))

    return add_column(df, text, name, T.LongType(), convert, keep_source=False)


def segment_plan(max_bits: int, segments: int) -> list[tuple[int, int, int]]:
    """``(first bit, width, radius)`` of each segment.

    Were every segment further apart than its radius, the fingerprints would differ in at
    least ``sum(radius + 1)`` bits. The radii are as small as keeps that sum above ``max_bits``.
    """
    edges = [BITS * i // segments for i in range(segments + 1)]
    total = max(0, max_bits + 1 - segments)
    return [
        (low, high - low, total // segments + (i < total % segments))
        for i, (low, high) in enumerate(zip(edges[:-1], edges[1:], strict=True))
    ]


def close_pairs(prints: DataFrame, max_bits: int = 4, segments: int = 3) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints at most ``max_bits`` bits apart.

    ``prints`` has one column of distinct 64-bit integers. Within one segment value the
    links form a forest instead of all pairs: whatever is within reach there ends up
    connected, and a bucket gives fewer links than it holds fingerprints. A value shared
    by more than ``BUCKET_BLOCK`` fingerprints is cut into blocks that are compared two by two.
    """
    column = F.col("f")

    def lookups(segment: int, low: int, width: int, radius: int):
        value = F.shiftrightunsigned(column, low).bitwiseAND(F.lit((1 << width) - 1))
        flips = [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(width), r)]
        return F.transform(
            F.array(*[F.lit(f).cast("long") for f in flips]),
            lambda f: F.struct((value.bitwiseXOR(f) * segments + segment).alias("k"), (f == 0).alias("own")),
        )

    balls = F.concat(*[lookups(i, *plan) for i, plan in enumerate(segment_plan(max_bits, segments))])
    rows = prints.toDF("f").select("f", F.explode(balls).alias("x")).select("x.k", "x.own", "f")
    large = rows.where("own").groupBy("k").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > BUCKET_BLOCK)
    large = written(large, "buckets")
    if large.take(1):
        # Each fingerprint of a large bucket goes to every pair of blocks that its own is part of.
        blocks = F.ceil(F.col("n") / BUCKET_BLOCK).cast("long")
        mine = F.pmod(F.xxhash64("f"), F.col("blocks"))
        pairs = F.transform(
            F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
            lambda other: F.least(other, F.col("mine")) * F.col("blocks") + F.greatest(other, F.col("mine")),
        )
        rows = rows.join(large, "k", "left").withColumn("blocks", F.coalesce(blocks, F.lit(1))).withColumn("mine", mine)
        rows = rows.select("k", F.explode(pairs).alias("block"), "own", "f")
    else:
        rows = rows.select("k", F.lit(0).cast("long").alias("block"), "own", "f")
    dealt = rows.repartition("k", "block").sortWithinPartitions("k", "block", F.col("own").desc())
    return dealt.mapInArrow(lambda batches: _links(batches, max_bits), "a long, b long")


def _links(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Compare the fingerprints of each bucket; buckets come one after the other."""
    held: list[np.ndarray] | None = None
    for batch in batches:
        part = [np.asarray(batch.column(i).to_numpy(zero_copy_only=False)) for i in range(4)]
        held = part if held is None else [np.concatenate(x) for x in zip(held, part, strict=True)]
        key, block = held[0], held[1]
        # The last bucket may go on in the next batch.
        open_from = int(np.argmax((key == key[-1]) & (block == block[-1])))
        if open_from:
            yield from _compare([x[:open_from] for x in held], max_bits)
            held = [x[open_from:] for x in held]
    if held is not None:
        yield from _compare(held, max_bits)


def _compare(rows: list[np.ndarray], max_bits: int) -> Iterator[pa.RecordBatch]:
    key, block, own, prints = rows
    prints = prints.view(np.uint64)
    new = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (block[1:] != block[:-1])])
    size = np.diff(np.r_[new, len(key)])
    owners = np.add.reduceat(own.astype(np.int64), new)
    out_a, out_b = [], []
    small = (owners > 0) & (size > 1) & (size * owners <= 4096)
    # Small buckets all at once: the first owner against its bucket, then the second, and so on.
    for nth in range(int(owners[small].max(initial=0))):
        chosen = small & (owners > nth)
        count = size[chosen] - nth - 1
        first = np.repeat(new[chosen] + nth, count)
        second = first + 1 + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        near = np.bitwise_count(prints[first] ^ prints[second]) <= max_bits
        out_a.append(prints[first[near]])
        out_b.append(prints[second[near]])
    for start, n in zip(new[(owners > 0) & (size * owners > 4096)], size[(owners > 0) & (size * owners > 4096)], strict=True):
        a, b = _forest(np.unique(prints[start : start + n]), max_bits)
        out_a.append(a)
        out_b.append(b)
    if out_a:
        a, b = np.concatenate(out_a), np.concatenate(out_b)
        yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])


def _forest(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is connected, one per fingerprint at most.

    Each fingerprint is compared only with those not reached yet, so a dense group of
    near copies is done after a few comparisons with all.
    """
    left, a, b = prints, [], []
    while len(left):
        queue, left = [left[:1]], left[1:]
        while queue and len(left):
            for one in queue.pop():
                near = np.bitwise_count(left ^ one) <= max_bits
                if near.any():
                    found, left = left[near], left[~near]
                    a.append(np.full(len(found), one))
                    b.append(found)
                    queue.append(found)
    empty = [np.empty(0, np.uint64)]
    return np.concatenate(a or empty), np.concatenate(b or empty)


def _grouped(docs: DataFrame, max_bits: int, segments: int) -> DataFrame:
    """``docs`` (``id``, ``fingerprint``, others) with the ``root`` fingerprint and ``component_id`` of their components."""
    prints = written(docs.groupBy("fingerprint").agg(F.min("id").alias("first")), "distinct-fingerprints")
    roots = connected_components(close_pairs(prints.select("fingerprint"), max_bits, segments))
    linked = prints.join(roots, prints.fingerprint == roots.node).groupBy("root").agg(F.min("first").alias("component_id"))
    linked = roots.join(linked, "root").select(F.col("node").alias("fingerprint"), "root", "component_id")
    component = prints.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("root", "fingerprint").alias("root"), F.coalesce("component_id", "first").alias("component_id")
    )
    return with_facts(docs, component, "fingerprint", "inner")


def near_duplicates(
    df: DataFrame, id_column: str = "doc_id", text: str = "text", shingle_words: int = 4, max_bits: int = 4, segments: int = 3
) -> DataFrame:
    """One row per document: its id, ``fingerprint`` and ``component_id``.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest id reachable over links, the document's own included.
    Exact copies share a fingerprint and are compared once. Null and empty texts have the
    fingerprint 0. Rows with a null id are kept; they count as the largest id, and a
    component of such rows only has a null ``component_id``. An empty table gives an empty result.
    """
    texts = df.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text}`").alias("text"))
    docs = written(with_fingerprint(texts, "text", shingle_words), "fingerprints")
    return _grouped(docs, max_bits, segments).select(F.col("id").alias(id_column), "fingerprint", "component_id")


def keep_first(
    df: DataFrame, id_column: str = "doc_id", text: str = "text", shingle_words: int = 4, max_bits: int = 4, segments: int = 3
) -> DataFrame:
    """The rows of ``df`` without near duplicates: of each group, the document with the smallest id stays.

    Null ids count as the largest. Where several texts of a group have the smallest id, one
    of them stays; texts that share an id but are no near duplicates all stay.
    """
    # An id may repeat, so a row is known by its id and the hash of its text.
    rows = df.select(
        F.struct("*").alias("row"), F.col(f"`{id_column}`").alias("id"), F.xxhash64(f"`{text}`").alias("content"), F.col(f"`{text}`").alias("text")
    )
    docs = written(with_fingerprint(rows.drop("row"), "text", shingle_words), "fingerprints")
    first = _grouped(docs, max_bits, segments).where(F.col("id").eqNullSafe(F.col("component_id")))
    kept = written(first.groupBy("root").agg(F.min("id").alias("id"), F.min("content").alias("content")).drop("root"), "kept")
    rows = rows.drop("text")
    named = rows.join(kept, ["id", "content"], "left_semi").dropDuplicates(["id", "content"])
    unnamed = rows.where("id IS NULL").join(kept.where("id IS NULL"), "content", "left_semi").dropDuplicates(["content"])
    return named.unionByName(unnamed).select("row.*")
