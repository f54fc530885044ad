"""Removal of word passages that occur more than once in a corpus, exactly.

A window is a fixed number of consecutive words. Equal windows are brought together without comparing all
documents: each window goes by its anchor, the few words in it with the smallest hash. Neighbouring windows
mostly have the same anchor and form one segment of a document. A segment whose anchor occurs only once
repeats nothing, and one that occurs as a whole several times is repeated in full. The rest is dealt out by
anchor. Each task builds a compressed FM-index over the segments it gets and reads them backwards
through it, which gives for every word how far a repeat reaches from there. Repeats as long as a window count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltstack.llm.fm_index import RepeatIndex
from voltstack.llm.lookups import with_facts
from voltstack.llm.storage import written

ANCHOR_WORDS = 6
# Words of a document that are looked at together; also the reach of positions kept beside a hash.
WORDS_AT_ONCE = 1 << 18
# Segments with one anchor that are indexed in one piece, and words that a task indexes at once.
PIECE_SEGMENTS = 20_000
INDEX_WORDS = 1_000_000

_STEP = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.cumprod(np.full(WORDS_AT_ONCE + 1, _STEP))


def words_of(text: str | None) -> list[bytes]:
    """The words of a text: whatever ASCII white space separates."""
    return (text or "").encode().split()


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


def segments(words: list[bytes], window: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """First window, number of windows, anchor and digest of each segment.

    Two equal windows never lie in one segment, since each has its anchor in the same place of its own.
    """
    anchor = min(ANCHOR_WORDS, window)
    reach = window - anchor + 1
    for begin in range(0, len(words) - window + 1, WORDS_AT_ONCE - window + 1):
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, words[begin : begin + WORDS_AT_ONCE]), np.uint64)
        grams = np.zeros(len(hashes) - anchor + 1, np.uint64)
        for i in range(anchor):
            grams = grams * _STEP + hashes[i : i + len(grams)]
        grams = _mixed(grams)
        least = grams >> np.uint64(18) << np.uint64(18) | np.arange(len(grams), dtype=np.uint64)
        size = 1
        while size < reach:
            step = min(size, reach - size)
            least = np.minimum(least[:-step], least[step:])
            size += step
        place = (least & np.uint64((1 << 18) - 1)).astype(np.int64)
        first = np.flatnonzero(np.diff(place, prepend=-1))
        count = np.diff(first, append=len(place))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_mixed(hashes) * _POWERS[: len(hashes)])])
        whole = (sums[first + count + window - 1] - sums[first]) * _POWERS[len(_POWERS) - 1 - first]
        yield begin + first, count, grams[place[first]], _mixed(whole + count.astype(np.uint64))


def _segments(docs: DataFrame, window: int) -> DataFrame:
    names = ["id", "text_hash", "start", "windows", "anchor", "digest"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, parts = [], []
            for row, text in enumerate(batch.column(2)):
                for part in segments(words_of(text.as_py()), window):
                    rows.append(np.full(len(part[0]), row))
                    parts.append(part)
            if parts:
                start, count, anchor, digest = (np.concatenate(x) for x in zip(*parts, strict=True))
                ids, hashes = (batch.column(i).take(pa.array(np.concatenate(rows))) for i in (0, 1))
                made = [pa.array(start, pa.int64()), pa.array(count, pa.int32()), pa.array(anchor.view(np.int64)), pa.array(digest.view(np.int64))]
                yield pa.RecordBatch.from_arrays([ids, hashes, *made], names)

    return docs.mapInArrow(run, "id long, text_hash int, start long, windows int, anchor long, digest long")


def _cut_out(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The words of the segments that each document was asked for."""
    for batch in batches:
        made = []
        for text, asked in zip(batch.column(0), batch.column(1), strict=True):
            if asked.is_valid:
                words = words_of(text.as_py())
                made += [{**x, "words": b" ".join(words[x["start"] : x["start"] + x["windows"] + window - 1])} for x in asked.as_py()]
        if made:
            columns = ["anchor", "piece", "pieces", "once", "id", "text_hash", "start", "words"]
            kinds = [pa.int64(), pa.int32(), pa.int32(), pa.bool_(), pa.int64(), pa.int32(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array([x[c] for x in made], k) for c, k in zip(columns, kinds, strict=True)], columns)


def _search(rows: dict[str, list], window: int) -> pa.RecordBatch:
    """Repeated windows of the segments that occur once: rows of ``first`` and ``end``, counted from ``start``.

    ``elsewhere`` is null where that is settled. For an anchor in several pieces it holds a window's digest: the
    window is repeated if another piece has that digest too. Such rows stand for all windows of these pieces.
    """
    split = [w.split() for w in rows["words"]]
    known = {word: i for i, word in enumerate(dict.fromkeys(word for words in split for word in words), 1)}
    index = RepeatIndex([np.fromiter(map(known.__getitem__, words), np.int64, len(words)) for words in split])
    once = np.flatnonzero(rows["once"])
    out: list[tuple] = []
    seen: set[bytes] = set()
    for i, reach in zip(once, index.repeats(once) if len(once) else (), strict=True):
        at = rows["id"][i], rows["text_hash"][i], rows["start"][i]
        repeated = reach[: len(reach) - window + 1] >= window
        edges = np.flatnonzero(np.diff(repeated, prepend=False, append=False)).tolist()
        out.append((*at, 0, 0, None))  # this segment was searched, whatever comes of it
        out += [(*at, a, b, None) for a, b in zip(edges[::2], edges[1::2], strict=True)]
        if rows["pieces"][i] > 1:
            for k in np.flatnonzero(~repeated).tolist():
                digest = xxhash.xxh128_digest(b" ".join(split[i][k : k + window]))
                seen.add(digest)
                out.append((*at, k, k + 1, digest))
    for i in np.flatnonzero(np.array(rows["pieces"]) > 1):
        for k in range(len(split[i]) - window + 1):
            digest = xxhash.xxh128_digest(b" ".join(split[i][k : k + window]))
            if digest not in seen:
                seen.add(digest)
                out.append((None, None, None, 0, 0, digest))
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.binary()]
    return pa.RecordBatch.from_arrays(
        [pa.array([row[i] for row in out], kind) for i, kind in enumerate(kinds)], ["id", "text_hash", "start", "first", "end", "elsewhere"]
    )


def _searched(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Index the segments in portions. Segments of one anchor and piece stay together; rows come in that order."""
    held: dict[str, list] = {}
    size, group = 0, None
    for batch in batches:
        for row in batch.to_pylist():
            now = row["anchor"], row["piece"]
            if held and now != group and (size >= INDEX_WORDS or row["pieces"] > 1 or held["pieces"][-1] > 1):
                yield _search(held, window)
                held, size = {}, 0
            group = now
            size += row["words"].count(b" ") + 1
            for name, value in row.items():
                held.setdefault(name, []).append(value)
    if held:
        yield _search(held, window)


def _without(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        made = []
        for text, found in zip(batch.column(1), batch.column(2), strict=True):
            words = words_of(text.as_py())
            cover = np.zeros(len(words) + 1, np.int64)
            spans = found.as_py() or []
            searched = {x["start"] for x in spans if not x["whole"]}
            for x in spans:
                if x["first"] < x["end"] and not (x["whole"] and x["start"] in searched):
                    cover[x["start"] + x["first"]] += 1
                    cover[x["start"] + x["end"] + window - 1] -= 1
            gone = np.cumsum(cover)[:-1] > 0
            kept = b" ".join(words) if not gone.any() else b" ".join([w for w, g in zip(words, gone.tolist(), strict=True) if not g])
            made.append((len(words), int(gone.sum()), kept.decode()))
        if made:
            columns = [pa.array(x, k) for x, k in zip(zip(*made, strict=True), [pa.int64(), pa.int64(), pa.string()], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", "n_words", "n_removed", "kept"])


def remove_repeats(df: DataFrame, window: int = 35, id_column: str = "doc_id", text: str = "text", piece_segments: int = PIECE_SEGMENTS) -> DataFrame:
    """One row per document: its id, ``n_words``, ``n_removed`` and ``kept``, the words that stay, joined by spaces.

    A word goes if it lies in ``window`` consecutive words of its document that also start at any other place,
    in the same or another document. All copies go, the first one too. Ids are integers. Null texts have no words;
    rows with a null or repeated id are documents like any other. An empty table gives an empty result.
    """
    raw = F.col(f"`{text}`")
    key = F.coalesce(F.col(f"`{id_column}`").cast("long"), F.lit(0)).alias("id")
    docs = df.select(key, F.hash(raw, F.col(f"`{id_column}`").isNull()).alias("text_hash"), raw.alias("text"), F.col(f"`{id_column}`").alias("given"))
    found = written(_segments(docs.select("id", "text_hash", "text"), window), "segments")
    shared = found.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    found = written(with_facts(found, shared, "anchor", "inner"), "shared-segments")

    one = F.min(F.struct("id", "text_hash", "start", "windows")).alias("at")
    distinct = written(found.groupBy("anchor", "digest").agg((F.count(F.lit(1)) == 1).alias("once"), one), "distinct-segments")
    several = distinct.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.max("once").alias("open")).where("n > 1 AND open")
    pieces = F.ceil(F.col("n") / piece_segments).cast("int")
    asked = with_facts(distinct, several, "anchor", "inner").select(
        "anchor", pieces.alias("pieces"), F.pmod("digest", pieces).cast("int").alias("piece"), "once", "at.*"
    )
    asked = asked.groupBy("id", "text_hash").agg(F.collect_list(F.struct("id", "text_hash", "start", "windows", "anchor", "piece", "pieces", "once")).alias("asked"))
    # Both joins need the texts dealt out by document; Spark shuffles them once.
    cut = docs.join(asked, ["id", "text_hash"], "left").select("text", "asked", "given").mapInArrow(
        lambda batches: _cut_out(batches, window),
        "anchor long, piece int, pieces int, once boolean, id long, text_hash int, start long, words binary",
    )
    dealt = cut.repartition("anchor", "piece").sortWithinPartitions("anchor", "piece")
    spans = dealt.mapInArrow(
        lambda batches: _searched(batches, window), "id long, text_hash int, start long, first int, end int, elsewhere binary"
    )
    # A window that is single in its piece counts if another piece of the anchor has it as well.
    settled = F.coalesce("elsewhere", F.concat(*[F.hex(c) for c in ("id", "text_hash", "start", "first")]).cast("binary"))
    spans = spans.groupBy(settled.alias("k")).agg(
        F.count(F.lit(1)).alias("n"), F.count("elsewhere").alias("m"), F.collect_list(F.struct("id", "text_hash", "start", "first", "end")).alias("x")
    ).where("n > 1 OR m = 0").select(F.inline("x")).where("id IS NOT NULL")
    whole = found.select("id", "text_hash", "start", F.lit(0).alias("first"), F.col("windows").alias("end"), F.lit(True).alias("whole"))
    spans = whole.unionByName(spans.withColumn("whole", F.lit(False)))
    spans = spans.groupBy("id", "text_hash").agg(F.collect_list(F.struct("start", "first", "end", "whole")).alias("spans"))
    kept = docs.join(spans, ["id", "text_hash"], "left").select("given", "text", "spans").mapInArrow(
        lambda batches: _without(batches, window), f"id {df.schema[id_column].dataType.simpleString()}, n_words long, n_removed long, kept string"
    )
    return kept.withColumnRenamed("id", id_column)
