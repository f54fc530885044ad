"""Digests over long sorted lists, without holding a list in memory."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NOTHING = hashlib.sha256(b"").hexdigest()


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[str, list]]:
    rows = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
    for key, members in groupby(rows, key=lambda row: row[0]):
        yield key, [value for _, value in members]


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            runs = [(key, ids[0], ",".join(map(str, ids))) for key, ids in _runs(batch)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*runs, strict=True)], ["key", "first", "part"])


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    now, digest = None, None
    for batch in batches:
        done = []
        for key, parts in _runs(batch):
            if key == now:
                digest.update(b",")
            else:
                if digest:
                    done.append((now, digest.hexdigest()))
                now, digest = key, hashlib.sha256()
            digest.update(",".join(parts).encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done, strict=True)], ["key", "digest"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([now]), pa.array([digest.hexdigest()])], ["key", "digest"])


def digest_of_ids(df: DataFrame, key: str, number: str, name: str) -> DataFrame:
    """For each text ``key``, the SHA-256 of its integers in ``number``, ascending and joined by commas, as lower-case hex.

    Keys and integers are not null. The integers of a key are joined piece by piece in many tasks; one
    task then reads the pieces in order, since this digest can't be computed in parts.
    """
    rows = df.select(F.col(key).alias("key"), F.col(number).cast("long").alias("number"))
    pieces = rows.repartitionByRange("key", "number").sortWithinPartitions("key", "number")
    pieces = pieces.mapInArrow(_joined, "key string, first long, part string")
    pieces = pieces.repartition("key").sortWithinPartitions("key", "first").select("key", "part")
    return pieces.mapInArrow(_hashed, "key string, digest string").toDF(key, name)
