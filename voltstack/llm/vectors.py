"""Search a set of query vectors in all others, block by block.

Vectors are dealt evenly to blocks of a fixed number of rows; every query visits every
block. A task holds one block at a time and the queries stream past it in batches, so
memory does not grow with either side, and no side passes through the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# search(queries, query ids) -> (row of the query, id of the match, score) arrays
Search = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def usable(df: DataFrame, id_column: str, vector: str, nonzero: bool = False) -> DataFrame:
    """``id`` and ``vector`` (doubles) of the rows that take part in a search.

    Left out are null ids, null or empty vectors, vectors with null or non-finite
    components, with ``nonzero`` those that are all zero, and vectors of another length
    than the most frequent one (of equally frequent lengths, the smaller counts).
    """
    v = F.col("vector")
    rows = df.select(F.col(id_column).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    rows = rows.where(F.col("id").isNotNull() & (F.size(v) > 0))
    rows = rows.where(F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    if nonzero:
        rows = rows.where(F.exists(v, lambda x: x != 0))
    usual = rows.groupBy(F.size(v).alias("length")).count().orderBy(F.desc("count"), "length").first()
    return rows.where(F.size(v) == (usual["length"] if usual else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(len(column), -1)


def best_matches(
    base: DataFrame, queries: DataFrame, k: int, block_rows: int, prepare: Callable[[np.ndarray, np.ndarray], Search], score_type: str
) -> DataFrame:
    """The ``k`` best matches per query: ``query_id``, ``rank`` from 1, ``id`` and ``score``.

    Both sides come from :func:`usable`. ``prepare(vectors, ids)`` makes the search of one
    block. Higher scores are better, ties go to the smaller id. A query id that occurs
    repeatedly is one query, with the smallest of its vectors.
    """
    blocks = max(1, -(-base.count() // block_rows))
    dealt = base.select((F.monotonically_increasing_id() % blocks).alias("block"), F.lit(False).alias("asks"), "id", "vector")
    asked = queries.groupBy("id").agg(F.min("vector").alias("vector"))
    asked = asked.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"), F.lit(True).alias("asks"), "id", "vector")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, vectors, ids, search = None, [], [], None
        for batch in batches:
            block, asks = (np.asarray(batch.column(i).to_numpy(zero_copy_only=False)) for i in (0, 1))
            edges = np.flatnonzero(np.r_[True, (block[1:] != block[:-1]) | (asks[1:] != asks[:-1])])
            for start, end in zip(edges, np.r_[edges[1:], len(block)], strict=True):
                part = batch.slice(start, end - start)
                own, matrix = np.asarray(part.column(2)), _matrix(part.column(3))
                if block[start] != now:
                    now, vectors, ids, search = block[start], [], [], None
                if not asks[start]:
                    vectors.append(matrix)
                    ids.append(own)
                    continue
                if not ids:
                    continue
                search = search or prepare(np.concatenate(vectors), np.concatenate(ids))
                row, match, score = search(matrix, own)
                yield pa.RecordBatch.from_arrays([pa.array(own[row]), pa.array(match), pa.array(score)], ["query_id", "id", "score"])

    met = dealt.unionByName(asked).repartition(blocks, "block").sortWithinPartitions("block", "asks")
    found = met.mapInArrow(run, f"query_id long, id long, score {score_type}")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def top_rows(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Per row of ``scores``, the places of the ``k`` highest, ties to smaller ids: ``(row, column)``."""
    k = min(k, scores.shape[1])
    least = np.partition(scores, scores.shape[1] - k, axis=1)[:, scores.shape[1] - k]
    row, column = np.nonzero(scores >= least[:, None])
    order = np.lexsort((ids[column], -scores[row, column], row))
    row, column = row[order], column[order]
    first = np.searchsorted(row, row)
    kept = np.arange(len(row)) - first < k
    return row[kept], column[kept]
