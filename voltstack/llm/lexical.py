"""Ranked lexical search for a set of query texts, exact, over posting lists cut into blocks of similar documents.

Each document's part in a term's list is an integer; a document's score for an item is the sum over the
item's terms. Every task indexes the documents that it reads. Within a term's list, similar documents form
a block, and a block keeps the largest value of each term that its documents have. A block is skipped only
if those maxima can't add up to the item's tenth-best score, of which a lower bound over all documents is
known by then. So nothing that belongs to the result is lost.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltstack.llm.storage import written

# Query texts searched for at once, in bytes; more are searched block by block.
ITEM_BYTES = 1 << 20
# List entries that a task indexes at once, and documents that a block holds on average.
INDEX_ENTRIES = 1_000_000
BLOCK_DOCUMENTS = 24
# Documents scored for an item in each task to find a first bound for its tenth-best score.
FIRST_DOCUMENTS = 1000
# Random directions in which the likeness of documents is compared.
DIRECTIONS = 16

# ASCII letters and digits and all other scripts form terms; capitals A-Z count as small letters.
_TERM_BYTES = bytes(
    b | 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order, repeats included."""
    return (text or "").encode().translate(_TERM_BYTES).split()


def _index(df: DataFrame, terms: list[bytes]) -> DataFrame:
    """Per document its length in terms, and which of ``terms`` it holds how often."""
    places = df.sparkSession.sparkContext.broadcast({term: i for i, term in enumerate(terms)})  # at most ITEM_BYTES of terms

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = places.value
        for batch in batches:
            lengths, found, times, ends = [], [], [], [0]
            for text in batch.column(1):
                words = terms_of(text.as_py())
                counted = Counter(words)
                held = [w for w in counted if w in place]
                lengths.append(len(words))
                found += map(place.__getitem__, held)
                times += map(counted.__getitem__, held)
                ends.append(len(found))
            ends = pa.array(ends, pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(x, pa.int32())) for x in (found, times)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths, pa.int64()), *lists], ["id", "n", "terms", "times"])

    return df.mapInArrow(run, "id long, n long, terms array<int>, times array<int>")


def _pick(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all entries in the ranges, and where each range begins among them."""
    size = ends - starts
    first = np.cumsum(size) - size
    return np.repeat(starts - first, size) + np.arange(size.sum()), first


class _Shard:
    """Documents with their values by document and by term."""

    def __init__(self, ids: np.ndarray, ends: np.ndarray, terms: np.ndarray, values: np.ndarray, n_terms: int):
        self.ids, self.ends, self.terms, self.values = ids, ends, terms, values
        order = np.argsort(terms, kind="stable")
        self.listed = np.repeat(np.arange(len(ids)), np.diff(ends))[order]
        self.starts = np.searchsorted(terms[order], np.arange(n_terms + 1))
        self.most = np.zeros(n_terms, np.int64)
        np.maximum.at(self.most, terms, values)
        self.wanted = np.zeros(n_terms, bool)
        self.column = np.full(n_terms, -1)
        directions = np.random.default_rng(7).standard_normal((DIRECTIONS, n_terms), np.float32)
        self.likeness = np.stack([np.add.reduceat(values * way[terms], ends[:-1]) for way in directions], axis=1)
        self.likeness /= np.linalg.norm(self.likeness, axis=1, keepdims=True) + 1e-9

    def scores(self, item: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Exact scores; every document in ``docs`` holds at least one term."""
        entries, first = _pick(self.ends[docs], self.ends[docs + 1])
        self.wanted[item] = True
        values = self.values[entries] * self.wanted[self.terms[entries]]
        self.wanted[item] = False
        return np.add.reduceat(values, first) if len(docs) else values

    def best(self, item: np.ndarray, docs: np.ndarray, least: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best of ``docs`` with at least the score ``least``."""
        scores = self.scores(item, docs)
        docs, scores = docs[scores >= least], scores[scores >= least]
        order = np.lexsort([self.ids[docs], -scores])[:k]
        return self.ids[docs[order]], scores[order]

    def rarest(self, item: np.ndarray, k: int) -> np.ndarray:
        """Documents that hold the item's rarest terms: at least ``k``, if there are."""
        sizes = np.diff(self.starts)[item]
        order = np.argsort(sizes, kind="stable")
        enough = int(np.searchsorted(np.cumsum(sizes[order]), k)) + 1
        return np.unique(np.concatenate([self.listed[self.starts[t] : self.starts[t + 1]] for t in item[order[:enough]]]))

    def blocks(self, term: int, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A list's documents, the block of each, and each block's maxima for the terms ``columns``."""
        docs = self.listed[self.starts[term] : self.starts[term + 1]]
        near = self.likeness[docs]
        centres = near[::BLOCK_DOCUMENTS]
        block = np.concatenate([np.argmax(near[i : i + 4096] @ centres.T, axis=1) for i in range(0, len(docs), 4096)])
        self.column[columns] = np.arange(len(columns))
        entries, _ = _pick(self.ends[docs], self.ends[docs + 1])
        column = self.column[self.terms[entries]]
        self.column[columns] = -1
        used = np.flatnonzero(column >= 0)
        place = np.repeat(block * len(columns), np.diff(self.ends)[docs])[used] + column[used]
        maxima = np.zeros(len(centres) * len(columns), np.int64)
        np.maximum.at(maxima, place, self.values[entries[used]])
        return docs, block, maxima.reshape(len(centres), len(columns))

    def candidates(self, items: list[np.ndarray], least: np.ndarray) -> list[np.ndarray]:
        """For each item, documents among which are all that reach its least score."""
        todo: dict[int, list[tuple[int, np.ndarray]]] = {}
        for i, item in enumerate(items):
            order = item[np.argsort(-self.most[item], kind="stable")]
            # A document whose first term in this order comes late has only the small values that follow.
            rest = np.cumsum(self.most[order][::-1])[::-1]
            for at in np.flatnonzero((rest >= least[i]) & (self.most[order] > 0)):
                todo.setdefault(int(order[at]), []).append((i, order[at:]))
        found: list[list[np.ndarray]] = [[np.empty(0, np.int64)] for _ in items]
        for term, asked in todo.items():
            columns = np.unique(np.concatenate([terms for _, terms in asked]))
            docs, block, maxima = self.blocks(term, columns)
            for i, terms in asked:
                reached = maxima[:, np.searchsorted(columns, terms)].sum(1) >= least[i]
                found[i].append(docs[reached[block]])
        return [np.unique(np.concatenate(x)) for x in found]


def _search(index: DataFrame, items: list[tuple[int | None, np.ndarray]], weights: np.ndarray, spread: tuple[int, int], k: int, least: np.ndarray | None) -> DataFrame:
    """The ``k`` best documents for each item among those that one task indexes at once: all candidates
    that reach ``least``, or only some good ones where that isn't known."""
    n_docs, n_terms = spread
    shared = index.sparkSession.sparkContext.broadcast((items, weights, least))  # as small as the items

    def search(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        items, weights, least = shared.value
        table = pa.Table.from_batches(parts).combine_chunks()
        ids, n = (table.column(i).to_numpy() for i in (0, 1))
        terms, times = (table.column(i).combine_chunks() for i in (2, 3))
        ends = np.concatenate([[0], np.cumsum(terms.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
        terms, times = terms.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
        length = np.repeat(10 + 90 * n * n_docs // n_terms, np.diff(ends))
        shard = _Shard(ids, ends, terms, weights[terms] * (1_000_000_000 * times // (1000 * times + 8 * length)), len(weights))
        terms_of_items = [terms for _, terms in items]
        if least is None:
            chosen, least = [shard.rarest(terms, FIRST_DOCUMENTS) for terms in terms_of_items], np.ones(len(items), np.int64)
        else:
            chosen = shard.candidates(terms_of_items, least)
        best = [shard.best(terms, docs, low, k) for terms, docs, low in zip(terms_of_items, chosen, least, strict=True)]
        item = np.repeat(np.arange(len(items)), [len(x) for x, _ in best])
        columns = [item, *(np.concatenate(x) for x in zip(*best, strict=True)), np.repeat([len(x) for x in chosen], [len(x) for x, _ in best])]
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["item", "doc_id", "score", "scored"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, entries = [], 0
        for batch in batches:
            held.append(batch)
            entries += len(batch.column(2).flatten())
            if entries >= INDEX_ENTRIES:
                yield search(held)
                held, entries = [], 0
        if entries:
            yield search(held)

    return index.mapInArrow(run, "item long, doc_id long, score long, scored long")


def _best(found: DataFrame, k: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k)


def _search_block(docs: DataFrame, rows: list, k: int) -> DataFrame | None:
    named = [(row[0], sorted(set(terms_of(row[1])))) for row in rows]
    terms = sorted({term for _, held in named for term in held})
    place = {term: i for i, term in enumerate(terms)}
    items = [(name, np.array([place[t] for t in held], np.int64)) for name, held in named if held]
    index = written(_index(docs, terms), "lexical-index")
    n_docs, n_terms = index.where("n > 0").agg(F.count(F.lit(1)), F.sum("n")).first()
    held = np.zeros(len(terms), np.int64)
    for term, n in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row for each term of the items
        held[term] = n
    if not held.any():
        return None
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
    index = index.where("id IS NOT NULL AND size(terms) > 0")
    spread = n_docs, n_terms
    tenth = _best(_search(index, items, weights, spread, k, None), k).groupBy("item").agg(F.min("score").alias("s"), F.count(F.lit(1)).alias("n"))
    least = np.ones(len(items), np.int64)
    for item, score, n in tenth.collect():  # one row for each item of the block
        least[item] = score if n == k else 1
    names = docs.sparkSession.createDataFrame([(i, name) for i, (name, _) in enumerate(items)], "item long, item_id long")
    found = _best(_search(index, items, weights, spread, k, least), k)
    return found.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def search(
    docs: DataFrame, items: DataFrame, k: int = 10, id_column: str = "doc_id", text: str = "text", item_column: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each item: ``item_id``, ``rank`` from 1, ``doc_id``, ``score``.

    A term's weight grows with its rarity, and its value in a document with its frequency there against the
    document's length. Equal scores go by ascending id. Ids are integers. Null texts have no terms, and an item
    without known terms has no rows. Documents without an id count for the weights only. Repeated documents
    and repeated items are all treated as rows of their own. Empty tables give an empty result.
    """
    docs = docs.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text"))
    asked = items.select(F.col(f"`{item_column}`").cast("long").alias("id"), F.col(f"`{item_text}`").alias("text"))
    size = asked.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = -(-size // ITEM_BYTES)
    result = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()  # about ITEM_BYTES
        if any(terms_of(row[1]) for row in rows) and (found := _search_block(docs, rows, k)) is not None:
            result = result.unionByName(found)
    return result
