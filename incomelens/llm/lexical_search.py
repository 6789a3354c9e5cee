"""Rank documents for search texts by the words they share, with trees of balls around sparse vectors.

A document is a sparse vector with a number for each search term in it: the term's weight in the corpus times
how much its repeats count in a text of that length. The score of a search text is the inner product with its
term counts. Each task puts its documents in balls, halved again and again. No document in a ball scores more
than the ball's center plus its radius times the length of the search vector, so a search visits the most
promising balls first and ends when none can hold a better document. The bounds are rounded up, and the scores
that count are sums of whole numbers, so the result is exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incomelens.llm.batches import text_slices
from incomelens.sources.locations import checkpoint

#: Letters, digits and all beyond ASCII make terms; A-Z count as a-z. Anything else becomes a space.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_BLOCK_ITEMS, _BLOCK_BYTES = 256, 1 << 18  # search texts at a time
_TREE = 1 << 21  # entries of the vectors in one tree
_LEAF = 64  # documents


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, as UTF-8."""
    return (text or "").encode().translate(_TERM_BYTES).split()


def _blocks(items: DataFrame) -> Iterator[list[tuple[int, Counter]]]:
    """Ids and term counts of search texts, a bounded number at a time."""
    block, size = [], 0
    for id_, text in items.toLocalIterator():
        if block and (len(block) == _BLOCK_ITEMS or size + len(text) > _BLOCK_BYTES):
            yield block
            block, size = [], 0
        block.append((id_, Counter(terms(text))))
        size += len(text)
    if block:
        yield block


def term_vectors(docs: DataFrame, columns: dict[bytes, int]) -> DataFrame:
    """``doc_id, n_terms``, and which of the terms in ``columns`` a document has (``terms``) how often (``counts``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, 1, 8 << 20):
                lengths, found, ends = [], [], [0]
                for text in part.column(1).to_pylist():
                    words = terms(text)
                    lengths.append(len(words))
                    found += [columns[word] for word in words if word in columns]
                    ends.append(len(found))
                row = np.repeat(np.arange(len(lengths)), np.diff(ends))
                cells, counts = np.unique(row * len(columns) + np.array(found, np.int64), return_counts=True)
                row, column = np.divmod(cells, len(columns))
                starts = pa.array(np.searchsorted(row, np.arange(len(lengths) + 1)), pa.int32())
                lists = [pa.ListArray.from_arrays(starts, pa.array(x, pa.int32())) for x in (column, counts)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(lengths, pa.int64()), *lists], names=["doc_id", "n_terms", "terms", "counts"]
                )

    docs = docs.select(F.col("doc_id").cast("long"), "text")
    return docs.mapInArrow(count, "doc_id long, n_terms long, terms array<int>, counts array<int>")


class Vectors:
    """Sparse vectors of whole numbers, none of them empty: ``columns`` and ``values`` from each of ``starts``."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, columns: np.ndarray, values: np.ndarray):
        self.ids, self.sizes, self.columns, self.values = ids, sizes, columns, values
        self.starts = np.cumsum(sizes) - sizes

    def take(self, rows: np.ndarray) -> Vectors:
        sizes = self.sizes[rows]
        at = np.repeat(self.starts[rows] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        return Vectors(self.ids[rows], sizes, self.columns[at], self.values[at])

    def products(self, dense: np.ndarray) -> np.ndarray:
        """The inner product of each with one dense vector."""
        return np.add.reduceat(self.values * dense[self.columns], self.starts)

    def dense(self, row: int, width: int) -> np.ndarray:
        own = slice(self.starts[row], self.starts[row] + self.sizes[row])
        return np.bincount(self.columns[own], self.values[own], width)


class BallTree:
    """Balls around documents, each halved into two until few documents are left."""

    def __init__(self, vectors: Vectors, width: int):
        self.width = width
        self.centers: list[np.ndarray] = []
        self.radii: list[float] = []
        self.below: list[tuple[int, int] | Vectors] = []
        self._add(vectors)

    def _add(self, vectors: Vectors) -> int:
        n, node = len(vectors.ids), len(self.radii)
        center = np.bincount(vectors.columns, vectors.values, self.width) / n
        squares = np.add.reduceat(vectors.values.astype(float) ** 2, vectors.starts)
        middle = center @ center
        distances = squares - 2 * vectors.products(center) + middle
        # The difference of large squares may be wrong by less than this.
        self.radii.append(math.sqrt(max(0.0, distances.max()) + 1e-10 * (squares.max() + middle)))
        self.centers.append(center)
        self.below.append(vectors)
        if n > _LEAF:
            one = vectors.dense(int(distances.argmax()), self.width)
            other = vectors.dense(int((squares - 2 * vectors.products(one)).argmax()), self.width)
            order = np.argpartition(vectors.products(one - other), n // 2)
            self.below[node] = self._add(vectors.take(order[: n // 2])), self._add(vectors.take(order[n // 2 :]))
        return node

    def bounds(self, searches: np.ndarray) -> np.ndarray:
        """No document in a ball scores more: one line for each search."""
        lengths = np.sqrt((searches.astype(float) ** 2).sum(1))
        return (searches @ np.stack(self.centers).T + np.outer(lengths, self.radii)) * (1 + 1e-9) + 1

    def search(self, wanted: np.ndarray, bounds: np.ndarray, best: Best) -> None:
        """Offer the documents of all balls that can hold one of the best, most promising balls first."""
        waiting = [(-bounds[0], 0)]
        while waiting:
            bound, node = heappop(waiting)
            if -bound < best.least:
                return
            below = self.below[node]
            if isinstance(below, Vectors):
                best.offer(below.products(wanted), below.ids)
            else:
                for child in below:
                    heappush(waiting, (-bounds[child], child))


class Best:
    """The ``k`` highest scores above 0 so far, ties by smaller id."""

    def __init__(self, k: int):
        self.k, self.least = k, 1
        self.scores, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        fit = scores >= self.least
        if fit.any():
            scores, ids = np.concatenate((self.scores, scores[fit])), np.concatenate((self.ids, ids[fit]))
            order = np.lexsort((ids, -scores))[: self.k]
            self.scores, self.ids = scores[order], ids[order]
            if len(order) == self.k:
                self.least = int(self.scores[-1])


def _trees(batch: pa.RecordBatch, value: np.ndarray, n: int, total: int) -> Iterator[BallTree]:
    """Trees over the documents of a batch that have any search term."""
    ids, lengths = batch.column(0).to_numpy(), batch.column(1).to_numpy()
    sizes = batch.column(2).value_lengths().to_numpy()
    columns, counts = batch.column(2).flatten().to_numpy(), batch.column(3).flatten().to_numpy().astype(np.int64)
    length = np.repeat(25 + 75 * lengths * n // max(total, 1), sizes)
    values = value[columns] * (1_000_000_000 * counts // (1000 * counts + 8 * length))
    every = Vectors(ids, sizes, columns, values)
    some = np.flatnonzero(sizes)
    ends = np.cumsum(sizes[some])
    for part in np.split(some, np.searchsorted(ends, np.arange(_TREE, ends[-1], _TREE)) if len(some) else []):
        if len(part):
            yield BallTree(every.take(part), len(value))


def search_documents(docs: DataFrame, items: DataFrame, *, k: int = 10) -> DataFrame:
    """The ``k`` highest-scoring documents for each search text: ``item_id, rank, doc_id, score``, ranks from 1.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; both ids are whole numbers, and
    other columns are ignored. A term weighs ``floor(1000 * ln((2N + 2) / (2df + 1)))``, with ``N`` documents that
    have any term and ``df`` that have this one. Its repeats in a document count ever less, and less in longer
    documents. Only scores above 0 are returned; equal ones are ranked by ``doc_id``.

    Null and empty texts have no terms: such documents are never found, and such items find nothing. A repeated
    item is answered once, and of texts that share an ``item_id``, the least one is. Repeated documents are each ranked. Documents without ``doc_id`` count in the
    statistics, but are not returned. Search texts are taken some hundred at a time, and each such block reads
    the documents once.
    """
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").dropna()
    items = items.groupBy("item_id").agg(F.min("text"))
    found = [_search_block(docs, block, k) for block in _blocks(items)]
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")


def _search_block(docs: DataFrame, block: list[tuple[int, Counter]], k: int) -> DataFrame:
    """The best documents of every task for each search text of a block: ``item_id, doc_id, score``."""
    columns = {term: i for i, term in enumerate(sorted(set().union(*(counts for _, counts in block))))}
    vectors = checkpoint(term_vectors(docs, columns or {b"": 0}))
    n, total = vectors.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holding = dict(vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = [math.floor(1000 * math.log((2 * n + 2) / (2 * holding.get(i, 0) + 1))) for i in range(len(columns) or 1)]
    wanted = np.zeros((len(block), len(weights)), np.int64)
    for row, (_, counts) in zip(wanted, block):
        for term, count in counts.items():
            row[columns[term]] = count
    names = np.array([id_ for id_, _ in block], np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in names]
        for batch in batches:
            for tree in _trees(batch, np.array(weights, np.int64), n, total):
                for own, bounds, row in zip(best, tree.bounds(wanted), wanted):
                    tree.search(row, bounds, own)
        sizes = [len(own.ids) for own in best]
        columns = [np.repeat(names, sizes), np.concatenate([b.ids for b in best]), np.concatenate([b.scores for b in best])]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["item_id", "doc_id", "score"])

    return vectors.dropna(subset=["doc_id"]).mapInArrow(search, "item_id long, doc_id long, score long")
