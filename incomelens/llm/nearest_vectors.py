"""Find the vectors with the largest inner products by cross-polytope hashing.

A fast pseudo-rotation (random signs and a Hadamard transform, three times) spreads a unit vector over all
axes, and the nearest signed axis is its bucket. Close vectors often share a bucket, or lie in one of the next
nearest to a query. Each query therefore probes several buckets in each of several tables, rotated
differently, and everything found is compared exactly.

Vectors are hashed in bands of similar length. One more coordinate gives all vectors of a band the same length,
which makes the nearest of them the one with the largest inner product. The longest vectors can have large
products at wide angles, too, so every query is compared with them, and a query that finds too few with all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from incomelens.llm.batches import groups
from incomelens.sources.locations import checkpoint

_CELL = 16_384  # vectors, and as many queries, that one task compares
_SLICE = 512  # queries at a time
_BANDS = 4  # of lengths, for each doubling
_LONGEST = 16  # one in so many vectors, the longest, is compared with every query


def _hadamard(rows: np.ndarray) -> np.ndarray:
    n, half = rows.shape[1], 1
    while half < n:
        pairs = rows.reshape(len(rows), -1, 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(rows), n)
        half *= 2
    return rows


def rotate(rows: np.ndarray, table: int) -> np.ndarray:
    """Pseudo-rotate rows whose length is a power of two, in a way of its own for each table."""
    signs = np.random.default_rng(table).choice([-1.0, 1.0], (3, rows.shape[1]))
    for turn in signs:
        rows = _hadamard(rows * turn)
    return rows


def _axes(rotated: np.ndarray) -> np.ndarray:
    """The coordinate of each row along all signed axes."""
    return np.concatenate([rotated, -rotated], 1)


def search_block(
    queries: np.ndarray, vectors: np.ndarray, least: int, tables: int, probes: float
) -> Iterator[tuple[int, np.ndarray]]:
    """Inner products of queries with the vectors found for them, and -inf for others, by first query.

    Every query finds ``least`` vectors, or all if there are fewer.
    """
    width = 1 << vectors.shape[1].bit_length()  # room for one more coordinate
    lifted, asked = np.zeros((len(vectors), width)), np.zeros((len(queries), width))
    lifted[:, : vectors.shape[1]], asked[:, : vectors.shape[1]] = vectors, queries
    norms = np.sqrt((vectors**2).sum(1))
    band = 2 ** (np.ceil(np.log2(np.maximum(norms, 1e-300)) * _BANDS) / _BANDS)
    lifted[:, vectors.shape[1]] = np.sqrt(np.maximum(band**2 - norms**2, 0))
    longest = np.argsort(-norms, kind="stable")[: -(-len(vectors) // _LONGEST)]
    turned = []
    for table in range(tables):
        bucket = _axes(rotate(lifted, table)).argmax(1)
        order = np.argsort(bucket, kind="stable")
        members = np.split(order, np.searchsorted(bucket[order], np.arange(1, 2 * width)))
        turned.append((members, _axes(rotate(asked, table))))
    probed = max(1, round(probes * 2 * width))
    for at in range(0, len(queries), _SLICE):
        own = queries[at : at + _SLICE]
        scores = np.full((len(own), len(vectors)), -np.inf)
        scores[:, longest] = own @ vectors[longest].T
        for members, axes in turned:
            nearest = np.argpartition(-axes[at : at + _SLICE], probed - 1, axis=1)[:, :probed]
            visits = np.zeros((len(own), 2 * width), bool)
            np.put_along_axis(visits, nearest, True, 1)
            for bucket in np.flatnonzero(visits.any(0)):
                found, visitors = members[bucket], np.flatnonzero(visits[:, bucket])
                if len(found):
                    scores[np.ix_(visitors, found)] = own[visitors] @ vectors[found].T
        short = np.flatnonzero(np.isfinite(scores).sum(1) < min(least, len(vectors)))
        if len(short):
            scores[short] = own[short] @ vectors.T
        yield at, scores


def nearest_vectors(
    rows: DataFrame,
    is_query: Column,
    *,
    id_: str = "vec_id",
    vector: str = "embedding",
    k: int = 20,
    tables: int = 3,
    probes: float = 0.375,
) -> DataFrame:
    """The ``k`` nearest rows found for each row where the column ``is_query`` holds, without itself.

    Returns ``query_id, rank, vec_id, score`` with ranks from 1 and exact inner products in double precision;
    equal scores are ranked by ``vec_id``. Vectors that are null or zero, or hold null or non-finite numbers,
    take no part. Vectors are compared with those of their own dimension. Queries with fewer than ``k``
    others get all of them. Repeated vectors are searched once, whoever has them.

    ``probes`` is the share of all buckets that a query visits in each of the ``tables``. The defaults are
    for data with hardly any clusters, where neighbours are little closer than other vectors.
    """
    values = F.col(vector).cast("array<double>")
    usable = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    known = rows.select(F.col(id_).alias("id"), values.alias("v"), is_query.alias("asks")).where(
        usable & F.exists("v", lambda x: x != 0)
    )
    # Equal vectors have equal scores everywhere, so only the first k + 1 of them can be among the results.
    place = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    first = checkpoint(known.select("id", "v", place.alias("place")).where(F.col("place") <= k + 1))
    vectors = first.where("place = 1").select(F.col("id").alias("vector"), "v")
    copies = first.select("id", "v").join(vectors, "v").select("vector", "id")
    queries = known.where("asks").select("id", "v").join(vectors, "v").select("id", "vector")
    queries = checkpoint(queries)
    asked = vectors.join(queries.select("vector").distinct(), "vector", "left_semi")

    parts, blocks = (max(1, -(-side.count() // _CELL)) for side in (vectors, asked))

    def dealt(side: DataFrame, own: int, other: int, query: bool) -> DataFrame:
        """Each row once for every cell of its own part or block."""
        mine = F.pmod(F.xxhash64("vector"), F.lit(own))
        all_others = F.explode(F.sequence(F.lit(0), F.lit(other - 1)))
        cell = F.col("other") * own + mine if query else mine * other + F.col("other")
        spread = side.select("*", all_others.alias("other"))
        return spread.select((cell * 100_000 + F.size("v")).alias("cell"), F.lit(query).alias("query"), "vector", "v")

    cells = dealt(vectors, parts, blocks, False).union(dealt(asked, blocks, parts, True))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in groups(batches, "cell"):
            asks, names = cell["query"].to_numpy(), cell["vector"].to_numpy()
            all_ = np.stack(cell["v"].to_numpy())
            queried, searched, ids = all_[asks], all_[~asks], names[~asks]
            if not len(searched):
                continue
            # Products of the same vectors may differ by this much, depending on the order of their sums.
            longest = np.sqrt((searched**2).sum(1).max())
            rounding = 4 * all_.shape[1] * np.finfo(float).eps * longest * np.sqrt((queried**2).sum(1))
            for at, scores in search_block(queried, searched, k + 1, tables, probes):
                border = max(0, len(searched) - k - 1)
                least = np.partition(scores, border, axis=1)[:, border] - rounding[at : at + len(scores)]
                one, found = np.nonzero((scores >= least[:, None]) & np.isfinite(scores))
                # Summed in one order for all, so that equal vectors have equal scores.
                exact = np.empty(len(one))
                for i in range(0, len(one), _CELL):
                    part = slice(i, i + _CELL)
                    exact[part] = (queried[at + one[part]] * searched[found[part]]).sum(1)
                order = np.lexsort((ids[found], -exact, one))
                place = np.arange(len(one)) - np.searchsorted(one, one)  # ``one`` is in order before and after
                order = order[place <= k]
                one, found, exact = one[order], found[order], exact[order]
                columns = [pa.array(names[asks][at + one]), pa.array(ids[found]), pa.array(exact)]
                yield pa.RecordBatch.from_arrays(columns, names=["asked", "vector", "score"])

    found = (
        cells.repartition(parts * blocks, "cell")
        .sortWithinPartitions("cell")
        .mapInArrow(search, "asked long, vector long, score double")
    )
    order = [F.desc("score"), F.col("id")]
    best = F.row_number().over(Window.partitionBy("asked").orderBy(F.desc("score"), "vector"))
    near = found.withColumn("place", best).where(F.col("place") <= k + 1).join(copies, "vector")
    nearer = F.row_number().over(Window.partitionBy("asked").orderBy(*order))
    near = near.select("asked", "id", "score", nearer.alias("place")).where(F.col("place") <= k + 1)
    answers = queries.withColumnRenamed("id", "query_id").join(near, F.col("vector") == F.col("asked"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(*order))
    answers = answers.where("query_id != id").withColumn("rank", rank).where(F.col("rank") <= k)
    return answers.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
