"""Mine hard negatives by exact integer inner products from tables of subset sums.

Vectors become whole numbers. For every eight dimensions of an anchor, a table holds the sums of all 256 subsets
of its components. A candidate's components are packed by bit: one byte tells in which of the eight dimensions
a bit is set, so a table gives the anchor's sum over them in one step. Shifting and adding these sums from the
highest bit to the lowest yields the inner product (the method of four Russians).

Anchors and rows meet in cells of bounded size. A first pass over rows with the anchor's label finds its
positives, a second one over all rows finds the negatives in each positive's range of scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from incomelens.sources.locations import checkpoint

_ROWS = 8192  # of a cell
_ANCHORS = 1024  # of a cell
_SLICE = 128  # anchors at a time
_MOST_TASKS = 10_000


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Sums of each anchor's components over all subsets of eight dimensions: (group, subset, anchor)."""
    groups = anchors.T.reshape(-1, 8, len(anchors))
    sums = np.zeros((len(groups), 256, len(anchors)), anchors.dtype)
    for i in range(8):
        sums[:, 1 << i : 2 << i] = sums[:, : 1 << i] + groups[:, i, None]
    return sums


def bit_planes(rows: np.ndarray) -> np.ndarray:
    """For each bit, highest first, the dimensions that have it in packed bytes: (bit, group, row).

    The first plane holds the signs.
    """
    bits = max(int(rows.max(initial=0)), -int(rows.min(initial=0))).bit_length() + 1
    planes = [np.packbits((rows >> bit & 1).astype(bool), axis=1, bitorder="little").T for bit in reversed(range(bits))]
    return np.stack(planes)


def inner_products(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """The exact product of every row with every anchor, from looked-up sums alone."""
    total = None
    for plane in planes:
        own = sums[0].take(plane[0], 0)
        for table, subset in zip(sums[1:], plane[1:]):
            own += table.take(subset, 0)
        total = -own if total is None else (total << 1) + own
    return total


def _numbers(table: pa.Table, scale: int) -> np.ndarray:
    """The vectors of a cell as whole numbers, with zeros up to a full group of eight."""
    vectors = table["v"].combine_chunks()
    values = np.floor(scale * vectors.flatten().to_numpy()).astype(np.int64).reshape(len(vectors), -1)
    return np.pad(values, ((0, 0), (0, -values.shape[1] % 8 or 8 * (not values.shape[1]))))


def _scores(anchors: pa.Table, rows: pa.Table, scale: int) -> Iterator[tuple[int, np.ndarray]]:
    """Products by anchor and row, for some anchors at a time after the number of the first."""
    one, other = _numbers(anchors, scale), _numbers(rows, scale)
    # The sums on the way are no larger than twice this.
    largest = int(np.abs(one).sum(1).max()) * (2 * int(np.abs(other).max(initial=0)) + 2)
    one = one.astype(np.int32 if largest < 1 << 30 else np.int64)
    planes = bit_planes(other)
    for at in range(0, len(one), _SLICE):
        sums = subset_sums(one[at : at + _SLICE])
        parts = [inner_products(sums, planes[:, :, i : i + 1024]) for i in range(0, len(other), 1024)]
        yield at, np.concatenate(parts).T


def _first(scores: np.ndarray, fit: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Line and column of the ``k`` highest scores of each line among those that fit, ties by smaller id."""
    lowest = np.iinfo(scores.dtype).min
    scores = np.where(fit, scores, lowest)
    border = max(0, scores.shape[1] - k)
    line, column = np.nonzero(fit & (scores >= np.partition(scores, border, axis=1)[:, border, None]))
    order = np.lexsort((ids[column], -scores[line, column].astype(np.int64), line))
    order = order[np.arange(len(line)) - np.searchsorted(line, line) < k]  # ``line`` is in order before and after
    return line[order], column[order]


def _cells(anchors: DataFrame, rows: DataFrame, within: list[str]):
    """Pairs of anchors and rows with equal ``within``, in cells of bounded size, to be computed on as groups."""
    sizes = rows.groupBy(*within).agg(F.ceil(F.count(F.lit(1)) / _ROWS).cast("int").alias("parts"))
    blocks = anchors.groupBy(*within).agg(F.ceil(F.count(F.lit(1)) / _ANCHORS).cast("int").alias("blocks"))
    sizes = checkpoint(sizes.join(blocks, within))
    tasks = min(_MOST_TASKS, sizes.agg(F.sum(F.col("parts").cast("long") * F.col("blocks"))).first()[0] or 1)

    def dealt(side: DataFrame, own: str, others: str, names: list[str]) -> DataFrame:
        """Each row once for every cell of its own part."""
        mine = F.pmod(F.xxhash64("id"), F.col(own)).cast("int").alias(names[0])
        every = F.explode(F.sequence(F.lit(0), F.col(others) - 1)).alias(names[1])
        # New names tell the columns of both sides apart, which may come from one table.
        return side.join(sizes, within).select(*[F.col(c).alias(c) for c in side.columns], mine, every)

    keys = [*within, "part", "block"]
    own = dealt(anchors, "blocks", "parts", ["block", "part"]).repartition(tasks, *keys)
    other = dealt(rows, "parts", "blocks", ["part", "block"]).repartition(tasks, *keys)
    return own.groupBy(*keys).cogroup(other.groupBy(*keys))


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    *,
    id_: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    scale: int = 256,
    positives: int = 5,
    negatives: int = 10,
    least_percent: int = 30,
    most_percent: int = 90,
) -> DataFrame:
    """For each anchor and each of its positives, the nearest rows of other labels that are clearly less near.

    Components count as ``floor(scale * x)``, and nearness is the integer inner product with the anchor. An
    anchor's positives are the nearest ``positives`` other rows of its label. The negatives of a positive are the
    first ``negatives`` rows of other labels whose score is between ``least_percent`` and ``most_percent`` of the
    positive's. Equal scores are ordered by id. Returns ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``, with ranks from 1. A positive with a negative score has no negatives.

    Rows without id, label or vector, or with a null or non-finite component, take no part. Of rows that share an
    id, one does. Vectors are compared with those of their own dimension.
    Scores have to fit in 62 bits. Other columns are ignored. No rows give no rows.
    """
    values = F.col(vector).cast("array<double>")
    usable = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    known = rows.where(usable & F.col(id_).isNotNull() & F.col(label).isNotNull()).select(
        F.col(id_).alias("id"), F.col(label).alias("label"), values.alias("v"), F.coalesce(is_anchor, F.lit(False)).alias("asks")
    )
    known = checkpoint(known.dropDuplicates(["id"]).withColumn("dimension", F.size("v")))
    anchors, others = known.where("asks").drop("asks"), known.drop("asks")
    kind = known.schema["id"].dataType.simpleString()

    near = _cells(anchors, others, ["dimension", "label"]).applyInArrow(
        lambda own, other: find_positives(own, other, positives, scale),
        f"anchor_id {kind}, positive_id {kind}, positive_score long",
    )
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id"))
    near = near.withColumn("place", place).where(F.col("place") <= positives)
    of_anchor = near.groupBy(F.col("anchor_id").alias("id")).agg(
        F.sort_array(F.collect_list(F.struct("place", "positive_id", "positive_score"))).alias("positives")
    )
    asked = checkpoint(anchors.join(of_anchor, "id"))
    found = _cells(asked, others, ["dimension"]).applyInArrow(
        lambda own, other: find_negatives(own, other, negatives, scale, least_percent, most_percent),
        f"anchor_id {kind}, positive_id {kind}, negative_id {kind}, positive_score long, negative_score long",
    )
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def find_positives(own: pa.Table, other: pa.Table, k: int, scale: int) -> pa.Table:
    """The ``k`` nearest other rows of a cell for each of its anchors."""
    found = []
    if own.num_rows and other.num_rows:
        names, ids = own["id"].to_numpy(), other["id"].to_numpy()
        for at, scores in _scores(own, other, scale):
            line, column = _first(scores, names[at : at + len(scores), None] != ids, ids, k)
            found.append((names[at + line], ids[column], scores[line, column].astype(np.int64)))
    return _table(found, own["id"].type, ["anchor_id", "positive_id", "positive_score"])


def find_negatives(own: pa.Table, other: pa.Table, k: int, scale: int, least: int, most: int) -> pa.Table:
    """The first ``k`` rows of a cell for each positive of each anchor, between two percentages of its score."""
    found = []
    if own.num_rows and other.num_rows:
        names, ids = own["id"].to_numpy(), other["id"].to_numpy()
        classes = pa.chunked_array([*own["label"].chunks, *other["label"].chunks]).combine_chunks().dictionary_encode()
        own_class, class_ = np.split(classes.indices.to_numpy(), [len(names)])
        anchor = np.repeat(np.arange(len(names)), pa.compute.list_value_length(own["positives"]).to_numpy())
        positives = own["positives"].combine_chunks().flatten()
        positive, target = (positives.field(name).to_numpy() for name in ("positive_id", "positive_score"))
        low, high = -(-least * target // 100), most * target // 100
        for at, scores in _scores(own, other, scale):
            foreign = own_class[at : at + len(scores), None] != class_
            first, end = np.searchsorted(anchor, (at, at + len(scores)))
            for i in range(first, end, _SLICE):
                some = np.arange(i, min(i + _SLICE, end))
                mine = scores[anchor[some] - at]
                fit = foreign[anchor[some] - at] & (mine >= low[some, None]) & (mine <= high[some, None])
                line, column = _first(mine, fit, ids, k)
                pair = some[line]
                score = mine[line, column].astype(np.int64)
                found.append((names[anchor[pair]], positive[pair], ids[column], target[pair], score))
    names = ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"]
    return _table(found, own["id"].type, names)


def _table(found: list[tuple], id_type: pa.DataType, names: list[str]) -> pa.Table:
    """What was found for some anchors at a time, as one table."""
    kinds = [pa.int64() if name.endswith("score") else id_type for name in names]
    columns = zip(*found) if found else [[]] * len(names)
    return pa.table([pa.array(np.concatenate(c) if c else [], kind) for c, kind in zip(columns, kinds)], names=names)
