"""Group documents whose sets of word sequences overlap, by a join on parity sketches.

Documents with equal sets are one node. Nodes that share a sketch key form a bucket; copies share many keys,
and buckets of the same nodes are one. All work on pairs happens within buckets, in two steps that lose no
link and never list the pairs of a large group:

1. Every node is compared with the center of each of its buckets: the node that meets most others in all
   of its buckets, as the source of many edited copies does. This links most members of a group.
2. Only nodes of a bucket that are not yet connected are compared further, sketch against sketch in blocks
   within a task, and pairs that the sketches cannot rule out are compared by their sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incomelens.llm.batches import groups, text_slices
from incomelens.llm.components import connected_components
from incomelens.llm.parity_sketch import folded_sketch, may_be_similar, shingle_sets, sketch_keys
from incomelens.llm.words import mix
from incomelens.sources.locations import checkpoint

_BLOCK = 1000  # nodes of a bucket that are compared with as many others in one task
_COMMON_SAMPLE, _COMMON_SHARE = 20_000, 2000  # texts looked at; sequences in one of so many are common
_HOT_SHARE = 500  # keys that one of so many texts has are spread over tasks
_SPREAD = 256  # tasks for one such key
_HELD = 100_000  # nodes of a bucket that a task holds to see whether another has the same nodes


def _node(elements: np.ndarray) -> int:
    """A signed 64-bit digest of a set."""
    return int(mix(elements ^ np.uint64(len(elements))).sum(dtype=np.uint64).astype(np.int64))


def _frequent(texts: DataFrame, elements_of: Callable[[pa.Array], list[np.ndarray]], one_in: int) -> np.ndarray:
    """What at least one of ``one_in`` texts has, in order, from a sample of bounded size.

    ``elements_of`` gives the distinct 64-bit hashes of each text.
    """
    share = min(1.0, _COMMON_SAMPLE / max(texts.count(), 1))
    least = max(5, _COMMON_SAMPLE // one_in)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, 0):
                found = np.concatenate([np.zeros(0, np.uint64), *elements_of(part.column(0))])
                values, counts = np.unique(found, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts)], names=["h", "n"])

    counted = texts.sample(share, seed=1).mapInArrow(count, "h long, n long").groupBy("h").agg(F.sum("n").alias("n"))
    rows = counted.where(F.col("n") >= least).select("h").toArrow()
    return np.sort(rows["h"].to_numpy().view(np.uint64))


def _sketched(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id, n, node`` of every document; the first of a node in a task also has its ``sketch``."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for part in text_slices(batch, 1):
                sizes, nodes, sketches = [], [], []
                for elements in shingle_sets(part.column(1), width):
                    node = _node(elements) if len(elements) else None
                    fresh = node is not None and node not in seen
                    seen.add(node)
                    sizes.append(len(elements))
                    nodes.append(node)
                    sketches.append(folded_sketch(elements) if fresh else None)
                columns = [part.column(0), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64())]
                columns.append(pa.array(sketches, pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n", "node", "sketch"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(sketch, f"doc_id {kind}, n long, node long, sketch binary")


def _buckets(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """``key, node`` for the nodes of every bucket, which has at least two.

    The sketch keys of all texts are shuffled once. Most belong to one node and end there. A key that very
    many texts have is known from a sample; its nodes are dealt to several tasks.
    """
    # Common sequences only help to keep unrelated texts apart: which ones are found does not change the result.
    common = _frequent(texts, lambda part: shingle_sets(part, width), _COMMON_SHARE)

    def keys_of(elements: np.ndarray) -> np.ndarray:
        return np.unique(sketch_keys(elements, percent, common)) if len(elements) else elements

    hot = _frequent(texts, lambda part: [keys_of(own) for own in shingle_sets(part, width)], _HOT_SHARE).view(np.int64)

    def list_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for part in text_slices(batch, 0):
                sets = {_node(own): own for own in shingle_sets(part.column(0), width) if len(own)}
                fresh = [node for node in sets if node not in seen]
                seen.update(fresh)
                keys = [keys_of(sets[node]).view(np.int64) for node in fresh]
                nodes = np.repeat(np.array(fresh, np.int64), [len(own) for own in keys])
                keys = np.concatenate([np.zeros(0, np.int64), *keys])
                task = np.where(np.isin(keys, hot), nodes % _SPREAD, 0).astype(np.int16)
                yield pa.RecordBatch.from_arrays([*map(pa.array, (keys, nodes, task))], names=["key", "node", "task"])

    def share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = hot  # keys that name their bucket, as no task sees all its nodes at once
        keys = nodes = np.zeros(0, np.int64)
        for batch in chain(batches, [None]):
            if batch is not None:
                keys = np.concatenate((keys, batch.column(0).to_numpy()))
                nodes = np.concatenate((nodes, batch.column(1).to_numpy()))
            if not len(keys):
                continue
            fresh = np.append(True, (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1]))
            keys, nodes = keys[fresh], nodes[fresh]
            starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            end = len(keys)
            if batch is not None:  # the last key may go on
                if end - starts[-1] > _HELD:
                    whole = np.append(whole, keys[-1])
                else:
                    end, starts = starts[-1], starts[:-1]
            if len(starts):
                sizes = np.diff(starts, append=end)
                named = np.isin(keys[starts], whole)
                same = mix(np.add.reduceat(mix(nodes[:end].view(np.uint64)), starts) + sizes.astype(np.uint64))
                names = np.repeat(np.where(named, keys[starts], same.view(np.int64)), sizes)
                kept = np.repeat(named | (sizes > 1), sizes)
                yield pa.RecordBatch.from_arrays([pa.array(names[kept]), pa.array(nodes[:end][kept])], names=["key", "node"])
            keys, nodes = keys[end:], nodes[end:]

    dealt = texts.mapInArrow(list_keys, "key long, node long, task short").repartition("key", "task")
    return dealt.select("key", "node").sortWithinPartitions("key", "node").mapInArrow(share, "key long, node long").distinct()


def _words(sketches: pa.Array) -> np.ndarray:
    """Sketches as rows of 64-bit words."""
    return np.frombuffer(b"".join(sketches.to_pylist()), np.uint64).reshape(len(sketches), -1)


def _possible(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` of nodes that their sketches do not rule out."""

    @F.arrow_udf("boolean")
    def possible(sketch_a: pa.Array, n_a: pa.Array, sketch_b: pa.Array, n_b: pa.Array) -> pa.Array:
        sizes = n_a.to_numpy(), n_b.to_numpy()
        return pa.array(may_be_similar((_words(sketch_a), _words(sketch_b)), sizes, percent))

    joined = pairs
    for side in ("a", "b"):
        own = nodes.select(*[F.col(c).alias(f"{c}_{side}") for c in ("node", "sketch", "n")])
        joined = joined.join(own, F.col(side) == F.col(f"node_{side}"))
    return joined.where(possible("sketch_a", "n_a", "sketch_b", "n_b")).select("a", "b")


def _verified(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs whose sets overlap by ``percent``, from the texts of one document of each node."""
    wanted = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct().join(nodes, "node")
    texts = docs.join(wanted.select("doc_id").distinct(), "doc_id").union(docs.where("doc_id is null")).select("text")

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, 0):
                sets = [elements for elements in shingle_sets(part.column(0), width) if len(elements)]
                columns = [pa.array(map(_node, sets), pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["node", "elements"])

    @F.arrow_udf("boolean")
    def similar(one: pa.Array, other: pa.Array) -> pa.Array:
        found = []
        for a, b in zip(one, other, strict=True):
            a, b = (np.frombuffer(side.as_buffer(), np.uint64) for side in (a, b))
            shared = len(np.intersect1d(a, b, assume_unique=True))
            found.append(100 * shared >= percent * (len(a) + len(b) - shared))
        return pa.array(found, pa.bool_())

    found = texts.mapInArrow(collect, "node long, elements binary").join(wanted.select("node"), "node", "left_semi")
    sets = checkpoint(found.dropDuplicates(["node"]))
    joined = pairs
    for side in ("a", "b"):
        own = sets.select(*[F.col(c).alias(f"{c}_{side}") for c in ("node", "elements")])
        joined = joined.join(own, F.col(side) == F.col(f"node_{side}"))
    return joined.where(similar("elements_a", "elements_b")).select("a", "b")


def _unconnected(members: DataFrame, links: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs within a bucket that no links connect yet and that their sketches do not rule out."""
    component = F.coalesce("component", "node")
    labelled = members.join(connected_components(links), "node", "left").select("key", "node", component.alias("component"))
    buckets = labelled.groupBy("key").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("size")
    )
    # With two nodes, the comparison with the center was all there is.
    open_ = buckets.where("low != high and size > 2").select("key", F.ceil(F.col("size") / _BLOCK).cast("int").alias("blocks"))
    # A node of a large bucket goes to each pair of blocks that its own block is in.
    own = F.pmod("node", "blocks").cast("int")
    others = F.sequence(F.lit(0), F.col("blocks") - 1)
    met = F.transform(others, lambda other: F.struct(F.least("own", other).alias("i"), F.greatest("own", other).alias("j")))
    dealt = (
        labelled.join(open_, "key")
        .withColumn("own", own)
        .withColumn("met", F.explode(met))
        .select("node", "component", F.xxhash64("key", "met").alias("group"))
        .join(nodes.select("node", "sketch", "n"), "node")
        .repartition("group")
        .sortWithinPartitions("group")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, "group"):
            node, component, n = (group[c].to_numpy() for c in ("node", "component", "n"))
            sketches = _words(group["sketch"].combine_chunks())
            for at in range(0, len(node), 256):
                rows = slice(at, at + 256)
                close = may_be_similar((sketches[rows, None], sketches[None]), (n[rows, None], n[None]), percent)
                one, other = np.nonzero(close & (component[rows, None] != component[None]) & (node[rows, None] < node[None]))
                if len(one):
                    yield pa.RecordBatch.from_arrays([pa.array(node[one + at]), pa.array(node[other])], names=["a", "b"])

    return dealt.mapInArrow(compare, "a long, b long").distinct()


def _with_centers(members: DataFrame) -> DataFrame:
    """Add the ``center`` of each bucket to its members ``key, node``; buckets of one node are left out."""
    members = checkpoint(members)
    sizes = members.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    met = members.join(sizes, "key").groupBy("node").agg(F.sum("size").alias("met"))
    centers = members.join(met, "node").groupBy("key").agg(F.max(F.struct("met", "node")).alias("most"))
    centers = centers.join(sizes, "key").select("key", F.col("most.node").alias("center"))
    return members.join(centers, "key")


def near_duplicate_groups(docs: DataFrame, *, width: int = 5, percent: int = 80) -> DataFrame:
    """The group of every document of ``docs`` (``doc_id, text``): ``doc_id, n_shingles, component_id``.

    A document's set holds its distinct sequences of ``width`` words (see ``parity_sketch.shingle_sets``).
    Two documents are linked if their sets share at least ``percent`` in a hundred of all they hold, and
    ``component_id`` is the smallest ``doc_id`` reachable by links. Documents with null, empty or blank text
    have no set and are linked with nothing. Repeated rows are linked with each other. Documents without
    ``doc_id`` take part, but never name a group. Other columns are ignored. No documents give no rows.
    """
    docs = docs.select("doc_id", "text")
    sketched = checkpoint(_sketched(docs, width))
    sets = sketched.where("node is not null")
    nodes = checkpoint(
        sets.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.max("n").alias("n"), F.max("sketch").alias("sketch"))
    )
    members = checkpoint(_with_centers(_buckets(docs.select("text"), width, percent)))

    def verified(pairs: DataFrame) -> DataFrame:
        return checkpoint(_verified(checkpoint(pairs), nodes, docs, width, percent))

    stars = members.where("node != center").select(F.col("center").alias("a"), F.col("node").alias("b")).distinct()
    links = verified(_possible(stars, nodes, percent))
    links = links.union(verified(_unconnected(members, links, nodes, percent)))
    components = connected_components(links)

    named = nodes.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    of_node = named.join(names, "component").select("node", "component_id")
    found = sketched.select("doc_id", "n", "node").join(of_node, "node", "left")
    return found.select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
