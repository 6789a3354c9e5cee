"""Jump consistent hashing: stable keys go to numbered shards without a table of shards.

A key jumps from shard to ever higher shards, from ``b`` to ``floor((b + 1) / u)`` with ``u`` uniform in
(0, 1] and drawn from the key and ``b`` alone. Its shard among ``n`` is the last one below ``n`` on this
path. One more shard therefore takes its share of keys from all others and moves no other key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from incomelens.sources.locations import checkpoint

_SHORT_PATH = 64  # a path has about ln(n) jumps below n
_ROW_BITS = 33  # monotonically_increasing_id keeps the row number within a partition in 33 bits


def jump_hash(key: Column, shards: int) -> Column:
    """The shard, from 0 to ``shards`` - 1, of each key. Null keys count as one key."""
    if shards < 1:
        raise ValueError("at least one shard is needed")

    def jump(shard: Column) -> Column:
        draw = F.shiftrightunsigned(F.xxhash64(key, shard), 33) + 1  # 1 to 2^31
        return F.floor((shard + 1) * F.lit(float(1 << 31)) / draw)

    def walk(state: Column, steps: int) -> Column:
        def step(at: Column, _: Column) -> Column:
            onward = F.struct(at["ahead"].alias("shard"), jump(at["ahead"]).alias("ahead"))
            return F.when(at["ahead"] < shards, onward).otherwise(at)

        return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), state, step)

    first = F.lit(0).cast("long")
    state = walk(F.struct(first.alias("shard"), jump(first).alias("ahead")), min(shards, _SHORT_PATH))
    if shards > _SHORT_PATH:
        state = F.when(state["ahead"] < shards, walk(state, shards)).otherwise(state)
    return state["shard"].cast("int")


def number_within(rows: DataFrame, group: str, slot: str = "slot") -> DataFrame:
    """Number the rows of each group from 0 without gaps, however large a group is.

    The rows are written once in the order they are read. Each group is numbered within every written
    partition, and starts there after its rows in the partitions before.
    """
    stored = checkpoint(rows.withColumn("_row", F.monotonically_increasing_id()))
    stored = stored.withColumn("_part", F.shiftright("_row", _ROW_BITS))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        stored.groupBy(group, "_part")
        .count()
        .select(F.col(group).alias("_group"), F.col("_part").alias("_in"), F.sum("count").over(before).alias("_start"))
    )
    local = F.row_number().over(Window.partitionBy(group, "_part").orderBy("_row")) - 1
    numbered = stored.withColumn("_local", local)
    same = numbered[group].eqNullSafe(starts["_group"]) & (numbered["_part"] == starts["_in"])
    return numbered.join(starts, same).select(
        *[numbered[c] for c in rows.columns], (F.coalesce("_start", F.lit(0)) + F.col("_local")).alias(slot)
    )


def shard_documents(docs: DataFrame, shards: int, *, key: str = "doc_id") -> DataFrame:
    """Give every document its shard and its place there.

    Returns ``doc_id, size, text_crc32, shard, slot, grown_shard``: the UTF-8 bytes of the text plus one,
    the checksum of those bytes, the shard among ``shards``, the place in it (from 0, no gaps) and the
    shard once there is one more. Null texts have no bytes. Rows that share a key share a shard but not a
    place. Other columns are ignored. No documents give no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = docs.select(
        F.col(key).alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        jump_hash(F.col(key), shards).alias("shard"),
        jump_hash(F.col(key), shards + 1).alias("grown_shard"),
    )
    return number_within(placed, "shard")


def write_shards(docs: DataFrame, path: str, shards: int, *, key: str = "doc_id") -> None:
    """Write the documents as Parquet below ``path``, one folder ``shard=<n>`` for each shard.

    The rows are spread anew by shard, and adaptive execution splits large shards over several tasks. A
    column named ``shard`` is replaced. An existing ``path`` is an error.
    """
    placed = docs.withColumn("shard", jump_hash(F.col(key), shards))
    placed.hint("rebalance", F.col("shard")).write.partitionBy("shard").parquet(path)
