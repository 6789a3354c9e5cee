"""Upserts into a parquet table, one micro-batch at a time, without rewriting stored rows.

Every batch adds one partition, named by its number, with the greatest row per key by the given order. A
reader takes the greatest row per key over all partitions. A batch that fails half-way leaves all earlier
partitions as they were, and its replay replaces its own partition only, so no crash can lose a stored row.
Repeated rows, the order of arrival and the cuts between batches change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "_batch_id"


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Per key, the row with the greatest (order..., whole row); identical rows collapse."""
    ranked = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], F.struct(*df.columns).alias("row"))
    best = df.groupBy(*keys).agg(F.max(ranked).alias("_best"))
    return best.select(*[F.col(f"_best.row.{c}").alias(c) for c in df.columns])


def upsert(batch: DataFrame, target: str, batch_id: int, keys: list[str], order: list[str]) -> None:
    """Add ``batch`` to the table at ``target``: its greatest row per key by ``order``."""
    write_batch_partition(latest_per_key(batch, keys, order), target, batch_id)


def read_table(spark: SparkSession, target: str, keys: list[str], order: list[str]) -> DataFrame:
    """The current content of an upserted table."""
    return latest_per_key(spark.read.parquet(target).drop(BATCH), keys, order)


def write_batch_partition(batch: DataFrame, target: str, batch_id: int) -> None:
    """Write one micro-batch's output as its own partition; a replay of the batch overwrites it."""
    numbered = batch.withColumn(BATCH, F.lit(batch_id).cast("long"))
    writer = numbered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(BATCH).parquet(target)
