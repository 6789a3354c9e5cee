"""Distributed running totals and global positions, without a single-partition window.

A window with an ORDER BY but no PARTITION BY moves every row into one task. The two operators
here keep the work spread over the cluster:

- ``running_totals`` sums columns over a numeric order, optionally per group. It splits the order
  range into buckets at approximate quantiles (so the buckets hold similar row counts), turns
  per-(group, bucket) totals into starting offsets, and runs the cumulative window within each
  (group, bucket) only.
  Bucket membership is a pure function of the value, so recomputing a lost partition gives the
  same answer.
- ``global_positions`` numbers rows 1..N in a multi-column sort order. It range-partitions with
  ``orderBy``, tags each row with its partition and offset inside it, writes that tag with the
  rows (so the layout is fixed even if executors are lost), and adds each partition's starting
  offset from a table with one row per partition.

Only ``global_positions`` brings a summary to the driver: one row per partition.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incomelens.sources.locations import checkpoint

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number within a partition in 33 bits


def _bucket_count(spark: SparkSession, buckets: int | None) -> int:
    if buckets is not None:
        return max(1, int(buckets))
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


class QuantileBuckets:
    """Assigns a bucket number to a numeric column, with splits at approximate quantiles."""

    def __init__(self, splits: list[float], column: str, output: str):
        self.splits, self.column, self.output = splits, column, output

    @property
    def n_buckets(self) -> int:
        return len(self.splits) - 1

    def transform(self, df: DataFrame) -> DataFrame:
        if len(self.splits) < 3:
            return df.withColumn(self.output, F.lit(0.0))
        bucketizer = Bucketizer(splits=self.splits, inputCol=self.column, outputCol=self.output, handleInvalid="keep")
        return bucketizer.transform(df)


def quantile_bucketizer(df: DataFrame, column: str, buckets: int, output: str) -> QuantileBuckets:
    """Buckets of ``column`` split at approximate quantiles (at most ``buckets`` - 1 splits)."""
    splits = [float("-inf"), float("inf")]
    if buckets > 1:
        probabilities = [i / buckets for i in range(1, buckets)]
        accuracy = max(10_000, 20 * buckets)
        row = df.agg(F.percentile_approx(column, probabilities, accuracy).alias("q")).first()
        inner = sorted({float(v) for v in (row["q"] or [])})
        splits = [float("-inf")] + inner + [float("inf")]
    return QuantileBuckets(splits, column, output)


def running_totals(
    df: DataFrame,
    order: str,
    values: list[str],
    *,
    partition_by: tuple[str, ...] = (),
    descending: bool = False,
    buckets: int | None = None,
    prefix: str = "cum_",
) -> DataFrame:
    """Add ``cum_<v>``: the sum of ``v`` over rows of the same group whose ``order`` is before or
    equal to this one's (ties share the total: a RANGE frame).

    ``order`` must be numeric and non-null. Buckets split at approximate quantiles of ``order`` over
    all rows, so a group holding most of the rows is still spread over every bucket. Per
    (group, bucket) totals become starting offsets through a window over that small table; the
    cumulative window itself runs inside each (group, bucket). ``buckets`` defaults to the
    session's shuffle partition count.
    """
    spark = df.sparkSession
    groups = list(partition_by)
    n_buckets = _bucket_count(spark, buckets)
    bucketed = quantile_bucketizer(df, order, n_buckets, "_bucket").transform(df)
    if descending:
        bucketed = bucketed.withColumn("_bucket", -F.col("_bucket"))
    totals = bucketed.groupBy(*groups, "_bucket").agg(*[F.sum(v).alias(f"_tot_{v}") for v in values])
    before = (Window.partitionBy(*groups) if groups else Window).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.select(
        *groups,
        "_bucket",
        *[F.coalesce(F.sum(f"_tot_{v}").over(before), F.lit(0)).alias(f"_off_{v}") for v in values],
    )
    if not groups:
        # One row per bucket: a size bounded by the bucket count.
        offsets = F.broadcast(offsets)
    key = F.col(order).desc() if descending else F.col(order).asc()
    w = Window.partitionBy(*groups, "_bucket").orderBy(key).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    local = bucketed.select("*", *[F.sum(v).over(w).alias(f"_loc_{v}") for v in values])
    same = local["_bucket"] == offsets["_bucket"]
    for group in groups:
        same &= local[group].eqNullSafe(offsets[group])  # rows without a group are one
    joined = local.join(offsets, same)
    return joined.select(
        *[local[c] for c in df.columns],
        *[(F.col(f"_off_{v}") + F.col(f"_loc_{v}")).alias(f"{prefix}{v}") for v in values],
    )


def global_positions(df: DataFrame, order: list[Column], position: str = "position") -> DataFrame:
    """Add ``position``: the 1-based rank of each row in the given sort order.

    Rows that tie on every sort key get consecutive positions, in the order they were read.
    """
    spark = df.sparkSession
    # The input position breaks ties: rows equal on every key (a row repeated many times) then
    # differ, so the range partitioner can spread them over several partitions instead of one.
    with_position = df.withColumn("_input_pos", F.monotonically_increasing_id())
    ordered = with_position.orderBy(*order, F.col("_input_pos")).withColumn("_row_id", F.monotonically_increasing_id())
    stored = checkpoint(ordered)
    part = F.shiftright(F.col("_row_id"), _ROW_BITS)
    sizes = stored.groupBy(part.alias("_part")).count().collect()
    sizes.sort(key=lambda r: r["_part"])
    offset_rows, running = [], 0
    for r in sizes:
        offset_rows.append((int(r["_part"]), running))
        running += int(r["count"])
    schema = T.StructType([T.StructField("_part", T.LongType()), T.StructField("_offset", T.LongType())])
    offsets = spark.createDataFrame(offset_rows, schema)
    local = F.col("_row_id") - F.shiftleft(F.col("_part"), _ROW_BITS)
    return (
        stored.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .select(*[F.col(c) for c in df.columns], (F.col("_offset") + local + 1).alias(position))
    )
