"""Cheap summaries at scale: approximate quantiles and distinct counts, reproducible samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_quantiles(df: DataFrame, columns: list[str], qs: list[float], accuracy: int = 10_000) -> DataFrame:
    """(column_name, q, value, n): one-pass percentile sketches; rank error at most n / accuracy."""
    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.percentile_approx(F.col(c).cast("double"), qs, accuracy).alias(f"p{i}"), F.count(c).alias(f"n{i}")]
    stats = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(float(q)).alias("q"),
            F.col(f"p{i}")[j].alias("value"),
            F.col(f"n{i}").alias("n"),
        )
        for i, c in enumerate(columns)
        for j, q in enumerate(qs)
    ]
    return stats.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def approx_distinct(df: DataFrame, log_size: int = 16) -> DataFrame:
    """(column_name, n_distinct) per column from theta sketches, in one pass.

    A sketch keeps up to ``2 ** log_size`` hashes: it is exact while all fit, and within about one
    in ``sqrt(2 ** log_size)`` beyond. Values are marked so that empty strings count as values.
    """
    sketch = "theta_sketch_estimate(theta_sketch_agg(concat('=', cast(`{}` as string)), {}))"
    counts = df.agg(*[F.expr(sketch.format(c, log_size)).alias(f"_{i}") for i, c in enumerate(df.columns)])
    cells = [
        F.struct(F.lit(c).alias("column_name"), F.coalesce(f"_{i}", F.lit(0)).cast("bigint").alias("n_distinct"))
        for i, c in enumerate(df.columns)
    ]
    return counts.select(F.explode(F.array(*cells)).alias("cell")).select("cell.*")


def hash_uniform(seed: int, *columns: str) -> Column:
    """A pseudo-random number in [0, 1) that depends only on the seed and the row's key."""
    bits = F.xxhash64(F.lit(seed), *[F.col(c) for c in columns])
    return F.pmod(bits, F.lit(1 << 30)).cast("double") / float(1 << 30)


def bernoulli_by_key(df: DataFrame, fraction: float, seed: int, key: str) -> DataFrame:
    """Keep each row independently with probability ``fraction``, decided by a hash of its key.

    The decision is a function of (seed, key), so the sample does not depend on partitioning or
    row order; applied per class it keeps the class balance in expectation.
    """
    return df.where(hash_uniform(seed, key) < fraction)
