"""How far the distribution of each column has moved away from that of reference rows.

Both measures run from 0 (same distribution) to 1. Categories are compared by half the sum of the absolute
differences of their shares, numbers by the greatest difference of the shares up to any value. Values are counted
first, so repeated ones are combined before any shuffle, and running totals stay spread over the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incomelens.operators.ranking import running_totals
from incomelens.sources.locations import checkpoint


def _counts(df: DataFrame, by: list[str], numeric: list[str], categorical: list[str]) -> DataFrame:
    """Rows per group, column and value; numbers and categories stand in columns of their own."""
    cells = [
        F.struct(
            F.lit(c).alias("predictor"),
            (F.col(c) if c in numeric else F.lit(None)).cast("double").alias("number"),
            (F.lit(None) if c in numeric else F.col(c)).cast("string").alias("category"),
        )
        for c in [*numeric, *categorical]
    ]
    cells = df.select(*by, F.explode(F.array(*cells)).alias("cell")).select(*by, "cell.*")
    return cells.groupBy(*by, "predictor", "number", "category").agg(F.count(F.lit(1)).alias("n"))


def distribution_distances(
    reference: DataFrame, rows: DataFrame, by: str, numeric: list[str], categorical: list[str]
) -> DataFrame:
    """(by, predictor, n_rows, n_missing, distance) of every group and column of ``rows``.

    Nulls count as missing and are left out of both distributions. The distance is null for a group without
    values, and if the reference has none.
    """
    known = F.col("number").isNotNull() | F.col("category").isNotNull()
    counts = checkpoint(_counts(rows, [by], numeric, categorical))
    expected = checkpoint(_counts(reference, [], numeric, categorical).where(known).withColumnRenamed("n", "t"))
    size = counts.groupBy(by, "predictor").agg(
        F.sum("n").alias("n_rows"), F.sum(F.when(known, 0).otherwise(F.col("n"))).alias("n_missing")
    )
    size = size.join(expected.groupBy("predictor").agg(F.sum("t").alias("n_expected")), "predictor", "left")
    share = F.col("n") / (F.col("n_rows") - F.col("n_missing"))

    # Categories that a group lacks add their expected share; all expected shares together are 1.
    same = counts.where("category is not null").join(expected.drop("number"), ["predictor", "category"], "left")
    wanted = F.coalesce("t", F.lit(0)) / F.col("n_expected")
    moved = same.join(size, [by, "predictor"]).groupBy(by, "predictor")
    moved = moved.agg(((1 + F.sum(F.abs(share - wanted) - wanted)) / 2).alias("distance"))

    # Between two values of a group only the reference grows, so the greatest difference is at one of the
    # group's values or just below it.
    numbers = counts.where("number is not null").select(by, "predictor", "number", "n")
    every = expected.where("number is not null").select("predictor", "number", "t")
    every = every.unionByName(numbers.select("predictor", "number", F.lit(0).cast("long").alias("t")))
    every = checkpoint(every.groupBy("predictor", "number").agg(F.sum("t").alias("t")))
    up_to = running_totals(every, "number", ["t"], partition_by=("predictor",))
    own = running_totals(numbers, "number", ["n"], partition_by=(by, "predictor"))
    both = own.join(up_to, ["predictor", "number"]).join(size, [by, "predictor"])
    present = F.col("n_rows") - F.col("n_missing")
    at = F.abs(F.col("cum_n") / present - F.col("cum_t") / F.col("n_expected"))
    below = F.abs((F.col("cum_n") - F.col("n")) / present - (F.col("cum_t") - F.col("t")) / F.col("n_expected"))
    apart = both.groupBy(by, "predictor").agg(F.max(F.greatest(at, below)).alias("distance"))

    return size.join(moved.unionByName(apart), [by, "predictor"], "left").select(
        by, "predictor", "n_rows", "n_missing", "distance"
    )
