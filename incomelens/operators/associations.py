"""Strength of association between columns, from one pass over the rows and one over their category combinations."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column_associations(df: DataFrame, numeric: list[str], categorical: list[str], order: list[str]) -> DataFrame:
    """(column_a, column_b, measure, association) for every pair of columns, the earlier in ``order`` first.

    Two numbers are compared by their ``correlation`` (-1 to 1), a number and a category by the
    ``correlation_ratio`` (the root of the share of the variance that lies between categories) and two categories
    by ``cramers_v`` (both 0 to 1). A column with one value only has null. Values must not be null, and there
    must be few combinations of categories, as they are what the driver gets.
    """
    numbers = {c: F.col(c).cast("double") for c in numeric}
    totals = df.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(x).alias(f"mean {c}") for c, x in numbers.items()],
        *[F.var_pop(x).alias(f"variance {c}") for c, x in numbers.items()],
        *[F.corr(numbers[a], numbers[b]).alias(f"{a} {b}") for a, b in combinations(numeric, 2)],
    ).first()
    cells = df.groupBy(*categorical).agg(F.count(F.lit(1)).alias("n"), *[F.sum(x).alias(f"sum {c}") for c, x in numbers.items()])
    cells = cells.collect()

    def counted(*columns: str, what: str = "n") -> Counter:
        found = Counter()
        for cell in cells:
            found[tuple(cell[c] for c in columns)] += cell[what]
        return found

    def ratio(number: str, category: str) -> float | None:
        sizes, sums, mean = counted(category), counted(category, what=f"sum {number}"), totals[f"mean {number}"]
        if len(sizes) < 2 or not totals[f"variance {number}"]:
            return None
        between = sum(n * (sums[c] / n - mean) ** 2 for c, n in sizes.items())
        return math.sqrt(min(1.0, between / (totals["n"] * totals[f"variance {number}"])))

    def cramers_v(a: str, b: str) -> float | None:
        one, other, both, n = counted(a), counted(b), counted(a, b), totals["n"]
        fewer = min(len(one), len(other))
        if fewer < 2:
            return None
        expected = {(x, y): one[x,] * other[y,] / n for x, in one for y, in other}
        return math.sqrt(sum((both[pair] - e) ** 2 / e for pair, e in expected.items()) / (n * (fewer - 1)))

    found = []
    for a, b in combinations(order, 2):
        if a in numbers and b in numbers:
            one, other = sorted((a, b), key=numeric.index)
            found.append((a, b, "correlation", totals[f"{one} {other}"]))
        elif a in numbers or b in numbers:
            found.append((a, b, "correlation_ratio", ratio(*((a, b) if a in numbers else (b, a)))))
        else:
            found.append((a, b, "cramers_v", cramers_v(a, b)))
    return df.sparkSession.createDataFrame(found, "column_a string, column_b string, measure string, association double")
