"""Data-quality audits of census records, scoring requests and label corrections.

Each audit is one or two grouped aggregates; raw values are compared exactly (case, padding and
Unicode kept), and the cleaned value comes from the same expressions the model uses.
"""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incomelens.functions.cleaning import (
    CANONICAL_VALUES,
    VALID_RANGES,
    canonical_column,
    is_missing_text,
    range_problem,
)
from incomelens.functions.time import seconds_between, utc_month


def _long_cells(df: DataFrame, columns: list[str], extra: list[str] = ()) -> DataFrame:
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in columns])
    return df.select(*extra, F.explode(cells).alias("cell")).select(*extra, "cell.column_name", "cell.raw_value")


def category_value_audit(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, raw_value, n, canonical, is_canonical) for every raw spelling, nulls included."""
    counts = _long_cells(df, columns).groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("n"))
    canonical = F.lit(None).cast("string")
    for c in columns:
        canonical = F.when(F.col("column_name") == c, canonical_column(c, F.col("raw_value"))).otherwise(canonical)
    return counts.select(
        "column_name",
        "raw_value",
        "n",
        canonical.alias("canonical"),
        F.coalesce(F.col("raw_value") == canonical, F.lit(False)).alias("is_canonical"),
    )


def range_violations(df: DataFrame, ranges: dict[str, tuple[int | None, int | None]] = VALID_RANGES) -> DataFrame:
    """(column_name, problem, n, example_min, example_max) for each kind of bad numeric value."""
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                range_problem(F.col(c), *ranges[c]).alias("problem"),
                F.col(c).cast("int").alias("value"),
            )
            for c in ranges
        ]
    )
    long = df.select(F.explode(cells).alias("cell")).select("cell.*").where(F.col("problem").isNotNull())
    return long.groupBy("column_name", "problem").agg(
        F.count(F.lit(1)).alias("n"), F.min("value").alias("example_min"), F.max("value").alias("example_max")
    )


def request_problems(df: DataFrame, predictors: list[str]) -> Column:
    """Sorted array of problem codes of a raw request row: missing_, unknown_ and range_ codes."""
    codes = []
    for c in predictors:
        if c in CANONICAL_VALUES:
            missing = is_missing_text(F.col(c))
            codes.append(F.when(missing, F.lit(f"missing_{c}")))
            codes.append(F.when(~missing & canonical_column(c).isNull(), F.lit(f"unknown_{c}")))
        else:
            codes.append(F.when(F.col(c).isNull(), F.lit(f"missing_{c}")))
            low, high = VALID_RANGES[c]
            out = functools.reduce(
                operator.or_,
                [F.col(c) < low] if high is None else [F.col(c) < low, F.col(c) > high],
            )
            codes.append(F.when(F.col(c).isNotNull() & out, F.lit(f"range_{c}")))
    return F.array_sort(F.array_compact(F.array(*codes)))


def validate_requests(requests: DataFrame, predictors: list[str], key: str = "request_id") -> DataFrame:
    """(request_id, valid, problems) per distinct request."""
    problems = request_problems(requests, predictors)
    return requests.select(key, problems.alias("problems")).select(
        key, (F.size("problems") == 0).alias("valid"), "problems"
    )


def unseen_categories(requests: DataFrame, dictionaries: dict[str, tuple[str, ...]], key: str = "request_id") -> DataFrame:
    """(column_name, raw_value, n_requests): non-missing raw values the dictionaries cannot map.

    ``requests`` holds one row per request, so a row count is a count of distinct requests.
    """
    long = _long_cells(requests, list(dictionaries), extra=[key])
    known = F.lit(False)
    for c, values in dictionaries.items():
        in_dictionary = F.coalesce(canonical_column(c, F.col("raw_value")).isin(list(values)), F.lit(False))
        known = F.when(F.col("column_name") == c, in_dictionary).otherwise(known)
    unseen = long.where(~is_missing_text(F.col("raw_value")) & ~known)
    return unseen.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("n_requests"))


def duplicate_deliveries(df: DataFrame, key: str, time_column: str) -> DataFrame:
    """(key, n_deliveries, identical, first_/last_received_at) for keys delivered more than once."""
    versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = versions.groupBy(key).agg(
        F.sum("_copies").alias("n_deliveries"),
        F.count(F.lit(1)).alias("_versions"),
        F.min(time_column).alias("first_received_at"),
        F.max(time_column).alias("last_received_at"),
    )
    return per_key.where(F.col("n_deliveries") > 1).select(
        key, "n_deliveries", (F.col("_versions") == 1).alias("identical"), "first_received_at", "last_received_at"
    )


def lateness_by_month(df: DataFrame, event_time: str, arrival_time: str, late_days: float = 7.0) -> DataFrame:
    """Per UTC month of ``event_time``: rows, rows later than ``late_days``, max delay, negatives."""
    rows = df.dropDuplicates().where(F.col(event_time).isNotNull())
    delay = seconds_between(F.col(arrival_time), F.col(event_time)) / 86_400.0
    return rows.groupBy(utc_month(F.col(event_time)).alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(delay > late_days).alias("n_late"),
        F.max(delay).alias("max_delay_days"),
        F.count_if(delay < 0).alias("n_negative"),
    )


def positive_rates(df: DataFrame, by: list[str], label: str, positive: str) -> DataFrame:
    """(by..., n, n_positive, positive_rate) over rows with a label."""
    return (
        df.groupBy(*by)
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == positive).alias("n_positive"))
        .withColumn("positive_rate", F.col("n_positive") / F.col("n"))
    )
