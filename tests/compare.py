"""Order-insensitive comparison of Spark and DuckDB results, with a float tolerance."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def normalized(rows, digits: int = 9) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def assert_same_rows(spark_df, duck_rows, columns: list[str], digits: int = 9) -> None:
    got = normalized([tuple(r[c] for c in columns) for r in spark_df.collect()], digits)
    want = normalized(duck_rows, digits)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs duckdb {len(want)}"
    diffs = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"


def people(spark, workclasses: tuple[str, ...] = ("Private", "Gov")):
    """200 complete records, invented by a rule."""
    rows = [
        (i, 20 + i % 50, "MF"[i % 3 > 0], workclasses[i % len(workclasses)], 1000 * i, "HS-grad", 40, i % 7 > 3)
        for i in range(200)
    ]
    columns = "record_id long, age int, sex string, workclass string, fnlwgt int, education string, hours_per_week int"
    records = spark.createDataFrame(rows, f"{columns}, high boolean")
    return records.select("*", F.when(F.col("high"), ">50K").otherwise("<=50K").alias("label")).drop("high")
