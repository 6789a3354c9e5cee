"""Profiling of a table as stored: schema, shape, null counts, numeric summaries, frequencies.

Statistics over many columns are computed by one aggregate each (never one scan per column), and
returned as typed DataFrames with one row per column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def sql_type_name(dtype: T.DataType) -> str:
    """Lower-case SQL name of a Spark type (bigint, int, string, timestamp, ...)."""
    return dtype.simpleString()


def schema_report(spark: SparkSession, df: DataFrame) -> DataFrame:
    """(position, column_name, data_type, nullable) from the declared schema, no data read."""
    rows = [(i + 1, f.name, sql_type_name(f.dataType), f.nullable) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string, nullable boolean")


def table_shape(df: DataFrame) -> DataFrame:
    """One row: n_rows (every row, repeats included) and n_columns."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"), F.lit(len(df.columns)).cast("int").alias("n_columns"))


def _one_row_to_rows(stats: DataFrame, structs: list[Column]) -> DataFrame:
    return stats.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def null_counts(df: DataFrame) -> DataFrame:
    """(column_name, n_null) for every column, from a single aggregate."""
    stats = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)])
    structs = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("n_null")) for i, c in enumerate(df.columns)
    ]
    return _one_row_to_rows(stats, structs)


def describe_numeric(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, n, mean, stddev, min, max), typed; stddev is sample and null when n < 2."""
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(c).cast("double")
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.avg(v).alias(f"m{i}"),
            F.stddev_samp(v).alias(f"s{i}"),
            F.min(v).alias(f"lo{i}"),
            F.max(v).alias(f"hi{i}"),
        ]
    stats = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"n{i}").alias("n"),
            F.col(f"m{i}").alias("mean"),
            F.when(F.col(f"n{i}") >= 2, F.col(f"s{i}")).alias("stddev"),
            F.col(f"lo{i}").alias("min"),
            F.col(f"hi{i}").alias("max"),
        )
        for i, c in enumerate(columns)
    ]
    return _one_row_to_rows(stats, structs)


def column_profile(df: DataFrame, numeric: list[str]) -> DataFrame:
    """One row per column in table order: type, null count, and numeric summary for ``numeric``.

    Everything comes from a single aggregate over the table.
    """
    aggs = [F.count_if(F.col(c).isNull()).alias(f"z{i}") for i, c in enumerate(df.columns)]
    for i, c in enumerate(df.columns):
        if c in numeric:
            v = F.col(c).cast("double")
            aggs += [
                F.count(v).alias(f"n{i}"),
                F.avg(v).alias(f"m{i}"),
                F.stddev_samp(v).alias(f"s{i}"),
                F.min(v).alias(f"lo{i}"),
                F.max(v).alias(f"hi{i}"),
            ]
    stats = df.agg(*aggs)
    null_long = F.lit(None).cast("long")
    null_double = F.lit(None).cast("double")
    structs = []
    for i, f in enumerate(df.schema.fields):
        is_num = f.name in numeric
        structs.append(
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(sql_type_name(f.dataType)).alias("data_type"),
                F.col(f"z{i}").alias("n_null"),
                (F.col(f"n{i}") if is_num else null_long).alias("n"),
                (F.col(f"m{i}") if is_num else null_double).alias("mean"),
                (F.when(F.col(f"n{i}") >= 2, F.col(f"s{i}")) if is_num else null_double).alias("stddev"),
                (F.col(f"lo{i}") if is_num else null_double).alias("min"),
                (F.col(f"hi{i}") if is_num else null_double).alias("max"),
            )
        )
    return _one_row_to_rows(stats, structs)


def frequencies(df: DataFrame, column: str) -> DataFrame:
    """(value, n) per distinct value, null being one group; aggregated map-side first."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))


def filter_nulls(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is null (NaN, '?' and empty strings are values); pushed into the scan."""
    return df.where(F.col(column).isNull())


def first_rows(df: DataFrame, order: list[Column], n: int, rank: str = "rank") -> DataFrame:
    """The first ``n`` rows in a repeatable order, with their 1-based rank.

    ``orderBy().limit()`` plans as a per-partition top-n merged once (TakeOrderedAndProject); the
    rank window then runs over at most ``n`` rows.
    """
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(rank), *df.columns)
