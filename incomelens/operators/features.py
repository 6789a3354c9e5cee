"""Feature engineering: category dictionaries, label dictionary, indicators and assembled vectors.

Dictionaries are learned with one aggregate over all categorical columns at once (an unpivot
followed by a grouped count with partial aggregation), instead of one scan per column. Ordinals
follow descending count, ties by ascending code point, which is also Spark's ``StringIndexer``
order ``frequencyDesc``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incomelens.spec import ModelSpec


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, category, n) for every non-null value of the given string columns."""
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("category")) for c in columns])
        ).alias("cell")
    ).select("cell.column_name", "cell.category")
    return long.where(F.col("category").isNotNull()).groupBy("column_name", "category").agg(
        F.count(F.lit(1)).alias("n")
    )


def with_ordinals(counts: DataFrame, keep_all: bool = False) -> DataFrame:
    """Add ``ordinal`` (0-based, descending n, ties by category) and ``encoded`` per column.

    ``counts`` holds one row per category, so this window runs over the dictionary, not the data.
    ``encoded`` is false for the last category, which gets no indicator, unless ``keep_all``.
    """
    by_column = Window.partitionBy("column_name")
    ranked = counts.withColumn(
        "ordinal",
        (F.row_number().over(by_column.orderBy(F.col("n").desc(), F.col("category").asc())) - 1).cast("int"),
    ).withColumn("_k", F.count(F.lit(1)).over(by_column))
    encoded = F.lit(True) if keep_all else F.col("ordinal") < F.col("_k") - 1
    return ranked.select("column_name", "category", "ordinal", "n", encoded.alias("encoded"))


def dictionaries(rows: list, columns: list[str]) -> dict[str, tuple[str, ...]]:
    """Ordered dictionaries from collected (column_name, category, n) rows."""
    out: dict[str, list[tuple[int, str]]] = {c: [] for c in columns}
    for r in rows:
        if r["column_name"] in out:
            out[r["column_name"]].append((-int(r["n"]), r["category"]))
    return {c: tuple(v for _, v in sorted(pairs)) for c, pairs in out.items()}


def category_dictionary(training: DataFrame, spec: ModelSpec) -> DataFrame:
    """(column_name, category, ordinal, n, encoded) over the training rows."""
    keep_all = spec.handle_unknown == "keep"
    return with_ordinals(value_counts(training, list(spec.categorical)), keep_all=keep_all)


def label_dictionary(training: DataFrame, spec: ModelSpec) -> DataFrame:
    """(label, ordinal, n, is_positive): classes by descending count; the positive one by name."""
    counts = value_counts(training, [spec.label])
    ranked = with_ordinals(counts)
    return ranked.select(
        F.col("category").alias("label"),
        "ordinal",
        "n",
        (F.col("category") == spec.positive).alias("is_positive"),
    )
