"""Record versions: cleaning, reduction to the current version per key, revisions and corrections.

Every operator here is built from aggregations with map-side partial aggregation, so a key that
holds a large share of the rows (a record re-sent many times) never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from incomelens.functions.cleaning import canonical_column


def normalize_values(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replace every census attribute column by its cleaned value; other columns pass unchanged.

    One row per input row, repeats kept; a pure projection, so it adds no shuffle.
    """
    columns = list(df.columns) if columns is None else columns
    return df.select(*[canonical_column(c).alias(c) for c in columns])


def _latest(df: DataFrame, version_time: str, keep: list[str]) -> list[Column]:
    """Of the rows at the latest time: the one with the greatest hash and its ``keep`` columns, and the least hash.

    The hash covers all columns, so both are equal if there is one version only. Carrying one row and two hashes
    through the shuffle takes about half the room of two rows.
    """
    micros = F.unix_micros(F.col(version_time))
    version = F.xxhash64(*df.columns, *[F.isnull(c) for c in df.columns])
    return [
        F.max(F.struct(micros.alias("t"), version.alias("version"), F.struct(*keep).alias("row"))).alias("_hi"),
        F.min(F.struct((-micros).alias("t"), version.alias("version"))).alias("_lo"),
    ]


def latest_versions(
    df: DataFrame, key: str, version_time: str, *, with_counts: bool = True, keep: list[str] | None = None
) -> DataFrame:
    """One row per key: its latest version, the distinct row with the greatest ``version_time``.

    Exact repeats count as one version. A key whose latest rows still differ in some column is
    ambiguous and left out. Returns the ``keep`` columns (default: all). With ``with_counts``, adds
    ``n_rows`` (input rows of the key, repeats included) and ``n_versions`` (distinct rows of the key).

    Plan: one aggregate per key keeps, among the rows at the latest time, the greatest and the least hash
    and one row. The hashes are equal when the latest version is unambiguous. No join, no window and
    no per-key collection, so the result is independent of row order and partitioning. Only the counts
    need an aggregate over all columns before, which collapses exact repeats.
    """
    columns = list(df.columns)
    keep = columns if keep is None else keep
    latest = _latest(df, version_time, keep)
    counts = []
    if with_counts:
        df = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
        counts = [F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_versions")]
    per_key = df.groupBy(key).agg(*counts, *latest)
    known = per_key.where(F.col("_hi.version") == F.col("_lo.version"))
    return known.select(*[F.col(f"_hi.row.{c}").alias(c) for c in keep], *(["n_rows", "n_versions"] if with_counts else []))


def versions_as_of(df: DataFrame, key: str, version_time: str, times: list[int], keep: list[str]) -> DataFrame:
    """The latest version of each key before each of many points in time, from one pass.

    ``times`` are ascending microseconds since 1970. Each returned row has the ``keep`` columns of a version,
    and ``first`` and ``end``: it was the latest one before ``times[first]``, ``times[first + 1]`` and so on up
    to, but not including, ``times[end]``. A key is ambiguous, as in ``latest_versions``, for the times before
    which its latest rows differ, and has no row there.

    Rows are first reduced to the latest per key between two neighbouring times, with partial aggregation. What
    is left for the window is at most one row per key and time, however often a record was sent.
    """
    passed = F.size(F.filter(F.array(*map(F.lit, times)), lambda time: time <= F.unix_micros(F.col(version_time))))
    per_time = df.withColumn("first", passed).groupBy(key, "first").agg(*_latest(df, version_time, keep))
    following = F.lead("first", 1, len(times)).over(Window.partitionBy(key).orderBy("first"))
    known = per_time.withColumn("end", following).where(F.col("first") < F.col("end"))
    known = known.where(F.col("_hi.version") == F.col("_lo.version"))
    return known.select(*[F.col(f"_hi.row.{c}").alias(c) for c in keep], "first", "end")


def revision_history(df: DataFrame, key: str, version_time: str) -> DataFrame:
    """Keys with more than one distinct row, and which columns differ across their versions.

    A column has changed when its versions do not all hold the same value, null counting as a
    value: its minimum and maximum differ, or it is null in some versions and not in others. One
    aggregate per key computes that for every column, with partial aggregation, so a key with many
    versions is still combined map-side.
    """
    columns = list(df.columns)
    compared = sorted(c for c in columns if c not in (key, version_time))
    versions = df.dropDuplicates()
    aggs = [
        F.count(F.lit(1)).alias("n_versions"),
        F.min(version_time).alias("first_loaded_at"),
        F.max(version_time).alias("last_loaded_at"),
    ]
    for i, c in enumerate(compared):
        aggs += [F.min(c).alias(f"_min{i}"), F.max(c).alias(f"_max{i}"), F.count(c).alias(f"_n{i}")]
    stats = versions.groupBy(key).agg(*aggs).where(F.col("n_versions") > 1)
    flags = []
    for i, c in enumerate(compared):
        n = F.col(f"_n{i}")
        changed = (F.col(f"_min{i}") != F.col(f"_max{i}")) | ((n > 0) & (n < F.col("n_versions")))
        flags.append(F.when(changed, F.lit(c)))
    changed_columns = F.array_compact(F.array(*flags))
    return stats.select(
        key,
        "n_versions",
        "first_loaded_at",
        "last_loaded_at",
        changed_columns.alias("changed_columns"),
        F.array_contains(changed_columns, "label").alias("label_changed"),
    )


def winning_corrections(updates: DataFrame, key: str, label: str, time_column: str, id_column: str) -> DataFrame:
    """Per key: the correction with the greatest time, ties by greatest id, among usable ones.

    ``updates`` must already hold cleaned labels; rows with a null label are not usable. A max
    over (time, id, label) structs is an aggregate with partial aggregation: repeated rows and
    arrival order change nothing.
    """
    usable = updates.where(F.col(label).isNotNull())
    best = F.max(F.struct(F.col(time_column).alias("t"), F.col(id_column).alias("id"), F.col(label).alias("label")))
    return usable.groupBy(key).agg(best.alias("_w")).select(
        key, F.col("_w.label").alias("corrected_label"), F.col("_w.id").alias(id_column)
    )


def apply_corrections(records: DataFrame, winners: DataFrame, key: str, label: str, id_column: str) -> DataFrame:
    """Upsert of corrected labels into records: one row per record with label and its source."""
    joined = records.select(key, label).join(winners, key, "left")
    corrected = F.col("corrected_label").isNotNull()
    return joined.select(
        key,
        F.when(corrected, F.col("corrected_label")).otherwise(F.col(label)).alias(label),
        F.when(corrected, F.lit("correction")).otherwise(F.lit("record")).alias("label_source"),
        F.when(corrected, F.col(id_column)).alias(id_column),
    )
