"""Jobs over the labeled records and requests as stored: profiling, cleaning, versions, audits.

None of these needs a model. Each takes a SparkSession and the folder of the input tables.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incomelens.functions.cleaning import canonical_column
from incomelens.operators import audits, profile, sampling
from incomelens.operators.ranking import global_positions
from incomelens.operators.versions import (
    apply_corrections,
    latest_versions,
    normalize_values,
    revision_history,
    winning_corrections,
)
from incomelens.sources.tables import AREAS, CENSUS_RECORDS, LABEL_UPDATES, SCORING_REQUESTS, read_table
from incomelens.sources.locations import work_folder
from incomelens.spec import CENSUS

log = logging.getLogger(__name__)

NUMERIC = list(CENSUS.numeric)
CATEGORICAL = list(CENSUS.categorical)


def _census(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CENSUS_RECORDS)


def _requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SCORING_REQUESTS)


def schema_report(spark: SparkSession, folder: str) -> DataFrame:
    """Position, name, SQL type and declared nullability of every census_records column."""
    return profile.schema_report(spark, _census(spark, folder))


def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Row and column counts of census_records."""
    return profile.table_shape(_census(spark, folder))


def describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of age, fnlwgt and hours_per_week as stored."""
    return profile.describe_numeric(_census(spark, folder), NUMERIC)


def class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per raw label value, spelling variants kept apart."""
    return profile.frequencies(_census(spark, folder), CENSUS.label)


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls per column of census_records, from one pass."""
    return profile.null_counts(_census(spark, folder))


def explore_census_data(spark: SparkSession, folder: str, label_counts: str | None = None) -> DataFrame:
    """Per column: type, nulls and, for the numeric predictors, count, mean, stddev, min, max.

    Also logs row and column counts and a ten-row preview in a repeatable order, and writes the count
    per raw label value as a table, to ``label_counts`` or a folder that the log names.
    """
    census = _census(spark, folder)
    shape = profile.table_shape(census).first()
    log.info("census_records: %d rows, %d columns", shape["n_rows"], shape["n_columns"])
    for r in profile.first_rows(census, [F.col(CENSUS.key), F.col("loaded_at")], 10).collect():
        log.info("preview %s", r.asDict())
    label_counts = label_counts or work_folder(spark, "label-counts")
    profile.frequencies(census, CENSUS.label).write.mode("overwrite").parquet(label_counts)
    log.info("rows per raw label value: %s", label_counts)
    return profile.column_profile(census, NUMERIC)


def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    """record_id and the six predictors of every stored row."""
    return _census(spark, folder).select(CENSUS.key, *CENSUS.predictors_in_table_order)


def filter_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows whose workclass is null ('?' and empty strings are values)."""
    return profile.filter_nulls(_census(spark, folder), "workclass")


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The first ten records by record_id, then loaded_at, with their rank."""
    columns = [CENSUS.key, *CENSUS.predictors_in_table_order, CENSUS.label, "loaded_at"]
    df = _census(spark, folder).select(*columns)
    return profile.first_rows(df, [F.col(CENSUS.key).asc(), F.col("loaded_at").asc()], 10)


def sort_multi_key(spark: SparkSession, folder: str) -> DataFrame:
    """All records ordered by label, age, record_id, loaded_at (nulls first) with 1-based positions."""
    keys = ["label", "age", CENSUS.key, "loaded_at"]
    df = _census(spark, folder).select(*keys)
    ranked = global_positions(df, [F.col(k).asc_nulls_first() for k in keys])
    return ranked.select("position", *keys)


def normalize_census_values(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored row with its categories, label and numbers cleaned."""
    columns = [CENSUS.key, "loaded_at", *CENSUS.predictors_in_table_order, CENSUS.label]
    return normalize_values(_census(spark, folder).select(*columns))


def dedupe_census_records(spark: SparkSession, folder: str) -> DataFrame:
    """One current version per record_id, with its row and version counts."""
    return latest_versions(_census(spark, folder), CENSUS.key, "loaded_at")


def record_revision_history(spark: SparkSession, folder: str) -> DataFrame:
    """Records re-sent with changed content, and which columns changed."""
    return revision_history(_census(spark, folder), CENSUS.key, "loaded_at")


def category_value_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw spelling of the categories and labels, its count and its canonical value."""
    return audits.category_value_audit(_census(spark, folder), CATEGORICAL + [CENSUS.label])


def range_violation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Missing and out-of-range numbers per column and kind, with example values."""
    return audits.range_violations(_census(spark, folder))


def distinct_requests(spark: SparkSession, folder: str) -> DataFrame:
    """One row per request_id; deliveries of a request are identical, so any one represents it."""
    return _requests(spark, folder).dropDuplicates(["request_id"])


def validate_scoring_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct request with the sorted list of what is wrong with it."""
    return audits.validate_requests(distinct_requests(spark, folder), list(CENSUS.predictors_in_table_order))


def duplicate_request_report(spark: SparkSession, folder: str) -> DataFrame:
    """Requests delivered more than once, with delivery counts and times."""
    return audits.duplicate_deliveries(_requests(spark, folder), "request_id", "received_at")


def late_record_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per collection month: records loaded more than 7 days late, and the longest delay."""
    return audits.lateness_by_month(_census(spark, folder), "collected_at", "loaded_at", late_days=7.0)


SCORING_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("age", T.IntegerType(), True),
        T.StructField("sex", T.StringType(), True),
        T.StructField("workclass", T.StringType(), True),
        T.StructField("fnlwgt", T.IntegerType(), True),
        T.StructField("education", T.StringType(), True),
        T.StructField("hours_per_week", T.IntegerType(), True),
    ]
)


def rows_with_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Requests as a typed table under the fixed scoring schema, values copied unchanged."""
    distinct = distinct_requests(spark, folder)
    return distinct.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCORING_SCHEMA.fields])


def current_clean_labeled(spark: SparkSession, folder: str) -> DataFrame:
    """Current versions, cleaned, with a usable label (other columns may be null)."""
    columns = [CENSUS.key, "area_id", *CENSUS.predictors, CENSUS.label]
    cleaned = normalize_values(
        latest_versions(_census(spark, folder), CENSUS.key, "loaded_at", with_counts=False, keep=columns)
    )
    return cleaned.where(F.col(CENSUS.label).isNotNull())


def area_label_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Observed '>50K' share per area with its name and province; areas is a fixed small table."""
    rates = audits.positive_rates(current_clean_labeled(spark, folder), ["area_id"], CENSUS.label, CENSUS.positive)
    areas = F.broadcast(read_table(spark, folder, AREAS))
    return rates.join(areas, "area_id", "left").select(
        "area_id", "area_name", "province", "urban", "n", "n_positive", "positive_rate"
    )


def observed_segment_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Observed '>50K' share per (sex, workclass, education) over current records."""
    return audits.positive_rates(
        current_clean_labeled(spark, folder), ["sex", "workclass", "education"], CENSUS.label, CENSUS.positive
    )


QUANTILES = [0.01, 0.25, 0.5, 0.75, 0.99]


def approx_numeric_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 1st, 25th, 50th, 75th and 99th percentiles of the numeric predictors."""
    return sampling.approx_quantiles(_census(spark, folder), NUMERIC, QUANTILES, accuracy=10_000)


def approx_distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct non-null values per column."""
    return sampling.approx_distinct(_census(spark, folder))


def clean_updates(spark: SparkSession, folder: str) -> DataFrame:
    updates = read_table(spark, folder, LABEL_UPDATES)
    return updates.select("update_id", CENSUS.key, canonical_column("label").alias("label"), "updated_at")


def corrected_labels(spark: SparkSession, folder: str) -> DataFrame:
    """(record_id, label, label_source, update_id): current records with corrections merged."""
    records = latest_versions(
        _census(spark, folder), CENSUS.key, "loaded_at", with_counts=False, keep=[CENSUS.key, "label"]
    ).select(CENSUS.key, canonical_column("label").alias("label"))
    winners = winning_corrections(clean_updates(spark, folder), CENSUS.key, "label", "updated_at", "update_id")
    return apply_corrections(records, winners, CENSUS.key, "label", "update_id")


def orphan_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Correction rows (repeats once) whose record_id names no census record."""
    census_keys = _census(spark, folder).select(CENSUS.key).distinct()
    updates = read_table(spark, folder, LABEL_UPDATES).dropDuplicates(["update_id"])
    return updates.join(census_keys, CENSUS.key, "left_anti")


def apply_label_corrections(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Merge corrections into the current labels; write the labels and the orphan corrections.

    Both tables are overwritten whole, so a rerun with the same inputs writes the same tables.
    Returns the labels as read back from ``output``/labels.
    """
    output = output or work_folder(spark, "corrected-labels")
    corrected_labels(spark, folder).write.mode("overwrite").parquet(f"{output}/labels")
    orphan_corrections(spark, folder).write.mode("overwrite").parquet(f"{output}/orphans")
    return spark.read.parquet(f"{output}/labels")


def label_correction_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per corrected record_id: label before and after, corrections, orphan and flip flags."""
    updates = clean_updates(spark, folder)
    named = updates.select(CENSUS.key, "update_id").distinct().groupBy(CENSUS.key).agg(
        F.count(F.lit(1)).alias("n_corrections")
    )
    winners = winning_corrections(updates, CENSUS.key, "label", "updated_at", "update_id")
    census = _census(spark, folder)
    known = census.select(CENSUS.key).distinct().withColumn("_known", F.lit(True))
    records = latest_versions(
        census, CENSUS.key, "loaded_at", with_counts=False, keep=[CENSUS.key, "label"]
    ).select(CENSUS.key, canonical_column("label").alias("original_label"))
    out = named.join(winners, CENSUS.key, "left").join(records, CENSUS.key, "left").join(known, CENSUS.key, "left")
    return out.select(
        CENSUS.key,
        "original_label",
        "corrected_label",
        "n_corrections",
        F.col("_known").isNull().alias("orphan"),
        F.coalesce(F.col("original_label") != F.col("corrected_label"), F.lit(False)).alias("flipped"),
    )

