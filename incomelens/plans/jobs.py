"""End-to-end jobs with outputs: train and save the model, score from the saved model, the main run,
and the CSV export of the clean records.

Outputs go to the location the caller names, or to a fresh work folder under the session's
checkpoint folder. Predictions are written partitioned by request date with dynamic partition
overwrite, so a rerun replaces exactly the partitions it writes and never duplicates rows.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incomelens.functions.time import utc_date
from incomelens.operators import evaluation as ev
from incomelens.operators import model as mdl
from incomelens.operators import profile
from incomelens.plans.census import (
    clean_current_records,
    coefficient_rows,
    distinct_clean_requests,
    fit_on,
    request_rows,
    training_rows,
    training_rows_of,
)
from incomelens.sources.locations import work_folder
from incomelens.sources.tables import CENSUS_RECORDS, SCORING_REQUESTS, read_table
from incomelens.spec import CENSUS

log = logging.getLogger(__name__)


class ModelCheckError(RuntimeError):
    """A saved model, once reloaded, does not reproduce the fitted model's probabilities."""


def reload_difference(a: mdl.FittedModel, b: mdl.FittedModel, rows: DataFrame) -> float:
    """Largest absolute difference of the two models' probabilities over ``rows`` (one pass)."""
    diff = F.abs(mdl.probability(mdl.margin(a)) - mdl.probability(mdl.margin(b)))
    value = rows.agg(F.max(diff).alias("d")).first()["d"]
    return float(value or 0.0)


def train_and_save(spark: SparkSession, folder: str, model_path: str) -> tuple[mdl.FittedModel, DataFrame]:
    """Fit M on T, save it, reload it and check the reloaded model gives the same probabilities."""
    rows = training_rows(spark, folder)
    fitted = fit_on(rows, CENSUS)
    fitted.model.save(model_path)
    reloaded = mdl.load(model_path, CENSUS)
    diff = reload_difference(fitted.model, reloaded, rows)
    if diff > 1e-12:
        raise ModelCheckError(f"reloaded model differs by {diff} in probability")
    return reloaded, rows


def train_income_model(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Fit and save the income model; one row per weight (position 0 is the intercept)."""
    model_path = model_path or work_folder(spark, "income-model")
    model, _ = train_and_save(spark, folder, model_path)
    log.info("income model saved to %s", model_path)
    return coefficient_rows(spark, model)


def write_predictions(scored: DataFrame, output: str) -> None:
    """Write scored requests partitioned by request_date; a rerun replaces only its partitions.

    The rebalance hint hash-partitions by date and lets adaptive execution coalesce small dates
    into one task and split a busy date over several, so files stay few and large without one
    task writing a hot day alone.
    """
    spark = scored.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        scored.hint("rebalance", "request_date").write.mode("overwrite").partitionBy("request_date").parquet(output)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def written_predictions(scored: DataFrame, output: str) -> DataFrame:
    """What ``write_predictions`` wrote for ``scored``, without other dates that are in the folder."""
    written = scored.sparkSession.read.parquet(output)
    dates = F.broadcast(scored.select(F.col("request_date").alias("_date")).distinct())  # one row a day
    return written.join(dates, written["request_date"].eqNullSafe(F.col("_date")), "left_semi")


def scored_requests(model: mdl.FittedModel, requests: DataFrame) -> DataFrame:
    """Requests scored by the model, with their UTC request date."""
    scored = mdl.score(model, requests)
    return scored.select(
        "request_id",
        utc_date(F.col("requested_at")).alias("request_date"),
        "probability",
        "predicted_label",
        "status",
    )


def prediction_summary(predictions: DataFrame) -> DataFrame:
    """Requests per predicted class (null for unscorable ones)."""
    return predictions.groupBy("predicted_label").agg(F.count(F.lit(1)).alias("n"))


def score_new_profiles(
    spark: SparkSession, folder: str, model_path: str | None = None, output: str | None = None
) -> DataFrame:
    """Score every distinct request with a saved model and write the predictions by request date.

    Without ``model_path``, the model is first trained and saved by ``train_income_model``'s
    steps; scoring always reads the model back from its folder.
    """
    if model_path is None:
        model_path = work_folder(spark, "income-model")
        train_and_save(spark, folder, model_path)
    model = mdl.load(model_path, CENSUS)
    output = output or work_folder(spark, "predictions")
    scored = scored_requests(model, request_rows(spark, folder))
    write_predictions(scored, output)
    written = written_predictions(scored, output)
    for r in prediction_summary(written).collect():
        log.info("predicted %s: %d requests", r["predicted_label"], r["n"])
    return written.select("request_id", "request_date", "probability", "predicted_label", "status")


def income_model_end_to_end(
    spark: SparkSession,
    folder: str,
    census_path: str | None = None,
    requests_path: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """The main run: profile the records, fit and save M once, evaluate it on T, score requests.

    ``census_path`` and ``requests_path`` default to the tables in ``folder``; the model and the
    predictions go under ``output``, and so do the tables ``column_profile``, ``label_counts`` (per raw
    label value), ``metrics`` and ``prediction_summary``. Returns the written predictions.
    """

    def save(table: DataFrame, name: str) -> None:
        table.write.mode("overwrite").parquet(f"{output}/{name}")

    output = output or work_folder(spark, "income-run")
    census = spark.read.parquet(census_path) if census_path else read_table(spark, folder, CENSUS_RECORDS)
    shape = profile.table_shape(census).first()
    log.info("labeled records: %d rows, %d columns", shape["n_rows"], shape["n_columns"])
    save(profile.column_profile(census, list(CENSUS.numeric)), "column_profile")
    for r in profile.first_rows(census, [F.col(CENSUS.key), F.col("loaded_at")], 10).collect():
        log.info("preview %s", r.asDict())
    save(profile.frequencies(census, CENSUS.label), "label_counts")

    rows = training_rows_of(census, CENSUS)
    fitted = fit_on(rows, CENSUS)
    model_path = f"{output}/model"
    fitted.model.save(model_path)
    model = mdl.load(model_path, CENSUS)

    scored_t = mdl.score(model, rows, [CENSUS.key, *CENSUS.predictors, CENSUS.label])
    auc = ev.exact_auc(scored_t, CENSUS).first()["auc"]
    counts = ev.confusion_counts(scored_t, CENSUS).first()
    accuracy = (counts["tn"] + counts["tp"]) / counts["n"]
    metrics = {"auc": float(auc), "accuracy": accuracy} | {k: float(v) for k, v in counts.asDict().items()}
    save(spark.createDataFrame(list(metrics.items()), "metric string, value double"), "metrics")

    raw_requests = spark.read.parquet(requests_path) if requests_path else read_table(spark, folder, SCORING_REQUESTS)
    requests = distinct_clean_requests(raw_requests, CENSUS)
    predictions = f"{output}/predictions"
    scored = scored_requests(model, requests)
    write_predictions(scored, predictions)
    written = written_predictions(scored, predictions)
    save(prediction_summary(written), "prediction_summary")
    return written.select("request_id", "probability", "predicted_label", "status")


EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("sex", T.StringType()),
        T.StructField("workclass", T.StringType()),
        T.StructField("fnlwgt", T.IntegerType()),
        T.StructField("education", T.StringType()),
        T.StructField("hours_per_week", T.IntegerType()),
        T.StructField("label", T.StringType()),
    ]
)


class RoundTripError(RuntimeError):
    """CSV read back with the fixed schema differs from the rows written."""


def _fingerprint(df: DataFrame) -> tuple[int, int]:
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")).alias("h")).first()
    return int(row["n"]), int(row["h"] or 0)


def export_census_csv(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write current cleaned records as CSV with a header, read them back with the fixed schema.

    The write and the read-back are compared by row count and an order-independent checksum
    (sum of row hashes), one aggregate each, so the check does not shuffle.
    """
    output = output or work_folder(spark, "census-csv")
    rows = clean_current_records(spark, folder).select(*[f.name for f in EXPORT_SCHEMA.fields])
    rows = rows.select(*[F.col(f.name).cast(f.dataType) for f in EXPORT_SCHEMA.fields])
    rows.write.mode("overwrite").option("header", True).csv(output)
    back = spark.read.schema(EXPORT_SCHEMA).option("header", True).option("mode", "FAILFAST").csv(output)
    if _fingerprint(back) != _fingerprint(rows):
        raise RoundTripError(f"CSV at {output} does not read back as written")
    return back
