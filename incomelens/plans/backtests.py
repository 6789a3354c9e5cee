"""Would the model have worked in practice? Fits on what was known at a time, and watches over what comes in."""

from __future__ import annotations

import calendar
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incomelens.functions.time import utc_date, utc_month
from incomelens.operators import evaluation as ev
from incomelens.operators import model as mdl
from incomelens.operators.drift import distribution_distances
from incomelens.operators.versions import normalize_values, versions_as_of
from incomelens.plans.census import VERSION_TIME, clean_current, complete_rows, request_rows, training_rows
from incomelens.sources.locations import checkpoint
from incomelens.sources.tables import CENSUS_RECORDS, read_table
from incomelens.spec import CENSUS


def backtest_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """For each quarter, train on the records as known when it began and test on the people surveyed in it.

    A record that was sent again later counts with its version of that time. People whose record was known
    before are not tested, nor are those with a category that the training records lack. A quarter whose
    training records lack a class has no test rows and no metrics.
    """
    records = read_table(spark, folder, CENSUS_RECORDS)
    quarter = F.trunc(utc_date(F.col("collected_at")), "quarter")
    current = complete_rows(clean_current(records, CENSUS, ("collected_at",)), CENSUS)
    current = checkpoint(current.withColumn("start", quarter).where(F.col("start").isNotNull()).drop("collected_at"))
    starts = sorted(r["start"] for r in current.select("start").distinct().collect())
    schema = "quarter string, n_train long"
    if not starts:
        nothing = spark.createDataFrame([], f"{schema}, n_test long, auc double, accuracy double, log_loss double")
        return nothing

    times = [calendar.timegm(start.timetuple()) * 1_000_000 for start in starts]
    columns = [CENSUS.key, *CENSUS.predictors, CENSUS.label]
    versions = versions_as_of(records, CENSUS.key, VERSION_TIME, times, columns)
    known = checkpoint(complete_rows(normalize_values(versions), CENSUS))
    number = F.array_position(F.array(*map(F.lit, starts)), F.col("start")).cast("int") - 1
    current = current.withColumn("number", number)
    before = known.select(F.col(CENSUS.key).alias("_known"), "first", "end")
    was_known = (F.col(CENSUS.key) == F.col("_known")) & (F.col("first") <= F.col("number")) & (F.col("number") < F.col("end"))
    fresh = checkpoint(current.join(before, was_known, "left_anti"))

    sizes, scored = [], []
    for i, start in enumerate(starts):  # one fit a quarter
        name = f"{start.year}-Q{(start.month + 2) // 3}"
        training = known.where((F.col("first") <= i) & (F.col("end") > i))
        sizes.append((name, training.count()))
        try:
            model = mdl.fit(training, CENSUS)
        except mdl.TrainingError:
            continue
        own = mdl.score(model, fresh.where(F.col("number") == i), [CENSUS.label]).where(F.col("status") == "scored")
        scored.append(own.withColumn("quarter", F.lit(name)))
    result = spark.createDataFrame(sizes, schema)
    if not scored:
        empty = [F.lit(None).cast("double").alias(c) for c in ("auc", "accuracy", "log_loss")]
        return result.select("*", F.lit(0).cast("long").alias("n_test"), *empty)
    quality = ev.quality_by(reduce(DataFrame.union, scored), CENSUS, "quarter")
    return result.join(quality, "quarter", "left").select(
        "quarter", "n_train", F.coalesce("n", F.lit(0)).alias("n_test"), "auc", "accuracy", "log_loss"
    )


def predictor_drift_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """How far each predictor of a month's requests has moved away from the training rows, from 0 to 1."""
    requests = request_rows(spark, folder).withColumn("month", utc_month(F.col("requested_at")))
    numeric, categorical = list(CENSUS.numeric), list(CENSUS.categorical)
    drift = distribution_distances(training_rows(spark, folder), requests, "month", numeric, categorical)
    return drift.withColumnRenamed("n_rows", "n_requests")
