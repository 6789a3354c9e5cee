"""What the labeled records say about people, without a model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incomelens.operators import associations
from incomelens.plans.census import clean_current_records, complete_rows
from incomelens.sources.tables import AREAS, read_table
from incomelens.spec import CENSUS


def population_income_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many people earn over 50K, overall and by province, sex, work class and education.

    Every record stands for ``fnlwgt`` people. ``margin`` is half the width of the share's 95% confidence
    interval, whole areas being the sample; one area alone gives none. People without a known value are a group
    of their own. Records are reduced to sums per area and group first, so no area's size matters.
    """
    records = clean_current_records(spark, folder).dropna(subset=["label", "fnlwgt"])
    areas = F.broadcast(read_table(spark, folder, AREAS).select("area_id", "province"))
    groups = [
        F.struct(F.lit(name).alias("dimension"), value.alias("value"))
        for name, value in [("all", F.lit("all")), *[(c, F.col(c)) for c in ("province", "sex", "workclass", "education")]]
    ]
    people, positive = F.col("fnlwgt").cast("long"), F.col("label") == CENSUS.positive
    per_area = (
        records.join(areas, "area_id", "left")
        .select("area_id", people.alias("people"), F.when(positive, people).otherwise(0).alias("over"), F.explode(F.array(*groups)).alias("g"))
        .groupBy("g.dimension", "g.value", "area_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("people").alias("people"), F.sum("over").alias("over"))
    )
    whole = Window.partitionBy("dimension", "value")  # a row for each area
    share = F.sum("over").over(whole) / F.sum("people").over(whole)
    summed = (
        per_area.withColumn("share", share)
        .groupBy("dimension", "value", "share")
        .agg(
            F.sum("n").alias("n"),
            F.count(F.lit(1)).alias("n_areas"),
            F.sum("people").alias("people"),
            F.sum("over").alias("people_positive"),
            F.sum(F.pow(F.col("over") - F.col("share") * F.col("people"), 2)).alias("spread"),
        )
    )
    areas_left = F.when(F.col("n_areas") > 1, F.col("n_areas") - 1)
    margin = 1.96 / F.col("people") * F.sqrt(F.col("n_areas") / areas_left * F.col("spread"))
    return summed.select("dimension", "value", "n", "n_areas", "people", "people_positive", "share", margin.alias("margin"))


def column_associations(spark: SparkSession, folder: str) -> DataFrame:
    """How strongly each pair of predictors, and each predictor and a high income, go together."""
    rows = complete_rows(clean_current_records(spark, folder), CENSUS)
    rows = rows.withColumn("label", (F.col("label") == CENSUS.positive).cast("double"))
    numeric, categorical = [*CENSUS.numeric, "label"], list(CENSUS.categorical)
    return associations.column_associations(rows, numeric, categorical, [*CENSUS.numeric, *categorical, "label"])
