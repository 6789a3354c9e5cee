"""Train the income model straight from delivered survey files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incomelens.operators import evaluation as ev
from incomelens.operators import model as mdl
from incomelens.operators import profile
from incomelens.operators.versions import normalize_values
from incomelens.plans.census import coefficient_rows, complete_rows, slot_statistics
from incomelens.plans.ingest import ingest_survey_files
from incomelens.sources.locations import checkpoint, work_folder
from incomelens.spec import CENSUS


def run_metrics(scored: DataFrame) -> DataFrame:
    """(metric, value): exact AUC, accuracy and the confusion counts of scored rows with a label."""
    counts = ev.confusion_counts(scored, CENSUS)
    with_auc = counts.crossJoin(F.broadcast(ev.exact_auc(scored, CENSUS)))  # one row each
    accuracy = F.try_divide((F.col("tn") + F.col("tp")).cast("double"), F.col("n"))
    row = with_auc.withColumn("accuracy", accuracy)
    return row.unpivot([], [F.col(c).cast("double").alias(c) for c in row.columns], "metric", "value")


def train_from_survey_files(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Load the valid survey lines, profile them, fit the model on the complete ones and evaluate it there.

    Below ``output`` go the typed rows and the quarantined lines (see ``ingest_survey_files``), the tables
    ``column_profile``, ``label_counts`` and ``metrics``, and the ``model`` for later scoring. Returns one
    row per feature slot and the intercept, with its weight on the raw scale and on that of the slot's
    standard deviation. Every valid line is a person of its own, equal lines too.
    """
    output = output or work_folder(spark, "survey-model")
    loaded = normalize_values(ingest_survey_files(spark, folder, output))
    tables = {
        "column_profile": profile.column_profile(loaded, list(CENSUS.numeric)),
        "label_counts": profile.frequencies(loaded, CENSUS.label),
    }
    rows = checkpoint(complete_rows(loaded, CENSUS))
    model = mdl.fit(rows, CENSUS)
    model.save(f"{output}/model")
    tables["metrics"] = run_metrics(mdl.score(model, rows))
    for name, table in tables.items():
        table.write.mode("overwrite").parquet(f"{output}/{name}")
    spread = slot_statistics(model, rows).select("position", "stddev")
    return (
        coefficient_rows(spark, model)
        .join(F.broadcast(spread), "position", "left")
        .select(
            "feature",
            "position",
            "coefficient",
            (F.col("coefficient") * F.col("stddev")).alias("standardized_coefficient"),
            F.lit(rows.count()).cast("bigint").alias("n_rows"),
        )
    )
