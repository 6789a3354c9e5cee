"""Parquet tables of the census project, read by name from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CENSUS_RECORDS = "census_records"
SCORING_REQUESTS = "scoring_requests"
LABEL_UPDATES = "label_updates"
SURVEY_FILES = "survey_files"
SURVEY_LINES = "survey_lines"
AREAS = "areas"


def table_path(folder: str, name: str) -> str:
    """Path of a named table (one parquet dataset) inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table; column pruning and filters reach the parquet scan through Catalyst."""
    return spark.read.parquet(table_path(folder, name))
