"""Physical plans keep the properties the jobs rely on at scale: filters and column pruning reach
the parquet scan, scoring adds no shuffle, the fixed area table is broadcast, and per-column
statistics take one scan."""

from __future__ import annotations

import pytest

from incomelens.operators import model as mdl
from incomelens.plans import census, records
from incomelens.sources.tables import SCORING_REQUESTS, read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_null_filter_is_pushed_into_the_scan(spark, small_dir):
    p = plan(records.filter_nulls(spark, small_dir))
    assert "PushedFilters: [IsNull(workclass)]" in p


def test_projection_prunes_the_scan(spark, small_dir):
    p = plan(records.project_columns(spark, small_dir))
    assert "note" not in p and "loaded_at" not in p


def test_expression_scoring_adds_no_shuffle(spark, small_dir):
    model = census.fit_census(spark, small_dir).model
    requests = read_table(spark, small_dir, SCORING_REQUESTS)
    p = plan(mdl.score(model, requests).select("request_id", "probability"))
    assert "Exchange" not in p
    assert "note" not in p


def test_area_table_is_broadcast(spark, small_dir):
    assert "BroadcastHashJoin" in plan(records.area_label_rates(spark, small_dir))


@pytest.mark.parametrize("job", [records.null_counts, records.explore_census_data, records.describe_numeric])
def test_column_statistics_take_one_scan(spark, small_dir, job):
    p = plan(job(spark, small_dir))
    assert p.count("Scan parquet") == 1


def test_preview_is_a_top_n_not_a_full_sort(spark, small_dir):
    p = plan(records.preview_rows(spark, small_dir))
    assert "TakeOrderedAndProject" in p
