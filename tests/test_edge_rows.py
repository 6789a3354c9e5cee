"""Rows at the edge: constant columns, extra header names, unknown groups, many raw labels, earlier outputs."""

from incomelens.operators import evaluation as ev
from incomelens.operators import model as mdl
from incomelens.operators.sampling import approx_distinct
from incomelens.plans import jobs, records
from incomelens.spec import CENSUS
from pyspark.sql import functions as F

from tests.compare import people


def test_a_column_with_one_value_gets_no_indicator(spark, scratch):
    rows = people(spark, workclasses=("Private",))  # education has one value as well
    model = mdl.fit(rows, CENSUS)
    assert [name for name in model.feature_names if "=" in name] == ["sex=F"]
    model.save(f"{scratch}/model")
    again = mdl.load(f"{scratch}/model", CENSUS)
    assert again.feature_names == model.feature_names
    scored = mdl.score(again, rows.withColumn("workclass", F.when(F.col("record_id") == 0, "Gov").otherwise("Private")))
    assert scored.where("status = 'unscorable'").count() == 1


def test_rows_without_a_group_have_an_auc(spark):
    rows = [(g, i / 10, (">50K", "<=50K")[i % 2]) for g in ("a", None) for i in range(10)]
    scored = spark.createDataFrame(rows, "province string, probability double, label string")
    found = {row.province: row.auc for row in ev.exact_auc_by(scored, CENSUS, ["province"]).collect()}
    assert set(found) == {"a", None} and found["a"] == found[None]


def test_all_raw_labels_are_counted(spark, scratch):
    rows = people(spark).withColumns({"label": F.concat("label", F.col("record_id") % 90), "loaded_at": F.current_timestamp()})
    rows.write.parquet(f"{scratch}/census_records.parquet")
    records.explore_census_data(spark, scratch, label_counts=f"{scratch}/labels").count()
    assert spark.read.parquet(f"{scratch}/labels").count() == rows.select("label").distinct().count() > 50


def test_distinct_counts_are_exact_while_they_fit(spark):
    rows = spark.range(5000).select("id", F.when(F.col("id") % 2 == 0, "").alias("blank"), F.lit(None).cast("string").alias("none"))
    assert {tuple(row) for row in approx_distinct(rows).collect()} == {("id", 5000), ("blank", 1), ("none", 0)}


def test_predictions_of_earlier_runs_are_not_returned(spark, scratch):
    model = mdl.fit(people(spark), CENSUS)
    requests = people(spark).withColumn("request_id", F.col("record_id")).withColumn(
        "requested_at", F.timestamp_seconds(F.lit(1_700_000_000) + F.col("record_id") * 3600)
    )
    for first, last in ((0, 99), (150, 199)):
        scored = jobs.scored_requests(model, requests.where(F.col("record_id").between(first, last)))
        jobs.write_predictions(scored, f"{scratch}/out")
        found = jobs.written_predictions(scored, f"{scratch}/out")
        assert sorted(row.request_id for row in found.collect()) == list(range(first, last + 1))
