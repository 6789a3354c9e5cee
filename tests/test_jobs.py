"""Jobs with outputs: reruns replace rather than append, and saved models are read back."""

from __future__ import annotations

from pyspark.sql import functions as F

from incomelens.plans import census, jobs


def test_scoring_rerun_replaces_its_partitions(spark, small_dir, scratch):
    model_path = f"{scratch}/model"
    jobs.train_income_model(spark, small_dir, model_path=model_path)
    first = jobs.score_new_profiles(spark, small_dir, model_path=model_path, output=f"{scratch}/pred")
    n = first.count()
    again = jobs.score_new_profiles(spark, small_dir, model_path=model_path, output=f"{scratch}/pred")
    assert again.count() == n == again.select("request_id").distinct().count()
    batch = census.score_unlabeled(spark, small_dir)
    joined = again.join(batch.withColumnRenamed("probability", "p2"), ["request_id", "status"])
    assert joined.count() == n
    assert joined.agg(F.max(F.abs(F.col("probability") - F.col("p2")))).first()[0] < 1e-9


def test_end_to_end_returns_one_row_per_request(spark, small_dir, scratch):
    out = jobs.income_model_end_to_end(spark, small_dir, output=f"{scratch}/run")
    n_requests = spark.read.parquet(f"{small_dir}/scoring_requests.parquet").select("request_id").distinct().count()
    assert out.count() == n_requests == out.select("request_id").distinct().count()
    assert out.where((F.col("status") == "scored") != F.col("probability").isNotNull()).count() == 0


def test_coefficient_stability_summarizes_the_fold_fits(spark, small_dir):
    import statistics

    from incomelens.plans import experiments

    got = {r["feature"]: r for r in experiments.coefficient_stability_by_fold(spark, small_dir).collect()}
    rows = census.training_rows(spark, small_dir)
    ages = []
    for k in range(5):
        model = census.fit_on(rows.where(F.pmod("record_id", F.lit(5)) != k)).model
        ages.append(model.coefficients[model.feature_names.index("age")])
    assert got["age"]["n_folds"] == 5 and got["(intercept)"]["n_folds"] == 5
    assert abs(got["age"]["mean"] - statistics.mean(ages)) < 1e-12
    assert abs(got["age"]["stddev"] - statistics.stdev(ages)) < 1e-12
    for r in got.values():
        assert r["min"] <= r["mean"] <= r["max"] and 0.0 <= r["sign_agreement"] <= 1.0
