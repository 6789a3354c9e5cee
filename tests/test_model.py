"""The fitted model against an independent Newton solve of the same objective, and its edge cases."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from incomelens.operators import model as mdl
from incomelens.plans import census
from incomelens.spec import CENSUS


def newton_solve(x: np.ndarray, y: np.ndarray, reg: float, w_rows: np.ndarray | None = None):
    """Minimize mean(log(1+e^m) - y m) + reg/2 sum (w_j s_j)^2 with Newton steps (brute force)."""
    v = np.ones(len(y)) if w_rows is None else w_rows
    sv = v.sum()
    mean = (v[:, None] * x).sum(0) / sv
    var = (v[:, None] * (x - mean) ** 2).sum(0) / (sv - (v**2).sum() / sv)
    s = np.sqrt(var)
    scale = np.where(s > 0, s, 1.0)
    z = np.where(s > 0, x / scale, 0.0)
    a = np.column_stack([np.ones(len(y)), z])
    lam = np.r_[0.0, np.full(z.shape[1], reg)]
    w = np.zeros(a.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-a @ w))
        g = a.T @ (v * (p - y)) / sv + lam * w
        h = (a * (v * p * (1 - p))[:, None]).T @ a / sv + np.diag(lam) + 1e-12 * np.eye(len(w))
        w -= np.linalg.solve(h, g)
    coef = np.where(s > 0, w[1:] / scale, 0.0)
    return w[0], coef


def design(fitted: census.Fitted):
    pdf = fitted.rows.toPandas().sort_values(CENSUS.key)
    cols = []
    for _, column, category in fitted.model.slots():
        cols.append(pdf[column].astype(float).to_numpy() if category is None else (pdf[column] == category).astype(float).to_numpy())
    y = (pdf[CENSUS.label] == CENSUS.positive).astype(float).to_numpy()
    return pdf, np.column_stack(cols), y


@pytest.fixture(scope="module")
def fitted_small(spark, small_dir):
    return census.fit_census(spark, small_dir)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_fit_matches_newton_solution(spark, small_dir, odd_dir, which):
    fitted = census.fit_census(spark, small_dir if which == "small" else odd_dir)
    pdf, x, y = design(fitted)
    b, w = newton_solve(x, y, CENSUS.reg_param)
    assert abs(fitted.model.intercept - b) < 1e-6
    got = np.array(fitted.model.coefficients)
    assert np.all(np.abs(got - w) <= np.maximum(1e-7, 1e-5 * np.abs(w)))
    p_ref = 1 / (1 + np.exp(-(b + x @ w)))
    scored = fitted.scored().select(CENSUS.key, "probability").toPandas().sort_values(CENSUS.key)
    assert np.max(np.abs(scored["probability"].to_numpy() - p_ref)) < 1e-7


def test_expression_scoring_equals_pipeline_transform(fitted_small):
    expr = fitted_small.scored().select(CENSUS.key, "probability", "prediction")
    labeled = fitted_small.rows.withColumn("_y", F.lit(0.0))
    from pyspark.ml.functions import vector_to_array

    piped = fitted_small.model.pipeline.transform(labeled).select(
        CENSUS.key, vector_to_array("probability")[1].alias("p_ml"), F.col("prediction").alias("pred_ml")
    )
    joined = expr.join(piped, CENSUS.key)
    worst = joined.agg(F.max(F.abs(F.col("probability") - F.col("p_ml")))).first()[0]
    assert worst < 1e-12
    assert joined.where(F.col("prediction") != F.col("pred_ml")).count() == 0


def test_saved_model_reloads_with_same_probabilities_and_labels(spark, fitted_small, scratch):
    path = f"{scratch}/model"
    fitted_small.model.save(path)
    loaded = mdl.load(path, CENSUS)
    assert loaded.classes == CENSUS.classes
    assert loaded.dictionaries == fitted_small.model.dictionaries
    assert loaded.feature_names == fitted_small.model.feature_names
    from incomelens.plans.jobs import reload_difference

    assert reload_difference(fitted_small.model, loaded, fitted_small.rows) == 0.0


def _rows(spark, data):
    # Invented people for the test.
    schema = "record_id bigint, area_id bigint, age int, fnlwgt int, hours_per_week int, sex string, workclass string, education string, label string"
    return spark.createDataFrame(data, schema)


def _synthetic(spark, n=400, positive_share=0.5, seed=3):
    rng = np.random.default_rng(seed)
    cut = 0.0 if positive_share == 0.5 else -1.5
    rows = []
    for i in range(n):
        age = int(rng.integers(18, 80))
        hours = int(rng.integers(10, 70))
        sex = ["Male", "Female"][int(rng.integers(0, 2))]
        work = ["Private", "Gov", "Self-emp"][int(rng.integers(0, 3))]
        edu = ["HS-grad", "Masters", "Bachelors"][int(rng.integers(0, 3))]
        score = 0.05 * (age - 45) + 0.04 * (hours - 40) + (0.8 if edu == "Masters" else 0) + rng.normal()
        label = ">50K" if score > cut else "<=50K"
        rows.append((i, 1, age, int(rng.integers(20000, 500000)), hours, sex, work, edu, label))
    return _rows(spark, rows)


def test_one_class_is_rejected(spark):
    df = _rows(spark, [(i, 1, 30 + i, 100000, 40, "Male", "Private" if i % 2 else "Gov", "HS-grad" if i % 3 else "Masters", "<=50K") for i in range(20)])
    with pytest.raises(mdl.TrainingError):
        mdl.fit(df, CENSUS)


def test_positive_majority_decodes_by_name(spark):
    df = _synthetic(spark, positive_share=0.8)
    counts = {r["label"]: r["count"] for r in df.groupBy("label").count().collect()}
    assert counts[">50K"] > counts["<=50K"]
    model = mdl.fit(df, CENSUS)
    scored = mdl.score(model, df)
    wrong = scored.where(
        ((F.col("probability") > 0.5) & (F.col("predicted_label") != ">50K"))
        | ((F.col("probability") <= 0.5) & (F.col("predicted_label") != "<=50K"))
    )
    assert wrong.count() == 0
    pos_rate = scored.agg(F.avg((F.col("predicted_label") == ">50K").cast("double"))).first()[0]
    assert pos_rate > 0.5


def test_unseen_and_null_categories_are_unscorable(spark):
    model = mdl.fit(_synthetic(spark), CENSUS)
    # Invented requests: one valid, one with an unseen category, one with a null category.
    req = _rows(
        spark,
        [
            (1, 1, 40, 100000, 40, "Male", "Private", "Masters", None),
            (2, 1, 40, 100000, 40, "Male", "Contractor", "Masters", None),
            (3, 1, 40, 100000, 40, None, "Private", "Masters", None),
            (4, 1, None, 100000, 40, "Male", "Private", "Masters", None),
        ],
    )
    out = {r["record_id"]: r for r in mdl.score(model, req).collect()}
    assert out[1]["status"] == "scored" and out[1]["probability"] is not None
    for k in (2, 3, 4):
        assert out[k]["status"] == "unscorable"
        assert out[k]["probability"] is None and out[k]["predicted_label"] is None and out[k]["prediction"] is None


def test_unknown_bucket_scores_null_and_unseen_as_all_zero_indicators(spark):
    spec = CENSUS.with_(handle_unknown="keep")
    model = mdl.fit(_synthetic(spark), spec)
    assert all(f"workclass={v}" in model.feature_names for v in model.dictionaries["workclass"])
    req = _rows(
        spark,
        [
            (1, 1, 40, 100000, 40, "Male", "Contractor", "Masters", None),
            (2, 1, 40, 100000, 40, "Male", None, "Masters", None),
        ],
    )
    out = {r["record_id"]: r for r in mdl.score(model, req).collect()}
    expected = model.intercept
    for (name, column, category), w in zip(model.slots(), model.coefficients):
        value = {"age": 40, "fnlwgt": 100000, "hours_per_week": 40}.get(name)
        if category is None:
            expected += w * value
        elif (column, category) in (("sex", "Male"), ("education", "Masters")):
            expected += w
    for k in (1, 2):
        assert out[k]["status"] == "scored"
        assert abs(out[k]["margin"] - expected) < 1e-9


def test_constant_numeric_feature_gets_zero_weight(spark):
    df = _synthetic(spark).withColumn("hours_per_week", F.lit(40))
    model = mdl.fit(df, CENSUS)
    assert model.coefficients[model.feature_names.index("hours_per_week")] == 0.0


def test_probability_exactly_one_half_is_the_negative_class(spark):
    base = mdl.fit(_synthetic(spark), CENSUS)
    flat = mdl.FittedModel(
        spec=base.spec,
        dictionaries=base.dictionaries,
        feature_names=base.feature_names,
        coefficients=tuple(0.0 for _ in base.coefficients),
        intercept=0.0,
        pipeline=base.pipeline,
    )
    row = mdl.score(flat, _synthetic(spark, n=5)).select("probability", "prediction", "predicted_label").first()
    assert row["probability"] == 0.5 and row["prediction"] == 0.0 and row["predicted_label"] == "<=50K"


def test_weighted_fit_matches_weighted_newton_solution(spark, small_dir):
    spec = CENSUS.with_(numeric=("age", "hours_per_week"), weight="fnlwgt")
    rows = census.training_rows(spark, small_dir)
    fitted = census.fit_on(rows, spec)
    pdf = rows.toPandas()
    cols = []
    for _, column, category in fitted.model.slots():
        cols.append(pdf[column].astype(float).to_numpy() if category is None else (pdf[column] == category).astype(float).to_numpy())
    y = (pdf["label"] == ">50K").astype(float).to_numpy()
    b, w = newton_solve(np.column_stack(cols), y, spec.reg_param, pdf["fnlwgt"].astype(float).to_numpy())
    assert abs(fitted.model.intercept - b) < 1e-5
    assert np.all(np.abs(np.array(fitted.model.coefficients) - w) <= np.maximum(1e-7, 1e-5 * np.abs(w)))


def test_unknown_bucket_fit_matches_newton_solution(spark, odd_dir):
    spec = CENSUS.with_(handle_unknown="keep")
    fitted = census.fit_census(spark, odd_dir, spec)
    pdf = fitted.rows.toPandas()
    assert pdf[list(spec.categorical)].isna().any().any(), "the odd tables should carry null categories"
    cols = []
    for _, column, category in fitted.model.slots():
        if category is None:
            cols.append(pdf[column].astype(float).to_numpy())
        else:
            cols.append((pdf[column] == category).fillna(False).astype(float).to_numpy())
    y = (pdf[spec.label] == spec.positive).astype(float).to_numpy()
    b, w = newton_solve(np.column_stack(cols), y, spec.reg_param)
    assert abs(fitted.model.intercept - b) < 1e-6
    assert np.all(np.abs(np.array(fitted.model.coefficients) - w) <= np.maximum(1e-7, 1e-5 * np.abs(w)))


def test_unknown_bucket_expression_scoring_equals_pipeline_transform(spark):
    from pyspark.ml.functions import vector_to_array

    spec = CENSUS.with_(handle_unknown="keep")
    model = mdl.fit(_synthetic(spark), spec)
    # Invented requests: unseen and null categories next to known ones.
    req = _rows(
        spark,
        [
            (1, 1, 40, 100000, 40, "Male", "Contractor", "Masters", None),
            (2, 1, 40, 100000, 40, None, None, "Masters", None),
            (3, 1, 55, 250000, 60, "Female", "Gov", "Primary", None),
            (4, 1, 30, 90000, 20, "Female", "Private", "HS-grad", None),
        ],
    ).withColumn("_y", F.lit(0.0))
    expr = {r["record_id"]: r["probability"] for r in mdl.score(model, req).collect()}
    piped = model.pipeline.transform(req).select("record_id", vector_to_array("probability")[1].alias("p"))
    for r in piped.collect():
        assert abs(expr[r["record_id"]] - r["p"]) < 1e-12


def test_training_vectors_equal_the_encoding_stages(spark):
    from pyspark.sql import functions as F

    from incomelens.operators import model as mdl
    from incomelens.spec import CENSUS

    # Invented people for the test.
    rows = [
        (20 + i, 1000 * i + 1, 30 + i % 9, ("Male", "Female")[i % 2], ("Private", "Gov", "Self-emp")[i % 3], ("11th", "Assoc")[i % 5 > 1], (">50K", "<=50K")[i % 7 > 2])
        for i in range(40)
    ]
    df = spark.createDataFrame(
        rows, "age int, fnlwgt int, hours_per_week int, sex string, workclass string, education string, label string"
    )
    for spec in (CENSUS, CENSUS.with_(handle_unknown="keep")):
        fitted = mdl.fit(df, spec)
        vectors = mdl._vectors(df, spec, fitted.dictionaries, fitted.feature_names)
        staged = fitted.pipeline.transform(df)
        assert [r[0].toArray().tolist() for r in vectors.select("features").collect()] == [
            r[0].toArray().tolist() for r in staged.select("features").collect()
        ]
    with pytest.raises(Exception, match="not in the dictionaries"):
        mdl.fit(df.withColumn("sex", F.lit("Other")), CENSUS, fitted.dictionaries)
