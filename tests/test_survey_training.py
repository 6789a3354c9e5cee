"""The model trained from survey files solves its own penalized problem."""

import numpy as np

from incomelens.operators.versions import normalize_values
from incomelens.plans.survey_training import train_from_survey_files
from incomelens.spec import CENSUS


def test_the_gradient_vanishes_at_the_weights(spark, small_dir, scratch):
    found = {row.feature: row for row in train_from_survey_files(spark, small_dir, scratch).collect()}
    rows = normalize_values(spark.read.parquet(f"{scratch}/census_rows")).toPandas()
    rows = rows.dropna(subset=[*CENSUS.predictors, CENSUS.label])
    slots = [name for name in found if name != "(intercept)"]
    columns = [rows[s] if "=" not in s else rows[s.split("=")[0]] == s.split("=", 1)[1] for s in slots]
    x = np.array(columns, float).T
    y = (rows["label"] == CENSUS.positive).to_numpy(float)
    spread = x.std(0, ddof=1)
    weights = np.array([found[s].coefficient for s in slots])
    error = 1 / (1 + np.exp(-(x @ weights + found["(intercept)"].coefficient))) - y
    slope = error @ x / len(y) + CENSUS.reg_param * weights * spread**2
    assert np.abs(slope / spread).max() < 1e-5 and abs(error.mean()) < 1e-5
    assert np.allclose([found[s].standardized_coefficient for s in slots], weights * spread)
    assert {row.n_rows for row in found.values()} == {len(y)}

    metrics = {row.metric: row.value for row in spark.read.parquet(f"{scratch}/metrics").collect()}
    assert metrics["n"] == len(y) and np.isclose(metrics["accuracy"], ((error < 0.5) & (error > -0.5)).mean())
    pairs = error[y == 1][:, None] + 1 - error[y == 0][None]
    assert np.isclose(metrics["auc"], ((pairs > 1e-12) + 0.5 * (abs(pairs) <= 1e-12)).mean())
    assert spark.read.parquet(f"{scratch}/quarantine").count() > 0
