"""Models fitted together equal those fitted one by one, and take no more passes."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from incomelens.operators import model as mdl
from incomelens.operators.joint_fits import fit_jointly, is_positive
from incomelens.spec import CENSUS


@pytest.fixture(scope="module")
def rows(spark):
    draw = random.Random(5)
    people = []
    for i in range(900):
        age, hours, sex = draw.randint(17, 80), draw.randint(5, 80), draw.choice(["Male", "Male", "Female"])
        education = draw.choice(["HS-grad", "HS-grad", "HS-grad", "Bachelors", "Bachelors", "Masters"])
        rich = draw.random() < 1 / (1 + np.exp(3 - age / 40 - hours / 50 - (education == "Masters")))
        workclass = "Gov" if i == 7 else draw.choice(["Private", "Private", "Self-emp"])
        people.append((i, age, draw.randint(10_000, 900_000), hours, sex, workclass, education, ">50K" if rich else "<=50K"))
    return spark.createDataFrame(people, ["record_id", *CENSUS.predictors, "label"]).cache()


def test_joint_fits_equal_single_fits(rows):
    specs = [CENSUS, CENSUS.with_(reg_param=0.1), CENSUS.with_(reg_param=0.0)]
    # Only record 7 has 'Gov'. Without a penalty, the weights of its column would have no limit.
    parts = [F.col("record_id") % 5 != 1, F.col("record_id") % 3 == 0, F.col("record_id") != 7]
    models = fit_jointly(rows, specs, [is_positive(CENSUS, among=part) for part in parts])
    for spec, part, model in zip(specs, parts, models):
        alone = mdl.fit(rows.where(part), spec)
        assert (model.dictionaries, model.feature_names) == (alone.dictionaries, alone.feature_names)
        assert np.allclose(model.coefficients, alone.coefficients, rtol=1e-4, atol=1e-5)
        assert np.isclose(model.intercept, alone.intercept, atol=1e-4)


def test_constant_feature_gets_no_weight(rows):
    dictionaries, _ = mdl.learn_dictionaries(rows, CENSUS)
    men = is_positive(CENSUS, among=F.col("sex") == "Male")
    (model,) = fit_jointly(rows, [CENSUS], [men], dictionaries)
    assert dict(zip(model.feature_names, model.coefficients))["sex=Male"] == 0


def test_a_model_without_both_classes_is_refused(rows):
    for among in (F.col("label") == ">50K", F.lit(False)):
        with pytest.raises(mdl.TrainingError):
            fit_jointly(rows, [CENSUS], [is_positive(CENSUS, among=among)])
    with pytest.raises(mdl.TrainingError):
        fit_jointly(rows.where("false"), [CENSUS], [is_positive(CENSUS)])


def test_more_models_take_no_more_passes(spark, rows):
    def jobs(n):
        spark.sparkContext.setJobGroup(f"{n} models", "")
        fit_jointly(rows, [CENSUS] * n, [is_positive(CENSUS)] * n)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"{n} models"))

    assert jobs(5) == jobs(1) > 0
