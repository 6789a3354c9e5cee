"""The model on other tables: a people table derived from orders, whose fit is known, and a
document-quality table where the positive class is the majority."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from incomelens.operators import evaluation as ev
from incomelens.operators import model as mdl
from incomelens.spec import CENSUS, ModelSpec

# People derived from the orders table with a noisy linear income rule, so there is something to
# learn; the rows are synthetic.
PEOPLE_SQL = """
SELECT id, age, sex, workclass, fnlwgt, education, hours_per_week,
       CASE WHEN age + hours_per_week + noise
                 + CASE education WHEN 'Masters' THEN 30 WHEN 'Bachelors' THEN 20
                                  WHEN 'Some-college' THEN 10 WHEN 'HS-grad' THEN 5 ELSE 0 END
                 + CASE workclass WHEN 'Gov' THEN 10 ELSE 0 END > 155
            THEN '>50K' ELSE '<=50K' END AS label
FROM (
  SELECT o_orderkey AS id,
         CAST(18 + o_custkey % 48 AS INT) AS age,
         CASE WHEN o_orderkey % 2 = 0 THEN 'Male' ELSE 'Female' END AS sex,
         CASE o_orderstatus WHEN 'F' THEN 'Private' WHEN 'O' THEN 'Gov' ELSE 'Self-emp' END AS workclass,
         CAST(FLOOR(o_totalprice) AS INT) AS fnlwgt,
         CASE SUBSTR(o_orderpriority, 1, 1) WHEN '1' THEN 'Masters' WHEN '2' THEN 'Bachelors'
              WHEN '3' THEN 'Some-college' WHEN '4' THEN 'HS-grad' ELSE '11th' END AS education,
         CAST(20 + DAYOFYEAR(o_orderdate) % 41 AS INT) AS hours_per_week,
         CAST(ROUND(o_totalprice * 100) AS BIGINT) % 100 AS noise
  FROM orders
) AS base
"""


def test_people_fit_reproduces_known_counts(spark, small_dir):
    spark.read.parquet(os.path.join(small_dir, "orders.parquet")).createOrReplaceTempView("orders")
    people = spark.sql(PEOPLE_SQL)
    spec = CENSUS.with_(key="id")
    model = mdl.fit(people, spec)
    scored = mdl.score(model, people, ["id", "label"])
    counts = ev.confusion_counts(scored, spec).first()
    assert (counts["tn"], counts["fp"], counts["fn"], counts["tp"]) == (738, 172, 307, 283)
    assert ev.exact_auc(scored, spec).first()["auc"] == pytest.approx(0.748992, abs=1e-6)
    assert model.intercept == pytest.approx(-3.6500, abs=1e-4)
    assert len(model.feature_names) == 10
    dropped = {c: model.dictionaries[c][-1] for c in spec.categorical}
    assert dropped == {"sex": "Male", "workclass": "Self-emp", "education": "Masters"}


def test_positive_majority_documents_decode_by_name(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(small_dir, "labels.parquet"))
    rows = docs.join(labels, "doc_id").select(
        "doc_id", "n_chars", "lang", "source", F.col("quality").cast("string").alias("quality")
    ).dropna()
    counts = {r["quality"]: r["count"] for r in rows.groupBy("quality").count().collect()}
    assert counts["1"] > counts["0"]
    spec = ModelSpec(
        numeric=("n_chars",), categorical=("lang", "source"), label="quality", positive="1", negative="0", key="doc_id"
    )
    model = mdl.fit(rows, spec)
    scored = mdl.score(model, rows, ["doc_id", "quality"])
    wrong = scored.where(
        ((F.col("probability") > 0.5) & (F.col("predicted_label") != "1"))
        | ((F.col("probability") <= 0.5) & (F.col("predicted_label") != "0"))
    )
    assert wrong.count() == 0
    share = scored.agg(F.avg((F.col("predicted_label") == "1").cast("double"))).first()[0]
    assert share > 0.5
