"""Jobs cross-checked against a second computation: Spark ML's assembled vectors against the
indicator expressions, and report queries against pandas over the collected scores."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from incomelens.operators import model as mdl
from incomelens.plans import census
from incomelens.spec import CENSUS


def test_assembled_vectors_equal_indicator_expressions(spark, small_dir):
    fitted = census.fit_census(spark, small_dir)
    vectors = {
        r[CENSUS.key]: r["features"]
        for r in mdl.assembled_vectors(fitted.model, fitted.rows, [CENSUS.key]).collect()
    }
    slots = mdl.feature_columns(fitted.model)
    exprs = fitted.rows.select(CENSUS.key, F.array(*[v for _, v in slots]).alias("x")).collect()
    assert len(exprs) == len(vectors)
    for r in exprs:
        assert list(vectors[r[CENSUS.key]]) == list(r["x"])
    long = mdl.one_hot_long(fitted.model, fitted.rows, CENSUS.key)
    per_record = long.groupBy(CENSUS.key).agg(F.sum("value").alias("ones"), F.count(F.lit(1)).alias("slots"))
    n_indicator = sum(1 for _, _, c in fitted.model.slots() if c is not None)
    assert per_record.where(F.col("slots") != n_indicator).count() == 0
    assert per_record.where(F.col("ones") > 3).count() == 0


def test_top_uncertain_requests_against_pandas(spark, small_dir):
    got = census.top_uncertain_requests(spark, small_dir).toPandas().sort_values("rank")
    scored = census.score_unlabeled(spark, small_dir).where(F.col("status") == "scored").toPandas()
    scored["d"] = (scored["probability"] - 0.5).abs()
    want = scored.sort_values(["d", "request_id"]).head(100)
    assert list(got["rank"]) == list(range(1, len(want) + 1))
    assert list(got["request_id"]) == list(want["request_id"])


def test_band_profile_against_pandas(spark, small_dir):
    fitted = census.fit_census(spark, small_dir)
    pdf = fitted.scored().toPandas()
    bins = [16, 25, 35, 45, 55, 65, 101]
    names = ["16-24", "25-34", "35-44", "45-54", "55-64", "65-100"]
    pdf["band"] = pd.cut(pdf["age"], bins=bins, labels=names, right=False).astype(str)
    want = pdf.groupby("band").agg(
        n=("age", "size"),
        mean_probability=("probability", "mean"),
        observed=("label", lambda s: float(np.mean(s == ">50K"))),
    )
    got = census.band_score_profile(spark, small_dir).toPandas().set_index("band")
    for band, row in want.iterrows():
        assert got.loc[band, "n"] == row["n"]
        assert abs(got.loc[band, "mean_probability"] - row["mean_probability"]) < 1e-6
        assert abs(got.loc[band, "observed_positive_rate"] - row["observed"]) < 1e-12
