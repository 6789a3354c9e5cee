"""Analyses of the model, of its inputs and of its use over time, against plain pandas computations."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from incomelens.functions.time import utc_month
from incomelens.operators import model as mdl
from incomelens.operators.drift import distribution_distances
from incomelens.operators.versions import versions_as_of
from incomelens.plans import backtests, census, experiments, explanations, population
from incomelens.sources.tables import AREAS, CENSUS_RECORDS, read_table
from incomelens.spec import CENSUS

PREDICTORS = list(CENSUS.predictors)


@pytest.fixture(scope="module")
def fitted(spark, small_dir):
    return census.fit_census(spark, small_dir)


@pytest.fixture(scope="module")
def people(fitted) -> pd.DataFrame:
    """The training rows with their scores."""
    return fitted.scored().toPandas().assign(y=lambda t: (t["label"] == ">50K").astype(float))


def auc(y, p) -> float | None:
    y, p = np.asarray(y), np.asarray(p)
    if y.min(initial=1) == y.max(initial=0):
        return None
    ranks = pd.Series(p).rank().to_numpy()
    positives = y.sum()
    return (ranks[y == 1].sum() - positives * (positives + 1) / 2) / (positives * (len(y) - positives))


def log_loss(y, p) -> float:
    return float(-(y * np.log(p) + (1 - y) * np.log(1 - p)).mean())


def close(one, other, tolerance: float = 1e-7) -> bool:
    if one is None or other is None:
        return one is other
    return math.isclose(one, other, rel_tol=tolerance, abs_tol=tolerance)


def test_explanations_add_up_to_the_margin(spark, small_dir, people):
    rows = explanations.explain_scored_requests(spark, small_dir).toPandas()
    scored = census.score_unlabeled(spark, small_dir).where("status = 'scored'").toPandas()
    assert sorted(rows["request_id"]) == sorted(scored["request_id"])
    effects = rows[[f"{c}_effect" for c in PREDICTORS]]
    margin = np.log(rows["probability"] / (1 - rows["probability"]))
    assert np.allclose(rows["baseline"] + effects.sum(axis=1), margin, atol=1e-6)
    assert np.allclose(rows["baseline"], people["margin"].mean(), atol=1e-8)  # the margin is linear in the features
    assert (effects.abs().idxmax(axis=1).str.removesuffix("_effect") == rows["main_predictor"]).all()


def test_sex_bias_audit(spark, small_dir, fitted, people):
    rows = explanations.sex_bias_audit(spark, small_dir).toPandas().set_index("sex")
    weights = dict(zip(fitted.model.feature_names, fitted.model.coefficients))
    (name, weight), = [(n.split("=")[1], w) for n, w in weights.items() if n.startswith("sex=")]
    moved = people["margin"] + weight * np.where(people["sex"] == name, -1, 1)
    people = people.assign(q=1 / (1 + np.exp(-moved)))
    for sex, own in people.groupby("sex"):
        chosen, row = own["probability"] > 0.5, rows.loc[sex]
        assert row["n"] == len(own) and close(row["observed_rate"], own["y"].mean()) and close(row["predicted_rate"], chosen.mean())
        assert close(row["true_positive_rate"], chosen[own["y"] == 1].mean())
        assert close(row["false_positive_rate"], chosen[own["y"] == 0].mean())
        assert close(row["mean_effect"], (own["probability"] - own["q"]).mean())
        assert row["n_changed"] == (chosen != (own["q"] > 0.5)).sum()
    assert rows["mean_effect"].prod() < 0


def test_versions_as_of_each_time(spark):
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    at = lambda hour: start + dt.timedelta(hours=hour)
    # Invented records: (key, value, note, hour).
    rows = [(1, "a", "", 0), (1, "b", "", 5), (1, "b", "", 5), (2, "x", "", 1), (2, "y", "n", 3), (2, "y", None, 3), (2, "z", "", 7), (3, "late", "", 30)]
    df = spark.createDataFrame([(k, v, n, at(h)) for k, v, n, h in rows], "key long, value string, note string, at timestamp")
    times = [int(at(hour).timestamp()) * 1_000_000 for hour in (0, 2, 4, 6, 8)]
    found = versions_as_of(df, "key", "at", times, ["key", "value"]).collect()
    seen = {(i, r["key"]): r["value"] for r in found for i in range(r["first"], r["end"])}
    # Before hour 0 nothing is known; between hours 3 and 7, two versions of record 2 contradict each other.
    assert seen == {(1, 1): "a", (2, 1): "a", (3, 1): "b", (4, 1): "b", (1, 2): "x", (4, 2): "z"}


def _backtest(spark, folder: str) -> dict:
    """Each quarter from scratch: cut the table at its start, then take the usual training rows."""
    records = read_table(spark, folder, CENSUS_RECORDS)
    current = census.complete_rows(census.clean_current(records, CENSUS, ("collected_at",)), CENSUS).toPandas()
    current = current.dropna(subset=["collected_at"])
    current["quarter"] = current["collected_at"].dt.to_period("Q")
    found = {}
    for quarter, tests in current.groupby("quarter"):
        known = records.where(F.col("loaded_at") < F.lit(quarter.start_time.to_pydatetime()))
        training = census.training_rows_of(known)
        ids = {r[0] for r in training.select("record_id").collect()}
        name = f"{quarter.year}-Q{quarter.quarter}"
        try:
            model = mdl.fit(training, CENSUS)
        except mdl.TrainingError:
            found[name] = (len(ids), 0, None, None, None)
            continue
        rows = spark.createDataFrame(tests[~tests["record_id"].isin(ids)][[*PREDICTORS, "label"]])
        scored = mdl.score(model, rows).where("status = 'scored'").toPandas()
        y, p = (scored["label"] == ">50K").astype(float), scored["probability"]
        found[name] = (len(ids), len(scored), auc(y, p), float(((p > 0.5) == (y == 1)).mean()), log_loss(y, p))
    return found


def test_backtest_by_quarter(spark, small_dir):
    rows = {r["quarter"]: tuple(r)[1:] for r in backtests.backtest_by_quarter(spark, small_dir).collect()}
    want = _backtest(spark, small_dir)
    assert rows.keys() == want.keys() and len(rows) > 3
    for quarter, row in want.items():
        assert all(close(a, b, 1e-5) for a, b in zip(rows[quarter], row, strict=True)), (quarter, rows[quarter], row)


def _distance(own: pd.Series, reference: pd.Series, numeric: bool) -> float | None:
    own = own.dropna()
    if not len(own):
        return None
    if numeric:
        values = np.union1d(own, reference)
        shares = [np.searchsorted(np.sort(side), values, side="right") / len(side) for side in (own, reference)]
        return float(np.abs(shares[0] - shares[1]).max())
    one, other = own.value_counts(normalize=True), reference.value_counts(normalize=True)
    return float(one.subtract(other, fill_value=0).abs().sum() / 2)


def test_predictor_drift_by_month(spark, small_dir, people):
    rows = {(r["month"], r["predictor"]): tuple(r)[2:] for r in backtests.predictor_drift_by_month(spark, small_dir).collect()}
    requests = census.request_rows(spark, small_dir).withColumn("month", utc_month(F.col("requested_at"))).toPandas()
    want = {
        (month, c): (len(own), int(own[c].isna().sum()), _distance(own[c], people[c], c in CENSUS.numeric))
        for month, own in requests.groupby("month")
        for c in PREDICTORS
    }
    assert rows.keys() == want.keys()
    assert all(rows[k][:2] == v[:2] and close(rows[k][2], v[2], 1e-9) for k, v in want.items())


def test_distances_of_extremes(spark):
    reference = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "x int, c string")
    # Groups: the same, entirely different, and without values.
    rows = [("same", 1, "a"), ("same", 2, "b"), ("same", 3, "a"), ("far", 9, "z"), ("none", None, None), ("low", 0, "b")]
    found = distribution_distances(reference, spark.createDataFrame(rows, "g string, x int, c string"), "g", ["x"], ["c"])
    found = {(r["g"], r["predictor"]): r["distance"] for r in found.collect()}
    want = {"same": (0, 0), "far": (1, 1), "none": (None, None), "low": (1, 2 / 3)}
    assert all(close(found[g, c], d) for g, both in want.items() for c, d in zip("xc", both))


def test_feature_set_comparison(spark, small_dir, people):
    rows = {r["feature_set"]: r for r in experiments.feature_set_comparison(spark, small_dir).collect()}
    areas = read_table(spark, small_dir, AREAS).toPandas()
    known = people.merge(areas, on="area_id")
    bands = known["age"].map(lambda age: next(name for low, high, name in census.AGE_BANDS if low <= age < high))
    known = known.assign(age_band=bands, urban=known["urban"].astype(str))
    train, test = known[known["record_id"] % 5 != 0], known[known["record_id"] % 5 == 0]
    added = {"base": [], "age_band": ["age_band"], "location": ["province", "urban"], "all": ["age_band", "province", "urban"]}
    for c in [*CENSUS.categorical, *added["all"]]:
        test = test[test[c].isin(train[c])]
    assert rows.keys() == added.keys()
    for name, columns in added.items():
        slots = 3 + sum(train[c].nunique() - 1 for c in [*CENSUS.categorical, *columns])
        assert (rows[name]["n_features"], rows[name]["n_train"], rows[name]["n_test"]) == (slots, len(train), len(test))
    if len(test) == experiments.holdout_evaluation(spark, small_dir).first()["n_test"]:
        held_out = experiments.holdout_evaluation(spark, small_dir).first()
        assert close(rows["base"]["auc"], held_out["auc"], 1e-4) or len(known) != len(people)


def test_learning_curve_ends_at_the_holdout_result(spark, small_dir):
    rows = {r["part"]: r for r in experiments.learning_curve(spark, small_dir).collect()}
    whole = experiments.holdout_evaluation(spark, small_dir).first()
    assert list(sorted(rows)) == list(experiments.PARTS)
    assert (rows[64]["n_train"], rows[64]["n_test"]) == (whole["n_train"], whole["n_test"])
    assert close(rows[64]["test_auc"], whole["auc"]) and close(rows[64]["test_log_loss"], whole["log_loss"])
    sizes = [rows[part]["n_train"] for part in experiments.PARTS]
    assert sizes == sorted(sizes) and len({r["n_test"] for r in rows.values()}) == 1


def test_decision_changes_after_corrections(spark, small_dir):
    rows = experiments.decision_changes_after_corrections(spark, small_dir).toPandas()
    scored = census.score_unlabeled(spark, small_dir).toPandas().set_index("request_id")
    own = rows.set_index("request_id")
    assert own.index.is_unique and set(own.index) == set(scored.index)
    assert np.allclose(own["original_probability"], scored["probability"].reindex(own.index), atol=1e-7, equal_nan=True)
    one, other = own["original_label"].fillna("none"), own["corrected_label"].fillna("none")
    assert ((one != other) == own["changed"]).all() and own["changed"].any()


def test_column_associations(spark, small_dir, people):
    rows = {(r["column_a"], r["column_b"]): (r["measure"], r["association"]) for r in population.column_associations(spark, small_dir).collect()}
    table = people.assign(label=people["y"])
    order = [*PREDICTORS, "label"]
    assert set(rows) == {(a, b) for i, a in enumerate(order) for b in order[i + 1 :]}
    for (a, b), (measure, value) in rows.items():
        texts = [c for c in (a, b) if c in CENSUS.categorical]
        if not texts:
            want = table[a].corr(table[b])
        elif len(texts) == 1:
            number = table[a if b == texts[0] else b].astype(float)
            want = math.sqrt(number.groupby(table[texts[0]]).transform("mean").var() / number.var())
        else:
            both = pd.crosstab(table[a], table[b]).to_numpy()
            expected = np.outer(both.sum(1), both.sum(0)) / both.sum()
            want = math.sqrt(((both - expected) ** 2 / expected).sum() / both.sum() / (min(both.shape) - 1))
        assert close(value, want, 1e-8), (a, b, measure, value, want)


def test_population_income_report(spark, odd_dir):
    rows = {(r["dimension"], r["value"]): r for r in population.population_income_report(spark, odd_dir).collect()}
    table = census.clean_current_records(spark, odd_dir).toPandas().dropna(subset=["label", "fnlwgt"])
    table = table.merge(read_table(spark, odd_dir, AREAS).toPandas(), on="area_id", how="left").assign(all="all")
    table["over"] = table["fnlwgt"] * (table["label"] == ">50K")
    want = {
        (c, None if pd.isna(value) else value): own
        for c in ("all", "province", "sex", "workclass", "education")
        for value, own in table.groupby(c, dropna=False)
    }
    assert rows.keys() == want.keys()
    for key, own in want.items():
        row, share = rows[key], own["over"].sum() / own["fnlwgt"].sum()
        assert (row["n"], row["people"], row["people_positive"]) == (len(own), own["fnlwgt"].sum(), own["over"].sum())
        apart = own.groupby("area_id")[["over", "fnlwgt"]].sum().eval("(over - @share * fnlwgt) ** 2")
        n = len(apart)
        margin = 1.96 / own["fnlwgt"].sum() * math.sqrt(n / (n - 1) * apart.sum()) if n > 1 else None
        assert row["n_areas"] == n and close(row["share"], share) and close(row["margin"], margin)
