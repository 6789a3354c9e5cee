"""Rows of the evaluation and diagnosis jobs, against plain pandas computations over the scored training rows."""

from __future__ import annotations

import numpy as np
import pytest

from incomelens.functions.time import utc_date
from incomelens.plans import census, experiments, records
from incomelens.sources.tables import AREAS, CENSUS_RECORDS, read_table

from .test_analyses import auc, close, fitted, log_loss, people


def rows_by(df, *keys) -> dict:
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def test_feature_effects(spark, small_dir, fitted):
    rows = rows_by(census.feature_effects(spark, small_dir), "feature")
    table = fitted.rows.toPandas()
    assert len(rows) == len(fitted.model.feature_names)
    for (name, column, category), weight in zip(fitted.model.slots(), fitted.model.coefficients):
        row, value = rows[name,], table[column] if category is None else (table[column] == category).astype(float)
        assert close(row["coefficient"], weight) and close(row["odds_ratio"], np.exp(weight))
        assert close(row["standardized_coefficient"], weight * value.std(), 1e-6)
        assert row["direction"] == ("raises" if weight > 0 else "lowers")


def test_segment_score_profile(spark, small_dir, people):
    keys = ["sex", "workclass", "education"]
    rows = rows_by(census.segment_score_profile(spark, small_dir), *keys)
    groups = dict(list(people.groupby(keys)))
    assert rows.keys() == groups.keys()
    for key, own in groups.items():
        row = rows[key]
        assert (row["n"], row["n_predicted_positive"]) == (len(own), (own["probability"] > 0.5).sum())
        assert close(row["mean_probability"], own["probability"].mean()) and close(row["observed_positive_rate"], own["y"].mean())


def test_gain_over_chance(spark, small_dir, people):
    row = census.gain_over_chance(spark, small_dir).first()
    accuracy, majority = ((people["probability"] > 0.5) == (people["y"] == 1)).mean(), max(people["y"].mean(), 1 - people["y"].mean())
    assert close(row["auc_gain"], auc(people["y"], people["probability"]) - 0.5, 1e-6)
    assert close(row["accuracy"], accuracy) and close(row["accuracy_gain"], accuracy - majority)


def test_preview_rows(spark, small_dir):
    table = read_table(spark, small_dir, CENSUS_RECORDS).toPandas().sort_values(["record_id", "loaded_at"]).head(10)
    rows = sorted(records.preview_rows(spark, small_dir).collect(), key=lambda r: r["rank"])
    assert [r["rank"] for r in rows] == list(range(1, 11))
    assert [(r["record_id"], r["loaded_at"]) for r in rows] == list(zip(table["record_id"], table["loaded_at"].dt.to_pydatetime()))


def test_feature_standardization_stats(spark, small_dir, fitted):
    rows, table = rows_by(census.feature_standardization_stats(spark, small_dir), "feature"), fitted.rows.toPandas()
    for name, column, category in fitted.model.slots():
        value = (table[column] if category is None else (table[column] == category)).astype(float)
        want = {"mean": value.mean(), "stddev": value.std(), "min": value.min(), "max": value.max()}
        assert all(close(rows[name,][k], v) for k, v in want.items())


def test_log_loss_and_calibration(spark, small_dir, people):
    rows = rows_by(census.log_loss_evaluation(spark, small_dir), "label")
    for label, own in [*people.groupby("label"), (None, people)]:
        assert rows[label,]["n"] == len(own) and close(rows[label,]["mean_loss"], log_loss(own["y"], own["probability"]), 1e-6)
    rows = rows_by(census.calibration_by_band(spark, small_dir), "band")
    bands = dict(list(people.groupby((people["probability"] * 10).astype(int).clip(upper=9))))
    assert {band for band, in rows} == set(bands)
    assert all(close(rows[band,]["observed_rate"], own["y"].mean()) for band, own in bands.items())


def test_area_score_profile(spark, small_dir, people):
    rows, names = rows_by(census.area_score_profile(spark, small_dir), "area_id"), read_table(spark, small_dir, AREAS).toPandas()
    names = names.set_index("area_id")["area_name"].to_dict()
    for area, own in people.groupby("area_id"):
        row = rows[area,]
        assert (row["n"], row["area_name"]) == (len(own), names.get(area))
        assert close(row["gap"], own["probability"].mean() - own["y"].mean(), 1e-6)


def test_daily_report_and_monthly_drift(spark, small_dir, people):
    scored = census.score_unlabeled(spark, small_dir)
    requests = census.request_rows(spark, small_dir).select("request_id", "channel", utc_date("requested_at").alias("day"))
    table = requests.join(scored, "request_id").toPandas()
    table["chosen"] = table["predicted_label"] == ">50K"
    rows = rows_by(census.daily_scoring_report(spark, small_dir), "request_date", "channel")
    days = dict(list(table.groupby(["day", "channel"])))
    assert rows.keys() == days.keys()
    for key, own in days.items():
        row = rows[key]
        assert (row["n_requests"], row["n_scored"], row["n_predicted_positive"]) == (len(own), own["probability"].count(), own["chosen"].sum())
    rows = rows_by(census.score_drift_by_month(spark, small_dir), "month")
    usual = (people["probability"] > 0.5).mean()
    months = table[table["status"] == "scored"].groupby(table["day"].map(lambda day: f"{day:%Y-%m}"))
    assert all(close(rows[month,]["drift"], own["chosen"].mean() - usual) for month, own in months)


@pytest.mark.parametrize("groups", [10, 3])
def test_lift_table_sorts_only_at_the_borders(spark, people, groups):
    from incomelens.operators.evaluation import lift_table
    from incomelens.spec import CENSUS

    # A third of the rows share one score, so a border lies among them.
    people = people[["record_id", "probability", "label", "y"]].copy()
    people.loc[people.index % 3 == 0, "probability"] = 0.4
    ranked = people.sort_values(["probability", "record_id"], ascending=[False, True]).reset_index(drop=True)
    rows = rows_by(lift_table(spark.createDataFrame(people), CENSUS, "record_id", groups), "decile")
    parts = dict(list(ranked.groupby(ranked.index * groups // len(ranked) + 1)))
    assert len(rows) == groups
    for group, own in parts.items():
        assert (rows[group,]["n"], rows[group,]["n_positive"]) == (len(own), own["y"].sum())
        assert close(rows[group,]["lift"], own["y"].mean() / people["y"].mean())
    assert rows[groups,]["cumulative_capture"] == 1


def test_holdout_and_cross_validation_agree(spark, small_dir):
    held_out = experiments.holdout_evaluation(spark, small_dir).first()
    folds = rows_by(experiments.cross_validated_auc(spark, small_dir), "fold")
    assert (folds[0,]["n_train"], folds[0,]["n_test"]) == (held_out["n_train"], held_out["n_test"])
    assert close(folds[0,]["auc"], held_out["auc"]) and close(folds[0,]["accuracy"], held_out["accuracy"])
    assert close(folds[None,]["auc"], np.mean([folds[k,]["auc"] for k in range(5)]))
    penalties = rows_by(experiments.regularization_sweep(spark, small_dir), "reg_param")
    assert close(penalties[0.01,]["auc"], held_out["auc"]) and close(penalties[0.01,]["log_loss"], held_out["log_loss"])
    norms = [penalties[p,]["l2_norm"] for p in experiments.REG_PARAMS]
    assert norms == sorted(norms, reverse=True)


def test_province_holdout_evaluation(spark, small_dir):
    found = rows_by(experiments.province_holdout_evaluation(spark, small_dir), "province")
    rows = experiments.training_rows(spark, small_dir)
    model = experiments.fit_on(rows.where("record_id % 5 != 0"), experiments.CENSUS).model
    scored = experiments._scored_holdout(model, rows.where("record_id % 5 = 0")).toPandas()
    provinces = {row.area_id: row.province for row in read_table(spark, small_dir, AREAS).collect()}
    groups = {}
    for row in scored.itertuples():
        groups.setdefault((provinces.get(row.area_id),), []).append(row)
    assert found.keys() == groups.keys()
    for key, own in groups.items():
        y = [float(row.label == ">50K") for row in own]
        assert found[key]["n_test"] == len(own)
        assert close(found[key]["auc"], auc(y, [row.probability for row in own]))
        assert close(found[key]["accuracy"], np.mean([row.label == row.predicted_label for row in own]))


def test_retrain_after_corrections(spark, small_dir, fitted, people):
    found = rows_by(experiments.retrain_after_corrections(spark, small_dir), "version")
    original, corrected = found["original",], found["corrected",]
    assert original["n_rows"] == corrected["n_rows"] == len(people)
    assert original["n_positive"] == people["y"].sum() and close(original["intercept"], fitted.model.intercept, 1e-5)
    assert close(original["auc"], auc(people["y"], people["probability"]), 1e-5)
    labels = {row.record_id: row.label for row in records.apply_label_corrections(spark, small_dir).collect()}
    new = [labels[i] for i in people["record_id"]]
    assert corrected["n_positive"] == new.count(">50K")
    changed = sum(one != other for one, other in zip(new, people["label"]))
    assert original["n_relabeled"] == corrected["n_relabeled"] == changed > 0
