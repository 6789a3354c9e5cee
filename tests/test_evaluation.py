"""Evaluation metrics against brute-force computations, golden counts and edge cases."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from incomelens.operators import evaluation as ev
from incomelens.operators.ranking import global_positions, running_totals
from incomelens.plans import census
from incomelens.spec import CENSUS

POS, NEG = CENSUS.positive, CENSUS.negative


def scored_frame(spark, probs, labels, preds=None):
    # Invented scores for the test.
    preds = preds if preds is not None else [POS if p > 0.5 else NEG for p in probs]
    rows = [(i, float(p), POS if y else NEG, pr) for i, (p, y, pr) in enumerate(zip(probs, labels, preds))]
    return spark.createDataFrame(rows, "record_id bigint, probability double, label string, predicted_label string")


def brute_auc(probs, labels):
    pos = [p for p, y in zip(probs, labels) if y]
    neg = [p for p, y in zip(probs, labels) if not y]
    wins = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg)
    return wins / (len(pos) * len(neg))


def test_auc_with_ties_counts_half(spark):
    df = scored_frame(spark, [0.9, 0.5, 0.5, 0.1], [1, 1, 0, 0])
    assert ev.exact_auc(df, CENSUS).first()["auc"] == pytest.approx(0.875)


@pytest.mark.parametrize("buckets", [1, 3, 16])
def test_exact_auc_matches_pairwise_count(spark, buckets):
    rng = np.random.default_rng(7)
    probs = np.round(rng.random(600), 2)  # many ties
    labels = (rng.random(600) < probs).astype(int)
    df = scored_frame(spark, probs, labels).repartition(5)
    got = ev.exact_auc(df, CENSUS, buckets=buckets).first()["auc"]
    assert got == pytest.approx(brute_auc(probs, labels), abs=1e-12)


def test_auc_is_null_without_both_classes(spark):
    df = scored_frame(spark, [0.2, 0.7], [1, 1])
    assert ev.exact_auc(df, CENSUS).first()["auc"] is None


def test_golden_confusion_counts_give_published_ratios(spark):
    pairs = [(NEG, NEG)] * 597 + [(NEG, POS)] * 429 + [(POS, NEG)] * 515 + [(POS, POS)] * 459
    df = spark.createDataFrame(
        [(i, 0.5, a, p) for i, (a, p) in enumerate(pairs)],
        "record_id bigint, probability double, label string, predicted_label string",
    )
    assert ev.accuracy(df).first()["accuracy"] == pytest.approx(0.528)
    recall = {r["label"]: r["recall"] for r in ev.class_recall(df, CENSUS).collect()}
    precision = {r["label"]: r["precision"] for r in ev.class_precision(df, CENSUS).collect()}
    assert round(recall[POS], 3) == 0.471 and round(recall[NEG], 3) == 0.582
    assert round(precision[POS], 3) == 0.517 and round(precision[NEG], 3) == 0.537
    totals = {(r["actual"], r["predicted"]): r["n"] for r in ev.confusion_totals(df, CENSUS).collect()}
    assert totals[(None, None)] == 2000 and totals[(NEG, None)] == 1026 and totals[(None, POS)] == 888


def test_zero_denominators_give_null(spark):
    df = scored_frame(spark, [0.1, 0.2, 0.3], [0, 1, 0])
    precision = {r["label"]: r for r in ev.class_precision(df, CENSUS).collect()}
    assert precision[POS]["n_predicted"] == 0 and precision[POS]["precision"] is None
    totals = ev.confusion_totals(df, CENSUS).collect()
    assert len(totals) == 9
    assert {(r["actual"], r["predicted"]): r["n"] for r in totals}[(POS, POS)] == 0


def test_roc_points_and_pr_auc_against_pandas(spark):
    rng = np.random.default_rng(11)
    probs = np.round(rng.random(400), 2)
    labels = (rng.random(400) < probs).astype(int)
    df = scored_frame(spark, probs, labels)
    pts = ev.roc_points(df, CENSUS, buckets=4).toPandas().sort_values("threshold", ascending=False)
    pdf = pd.DataFrame({"p": probs, "y": labels})
    p_total, n_total = labels.sum(), len(labels) - labels.sum()
    for t, tpr, fpr in zip(pts.threshold, pts.tpr, pts.fpr):
        sel = pdf[pdf.p >= t]
        assert tpr == pytest.approx(sel.y.sum() / p_total) and fpr == pytest.approx((1 - sel.y).sum() / n_total)
    assert pts.tpr.iloc[-1] == 1.0 and pts.fpr.iloc[-1] == 1.0
    assert pts.tpr.is_monotonic_increasing and pts.fpr.is_monotonic_increasing
    thresholds = sorted(set(probs), reverse=True)
    recall, precision = [], []
    for t in thresholds:
        sel = pdf[pdf.p >= t]
        recall.append(sel.y.sum() / p_total)
        precision.append(sel.y.sum() / len(sel))
    recall, precision = [0.0] + recall, [precision[0]] + precision
    area = sum((recall[i] - recall[i - 1]) * (precision[i] + precision[i - 1]) / 2 for i in range(1, len(recall)))
    got = ev.pr_auc(df, CENSUS, buckets=3).first()
    assert got["pr_auc"] == pytest.approx(area, abs=1e-12)
    assert got["positive_rate"] == pytest.approx(labels.mean())


def test_binned_auc_is_close_to_exact(spark, small_dir):
    scored = census.fit_census(spark, small_dir).scored()
    exact = ev.exact_auc(scored, CENSUS).first()["auc"]
    binned = ev.binned_auc(scored, CENSUS, max_bins=1000).first()
    assert 1 <= binned["n_bins"] <= 1000
    assert abs(binned["auc"] - exact) <= 0.002


def test_lift_table_against_pandas(spark):
    rng = np.random.default_rng(5)
    probs = np.round(rng.random(523), 1)  # heavy ties, broken by record_id
    labels = (rng.random(523) < probs).astype(int)
    df = scored_frame(spark, probs, labels).repartition(4)
    got = ev.lift_table(df, CENSUS, "record_id", groups=10).toPandas().sort_values("decile")
    pdf = pd.DataFrame({"id": range(len(probs)), "p": probs, "y": labels}).sort_values(["p", "id"], ascending=[False, True])
    pdf["r"] = range(1, len(pdf) + 1)
    pdf["decile"] = (10 * (pdf.r - 1) // len(pdf)) + 1
    want = pdf.groupby("decile").agg(n=("y", "size"), n_positive=("y", "sum")).reset_index()
    assert list(got.n) == list(want.n) and list(got.n_positive) == list(want.n_positive)
    assert got.cumulative_capture.iloc[-1] == pytest.approx(1.0)


def test_threshold_sweep_against_pandas(spark):
    rng = np.random.default_rng(2)
    probs = rng.random(300)
    labels = (rng.random(300) < probs).astype(int)
    df = scored_frame(spark, probs, labels)
    got = {round(r["threshold"], 2): r for r in ev.threshold_sweep(df, CENSUS, [0.25, 0.5, 0.75]).collect()}
    for t in (0.25, 0.5, 0.75):
        pred = probs > t
        assert got[t]["tp"] == int((pred & (labels == 1)).sum())
        assert got[t]["fp"] == int((pred & (labels == 0)).sum())
        assert got[t]["fn"] == int((~pred & (labels == 1)).sum())
        assert got[t]["tn"] == int((~pred & (labels == 0)).sum())


@pytest.mark.parametrize("buckets", [1, 2, 7])
def test_running_totals_match_cumsum(spark, buckets):
    rng = np.random.default_rng(1)
    vals = rng.integers(0, 50, 300)
    df = spark.createDataFrame([(float(v), 1) for v in vals], "x double, one long").repartition(3)
    got = running_totals(df, "x", ["one"], buckets=buckets).toPandas()
    for x, c in zip(got.x, got.cum_one):
        assert c == int((vals <= x).sum())


def test_global_positions_number_rows_in_order(spark):
    rng = np.random.default_rng(4)
    rows = [(int(rng.integers(0, 5)), int(i)) for i in range(1000)]
    df = spark.createDataFrame(rows, "a int, b long").repartition(6)
    got = global_positions(df, [F.col("a").asc(), F.col("b").desc()]).toPandas().sort_values("position")
    assert list(got.position) == list(range(1, 1001))
    want = sorted(rows, key=lambda r: (r[0], -r[1]))
    assert [(int(a), int(b)) for a, b in zip(got.a, got.b)] == want


def test_grouped_auc_matches_pairwise_count_with_a_hot_group(spark):
    rng = np.random.default_rng(9)
    groups = np.where(rng.random(900) < 0.7, "hot", rng.choice(["a", "b", "c"], 900))
    probs = np.round(rng.random(900), 2)
    labels = (rng.random(900) < probs).astype(int)
    rows = [(str(g), float(p), POS if y else NEG) for g, p, y in zip(groups, probs, labels)]
    df = spark.createDataFrame(rows, "g string, probability double, label string").repartition(4)
    got = {r["g"]: r["auc"] for r in ev.exact_auc_by(df, CENSUS, ["g"], buckets=5).collect()}
    for g in set(groups):
        sel = groups == g
        assert got[g] == pytest.approx(brute_auc(probs[sel], labels[sel]), abs=1e-12)
