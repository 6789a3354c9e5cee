"""Model experiments: unknown-category bucket, held-out and cross-validated quality, penalty sweep,
weighted fit, further features, growing training data, and a refit with corrected labels.

Splits are fixed by a function of the record key (``record_id % 5``), so every run, partitioning
and scale gives the same folds. Fits that share their rows are made in the same passes over them; the
loops here run over the fixed, small list of folds or penalties, never over data.
"""

from __future__ import annotations

import functools
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incomelens.operators import evaluation as ev
from incomelens.operators import model as mdl
from incomelens.operators.joint_fits import fit_jointly, is_positive
from incomelens.operators.versions import winning_corrections
from incomelens.sources.locations import checkpoint
from incomelens.plans.census import (
    CONTEXT_COLUMNS,
    age_band,
    clean_current_records,
    complete_rows,
    fit_on,
    request_rows,
    slot_statistics,
    training_rows,
)
from incomelens.plans.records import clean_updates
from incomelens.sources.tables import AREAS, read_table
from incomelens.spec import CENSUS, ModelSpec

FOLDS = 5


def _fold(key: str = CENSUS.key) -> F.Column:
    return F.pmod(F.col(key), F.lit(FOLDS)).cast("int")


def fit_with_unknown_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Fit with one indicator per known category and all zeros for null or unseen ones; score requests.

    Training keeps rows with a null categorical value (numbers and label must be present).
    """
    spec = CENSUS.with_(handle_unknown="keep")
    fitted = fit_on(training_rows(spark, folder, spec), spec)
    scored = mdl.score(fitted.model, request_rows(spark, folder))
    return scored.select("request_id", "probability", "predicted_label", "status")


def _scored_holdout(model: mdl.FittedModel, test: DataFrame) -> DataFrame:
    spec = model.spec
    scored = mdl.score(model, test, [spec.key, *CONTEXT_COLUMNS, *spec.predictors, spec.label])
    return scored.where(F.col("status") == "scored")


def _quality(scored: DataFrame, spec: ModelSpec) -> dict:
    """n, auc, accuracy, log_loss and confusion counts of a scored table, as Python values."""
    auc = ev.exact_auc(scored, spec).first()["auc"]
    loss = ev.log_loss(F.col("probability"), ev.positive_flag(spec).cast("double"))
    row = ev.confusion_counts(scored, spec).first().asDict()
    row["log_loss"] = scored.agg(F.avg(loss).alias("l")).first()["l"]
    row["auc"] = auc
    row["accuracy"] = (row["tn"] + row["tp"]) / row["n"] if row["n"] else None
    return row


def holdout_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Fit on records with record_id % 5 != 0, evaluate on the others (unseen categories dropped)."""
    rows = training_rows(spark, folder)
    train, test = rows.where(_fold() != 0), rows.where(_fold() == 0)
    fitted = fit_on(train, CENSUS)
    q = _quality(_scored_holdout(fitted.model, test), CENSUS)
    n_train = train.count()
    out = [(n_train, q["n"], q["auc"], q["accuracy"], q["log_loss"], q["tn"], q["fp"], q["fn"], q["tp"])]
    schema = (
        "n_train bigint, n_test bigint, auc double, accuracy double, log_loss double, "
        "tn bigint, fp bigint, fn bigint, tp bigint"
    )
    return spark.createDataFrame(out, schema)


def _quality_of(models: dict[int, mdl.FittedModel], tests: dict[int, DataFrame]) -> dict[int, dict]:
    """n, auc, accuracy and log_loss of each model on those of its test rows that it can score."""
    scored = [
        mdl.score(model, tests[k], [CENSUS.label]).where(F.col("status") == "scored").withColumn("of", F.lit(k))
        for k, model in models.items()
    ]
    found = {r["of"]: r.asDict() for r in ev.quality_by(functools.reduce(DataFrame.union, scored), CENSUS, "of").collect()}
    return {k: found.get(k, {"n": 0, "auc": None, "accuracy": None, "log_loss": None}) for k in models}


def _fold_models(rows: DataFrame) -> dict[int, mdl.FittedModel]:
    """For each fold, the model of all other folds."""
    targets = [is_positive(CENSUS, among=_fold() != k) for k in range(FOLDS)]
    return dict(enumerate(fit_jointly(rows, [CENSUS] * FOLDS, targets)))


def cross_validated_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Five folds fixed by record_id % 5; one row per fold and a row of unweighted means."""
    rows = training_rows(spark, folder)
    quality = _quality_of(_fold_models(rows), {k: rows.where(_fold() == k) for k in range(FOLDS)})
    sizes = {r["fold"]: r["count"] for r in rows.groupBy(_fold().alias("fold")).count().collect()}
    n = sum(sizes.values())
    out = [(k, n - sizes.get(k, 0), q["n"], q["auc"], q["accuracy"]) for k, q in quality.items()]
    aucs = [r[3] for r in out if r[3] is not None]
    accs = [r[4] for r in out if r[4] is not None]
    out.append((None, None, None, sum(aucs) / len(aucs) if aucs else None, sum(accs) / len(accs) if accs else None))
    return spark.createDataFrame(out, "fold int, n_train bigint, n_test bigint, auc double, accuracy double")


REG_PARAMS = [0.0, 0.001, 0.01, 0.1, 1.0]


def regularization_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out AUC, accuracy, log loss and standardized-weight norm for each penalty strength."""
    rows = training_rows(spark, folder)
    train, test = rows.where(_fold() != 0), rows.where(_fold() == 0)
    specs = [CENSUS.with_(reg_param=reg) for reg in REG_PARAMS]
    models = dict(enumerate(fit_jointly(train, specs, [is_positive(CENSUS)] * len(specs))))
    quality = _quality_of(models, dict.fromkeys(models, test))
    stds = [r["stddev"] for r in slot_statistics(models[0], train).orderBy("position").collect()]  # all have its slots
    out = []
    for k, reg in enumerate(REG_PARAMS):
        q = quality[k]
        norm = math.sqrt(sum((w * (s or 0.0)) ** 2 for w, s in zip(models[k].coefficients, stds)))
        out.append((reg, q["auc"], q["accuracy"], q["log_loss"], norm))
    return spark.createDataFrame(out, "reg_param double, auc double, accuracy double, log_loss double, l2_norm double")


def weighted_fit_by_fnlwgt(spark: SparkSession, folder: str) -> DataFrame:
    """Fit with fnlwgt as the record weight (not a predictor); weights and the weighted accuracy."""
    spec = CENSUS.with_(numeric=("age", "hours_per_week"), weight="fnlwgt")
    rows = training_rows(spark, folder)
    fitted = fit_on(rows, spec)
    scored = mdl.score(fitted.model, rows, [spec.key, "fnlwgt", *spec.predictors, spec.label])
    correct = (F.col("predicted_label") == F.col("label")).cast("double")
    weighted = scored.agg((F.sum(correct * F.col("fnlwgt")) / F.sum("fnlwgt")).alias("w")).first()["w"]
    coefs = [("(intercept)", fitted.model.intercept)] + list(zip(fitted.model.feature_names, fitted.model.coefficients))
    return spark.createDataFrame(
        [(n, float(w), weighted) for n, w in coefs], "feature string, coefficient double, weighted_accuracy double"
    )


def _with_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """T with corrected labels, and the labels before in ``_original``."""
    original = complete_rows(clean_current_records(spark, folder), CENSUS)
    winners = winning_corrections(clean_updates(spark, folder), CENSUS.key, CENSUS.label, "updated_at", "update_id")
    return checkpoint(
        original.withColumnRenamed(CENSUS.label, "_original")
        .join(winners.select(CENSUS.key, "corrected_label"), CENSUS.key, "left")
        .withColumn(CENSUS.label, F.coalesce("corrected_label", "_original"))
        .drop("corrected_label")
    )


def _models_before_and_after(rows: DataFrame) -> dict[str, mdl.FittedModel]:
    """The models of the original and of the corrected labels."""
    targets = [is_positive(CENSUS, "_original"), is_positive(CENSUS)]
    return dict(zip(("original", "corrected"), fit_jointly(rows, [CENSUS] * 2, targets)))


def retrain_after_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Fit on T and on T with corrected labels; training metrics of both fits side by side."""
    rows = _with_corrections(spark, folder)
    n_relabeled = rows.where(F.col("_original") != F.col(CENSUS.label)).count()
    out = []
    for version, model in _models_before_and_after(rows).items():
        own = rows.withColumn(CENSUS.label, F.col("_original")) if version == "original" else rows
        q = _quality(_scored_holdout(model, own), CENSUS)
        out.append((version, q["n"], q["fn"] + q["tp"], q["auc"], q["accuracy"], model.intercept, n_relabeled))
    schema = (
        "version string, n_rows bigint, n_positive bigint, auc double, accuracy double, "
        "intercept double, n_relabeled bigint"
    )
    return spark.createDataFrame(out, schema)


def decision_changes_after_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Each request's probability and class under the model and under one fitted on corrected labels.

    A request that a model can't score has nulls there; ``changed`` tells whether the two classes differ.
    """
    scores = request_rows(spark, folder)
    for version, model in _models_before_and_after(_with_corrections(spark, folder)).items():
        scores = mdl.score(model, scores)
        scores = scores.withColumnsRenamed(
            {"probability": f"{version}_probability", "predicted_label": f"{version}_label"}
        ).drop("margin", "prediction", "status")
    return scores.select(
        "request_id",
        "original_probability",
        "corrected_probability",
        "original_label",
        "corrected_label",
        (~F.col("original_label").eqNullSafe(F.col("corrected_label"))).alias("changed"),
    )


FEATURE_SETS = {
    "base": (),
    "age_band": ("age_band",),
    "location": ("province", "urban"),
    "all": ("age_band", "province", "urban"),
}


def feature_set_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out quality of the model with age bands, with the person's location, with both and with neither.

    All four are fitted on the same records with a known area and tested on the same others: those whose
    categories, in any of the added columns too, occur in the training rows.
    """
    areas = F.broadcast(read_table(spark, folder, AREAS).select("area_id", "province", F.col("urban").cast("string")))
    rows = complete_rows(clean_current_records(spark, folder), CENSUS)
    rows = checkpoint(rows.join(areas, "area_id").withColumn("age_band", age_band()))
    train, test = rows.where(_fold() != 0), rows.where(_fold() == 0)
    models = {
        name: mdl.fit(train, CENSUS.with_(categorical=CENSUS.categorical + added)) for name, added in FEATURE_SETS.items()
    }
    test = test.where(mdl.scorable(models["all"]))
    scored = [mdl.score(m, test, [CENSUS.label]).withColumn("feature_set", F.lit(name)) for name, m in models.items()]
    quality = ev.quality_by(functools.reduce(DataFrame.union, scored), CENSUS, "feature_set")
    n_train = train.count()
    sizes = [(name, len(model.feature_names), n_train) for name, model in models.items()]
    sizes = spark.createDataFrame(sizes, "feature_set string, n_features int, n_train long")
    return sizes.join(quality, "feature_set", "left").select(
        *sizes.columns, F.coalesce("n", F.lit(0)).alias("n_test"), "auc", "accuracy", "log_loss"
    )


PARTS = (1, 2, 4, 8, 16, 32, 64)  # of 64


def learning_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Quality on known and unseen people of models fitted on growing parts of the training rows.

    Every fit has the features of all training rows and the same test rows. A part without both classes has no
    metrics.
    """
    rows = training_rows(spark, folder)
    train, test = rows.where(_fold() != 0), rows.where(_fold() == 0)
    dictionaries, _ = mdl.learn_dictionaries(train, CENSUS)
    members = {part: F.pmod(F.col(CENSUS.key), F.lit(5 * PARTS[-1])) < 5 * part for part in PARTS}
    positive = is_positive(CENSUS)
    counts = train.agg(*[F.count_if(own & y) for own in members.values() for y in (~positive, positive)]).first()
    classes = dict(zip(PARTS, zip(counts[::2], counts[1::2])))
    sizes = [(part, sum(own)) for part, own in classes.items()]
    fitted = [part for part, own in classes.items() if all(own)]
    targets = [is_positive(CENSUS, among=members[part]) for part in fitted]
    models = fit_jointly(train, [CENSUS] * len(fitted), targets, dictionaries) if fitted else []
    scored = []
    for part, model in zip(fitted, models):
        for side, people in (("train", train.where(members[part])), ("test", test)):
            found = mdl.score(model, people, [CENSUS.label]).where(F.col("status") == "scored")
            scored.append(found.withColumn("of", F.lit(f"{side} {part}")))
    n_test = test.where(mdl.scorable(mdl.FittedModel(CENSUS, dictionaries, (), (), 0.0, None))).count()
    result = spark.createDataFrame(sizes, "part int, n_train long").withColumn("n_test", F.lit(n_test).cast("long"))
    if not scored:
        names = ("train_auc", "test_auc", "train_log_loss", "test_log_loss")
        return result.select("*", *[F.lit(None).cast("double").alias(c) for c in names])
    quality = ev.quality_by(functools.reduce(DataFrame.union, scored), CENSUS, "of")
    for side in ("train", "test"):
        own = quality.select(
            F.col("of").alias(f"{side}_of"), F.col("auc").alias(f"{side}_auc"), F.col("log_loss").alias(f"{side}_log_loss")
        )
        result = result.join(own, F.concat(F.lit(f"{side} "), "part") == F.col(f"{side}_of"), "left")
    return result.select("part", "n_train", "n_test", "train_auc", "test_auc", "train_log_loss", "test_log_loss")


def province_holdout_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out quality per province: fit on records with record_id % 5 != 0, evaluate the rest.

    One row per province of the test records (null for an unknown area): n_test, n_positive,
    exact AUC (null when a class is missing) and accuracy. Finds regions where the model
    generalizes badly. The 480-row area table is broadcast.
    """
    rows = training_rows(spark, folder)
    train, test = rows.where(_fold() != 0), rows.where(_fold() == 0)
    fitted = fit_on(train, CENSUS)
    scored = _scored_holdout(fitted.model, test)
    areas = F.broadcast(read_table(spark, folder, AREAS).select("area_id", "province"))
    with_province = scored.join(areas, "area_id", "left")
    auc = ev.exact_auc_by(with_province, CENSUS, ["province"])
    counts = with_province.groupBy("province").agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg((F.col("predicted_label") == F.col("label")).cast("double")).alias("accuracy"),
    )
    same = counts["province"].eqNullSafe(auc["province"])
    return counts.join(auc, same, "left").select(
        counts["province"], "n_test", "n_positive", "auc", "accuracy"
    )


def coefficient_stability_by_fold(spark: SparkSession, folder: str) -> DataFrame:
    """Spread of each feature's weight across the five folds' fits (training part of each fold).

    One row per feature slot that any fold's model has (a fold can drop a different rarest
    category): n_folds, mean, sample standard deviation, min and max of the raw-scale weight, and
    sign_agreement, the share of folds whose weight has the sign of the mean. Stable effects have
    small spread and full agreement.
    """
    rows = training_rows(spark, folder)
    weights = []
    for k in range(FOLDS):
        fitted = fit_on(rows.where(_fold() != k), CENSUS)
        weights += [(k, "(intercept)", fitted.model.intercept)]
        weights += [(k, n, w) for n, w in zip(fitted.model.feature_names, fitted.model.coefficients)]
    df = spark.createDataFrame(weights, "fold int, feature string, coefficient double")
    mean = F.avg("coefficient").over(Window.partitionBy("feature"))
    agrees = (F.signum(F.col("coefficient")) == F.signum(mean)).cast("double")
    return (
        df.withColumn("_agrees", agrees)
        .groupBy("feature")
        .agg(
            F.count(F.lit(1)).alias("n_folds"),
            F.avg("coefficient").alias("mean"),
            F.stddev_samp("coefficient").alias("stddev"),
            F.min("coefficient").alias("min"),
            F.max("coefficient").alias("max"),
            F.avg("_agrees").alias("sign_agreement"),
        )
    )
