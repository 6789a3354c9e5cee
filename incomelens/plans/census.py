"""The census income model: training rows, fitting, scoring and evaluation jobs.

Each public function takes a SparkSession and the folder holding the input tables and returns a
DataFrame. The training rows are the current version of every labeled record, cleaned, with all
six predictors and the label present. They are checkpointed once per job, because the fit makes
several passes (dictionaries, feature statistics, L-BFGS iterations) and evaluation several more.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from incomelens.functions.cleaning import canonical_column
from incomelens.functions.time import utc_date
from incomelens.operators import evaluation as ev
from incomelens.operators import model as mdl
from incomelens.operators.audits import unseen_categories
from incomelens.operators.features import category_dictionary, label_dictionary
from incomelens.operators.profile import first_rows
from incomelens.operators.sampling import bernoulli_by_key
from incomelens.operators.versions import latest_versions, normalize_values
from incomelens.plans.records import distinct_requests
from incomelens.sources.locations import checkpoint
from incomelens.sources.tables import AREAS, CENSUS_RECORDS, SCORING_REQUESTS, read_table
from incomelens.spec import CENSUS, ModelSpec

VERSION_TIME = "loaded_at"
CONTEXT_COLUMNS = ("area_id",)


def clean_current(
    records: DataFrame, spec: ModelSpec = CENSUS, context: tuple[str, ...] = CONTEXT_COLUMNS
) -> DataFrame:
    """Latest version per record with predictors and label cleaned; incomplete rows kept."""
    columns = [spec.key, *context, *spec.predictors, spec.label]
    return normalize_values(latest_versions(records, spec.key, VERSION_TIME, with_counts=False, keep=columns))


def clean_current_records(spark: SparkSession, folder: str, spec: ModelSpec = CENSUS) -> DataFrame:
    """Current version of every labeled record in ``folder``, cleaned; incomplete rows kept."""
    return clean_current(read_table(spark, folder, CENSUS_RECORDS), spec)


def complete_rows(df: DataFrame, spec: ModelSpec, optional: tuple[str, ...] = ()) -> DataFrame:
    """Rows whose predictors and label are all present (``optional`` columns may be null)."""
    required = [c for c in (*spec.predictors, spec.label) if c not in optional]
    if spec.weight:
        required.append(spec.weight)
    return df.dropna(subset=required)


def training_rows_of(records: DataFrame, spec: ModelSpec = CENSUS) -> DataFrame:
    """The training rows T of a labeled-records table, checkpointed: current, cleaned, complete."""
    optional = spec.categorical if spec.handle_unknown == "keep" else ()
    return checkpoint(complete_rows(clean_current(records, spec), spec, optional))


def training_rows(spark: SparkSession, folder: str, spec: ModelSpec = CENSUS) -> DataFrame:
    """The training rows T of the labeled records in ``folder`` (see ``training_rows_of``)."""
    return training_rows_of(read_table(spark, folder, CENSUS_RECORDS), spec)


@dataclass(frozen=True)
class Fitted:
    """Training rows, the model fitted on them, and the rows scored by it."""

    rows: DataFrame
    model: mdl.FittedModel

    def scored(self) -> DataFrame:
        spec = self.model.spec
        return mdl.score(self.model, self.rows, [spec.key, *CONTEXT_COLUMNS, *spec.predictors, spec.label])


def fit_on(rows: DataFrame, spec: ModelSpec = CENSUS) -> Fitted:
    """Fit the model on ``rows`` and keep both together."""
    return Fitted(rows=rows, model=mdl.fit(rows, spec))


def fit_census(spark: SparkSession, folder: str, spec: ModelSpec = CENSUS) -> Fitted:
    """Build T from the labeled records in ``folder`` and fit the model on it."""
    return fit_on(training_rows(spark, folder, spec), spec)


def distinct_clean_requests(requests: DataFrame, spec: ModelSpec = CENSUS) -> DataFrame:
    """One row per distinct request (deliveries of a request are identical), predictors cleaned.

    ``dropDuplicates`` on the key aggregates map-side, so a request delivered many times is
    combined before the shuffle.
    """
    distinct = requests.dropDuplicates(["request_id"])
    return distinct.select(
        *[canonical_column(c).alias(c) if c in spec.predictors else F.col(c) for c in distinct.columns]
    )


def request_rows(spark: SparkSession, folder: str, spec: ModelSpec = CENSUS) -> DataFrame:
    """The distinct, cleaned scoring requests in ``folder``."""
    return distinct_clean_requests(read_table(spark, folder, SCORING_REQUESTS), spec)


# ---------------------------------------------------------------------------------------------
# Jobs over the fitted model.


def fit_full_model(spark: SparkSession, folder: str) -> DataFrame:
    """One row: training row count, feature slots, intercept and mean log loss on T."""
    fitted = fit_census(spark, folder)
    loss = ev.log_loss(F.col("probability"), ev.positive_flag(CENSUS).cast("double"))
    return fitted.scored().agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(len(fitted.model.feature_names)).cast("int").alias("n_features"),
        F.lit(fitted.model.intercept).alias("intercept"),
        F.avg(loss).alias("log_loss"),
    )


def index_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Dictionary of each categorical predictor over T: category, ordinal, count, encoded."""
    return category_dictionary(training_rows(spark, folder), CENSUS)


def index_label(spark: SparkSession, folder: str) -> DataFrame:
    """Dictionary of the classes over T, with the positive class marked by name."""
    return label_dictionary(training_rows(spark, folder), CENSUS)


def one_hot_encode(spark: SparkSession, folder: str) -> DataFrame:
    """(record_id, feature, value) for every record of T and every indicator slot."""
    rows = training_rows(spark, folder)
    return mdl.one_hot_long(mdl.unfitted(rows, CENSUS), rows, CENSUS.key)


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """(record_id, features, label): the model's input vectors."""
    rows = training_rows(spark, folder)
    return mdl.assembled_vectors(mdl.unfitted(rows, CENSUS), rows, [CENSUS.key, CENSUS.label]).select(
        CENSUS.key, "features", CENSUS.label
    )


def coefficient_rows(spark: SparkSession, model: mdl.FittedModel) -> DataFrame:
    """(position, feature, coefficient): the intercept at position 0, then every slot."""
    rows = [(0, "(intercept)", model.intercept)]
    rows += [(i + 1, n, w) for i, (n, w) in enumerate(zip(model.feature_names, model.coefficients))]
    return spark.createDataFrame(rows, "position int, feature string, coefficient double")


def fit_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients (raw feature scale) and intercept, with the penalty and iteration cap used."""
    fitted = fit_census(spark, folder)
    spec = fitted.model.spec
    return coefficient_rows(spark, fitted.model).select(
        "*", F.lit(float(spec.reg_param)).alias("reg_param"), F.lit(spec.max_iter).cast("int").alias("max_iter")
    )


def slot_statistics(model: mdl.FittedModel, rows: DataFrame) -> DataFrame:
    """(position, feature, mean, stddev, min, max) of every slot, from one aggregate over ``rows``."""
    slots = mdl.feature_columns(model)
    aggs = []
    for i, (_, v) in enumerate(slots):
        aggs += [
            F.avg(v).alias(f"m{i}"),
            F.stddev_samp(v).alias(f"s{i}"),
            F.min(v).alias(f"lo{i}"),
            F.max(v).alias(f"hi{i}"),
        ]
    stats = rows.agg(*aggs)
    structs = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(name).alias("feature"),
            F.col(f"m{i}").alias("mean"),
            F.col(f"s{i}").alias("stddev"),
            F.col(f"lo{i}").alias("min"),
            F.col(f"hi{i}").alias("max"),
        )
        for i, (name, _) in enumerate(slots)
    ]
    return stats.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def feature_standardization_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and sample standard deviation of every feature slot over T: the scale of the penalty."""
    rows = training_rows(spark, folder)
    return slot_statistics(mdl.unfitted(rows, CENSUS), rows)


def score_labeled(spark: SparkSession, folder: str) -> DataFrame:
    """T scored by the model: label, margin, probability, prediction, predicted_label."""
    scored = fit_census(spark, folder).scored()
    return scored.select(CENSUS.key, "label", "margin", "probability", "prediction", "predicted_label")


def score_requests(model: mdl.FittedModel, requests: DataFrame) -> DataFrame:
    """Requests scored by the model; unscorable ones keep null scores."""
    return mdl.score(model, requests)


def score_unlabeled(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct request: probability, predicted_label, status."""
    fitted = fit_census(spark, folder)
    scored = score_requests(fitted.model, request_rows(spark, folder))
    return scored.select("request_id", "probability", "predicted_label", "status")


def decode_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Class index and class name per request; an unscorable request keeps both null."""
    fitted = fit_census(spark, folder)
    scored = score_requests(fitted.model, request_rows(spark, folder))
    return scored.select("request_id", "prediction", "predicted_label")


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """(actual, predicted, n) of the model on T; pairs without rows are absent."""
    return ev.confusion_matrix(fit_census(spark, folder).scored())


def prediction_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of T per predicted class index (1.0 is '>50K')."""
    scored = fit_census(spark, folder).scored()
    return scored.groupBy("prediction").agg(F.count(F.lit(1)).alias("n"))


def decoded_prediction_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct requests per predicted class name; unscorable requests form the null group."""
    fitted = fit_census(spark, folder)
    scored = score_requests(fitted.model, request_rows(spark, folder))
    return scored.groupBy("predicted_label").agg(F.count(F.lit(1)).alias("n"))


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact area under ROC of the model on T, ties counting one half."""
    return ev.exact_auc(fit_census(spark, folder).scored(), CENSUS)


def accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Share of T whose predicted class equals the actual class."""
    return ev.accuracy(fit_census(spark, folder).scored())


def confusion_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion cells of the model on T, zeros included, with row, column and grand totals."""
    return ev.confusion_totals(fit_census(spark, folder).scored(), CENSUS)


def class_recall(spark: SparkSession, folder: str) -> DataFrame:
    """Recall of each class on T: sensitivity for '>50K', specificity for '<=50K'."""
    return ev.class_recall(fit_census(spark, folder).scored(), CENSUS)


def class_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Precision of each predicted class on T."""
    return ev.class_precision(fit_census(spark, folder).scored(), CENSUS)


def prediction_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Count and share of each class among scored requests; both classes always present."""
    fitted = fit_census(spark, folder)
    scored = score_requests(fitted.model, request_rows(spark, folder)).where(F.col("status") == "scored")
    neg, pos = CENSUS.classes
    counts = scored.agg(
        F.count_if(F.col("predicted_label") == neg).alias("n_neg"),
        F.count_if(F.col("predicted_label") == pos).alias("n_pos"),
        F.count(F.lit(1)).alias("n_all"),
    )
    rows = counts.select(
        F.explode(
            F.array(
                F.struct(F.lit(neg).alias("predicted_label"), F.col("n_neg").alias("n"), F.col("n_all").alias("t")),
                F.struct(F.lit(pos).alias("predicted_label"), F.col("n_pos").alias("n"), F.col("n_all").alias("t")),
            )
        ).alias("r")
    ).select("r.*")
    return rows.select("predicted_label", "n", F.try_divide(F.col("n").cast("double"), F.col("t")).alias("share"))


def evaluate_income_model(spark: SparkSession, folder: str) -> DataFrame:
    """One row: n_rows, exact AUC, accuracy and the four confusion counts of M on T."""
    scored = fit_census(spark, folder).scored()
    auc = ev.exact_auc(scored, CENSUS).first()["auc"]
    counts = ev.confusion_counts(scored, CENSUS)
    return counts.select(
        F.col("n").alias("n_rows"),
        F.lit(auc).cast("double").alias("auc"),
        F.try_divide((F.col("tn") + F.col("tp")).cast("double"), F.col("n")).alias("accuracy"),
        "tn",
        "fp",
        "fn",
        "tp",
    )


def gain_over_chance(spark: SparkSession, folder: str) -> DataFrame:
    """AUC minus 0.5, and accuracy minus the share of the majority class."""
    scored = fit_census(spark, folder).scored()
    auc = ev.exact_auc(scored, CENSUS).first()["auc"]
    pos = F.col("label") == CENSUS.positive
    summary = scored.agg(
        F.avg((F.col("predicted_label") == F.col("label")).cast("double")).alias("accuracy"),
        (F.greatest(F.count_if(pos), F.count_if(~pos)) / F.count(F.lit(1))).alias("majority_share"),
    )
    return summary.select(
        F.lit(auc).cast("double").alias("auc"),
        "accuracy",
        "majority_share",
        (F.lit(auc).cast("double") - 0.5).alias("auc_gain"),
        (F.col("accuracy") - F.col("majority_share")).alias("accuracy_gain"),
    )


def roc_curve_points(spark: SparkSession, folder: str) -> DataFrame:
    """The ROC curve on T: true and false positive rates of p >= t for every distinct t."""
    return ev.roc_points(fit_census(spark, folder).scored(), CENSUS)


def pr_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Area under the precision-recall curve on T, and the positive rate a random ranking scores."""
    return ev.pr_auc(fit_census(spark, folder).scored(), CENSUS)


def approx_auc_binned(spark: SparkSession, folder: str) -> DataFrame:
    """AUC on T from at most 1000 quantile bins of the scores: cheap at scale, within 0.002."""
    return ev.binned_auc(fit_census(spark, folder).scored(), CENSUS, max_bins=1000)


def log_loss_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Mean log loss on T per actual class and overall (label null)."""
    return ev.log_loss_by_class(fit_census(spark, folder).scored(), CENSUS)


SWEEP_THRESHOLDS = [round(0.05 * i, 2) for i in range(1, 20)]


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts, precision and recall of '>50K' at thresholds 0.05, 0.10, ..., 0.95."""
    return ev.threshold_sweep(fit_census(spark, folder).scored(), CENSUS, SWEEP_THRESHOLDS)


def calibration_by_band(spark: SparkSession, folder: str) -> DataFrame:
    """Mean probability against the observed '>50K' rate in ten probability bands."""
    return ev.calibration_bands(fit_census(spark, folder).scored(), CENSUS, bands=10)


def lift_by_decile(spark: SparkSession, folder: str) -> DataFrame:
    """Lift table: T ranked by probability in ten equal groups, with rates and cumulative capture."""
    return ev.lift_table(fit_census(spark, folder).scored(), CENSUS, CENSUS.key, groups=10)


# ---------------------------------------------------------------------------------------------
# Diagnostics of the fitted model.


def feature_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Per slot: raw weight, standardized weight (times the slot's sample stddev), odds ratio, direction."""
    fitted = fit_census(spark, folder)
    stats = slot_statistics(fitted.model, fitted.rows).select("feature", "stddev")
    weights = coefficient_rows(spark, fitted.model).where(F.col("position") > 0)
    w = F.col("coefficient")
    direction = F.when(w > 1e-9, "raises").when(w < -1e-9, "lowers").otherwise("none")
    return weights.join(stats, "feature").select(
        "feature",
        "coefficient",
        (w * F.col("stddev")).alias("standardized_coefficient"),
        F.exp(w).alias("odds_ratio"),
        direction.alias("direction"),
    )


AGE_BANDS = [(16, 25, "16-24"), (25, 35, "25-34"), (35, 45, "35-44"), (45, 55, "45-54"), (55, 65, "55-64"), (65, 101, "65-100")]


def age_band(column: str = "age") -> Column:
    """The age band label of a row: '16-24', '25-34', ..., '65-100' (half-open ranges)."""
    expr = None
    for low, high, name in AGE_BANDS:
        cond = (F.col(column) >= low) & (F.col(column) < high)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def score_profile(scored: DataFrame, by: list[Column]) -> DataFrame:
    """(by..., n, mean_probability, n_predicted_positive, observed_positive_rate)."""
    return scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("probability").alias("mean_probability"),
        F.count_if(F.col("predicted_label") == CENSUS.positive).alias("n_predicted_positive"),
        F.avg(ev.positive_flag(CENSUS).cast("double")).alias("observed_positive_rate"),
    )


def band_score_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted and observed '>50K' rates of T per age band."""
    scored = fit_census(spark, folder).scored()
    return score_profile(scored, [age_band().alias("band")]).where(F.col("band").isNotNull())


def segment_score_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted and observed '>50K' rates of T per (sex, workclass, education)."""
    scored = fit_census(spark, folder).scored()
    return score_profile(scored, [F.col("sex"), F.col("workclass"), F.col("education")])


def threshold_uncertainty(spark: SparkSession, folder: str, half_width: float = 0.05) -> DataFrame:
    """Rows of T whose probability lies within ``half_width`` of the 0.5 threshold."""
    scored = fit_census(spark, folder).scored()
    near = F.abs(F.col("probability") - 0.5) <= half_width
    return scored.agg(F.count(F.lit(1)).alias("n"), F.count_if(near).alias("n_uncertain")).select(
        "n", "n_uncertain", F.try_divide(F.col("n_uncertain").cast("double"), F.col("n")).alias("share")
    )


def area_score_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per area of T: mean probability against the observed '>50K' rate, and their gap."""
    scored = fit_census(spark, folder).scored()
    per_area = scored.groupBy("area_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("probability").alias("mean_probability"),
        F.avg(ev.positive_flag(CENSUS).cast("double")).alias("observed_positive_rate"),
    )
    areas = F.broadcast(read_table(spark, folder, AREAS).select("area_id", "area_name", "province"))
    return per_area.join(areas, "area_id", "left").select(
        "area_id",
        "area_name",
        "province",
        "n",
        "mean_probability",
        "observed_positive_rate",
        (F.col("mean_probability") - F.col("observed_positive_rate")).alias("gap"),
    )


def top_uncertain_requests(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The k scored requests closest to probability 0.5, ties by request_id."""
    fitted = fit_census(spark, folder)
    scored = score_requests(fitted.model, request_rows(spark, folder)).where(F.col("status") == "scored")
    scored = scored.select("request_id", "probability", "predicted_label", F.abs(F.col("probability") - 0.5).alias("_d"))
    top = first_rows(scored, [F.col("_d").asc(), F.col("request_id").asc()], k)
    return top.select("rank", "request_id", "probability", "predicted_label")


def daily_scoring_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC request date and channel: requests, scored, predicted '>50K', mean probability."""
    fitted = fit_census(spark, folder)
    scored = score_requests(fitted.model, request_rows(spark, folder))
    return scored.groupBy(utc_date(F.col("requested_at")).alias("request_date"), "channel").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(F.col("status") == "scored").alias("n_scored"),
        F.count_if(F.col("predicted_label") == CENSUS.positive).alias("n_predicted_positive"),
        F.avg("probability").alias("mean_probability"),
    )


def unseen_category_report(spark: SparkSession, folder: str) -> DataFrame:
    """Raw request values the training dictionaries cannot map, with distinct request counts."""
    dicts, _ = mdl.learn_dictionaries(training_rows(spark, folder), CENSUS)
    return unseen_categories(distinct_requests(spark, folder), dicts)


def stratified_label_sample(spark: SparkSession, folder: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """A reproducible per-record 10% sample of T; independent per record, so each class keeps its share."""
    rows = training_rows(spark, folder).select(CENSUS.key, CENSUS.label)
    return bernoulli_by_key(rows, fraction, seed, CENSUS.key)


def score_drift_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC month of requested_at: scored requests, their '>50K' share and mean probability,
    against the model's '>50K' share on its own training rows, to notice drift in what arrives."""
    fitted = fit_census(spark, folder)
    baseline = fitted.scored().agg(F.avg((F.col("predicted_label") == CENSUS.positive).cast("double"))).first()[0]
    scored = score_requests(fitted.model, request_rows(spark, folder)).where(F.col("status") == "scored")
    month = F.date_format(utc_date(F.col("requested_at")), "yyyy-MM")
    per_month = scored.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.avg((F.col("predicted_label") == CENSUS.positive).cast("double")).alias("predicted_positive_share"),
        F.avg("probability").alias("mean_probability"),
    )
    return per_month.select(
        "*",
        F.lit(baseline).cast("double").alias("training_positive_share"),
        (F.col("predicted_positive_share") - F.lit(baseline)).alias("drift"),
    )
