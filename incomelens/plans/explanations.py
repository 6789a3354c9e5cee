"""Why the model decides as it does: each predictor's part in a score, and what a person's sex changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incomelens.functions.cleaning import CANONICAL_VALUES
from incomelens.operators import evaluation as ev
from incomelens.operators import model as mdl
from incomelens.plans.census import fit_census, request_rows, slot_statistics
from incomelens.spec import CENSUS


def explain_scored_requests(spark: SparkSession, folder: str) -> DataFrame:
    """For each scored request, how far each predictor moved it from the average training record.

    ``baseline`` is the margin at the mean of every feature slot, and adding the effects gives the request's own
    margin. Positive effects speak for '>50K'. ``main_predictor`` has the effect of greatest size. Requests that
    the model can't score have no row.
    """
    fitted = fit_census(spark, folder)
    model = fitted.model
    means = {r["feature"]: r["mean"] for r in slot_statistics(model, fitted.rows).collect()}
    baseline = model.intercept + sum(w * means[name] for name, w in zip(model.feature_names, model.coefficients))
    effects = mdl.effects(model, means)
    scored = mdl.score(model, request_rows(spark, folder)).where(F.col("status") == "scored")
    sizes = [F.struct(F.abs(F.col(f"{c}_effect")).alias("size"), F.lit(c).alias("name")) for c in effects]
    return scored.select(
        "request_id",
        "probability",
        "predicted_label",
        F.lit(baseline).alias("baseline"),
        *[effect.alias(f"{c}_effect") for c, effect in effects.items()],
    ).withColumn("main_predictor", F.array_max(F.array(*sizes))["name"])


def sex_bias_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Error rates of the model per sex, and what it would decide were the person's sex the other one.

    Every training record is scored as it is and with the sex exchanged. ``mean_effect`` is the mean difference
    between the two probabilities, and ``n_changed`` counts records that would get the other class.
    """
    model = (fitted := fit_census(spark, folder)).model
    one, other = CANONICAL_VALUES["sex"]
    exchanged = F.when(F.col("own_sex") == one, other).otherwise(one)
    scored = fitted.scored().withColumn("own_sex", F.col("sex")).withColumn("sex", exchanged)
    scored = scored.withColumn("other_probability", mdl.probability(mdl.margin(model)))
    positive, threshold = F.col("label") == CENSUS.positive, model.spec.threshold
    chosen = F.col("predicted_label") == CENSUS.positive

    def rate(among=None):
        return F.avg((chosen if among is None else F.when(among, chosen)).cast("double"))

    return scored.groupBy(F.col("own_sex").alias("sex")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(ev.positive_flag(CENSUS).cast("double")).alias("observed_rate"),
        rate().alias("predicted_rate"),
        rate(positive).alias("true_positive_rate"),
        rate(~positive).alias("false_positive_rate"),
        F.avg(F.col("probability") - F.col("other_probability")).alias("mean_effect"),
        F.count_if(chosen != (F.col("other_probability") > threshold)).alias("n_changed"),
    )
