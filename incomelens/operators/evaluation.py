"""Evaluation of a scored table: confusion counts, exact and binned AUC, curves and lift.

Input is a scored table with the actual class in ``label`` and the model output in ``probability``
and ``predicted_label`` (see ``model.score``). Count metrics come from one global aggregate with
conditional counts, so recall, precision, accuracy and the confusion table share a single pass.
Curve metrics (exact AUC, ROC points, PR AUC) group rows by distinct score first, which collapses
tied scores map-side, and then use distributed running totals (``ranking.running_totals``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from incomelens.operators.ranking import global_positions, quantile_bucketizer, running_totals
from incomelens.sources.locations import checkpoint
from incomelens.spec import ModelSpec


def positive_flag(spec: ModelSpec, column: str = "label") -> Column:
    """1 when the class column holds the positive class, else 0."""
    return (F.col(column) == spec.positive).cast("long")


def confusion_counts(scored: DataFrame, spec: ModelSpec) -> DataFrame:
    """One row: n, tn, fp, fn, tp, with the positive class of ``spec`` as positive."""
    actual_pos = F.col("label") == spec.positive
    actual_neg = F.col("label") == spec.negative
    pred_pos = F.col("predicted_label") == spec.positive
    pred_neg = F.col("predicted_label") == spec.negative
    return scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(actual_neg & pred_neg).alias("tn"),
        F.count_if(actual_neg & pred_pos).alias("fp"),
        F.count_if(actual_pos & pred_neg).alias("fn"),
        F.count_if(actual_pos & pred_pos).alias("tp"),
    )


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """(actual, predicted, n) for every pair that occurs; empty pairs are absent."""
    return scored.groupBy(F.col("label").alias("actual"), F.col("predicted_label").alias("predicted")).agg(
        F.count(F.lit(1)).alias("n")
    )


def _cells(spec: ModelSpec) -> list[tuple[str | None, str | None, Column]]:
    neg, pos = spec.negative, spec.positive
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    return [
        (neg, neg, tn),
        (neg, pos, fp),
        (pos, neg, fn),
        (pos, pos, tp),
        (neg, None, tn + fp),
        (pos, None, fn + tp),
        (None, neg, tn + fn),
        (None, pos, fp + tp),
        (None, None, tn + fp + fn + tp),
    ]


def _rows(counts: DataFrame, structs: list[Column]) -> DataFrame:
    return counts.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def confusion_totals(scored: DataFrame, spec: ModelSpec) -> DataFrame:
    """The four cells (zeros included), two row totals, two column totals and the grand total."""
    counts = confusion_counts(scored, spec)
    structs = [
        F.struct(F.lit(a).cast("string").alias("actual"), F.lit(p).cast("string").alias("predicted"), n.alias("n"))
        for a, p, n in _cells(spec)
    ]
    return _rows(counts, structs)


def class_recall(scored: DataFrame, spec: ModelSpec) -> DataFrame:
    """(label, n_actual, n_correct, recall) for both classes; recall is null when n_actual is 0."""
    counts = confusion_counts(scored, spec)
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    structs = [
        F.struct(F.lit(spec.negative).alias("label"), (tn + fp).alias("n_actual"), tn.alias("n_correct")),
        F.struct(F.lit(spec.positive).alias("label"), (fn + tp).alias("n_actual"), tp.alias("n_correct")),
    ]
    rows = _rows(counts, structs)
    return rows.withColumn("recall", F.try_divide(F.col("n_correct").cast("double"), F.col("n_actual")))


def class_precision(scored: DataFrame, spec: ModelSpec) -> DataFrame:
    """(label, n_predicted, n_correct, precision) for both classes; null when never predicted."""
    counts = confusion_counts(scored, spec)
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    structs = [
        F.struct(F.lit(spec.negative).alias("label"), (tn + fn).alias("n_predicted"), tn.alias("n_correct")),
        F.struct(F.lit(spec.positive).alias("label"), (fp + tp).alias("n_predicted"), tp.alias("n_correct")),
    ]
    rows = _rows(counts, structs)
    return rows.withColumn("precision", F.try_divide(F.col("n_correct").cast("double"), F.col("n_predicted")))


def accuracy(scored: DataFrame) -> DataFrame:
    """One row: the share of rows whose predicted class equals the actual class."""
    return scored.agg(F.avg((F.col("predicted_label") == F.col("label")).cast("double")).alias("accuracy"))


def score_counts(scored: DataFrame, spec: ModelSpec, score: str = "probability") -> DataFrame:
    """(score, pos, neg, n): rows per distinct score value, tied scores collapsed map-side.

    The result is checkpointed: the curve metrics read it several times (quantiles, bucket totals,
    the final pass), and recomputing it would rescore and reshuffle the whole input each time.
    """
    y = positive_flag(spec)
    counts = scored.groupBy(F.col(score).alias("score")).agg(
        F.sum(y).alias("pos"), F.sum(1 - y).alias("neg"), F.count(F.lit(1)).alias("n")
    )
    return checkpoint(counts)


def exact_auc(scored: DataFrame, spec: ModelSpec, score: str = "probability", buckets: int | None = None) -> DataFrame:
    """One row: the exact area under ROC, ties counting one half; null if a class is absent.

    AUC = sum over distinct scores s of pos(s) * (neg below s + neg(s) / 2), divided by P * N.
    """
    return exact_auc_by(scored, spec, [], score, buckets)


def exact_auc_by(
    scored: DataFrame, spec: ModelSpec, by: list[str], score: str = "probability", buckets: int | None = None
) -> DataFrame:
    """Exact AUC per group of ``by`` (one row when ``by`` is empty), with n_positive, n_negative.

    Rows are first counted per (group, distinct score), which collapses ties map-side; running
    totals per group then give the negatives below each score.
    """
    out = _ranked_counts(scored, spec, by, score, buckets).groupBy(*by).agg(*_auc_columns())
    return out if by else out.select("auc")


def _ranked_counts(scored: DataFrame, spec: ModelSpec, by: list[str], score: str, buckets: int | None) -> DataFrame:
    """(by, score, pos, neg, cum_neg): rows of both classes per distinct score, and negatives up to it."""
    y = positive_flag(spec)
    per_score = checkpoint(
        scored.groupBy(*by, F.col(score).alias("score")).agg(F.sum(y).alias("pos"), F.sum(1 - y).alias("neg"))
    )
    return running_totals(per_score, "score", ["neg"], partition_by=tuple(by), buckets=buckets)


def _auc_columns() -> list[Column]:
    wins = F.sum(F.col("pos") * (F.col("cum_neg") - F.col("neg") * 0.5))
    pairs = F.sum("pos").cast("double") * F.sum("neg").cast("double")
    return [
        F.try_divide(wins, F.when(pairs > 0, pairs)).alias("auc"),
        F.sum("pos").alias("n_positive"),
        F.sum("neg").alias("n_negative"),
    ]


def roc_points(scored: DataFrame, spec: ModelSpec, buckets: int | None = None) -> DataFrame:
    """One row per distinct probability t: threshold, tpr, fpr (of the rule p >= t) and n_at."""
    per_score = score_counts(scored, spec)
    totals = per_score.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).first()
    p_total, n_total = int(totals["P"] or 0), int(totals["N"] or 0)
    cum = running_totals(per_score, "score", ["pos", "neg"], descending=True, buckets=buckets)
    return cum.select(
        F.col("score").alias("threshold"),
        F.try_divide(F.col("cum_pos").cast("double"), F.lit(p_total)).alias("tpr"),
        F.try_divide(F.col("cum_neg").cast("double"), F.lit(n_total)).alias("fpr"),
        F.col("n").alias("n_at"),
    )


def pr_auc(scored: DataFrame, spec: ModelSpec, buckets: int | None = None) -> DataFrame:
    """One row: area under the precision-recall curve (trapezoids along recall) and positive_rate.

    Points are the rules p >= t for each distinct t, descending, preceded by (recall 0, precision
    of the highest threshold). A point's predecessor is the cumulative count before its own
    threshold, so consecutive points need no lag over a global order.
    """
    per_score = score_counts(scored, spec)
    totals = per_score.agg(F.sum("pos").alias("P"), F.sum("n").alias("N")).first()
    p_total, n_total = int(totals["P"] or 0), int(totals["N"] or 0)
    cum = running_totals(per_score, "score", ["pos", "neg"], descending=True, buckets=buckets)
    tp, fp = F.col("cum_pos").cast("double"), F.col("cum_neg").cast("double")
    tp0, fp0 = tp - F.col("pos"), fp - F.col("neg")
    precision = tp / (tp + fp)
    first = (tp0 + fp0) == 0
    precision0 = F.when(first, precision).otherwise(tp0 / F.when(~first, tp0 + fp0))
    recall_step = F.col("pos") / F.lit(float(p_total)) if p_total else F.lit(None).cast("double")
    area = cum.agg(F.sum(recall_step * (precision + precision0) / 2).alias("pr_auc"))
    rate = F.lit(p_total / n_total if n_total else None).cast("double")
    return area.select(F.col("pr_auc"), rate.alias("positive_rate"))


def binned_auc(scored: DataFrame, spec: ModelSpec, max_bins: int = 1000) -> DataFrame:
    """One row: AUC from scores grouped into at most ``max_bins`` quantile bins, and n_bins.

    Two passes over the scored rows and no large shuffle: a percentile sketch gives the bin edges,
    then rows are counted per bin with map-side combine (at most ``max_bins`` groups). Scores in
    one bin count as tied; with equal-count bins about 1/max_bins of the pairs share a bin, which
    bounds the error near 1/(2 max_bins). The final window runs over at most ``max_bins`` rows.
    """
    y = positive_flag(spec)
    bins = quantile_bucketizer(scored, "probability", max_bins, "bin")
    per_bin = bins.transform(scored).groupBy("bin").agg(F.sum(y).alias("pos"), F.sum(1 - y).alias("neg"))
    w = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    below = per_bin.withColumn("neg_below", F.coalesce(F.sum("neg").over(w), F.lit(0)))
    wins = F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") * 0.5))
    pairs = F.sum("pos").cast("double") * F.sum("neg").cast("double")
    return below.agg(
        F.try_divide(wins, F.when(pairs > 0, pairs)).alias("auc"), F.count(F.lit(1)).cast("int").alias("n_bins")
    )


def log_loss(probability: Column, y: Column, eps: float = 1e-15) -> Column:
    """Per-row log loss -(y ln p + (1-y) ln(1-p)), with p clipped to [eps, 1 - eps]."""
    p = F.least(F.greatest(probability, F.lit(eps)), F.lit(1 - eps))
    return -(y * F.log(p) + (1 - y) * F.log(1 - p))


def log_loss_by_class(scored: DataFrame, spec: ModelSpec) -> DataFrame:
    """(label, n, mean_loss) per actual class, plus label null for all rows (a rollup)."""
    loss = log_loss(F.col("probability"), positive_flag(spec).cast("double"))
    return scored.rollup("label").agg(F.count(F.lit(1)).alias("n"), F.avg(loss).alias("mean_loss"))


def quality_by(scored: DataFrame, spec: ModelSpec, by: str) -> DataFrame:
    """(by, n, auc, accuracy, log_loss) for each model or group of rows, from one pass over ``scored``.

    Rows of one class and score count alike in every measure, so all come from the counts per score.
    """
    pos, neg, score = F.col("pos"), F.col("neg"), F.col("score")
    n = F.sum(pos + neg)
    correct = F.sum(F.when(score > spec.threshold, pos).otherwise(neg))
    loss = F.sum(pos * log_loss(score, F.lit(1.0)) + neg * log_loss(score, F.lit(0.0)))
    return (
        _ranked_counts(scored, spec, [by], "probability", None)
        .groupBy(by)
        .agg(*_auc_columns(), n.alias("n"), (correct / n).alias("accuracy"), (loss / n).alias("log_loss"))
        .select(by, "n", "auc", "accuracy", "log_loss")
    )


def threshold_sweep(scored: DataFrame, spec: ModelSpec, thresholds: list[float]) -> DataFrame:
    """Confusion counts, precision and recall at each threshold, all from one aggregate pass."""
    actual = F.col("label") == spec.positive
    p = F.col("probability")
    aggs = []
    for i, t in enumerate(thresholds):
        above = p > t
        aggs += [
            F.count_if(~actual & ~above).alias(f"tn{i}"),
            F.count_if(~actual & above).alias(f"fp{i}"),
            F.count_if(actual & ~above).alias(f"fn{i}"),
            F.count_if(actual & above).alias(f"tp{i}"),
        ]
    counts = scored.agg(*aggs)
    structs = [
        F.struct(
            F.lit(float(t)).alias("threshold"),
            F.col(f"tn{i}").alias("tn"),
            F.col(f"fp{i}").alias("fp"),
            F.col(f"fn{i}").alias("fn"),
            F.col(f"tp{i}").alias("tp"),
        )
        for i, t in enumerate(thresholds)
    ]
    rows = _rows(counts, structs)
    tp = F.col("tp").cast("double")
    return rows.select(
        "*",
        F.try_divide(tp, F.col("tp") + F.col("fp")).alias("precision"),
        F.try_divide(tp, F.col("tp") + F.col("fn")).alias("recall"),
    )


def calibration_bands(scored: DataFrame, spec: ModelSpec, bands: int = 10) -> DataFrame:
    """(band, n, mean_probability, observed_rate) for probability bands floor(bands * p)."""
    band = F.least(F.floor(F.col("probability") * bands), F.lit(bands - 1)).cast("int")
    return scored.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("probability").alias("mean_probability"),
        F.avg(positive_flag(spec).cast("double")).alias("observed_rate"),
    )


_RANK_BUCKETS = 1000  # of scores, at most


def lift_table(scored: DataFrame, spec: ModelSpec, key: str, groups: int = 10) -> DataFrame:
    """Rows ranked by probability (descending, ties by key) cut into equal groups; lift and capture.

    Rows are counted per bucket of scores first. A bucket that lies within one group belongs to it as a whole,
    so only the few buckets that hold a border between groups are sorted, over many tasks.
    """
    buckets = quantile_bucketizer(scored, "probability", _RANK_BUCKETS, "_bucket")
    rows = buckets.transform(scored.select(key, "probability", positive_flag(spec).alias("_pos")))
    counts = rows.groupBy("_bucket").agg(F.count(F.lit(1)).alias("n"), F.sum("_pos").alias("pos")).collect()
    n_total, p_total = sum(r["n"] for r in counts), sum(r["pos"] for r in counts)
    members, positives = [0] * groups, [0] * groups
    mixed: list[float] = []
    shift = F.lit(0)  # from the place among the sorted rows to the rank among all
    before = sorted_before = 0
    for r in sorted(counts, key=lambda r: -r["_bucket"]):
        first, last = (rank * groups // n_total for rank in (before, before + r["n"] - 1))
        if first == last:
            members[first] += r["n"]
            positives[first] += r["pos"]
        else:
            mixed.append(r["_bucket"])
            shift = F.when(F.col("_bucket") == r["_bucket"], before - sorted_before).otherwise(shift)
            sorted_before += r["n"]
        before += r["n"]
    if mixed:
        order = [F.col("probability").desc(), F.col(key).asc()]
        ranked = global_positions(rows.where(F.col("_bucket").isin(mixed)), order, "_place")
        group = F.floor((F.col("_place") + shift - 1) * groups / n_total).cast("int")
        for r in ranked.groupBy(group.alias("g")).agg(F.count(F.lit(1)).alias("n"), F.sum("_pos").alias("pos")).collect():
            members[r["g"]] += r["n"]
            positives[r["g"]] += r["pos"]
    out, captured = [], 0
    for i, (n, pos) in enumerate(zip(members, positives), 1):
        captured += pos
        if n:
            lift = (pos / n) / (p_total / n_total) if p_total else None
            out.append((i, n, pos, pos / n, lift, captured / p_total if p_total else None))
    schema = "decile int, n long, n_positive long, positive_rate double, lift double, cumulative_capture double"
    return scored.sparkSession.createDataFrame(out, schema)
