"""Training and applying the penalized logistic regression.

Training is a Spark ML ``Pipeline``: a multi-column ``StringIndexerModel`` built from the learned
dictionaries, a ``OneHotEncoder`` that drops the last (rarest) category, a ``VectorAssembler`` and
a ``LogisticRegression`` with an L2 penalty on standardized weights (L-BFGS over distributed
gradient aggregation). An ``IndexToString`` stage carries the class names, so the saved model
knows its own label order.

Scoring does not go through the vector UDFs: a fitted linear model is a closed-form column
expression, ``b + sum_j w_j x_j``, with indicators as equality tests. The scoring plan is a plain
projection that stays inside whole-stage code generation, adds no shuffle, and scores any number
of rows with the model shipped inside the plan. ``pipeline.transform`` gives the same
probabilities and is used in the tests as the second opinion.
"""

from __future__ import annotations

import functools
import operator
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import IndexToString, OneHotEncoder, OneHotEncoderModel, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incomelens.operators import features
from incomelens.spec import ModelSpec

_Y = "_y"


class TrainingError(ValueError):
    """The training rows cannot define a binary model: a class is missing."""


@dataclass(frozen=True)
class FittedModel:
    """A fitted income model: dictionaries, feature slots, weights and the Spark ML pipeline."""

    spec: ModelSpec
    dictionaries: dict[str, tuple[str, ...]]
    feature_names: tuple[str, ...]
    coefficients: tuple[float, ...]
    intercept: float
    pipeline: PipelineModel | None

    def slots(self) -> list[tuple[str, str, str | None]]:
        """(feature name, source column, category or None) for every slot, in vector order."""
        out = []
        for name in self.feature_names:
            if "=" in name:
                column, category = name.split("=", 1)
                out.append((name, column, category))
            else:
                out.append((name, name, None))
        return out

    @property
    def classes(self) -> tuple[str, str]:
        return self.spec.classes

    def save(self, path: str) -> None:
        """Save in Spark ML's format (dictionaries, encoder sizes, weights, class names)."""
        self.pipeline.write().overwrite().save(path)


def _encoded_categories(spec: ModelSpec, dictionary: tuple[str, ...]) -> tuple[str, ...]:
    return dictionary if spec.handle_unknown == "keep" else dictionary[:-1]


def feature_names(spec: ModelSpec, dicts: dict[str, tuple[str, ...]]) -> tuple[str, ...]:
    """The feature slots in vector order: numbers, then one indicator per encoded category."""
    names = list(spec.numeric)
    for c in spec.categorical:
        names += [f"{c}={v}" for v in _encoded_categories(spec, dicts[c])]
    return tuple(names)


def _stages(spec: ModelSpec, dicts: dict[str, tuple[str, ...]]):
    cats = list(spec.categorical)
    invalid = "keep" if spec.handle_unknown == "keep" else "error"
    indexers = [
        StringIndexerModel.from_labels(list(dicts[c]), inputCol=c, outputCol=f"{c}_index", handleInvalid=invalid)
        for c in cats
    ]
    encoded = [c for c in cats if _encoded_categories(spec, dicts[c])]  # a column with one value has no indicator
    # With an unknown bucket the indexer already appends the bucket as its last category, so the
    # encoder's dropped last slot is exactly that bucket: k indicators, all zero for null or unseen.
    encoder = OneHotEncoder(
        inputCols=[f"{c}_index" for c in encoded],
        outputCols=[f"{c}_vec" for c in encoded],
        dropLast=True,
        handleInvalid="error",
    )
    assembler = VectorAssembler(
        inputCols=list(spec.numeric) + [f"{c}_vec" for c in encoded], outputCol="features", handleInvalid="error"
    )
    lr = LogisticRegression(
        featuresCol="features",
        labelCol=_Y,
        maxIter=spec.max_iter,
        regParam=spec.reg_param,
        elasticNetParam=0.0,
        tol=spec.tol,
        standardization=True,
        fitIntercept=True,
        family="binomial",
        threshold=spec.threshold,
    )
    if spec.weight:
        lr.setWeightCol(spec.weight)
    decoder = IndexToString(inputCol="prediction", outputCol="predicted_label", labels=list(spec.classes))
    return [*indexers, encoder, assembler, lr, decoder]


def learn_dictionaries(training: DataFrame, spec: ModelSpec) -> tuple[dict[str, tuple[str, ...]], dict[str, int]]:
    """Category dictionaries and class counts, from one aggregate over the training rows."""
    columns = list(spec.categorical) + [spec.label]
    rows = features.value_counts(training, columns).collect()
    dicts = features.dictionaries(rows, list(spec.categorical))
    classes = {r["category"]: int(r["n"]) for r in rows if r["column_name"] == spec.label}
    return dicts, classes


def fit(training: DataFrame, spec: ModelSpec, dictionaries: dict[str, tuple[str, ...]] | None = None) -> FittedModel:
    """Fit the model on complete training rows (no nulls in predictors, label or weight).

    ``dictionaries`` come from the training rows unless they are given, as for a part of a larger table.

    Raises ``TrainingError`` unless both classes are present. A categorical column with a single
    value gets no indicator; scoring still accepts that value only.
    """
    dicts, classes = learn_dictionaries(training, spec)
    dicts = dictionaries or dicts
    missing = [c for c in spec.classes if classes.get(c, 0) == 0]
    if missing:
        raise TrainingError(f"training rows lack class(es) {missing}; both {list(spec.classes)} are required")
    *encoders, regression, decoder = _stages(spec, dicts)
    names = feature_names(spec, dicts)
    encoding = Pipeline(stages=encoders).fit(training)  # their dictionaries are given: this reads no rows
    lr_model: LogisticRegressionModel = regression.fit(_vectors(training, spec, dicts, names))
    pipeline = PipelineModel(stages=[*encoding.stages, lr_model, decoder])
    _check_slots(names, lr_model)
    return FittedModel(
        spec=spec,
        dictionaries=dicts,
        feature_names=names,
        coefficients=tuple(float(v) for v in lr_model.coefficients.toArray()),
        intercept=float(lr_model.intercept),
        pipeline=pipeline,
    )


def _vectors(training: DataFrame, spec: ModelSpec, dicts: dict[str, tuple[str, ...]], names: tuple[str, ...]) -> DataFrame:
    """Feature vectors and classes of the training rows, equal to what the pipeline's encoding stages give.

    One column expression makes them: the fit passes over the rows more than once, and each encoding stage would
    take every row apart again. A row that the dictionaries can't encode stops the job.
    """
    slots = FittedModel(spec, dicts, names, (0.0,) * len(names), 0.0, None)
    values = F.array(*[value for _, value in feature_columns(slots)])
    unknown = F.raise_error(F.lit("a training row has a null predictor or a category that is not in the dictionaries"))
    return training.select(
        (F.col(spec.label) == spec.positive).cast("double").alias(_Y),
        array_to_vector(F.when(scorable(slots), values).otherwise(unknown)).alias("features"),
        *([spec.weight] if spec.weight else []),
    )


def _check_slots(names: tuple[str, ...], lr_model: LogisticRegressionModel) -> None:
    """The weights must line up one to one with the named feature slots."""
    if lr_model.numFeatures != len(names):
        raise TrainingError(f"model has {lr_model.numFeatures} weights for {len(names)} named slots")


def load(path: str, spec: ModelSpec) -> FittedModel:
    """Load a model saved by ``FittedModel.save``; the class names come from the saved model."""
    pipeline = PipelineModel.load(path)
    *indexers, encoder, assembler, lr_model, decoder = pipeline.stages
    assert all(isinstance(i, StringIndexerModel) for i in indexers) and isinstance(encoder, OneHotEncoderModel)
    assert isinstance(assembler, VectorAssembler) and isinstance(lr_model, LogisticRegressionModel)
    cats = tuple(i.getInputCol() for i in indexers)
    numeric = tuple(c for c in assembler.getInputCols() if not c.endswith("_vec"))
    negative, positive = decoder.getLabels()
    saved_spec = spec.with_(
        numeric=numeric,
        categorical=cats,
        positive=positive,
        negative=negative,
        reg_param=lr_model.getRegParam(),
        max_iter=lr_model.getMaxIter(),
        tol=lr_model.getTol(),
        threshold=lr_model.getThreshold(),
        handle_unknown="keep" if indexers[0].getHandleInvalid() == "keep" else "error",
    )
    dicts = {i.getInputCol(): tuple(i.labels) for i in indexers}
    names = feature_names(saved_spec, dicts)
    _check_slots(names, lr_model)
    return FittedModel(
        spec=saved_spec,
        dictionaries=dicts,
        feature_names=names,
        coefficients=tuple(float(v) for v in lr_model.coefficients.toArray()),
        intercept=float(lr_model.intercept),
        pipeline=pipeline,
    )


def unfitted(training: DataFrame, spec: ModelSpec) -> FittedModel:
    """The feature slots of a model of ``training``, with zero weights: for jobs that need no fit."""
    dicts, _ = learn_dictionaries(training, spec)
    names = feature_names(spec, dicts)
    return FittedModel(spec, dicts, names, (0.0,) * len(names), 0.0, None)


def feature_columns(model: FittedModel) -> list[tuple[str, Column]]:
    """(slot name, value expression) for every feature slot; indicators are 1.0 or 0.0."""
    out = []
    for name, column, category in model.slots():
        if category is None:
            out.append((name, F.col(column).cast("double")))
        else:
            out.append((name, F.when(F.col(column) == category, 1.0).otherwise(0.0)))
    return out


def scorable(model: FittedModel) -> Column:
    """True when the model can score the row: numbers present, categories in its dictionaries.

    A model fitted with an unknown bucket accepts any categorical value, null included.
    """
    checks = [F.col(c).isNotNull() for c in model.spec.numeric]
    if model.spec.handle_unknown != "keep":
        for c in model.spec.categorical:
            checks.append(F.coalesce(F.col(c).isin(list(model.dictionaries[c])), F.lit(False)))
    return functools.reduce(operator.and_, checks, F.lit(True))


def margin(model: FittedModel) -> Column:
    """m = b + w.x as a column expression (null when a numeric predictor is null)."""
    terms = [F.lit(model.intercept)]
    for (name, value), w in zip(feature_columns(model), model.coefficients):
        if w != 0.0:
            terms.append(value * F.lit(w))
    return functools.reduce(operator.add, terms)


def effects(model: FittedModel, means: dict[str, float]) -> dict[str, Column]:
    """For each predictor, how far a row's value moves the margin from where the slots' ``means`` put it.

    A categorical predictor's effect covers all its indicators, so its dropped category has one, too.
    """
    terms: dict[str, list[Column]] = {c: [F.lit(0.0)] for c in model.spec.predictors}
    for (name, value), (_, column, _), w in zip(feature_columns(model), model.slots(), model.coefficients):
        terms[column].append((value - means[name]) * w)
    return {column: functools.reduce(operator.add, own) for column, own in terms.items()}


def probability(m: Column) -> Column:
    """The logistic function 1 / (1 + e^-m)."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-m))


def decode(model: FittedModel, prediction: Column) -> Column:
    """Class name for a class index, from the model's own label order; null stays null."""
    negative, positive = model.classes
    return F.when(prediction == 1.0, F.lit(positive)).when(prediction == 0.0, F.lit(negative))


def score(model: FittedModel, df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Add margin, probability, prediction, predicted_label and status to each row.

    Rows the model cannot score get status 'unscorable' and nulls in the four score columns.
    The output keeps the ``keep`` columns of ``df`` (default: all of them), then the scores.
    """
    ok = scorable(model)
    kept = list(df.columns) if keep is None else list(keep)
    scored = df.select(*kept, F.when(ok, margin(model)).alias("margin"), ok.alias("_ok"))
    p = probability(F.col("margin"))
    prediction = F.when(F.col("probability") > model.spec.threshold, 1.0).when(F.col("probability").isNotNull(), 0.0)
    return (
        scored.withColumn("probability", p)
        .withColumn("prediction", prediction)
        .withColumn("predicted_label", decode(model, F.col("prediction")))
        .withColumn("status", F.when(F.col("_ok"), F.lit("scored")).otherwise(F.lit("unscorable")))
        .drop("_ok")
    )


def one_hot_long(model: FittedModel, df: DataFrame, key: str) -> DataFrame:
    """(key, feature, value) for every row and every indicator slot of the model."""
    slots = [(n, v) for (n, v), (_, _, cat) in zip(feature_columns(model), model.slots()) if cat is not None]
    cells = F.array(*[F.struct(F.lit(n).alias("feature"), v.alias("value")) for n, v in slots])
    return df.select(key, F.explode(cells).alias("cell")).select(key, "cell.feature", "cell.value")


def assembled_vectors(model: FittedModel, df: DataFrame, keep: list[str]) -> DataFrame:
    """The model's input vectors, slot by slot, as arrays of doubles."""
    return df.select(*keep, F.array(*[value for _, value in feature_columns(model)]).alias("features"))
