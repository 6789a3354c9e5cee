"""Fit several models in the same passes over their rows.

Models of different folds, parts, penalties or labels share most of their rows. Newton's method needs only sums
over the rows, few times: the loss, its gradient and its curvature. Each pass adds them up for all models at once,
within the tasks first, so the number of passes does not depend on the number of models.

The models are those of ``model.fit``: the same features, the same penalty on standardized weights, an intercept
without penalty, and weight 0 for a feature that is constant.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incomelens.operators.model import FittedModel, TrainingError, feature_names, learn_dictionaries
from incomelens.spec import ModelSpec

_CLOSE = 1e-12  # the expected gain of a step after which the next one would change nothing


def is_positive(spec: ModelSpec, label: str | None = None, among: Column | None = None) -> Column:
    """A target for ``fit_jointly``: the class in ``label`` as true or false; null for rows not ``among`` the model's."""
    positive = F.col(label or spec.label) == spec.positive
    return positive if among is None else F.when(among, positive)


def fit_jointly(
    rows: DataFrame, specs: list[ModelSpec], targets: list[Column], dictionaries: dict[str, tuple[str, ...]] | None = None
) -> list[FittedModel]:
    """One model for each spec and target, fitted on the complete training rows where the target is not null.

    The specs differ in nothing but the penalty. Each model has the dictionaries of its own rows unless
    ``dictionaries`` are given. Raises ``TrainingError`` if the rows of a model lack a class.
    """
    spec = specs[0]
    values = dictionaries or learn_dictionaries(rows, spec)[0]
    scales = rows.agg(*[f(F.col(c).cast("double")) for f in (F.avg, F.stddev_pop) for c in spec.numeric]).first()
    centers, widths = np.array([[x or 0.0 for x in scales]]).reshape(2, -1)
    widths[widths == 0] = 1.0
    columns = [(F.col(c).cast("double") - float(m)) / float(s) for c, m, s in zip(spec.numeric, centers, widths)]
    encoded = [_ordinal(c, values[c]) for c in spec.categorical]
    sizes = [len(values[c]) for c in spec.categorical]
    names = ["", *spec.numeric, *[f"{c}={v}" for c in spec.categorical for v in values[c]]]

    searches = [_Search(own.reg_param, own.max_iter, len(names)) for own in specs]
    while active := [i for i, search in enumerate(searches) if not search.done]:
        flags = [F.coalesce(targets[i].cast("tinyint"), F.lit(-1).cast("tinyint")) for i in active]
        table = rows.select(*[c.alias(f"_{i}") for i, c in enumerate([*columns, *encoded, *flags])])
        found = _sums(table, len(columns), sizes, np.array([searches[i].tried for i in active]))
        for i, sums in zip(active, found):
            search = searches[i]
            if search.slots is None:
                search.start(sums, specs[i], values, names, own_dictionaries=dictionaries is None)
            search.advance(sums)

    models = []
    for own, search in zip(specs, searches):
        slots = feature_names(own, search.dictionaries)
        weights = dict(zip(names, search.tried))
        weights |= {c: weights[c] / s for c, s in zip(spec.numeric, widths)}
        intercept = weights[""] - sum(weights[c] * m for c, m in zip(spec.numeric, centers))
        coefficients = tuple(float(weights[name]) for name in slots)
        models.append(FittedModel(own, search.dictionaries, slots, coefficients, float(intercept), None))
    return models


def _ordinal(column: str, values: tuple[str, ...]) -> Column:
    """The place of a category in its dictionary. Any other value stops the job."""
    unknown = F.raise_error(F.lit(f"a training row has a category of {column} that is not in the dictionary")).cast("int")
    none = F.when(F.lit(False), -1)
    return functools.reduce(lambda found, at: found.when(F.col(column) == at[1], at[0]), enumerate(values), none).otherwise(unknown)


def _sums(table: DataFrame, n_numeric: int, sizes: list[int], weights: np.ndarray) -> list[np.ndarray]:
    """For each model a matrix: the curvature at its ``weights``, then the gradient, then a row that starts with the loss.

    ``table`` has the numeric features, the ordinals of categories and each model's target, -1 for no row of it.
    """
    n_models, width = weights.shape
    one_hot = [np.eye(size) for size in sizes]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_models, width + 2, width))
        for batch in batches:
            data = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            numbers, rest = data[:n_numeric], data[n_numeric:]
            codes = [hot[place] for hot, place in zip(one_hot, rest)]
            x = np.column_stack([np.ones(batch.num_rows), *numbers, *codes])
            for own, w, y in zip(sums, weights, rest[len(sizes) :]):
                mine = y >= 0
                at, y = (x, y) if mine.all() else (x[mine], y[mine])
                margin = at @ w
                small = np.exp(-np.abs(margin))
                p = np.where(margin >= 0, 1.0, small) / (1.0 + small)
                own[:width] += (at * (small / (1.0 + small) ** 2)[:, None]).T @ at
                own[width] += (p - y) @ at
                own[width + 1, 0] += np.sum(np.log1p(small) + np.maximum(margin, 0.0) - y * margin)
        places = np.arange(sums.size, dtype=np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(sums.ravel())], ["place", "value"])

    totals = np.zeros((n_models, width + 2, width))
    parts = table.mapInArrow(add_up, "place int, value double")
    for place, value in parts.groupBy("place").agg(F.sum("value")).collect():
        totals.flat[place] = value
    return list(totals)


class _Search:
    """Newton's method for one model. ``tried`` are the weights that the next pass evaluates, or the result."""

    def __init__(self, penalty: float, passes: int, width: int):
        self.penalty, self.passes = penalty, passes
        self.tried, self.best, self.step = np.zeros(width), np.zeros(width), np.zeros(width)
        self.loss = np.inf
        self.slots, self.done = None, False

    def start(
        self, sums: np.ndarray, spec: ModelSpec, values: dict[str, tuple[str, ...]], names: list[str], own_dictionaries: bool
    ) -> None:
        """Dictionaries, features and their deviations: with all weights 0, the curvature is a quarter of their products."""
        products = 4.0 * sums[:-2]
        self.n = n = products[0, 0]
        positive = n / 2 - sums[-2, 0]
        missing = [c for c, size in zip(spec.classes, (n - positive, positive)) if size < 0.5]
        if missing:
            raise TrainingError(f"training rows lack class(es) {missing}; both {list(spec.classes)} are required")
        if not np.isfinite(products).all():
            raise TrainingError("a training row has a null or non-finite predictor")
        self.dictionaries = values
        if own_dictionaries:
            counts = {name: round(count) for name, count in zip(names, products[0])}
            self.dictionaries = {
                c: tuple(sorted((v for v in values[c] if counts[f"{c}={v}"]), key=lambda v: (-counts[f"{c}={v}"], v)))
                for c in spec.categorical
            }
        squares = np.diag(products) / n
        variance = squares - (products[0] / n) ** 2
        varies = variance > 1e-12 * squares
        self.deviations = np.sqrt(np.where(varies, variance, 0.0) * n / (n - 1))
        used = set(feature_names(spec, self.dictionaries))
        self.slots = np.array([0, *[i for i, name in enumerate(names) if name in used and varies[i]]])

    def advance(self, sums: np.ndarray) -> None:
        """Take the next step, or half of the last one if it went too far."""
        self.passes -= 1
        pull = self.penalty * self.deviations**2
        loss = sums[-1, 0] / self.n + pull @ self.tried**2 / 2
        if loss > self.loss + 1e-12 * abs(self.loss):
            self.step = self.step / 2
        else:
            self.best, self.loss = self.tried, loss
            gradient = (sums[-2] / self.n + pull * self.tried)[self.slots]
            curvature = (sums[:-2] / self.n + np.diag(pull))[np.ix_(self.slots, self.slots)]
            scale = np.append(1.0, self.deviations[self.slots[1:]])
            step = -np.linalg.lstsq(curvature / np.outer(scale, scale), gradient / scale, rcond=None)[0] / scale
            self.step = np.zeros(len(self.tried))
            self.step[self.slots] = step
            self.done = -gradient @ step < _CLOSE
        self.tried = self.best + self.step
        self.done = self.done or self.passes <= 0
