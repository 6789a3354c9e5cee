"""The model specification: which columns play which role, and the fit settings.

Every operator takes its column names from a ``ModelSpec`` instead of hard-coding them, so the same
code trains on another table (another label, other predictors) by passing another spec.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class ModelSpec:
    """Roles of the columns and the hyperparameters of the penalized logistic regression.

    ``tol`` is tighter than Spark's default (1e-6) so that the fitted weights sit at the optimum of
    the objective rather than near it; it costs one or two more L-BFGS iterations.
    """

    numeric: tuple[str, ...]
    categorical: tuple[str, ...]
    label: str
    positive: str
    negative: str
    key: str
    reg_param: float = 0.01
    max_iter: int = 100
    tol: float = 1e-10
    threshold: float = 0.5
    weight: str | None = None
    handle_unknown: str = "error"
    table_order: tuple[str, ...] = ()
    extra: dict = field(default_factory=dict, compare=False)

    @property
    def classes(self) -> tuple[str, str]:
        """Class names by class index: 0.0 is the negative class, 1.0 the positive one."""
        return (self.negative, self.positive)

    @property
    def predictors(self) -> tuple[str, ...]:
        return self.numeric + self.categorical

    @property
    def predictors_in_table_order(self) -> tuple[str, ...]:
        """The predictors in the order the source table stores them (or spec order)."""
        return self.table_order or self.predictors

    def with_(self, **changes) -> "ModelSpec":
        return replace(self, **changes)


# The census income model: three numeric predictors, three categorical ones, '>50K' is positive.
CENSUS = ModelSpec(
    numeric=("age", "fnlwgt", "hours_per_week"),
    categorical=("sex", "workclass", "education"),
    label="label",
    positive=">50K",
    negative="<=50K",
    key="record_id",
    table_order=("age", "sex", "workclass", "fnlwgt", "education", "hours_per_week"),
)
