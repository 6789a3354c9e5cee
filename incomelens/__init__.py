"""incomelens: a Spark-native toolkit to clean census survey records, train and apply a penalized
logistic-regression income classifier, and evaluate and audit it, on tables of any size.

Subpackages:

- ``functions``: column expressions (cleaning, validation, time helpers).
- ``sources``: readers and writers (tables, survey CSV lines, CSV export, typed scoring rows).
- ``operators``: DataFrame-in, DataFrame-out building blocks (profiling, versions, features,
  model, evaluation, diagnostics, audits, sampling, distributed ranking).
- ``plans``: the end-to-end jobs, each a function of a Spark session and input locations.
- ``streaming``: Structured Streaming jobs (incremental loads, continuous scoring, windowed counts).
"""

from incomelens.spec import CENSUS, ModelSpec

__all__ = ["CENSUS", "ModelSpec"]
