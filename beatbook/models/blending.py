"""Blend corrections into a baseline forecast, with weights fitted on historical data."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit

_MAX_ITERATIONS = 200


def apply_corrections(
    history: DataFrame, baseline: str, corrections: Sequence[Column]
) -> Column:
    """Return the ``baseline`` column plus weighted ``corrections``, floored at 0.

    The weights are constrained to [0, 1] and minimise the squared error against ``actual`` in
    ``history``. They are scale-invariant. A null correction counts as 0, and one that is always 0
    in ``history`` gets no weight, so an empty history leaves the baseline uncorrected.
    """
    terms = [
        coalesce(correction.cast("double"), lit(0.0)) for correction in corrections
    ]
    residual = col("actual") - col(baseline)
    sums = history.agg(
        *(F.sum(a * b) for a in terms for b in [*terms, residual])
    ).first()
    moments = np.array([value or 0.0 for value in sums]).reshape(len(terms), -1)

    weights = np.zeros(len(terms))
    for _ in range(_MAX_ITERATIONS):
        for i in np.flatnonzero(moments.diagonal()):
            step = (moments[i, -1] - moments[i, :-1] @ weights) / moments[i, i]
            weights[i] = min(max(weights[i] + step, 0), 1)
    blend = sum(
        (weight * term for weight, term in zip(weights.tolist(), terms)), col(baseline)
    )
    return greatest(blend, lit(0.0))
