"""Logistic regression on the direction of the next price move, as an interpretable baseline for the boosted trees."""

from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, greatest, least, lit, zeroifnull

from quotemill.sources.scratch import materialize

LOGISTIC_INPUTS = ("price_diff_1d", "price_diff_7d", "volume_diff_1d")
TERMS = (*LOGISTIC_INPUTS, "intercept")
TOLERANCE = 1e-6
MAX_STEPS = 100


def fit_logistic(train: DataFrame) -> dict[str, float]:
    """Return the term weights that minimise the total log loss plus an L2 penalty of half the sum of squared weights.

    Features are clipped to [-1, 1] and nulls are treated as 0. The intercept is regularised too.
    Newton's method converges in a few iterations, each of which runs one aggregation over the examples.
    """
    design = materialize(
        train.select(
            *map(_clipped, LOGISTIC_INPUTS), lit(1.0).alias("intercept"), "label"
        )
    )
    inputs = [col(term) for term in TERMS]
    prob_up = col("prob_up")
    gradient_expr = array(*(_total((prob_up - col("label")) * x) for x in inputs))
    hessian_expr = array(
        *(_total(prob_up * (1 - prob_up) * x * y) for x, y in product(inputs, repeat=2))
    )

    weights = np.zeros(len(TERMS))
    for _ in range(MAX_STEPS):
        margin = sum(
            x * weight for x, weight in zip(inputs, weights.tolist(), strict=True)
        )
        gradient, hessian = (
            design.withColumn("prob_up", 1 / (1 + exp(-margin)))
            .agg(gradient_expr, hessian_expr)
            .first()
        )
        step = np.linalg.solve(
            np.reshape(hessian, (len(TERMS), -1)) + np.eye(len(TERMS)),
            gradient + weights,
        )
        weights -= step
        if np.abs(step).max() < TOLERANCE:
            return dict(zip(TERMS, weights.tolist(), strict=True))
    raise ArithmeticError(f"the logistic fit did not converge in {MAX_STEPS} steps")


def _clipped(name: str) -> Column:
    return greatest(lit(-1.0), least(zeroifnull(name), lit(1.0))).alias(name)


def _total(value: Column) -> Column:
    return zeroifnull(F.sum(value))
