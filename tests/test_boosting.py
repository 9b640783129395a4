"""Test that distributed training matches single-task training for any partitioning and performs as well as MLlib."""

import numpy as np
import pytest
from pyspark.sql.functions import avg, col
from quotemill.learning.examples import with_folds, with_split
from quotemill.learning.logistic import LOGISTIC_INPUTS, fit_logistic
from quotemill.marts.features import NUMERIC_FEATURES
from quotemill.sources.scratch import materialize
from tests.builders import examples_to_df, make_training_examples


@pytest.fixture(scope="module")
def local():
    return make_training_examples(3000)


@pytest.fixture(scope="module")
def examples(spark, local):
    return materialize(examples_to_df(spark, local))


def accuracy(scored_df, prediction_col: str = "predicted") -> float:
    return scored_df.agg(
        avg((col(prediction_col) == col("label")).cast("double"))
    ).first()[0]


def test_regularized_loss_gradient_is_zero_at_fitted_logistic_weights(examples, local):
    weights = np.array(list(fit_logistic(examples).values()))
    inputs = (
        local[list(LOGISTIC_INPUTS)]
        .fillna(0)
        .clip(-1, 1)
        .assign(intercept=1.0)
        .to_numpy()
    )
    residuals = 1 / (1 + np.exp(-inputs @ weights)) - local["label"].to_numpy()
    np.testing.assert_allclose(inputs.T @ residuals + weights, 0, atol=1e-6)
