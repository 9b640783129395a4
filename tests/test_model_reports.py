"""Test purged folds, training set snapshots and model explanations."""

import numpy as np
import pytest
from quotemill.learning.explanations import explain
from tests.builders import (
    make_coin_list,
    day,
    morning_timestamp,
    make_quote,
    make_price_series,
    make_training_run,
)
from tests.comparing import assert_rows_equal


def log_odds(probability):
    return np.log(probability / (1 - probability))


def test_purges_examples_with_labels_arriving_at_fold_start(run_on):
    # Days 8, 9 and 10 form the training set and fall in blocks 0, 2 and 4, respectively.
    folds = run_on(
        "purged_time_folds", make_price_series("a", map(float, range(1, 13)))
    )
    roles = [
        (1, 8, 9, "purged"),
        (1, 9, 9, "test"),
        (3, 8, 10, "train"),
        (3, 9, 10, "purged"),
        (3, 10, 10, "test"),
    ]
    assert_rows_equal(
        folds,
        [
            (fold, "a", day(day_num), 1, day(day_num + 1), day(start), role)
            for fold, day_num, start, role in roles
        ],
    )


def test_snapshot_uses_rows_loaded_as_of_run_start_with_current_labels(run_on):
    rows = [
        *make_price_series("a", map(float, range(1, 12))),
        make_quote("a", 9, 10.0, loaded_at=morning_timestamp(day(20))),
    ]
    runs = [
        make_training_run(1, 11),
        make_training_run(2, 20),
        make_training_run(3, 20, status="FAILED"),
    ]
    assert_rows_equal(
        run_on(
            "training_set_snapshots",
            rows,
            training_runs=runs,
            coin_lists=make_coin_list(["a", "a"]),
        ),
        [
            (1, "a", day(8), 8, 8.0, 1, "train", 1),
            (1, "a", day(9), 9, 9.0, 1, "test", None),
            (2, "a", day(8), 8, 8.0, 1, "train", 1),
            (2, "a", day(10), 10, 10.0, 1, "test", 1),
        ],
    )
