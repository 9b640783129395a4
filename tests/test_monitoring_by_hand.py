"""Test model monitoring reports on small inputs against manually calculated results."""

from datetime import date
from math import comb, log

import pytest
from pyspark.sql.functions import col

from quotemill.monitoring.champions import binomial_tail_probability
from quotemill.monitoring.queries import champion_selection
from tests.builders import (
    day,
    make_df,
    make_logged_predictions,
    make_price_series,
    make_training_run,
)
from tests.comparing import assert_rows_equal, run_sql_with_shared_relations

# The next-day price is higher for days 1 and 2, lower for days 3 and 4, and unchanged for day 5.
PRICES = make_price_series("a", [1.0, 2.0, 4.0, 2.0, 1.0, 1.0])


def make_fold_scores(
    run_id: int, grid_point: tuple[int, int, float], accuracies: list[float | None]
) -> list[dict]:
    params = dict(
        zip(("n_estimators", "max_depth", "learning_rate"), grid_point, strict=True)
    )
    return [
        {"run_id": run_id, **params, "fold": fold, "accuracy": value}
        for fold, value in enumerate(accuracies)
    ]


CV_SCORES = [
    *make_fold_scores(1, (50, 3, 0.2), [0.5] * 5) * 2,
    *make_fold_scores(1, (200, 7, 0.1), [0.3, 0.4, 0.5, 0.6, 0.7]),
    *make_fold_scores(1, (50, 3, 0.05), [0.9] * 4 + [None]),
    *make_fold_scores(2, (50, 3, 0.1), [0.9]),
]


def test_tied_probabilities_get_half_credit_and_invalid_probabilities_are_excluded(
    run_on,
):
    probabilities = [(1, 1, 1.0), (1, 2, 0.5), (1, 3, 0.5), (1, 4, 0.0), (2, 1, 0.75)]
    probabilities += [(1, 5, 0.9), (1, 3, 1.5), (3, 1, None)]
    predictions = make_logged_predictions(
        *(
            (run_id, day_num, None, probability)
            for run_id, day_num, probability in probabilities
        )
    )
    assert_rows_equal(
        run_on("run_roc_auc", PRICES, logged_predictions=predictions + predictions[:1]),
        [(1, 2, 2, 0.875, 0.125), (2, 1, 0, None, 0.0625)],
    )
    assert_rows_equal(
        run_on("prediction_calibration", PRICES, logged_predictions=predictions),
        [
            (0, 1, 0.0, 0.0, 0.6),
            (5, 2, 0.5, 0.5, 0.75),
            (7, 1, 0.75, 1.0, 1.0),
            (9, 1, 1.0, 1.0, 1.0),
        ],
    )


def test_undefined_metrics_default_to_zero_and_confusion_matrix_has_four_cells_per_run(
    run_on,
):
    directions = [
        (1, 1, 1),
        (1, 1, 1),
        (1, 2, 0),
        (1, 3, 1),
        (1, 4, 1),
        (1, 4, 2),
        (2, 3, 0),
        (3, 5, 1),
    ]
    predictions = make_logged_predictions(
        *((*prediction, None) for prediction in directions)
    )
    assert_rows_equal(
        run_on("run_metrics", PRICES, logged_predictions=predictions),
        [(1, 5, 0.4, 0.5, 2 / 3, 4 / 7), (2, 1, 1.0, 0.0, 0.0, 0.0)],
    )
    counts_by_run = {1: [0, 2, 1, 2], 2: [1, 0, 0, 0], 3: [0, 0, 0, 0]}
    assert_rows_equal(
        run_on("run_confusion_matrix", PRICES, logged_predictions=predictions),
        [
            (run_id, *divmod(cell, 2), n)
            for run_id, counts in counts_by_run.items()
            for cell, n in enumerate(counts)
        ],
    )


def test_daily_returns_use_only_latest_prediction_per_day(run_on):
    predictions = make_logged_predictions(
        (1, 1, 0, None),
        (2, 1, 1, None),
        (2, 1, None, 0.5),
        (1, 3, 0, None),
        (1, 6, 1, None),
    )
    assert_rows_equal(
        run_on("prediction_daily_returns", PRICES, logged_predictions=predictions),
        [(day(1), 1, 0, 1.0, None), (day(3), 0, 1, None, -0.5)],
    )


def test_run_comparison_uses_previous_finished_run(run_on):
    runs = [
        make_training_run(5, 1),
        make_training_run(6, 2, status="FAILED"),
        make_training_run(2, 3),
        make_training_run(3, 3),
    ]
    directions = [
        (5, 1, 0),
        (5, 2, 0),
        (5, 3, 0),
        (5, 4, 0),
        (2, 1, 0),
        (2, 1, 1),
        (2, 2, 1),
        (2, 3, 1),
        (2, 4, 0),
    ]
    predictions = make_logged_predictions(
        *((*prediction, None) for prediction in directions)
    )
    assert_rows_equal(
        run_on(
            "run_comparison", PRICES, training_runs=runs, logged_predictions=predictions
        ),
        [(2, 1, 5, 4, 2, 1, 0.25), (3, 1, 2, 0, 0, 0, None)],
    )


def test_challenger_is_promoted_after_five_straight_wins_but_not_four(run_on):
    # The price always rises. Run 4 would beat run 1, but is compared with run 3, the champion by then.
    correct_and_incorrect_days = {
        1: ([], range(1, 11)),
        2: (range(1, 5), []),
        3: (range(1, 6), range(11, 16)),
    }
    correct_and_incorrect_days |= {
        4: (range(1, 11), []),
        5: (range(11, 16), []),
        6: (range(1, 16), []),
    }
    predictions = [
        (run_id, day_num, predicted, None)
        for run_id, day_groups in correct_and_incorrect_days.items()
        for predicted, days in zip((1, 0), day_groups, strict=True)
        for day_num in days
    ]
    runs = [
        *(make_training_run(run_id, run_id) for run_id in range(1, 7)),
        make_training_run(7, 1, list_id=2),
    ]
    runs.append(make_training_run(8, 0, status="finished"))
    rising_prices = make_price_series("a", map(float, range(1, 17)))
    actual = run_on(
        "champion_selection",
        rising_prices,
        training_runs=runs,
        logged_predictions=make_logged_predictions(*predictions),
    )
    assert_rows_equal(actual, [(1, 5, 3, 6, 2), (2, 7, None, 1, 0)])


@pytest.mark.parametrize("tables", ["larger_dir", "awkward_dir"])
def test_champion_selection_matches_sequential_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    outcomes_by_run = {}
    predictions = run_sql_with_shared_relations(
        "FROM judged WHERE predicted IN (0, 1) AND actual IS NOT NULL", data_dir
    )
    for row in predictions.sort_by("prediction_id").to_pylist():
        outcomes_by_run.setdefault(row["run_id"], {})[
            row["coin_id"], row["report_date"]
        ] = (row["predicted"] == row["actual"])
    ordered_runs_sql = "SELECT list_id, list(run_id ORDER BY started_at, run_id) AS runs FROM training_runs"
    expected = []
    for entry in run_sql_with_shared_relations(
        f"{ordered_runs_sql} WHERE status = 'FINISHED' GROUP BY list_id", data_dir
    ).to_pylist():
        champion_history = [None, entry["runs"][0]]
        for challenger_id in entry["runs"][1:]:
            champion_outcomes = outcomes_by_run.get(champion_history[-1], {})
            win_flags = [
                is_correct
                for key, is_correct in outcomes_by_run.get(challenger_id, {}).items()
                if champion_outcomes.get(key) == (not is_correct)
            ]
            if 20 * sum(
                comb(len(win_flags), k)
                for k in range(sum(win_flags), len(win_flags) + 1)
            ) < 2 ** len(win_flags):
                champion_history.append(challenger_id)
        expected.append(
            (
                entry["list_id"],
                champion_history[-1],
                champion_history[-2],
                len(entry["runs"]),
                len(champion_history) - 2,
            )
        )
    assert_rows_equal(champion_selection(spark, data_dir), expected)


def test_sign_test_is_exact_for_small_and_large_samples(spark):
    cases = [(1, 1), (5, 5), (7, 8), (59, 100), (2600, 5001), (5001, 5001)]
    trials_df = make_df(spark, "heads bigint, tosses bigint", cases)
    p_values_df = trials_df.select(
        binomial_tail_probability(col("heads"), col("tosses"))
    )
    expected = [
        sum(comb(trials, k) for k in range(successes, trials + 1)) / 2**trials
        for successes, trials in cases
    ]
    assert [row[0] for row in p_values_df.collect()] == pytest.approx(
        expected, rel=1e-12
    )


def test_leaderboard_never_selects_incomplete_grid_points_and_breaks_ties_by_lower_learning_rate(
    run_on,
):
    assert_rows_equal(
        run_on("grid_leaderboard", [], cv_scores=CV_SCORES),
        [
            (1, 200, 7, 0.1, 5, 0.5, 1, True),
            (1, 50, 3, 0.2, 5, 0.5, 2, False),
            (1, 50, 3, 0.05, 4, None, 3, False),
            (2, 50, 3, 0.1, 1, None, 1, False),
        ],
    )


def test_label_baselines_ignore_unchanged_prices(run_on):
    assert_rows_equal(
        run_on("label_baselines", PRICES + make_price_series("flat", [1.0, 1.0])),
        [("a", 2, 2, 1, 1, 0.5, 2 / 3), ("flat", 0, 0, 1, 1, None, None)],
    )


def test_rsi_of_exactly_30_or_70_is_neutral(run_on):
    final_prices = {
        "70": [17.0, 14.0, 99.0],
        "30": [13.0, 6.0, 1.0],
        "100": [10.0, 10.0, 11.0],
        "0": [9.0, 8.0, 7.0],
    }
    rows = [
        row
        for coin, prices in final_prices.items()
        for row in make_price_series(coin, [10.0] * 6 + prices)
    ]
    assert_rows_equal(
        run_on("rsi_zone_outcomes", rows),
        [
            (day(1), "neutral", 2, 2, 0.5),
            (day(1), "overbought", 1, 1, 1.0),
            (day(1), "oversold", 1, 1, 0.0),
        ],
    )
