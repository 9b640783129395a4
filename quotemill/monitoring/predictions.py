"""Evaluation of logged predictions against actual price movements."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_sub,
    isnotnull,
    lag,
    lead,
    max_by,
    struct,
    try_divide,
    when,
)

from quotemill.functions.numbers import move
from quotemill.learning import metrics
from quotemill.marts.staging import PANEL_KEY, coin_window, compute_daily_returns
from quotemill.monitoring.searches import filter_finished_runs
from quotemill.operators.ordered import with_trailing_window_columns


def has_predicted_direction() -> Column:
    """Return a predicate that matches predictions of up (1) or down (0)."""
    return col("predicted").isin(0, 1)


def compute_actual_directions(panel: DataFrame) -> DataFrame:
    """Return coin-days whose next row has a higher (`actual` = 1) or lower (0) price, regardless of date gaps."""
    actual = move(col("price"), lead("price").over(coin_window()))
    return panel.select(*PANEL_KEY, actual.alias("actual")).filter(isnotnull("actual"))


def compute_confusion_matrices(predictions: DataFrame, panel: DataFrame) -> DataFrame:
    """Compute a 2x2 confusion matrix for each run with logged predictions, even if none can be evaluated."""
    return metrics.confusion_matrix(
        _join_actuals(predictions, panel, "predicted", "left"), ["run_id"]
    )


def run_metrics(predictions: DataFrame, panel: DataFrame) -> DataFrame:
    """Compute accuracy, precision, recall and F1 for each run that has an up/down prediction with a known outcome."""
    return metrics.binary_metrics(
        _join_actuals(
            predictions.filter(has_predicted_direction()), panel, "predicted"
        ),
        ["run_id"],
    )


def compute_ranking_metrics(predictions: DataFrame, panel: DataFrame) -> DataFrame:
    """Compute ROC AUC and Brier score for each run that has a valid probability with a known outcome."""
    return metrics.ranking_metrics(
        _join_probabilities_with_actuals(predictions, panel), ["run_id"]
    )


def calibration(predictions: DataFrame, panel: DataFrame) -> DataFrame:
    """Compute the calibration table of predicted probabilities, pooled across all runs."""
    return metrics.calibration(_join_probabilities_with_actuals(predictions, panel))


def daily_accuracy(predictions: DataFrame, actuals: DataFrame) -> DataFrame:
    """Compute daily accuracy with total, resolved and correct counts. Expects deduplicated `predictions`."""
    n_resolved = count("actual")
    n_correct = count_if(col("actual") == col("predicted"))
    return (
        predictions.join(actuals, list(PANEL_KEY), "left")
        .groupBy("report_date")
        .agg(
            count("*").alias("n_predictions"),
            n_resolved.alias("n_resolved"),
            n_correct.alias("n_correct"),
            try_divide(n_correct, n_resolved).alias("accuracy"),
        )
    )


def compute_returns_by_prediction(
    predictions: DataFrame, panel: DataFrame
) -> DataFrame:
    """Compute mean next-day returns by date and predicted direction, using the latest prediction per coin-day."""
    latest_direction = max_by("predicted", struct("scored_at", "prediction_id"))
    latest_predictions = (
        predictions.filter(has_predicted_direction())
        .groupBy(*PANEL_KEY)
        .agg(latest_direction.alias("predicted"))
    )
    next_day_returns = compute_daily_returns(panel).withColumn(
        "report_date", date_sub("report_date", 1)
    )
    up_return, down_return = (
        when(col("predicted") == direction, col("daily_return")) for direction in (1, 0)
    )
    return (
        latest_predictions.join(next_day_returns, list(PANEL_KEY))
        .groupBy("report_date")
        .agg(
            count(up_return).alias("n_up"),
            count(down_return).alias("n_down"),
            avg(up_return).alias("mean_return_up"),
            avg(down_return).alias("mean_return_down"),
        )
    )


def evaluate_latest_predictions(predictions: DataFrame, panel: DataFrame) -> DataFrame:
    """Flag whether each run's latest prediction is correct (`is_right`) for each coin-day with a known outcome."""
    return (
        predictions.filter(has_predicted_direction())
        .groupBy("run_id", *PANEL_KEY)
        .agg(max_by("predicted", "prediction_id").alias("predicted"))
        .join(compute_actual_directions(panel), list(PANEL_KEY))
        .select(
            "run_id", *PANEL_KEY, (col("predicted") == col("actual")).alias("is_right")
        )
    )


def compare_with_previous_run(
    training_runs: DataFrame, predictions: DataFrame, panel: DataFrame
) -> DataFrame:
    """Compare each finished run with the previous one for the same list, on the coin-days both predicted."""

    def previous_run_columns(window: WindowSpec) -> dict[str, Column]:
        return {"previous_run_id": lag("run_id").over(window)}

    finished_runs = filter_finished_runs(training_runs).select(
        "run_id", "list_id", "started_at"
    )
    run_pairs = (
        with_trailing_window_columns(
            finished_runs,
            ["list_id"],
            ["started_at", "run_id"],
            1,
            previous_run_columns,
        )
        .filter(isnotnull("previous_run_id"))
        .drop("started_at")
    )
    evaluated = evaluate_latest_predictions(predictions, panel)
    is_right = col("is_right")
    was_right = col("was_right")
    counts = (
        evaluated.join(run_pairs, "run_id")
        .join(
            evaluated.toDF("previous_run_id", *PANEL_KEY, "was_right"),
            ["previous_run_id", *PANEL_KEY],
        )
        .groupBy("run_id")
        .agg(
            count("*").alias("n_shared"),
            count_if(is_right & ~was_right).alias("n_fixed"),
            count_if(was_right & ~is_right).alias("n_broken"),
        )
    )
    accuracy_gain = try_divide(col("n_fixed") - col("n_broken"), "n_shared")
    return (
        run_pairs.join(counts, "run_id", "left")
        .fillna(0)
        .withColumn("accuracy_gain", accuracy_gain)
    )


def _join_actuals(
    predictions: DataFrame, panel: DataFrame, prediction_col: str, how: str = "inner"
) -> DataFrame:
    """Deduplicate logged predictions, keeping `prediction_col`, and join them to the `actual` direction."""
    deduplicated = predictions.select(
        "prediction_id", "run_id", *PANEL_KEY, prediction_col
    ).distinct()
    return deduplicated.join(compute_actual_directions(panel), list(PANEL_KEY), how)


def _join_probabilities_with_actuals(
    predictions: DataFrame, panel: DataFrame
) -> DataFrame:
    return _join_actuals(
        predictions.filter(col("prob_up").between(0, 1)), panel, "prob_up"
    )
