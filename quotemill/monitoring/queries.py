"""Monitoring reports on past runs and model features, computed from a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from quotemill.learning.examples import labelled_examples
from quotemill.marts.reading import read_features, read_panel
from quotemill.monitoring import (
    champions,
    distributions,
    predictions,
    searches,
    signals,
)
from quotemill.sources.inputs import read_input


def grid_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each run's grid search candidates by cross-validated accuracy and flag the best one."""
    return searches.build_leaderboard(read_input(spark, data_dir, "cv_scores"))


def run_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each past run."""
    return predictions.compute_confusion_matrices(
        *_read_predictions_and_panel(spark, data_dir)
    )


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, precision, recall and F1 for each past run."""
    return predictions.run_metrics(*_read_predictions_and_panel(spark, data_dir))


def run_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute threshold-independent metrics (ROC AUC and Brier score) for each past run."""
    return predictions.compute_ranking_metrics(
        *_read_predictions_and_panel(spark, data_dir)
    )


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the predicted probability of a price increase with its observed frequency."""
    return predictions.calibration(*_read_predictions_and_panel(spark, data_dir))


def prediction_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean next-day returns by date and predicted direction."""
    return predictions.compute_returns_by_prediction(
        *_read_predictions_and_panel(spark, data_dir)
    )


def run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the prediction errors each finished run fixed or introduced relative to the previous run."""
    training_runs = read_input(spark, data_dir, "training_runs")
    return predictions.compare_with_previous_run(
        training_runs, *_read_predictions_and_panel(spark, data_dir)
    )


def champion_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the champion run to serve for each list, promoting a challenger only if it is significantly better."""
    runs = searches.filter_finished_runs(read_input(spark, data_dir, "training_runs"))
    return champions.select_champions(
        runs, *_read_predictions_and_panel(spark, data_dir)
    )


def label_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's class balance and the accuracy of two naive baselines that a model should beat."""
    return signals.label_baselines(read_features(spark, data_dir))


def rsi_zone_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of examples followed by a price increase, by month and RSI zone."""
    return signals.rsi_zone_outcomes(labelled_examples(read_features(spark, data_dir)))


def approx_feature_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of the measures and their daily changes, for profiling and range checks."""
    return distributions.compute_feature_percentiles(read_features(spark, data_dir))


def _read_predictions_and_panel(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, data_dir, "logged_predictions"), read_panel(
        spark, data_dir
    )
