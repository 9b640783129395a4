"""Hyperparameter search leaderboards and the log of finished training runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    avg,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    min_by,
    size,
    struct,
    when,
)

from quotemill.learning.examples import N_FOLDS
from quotemill.operators.ordered import with_running_totals
from quotemill.sources.scratch import materialize

HYPERPARAMETER_COLUMNS = ("n_estimators", "max_depth", "learning_rate")
FINISHED = "FINISHED"


def filter_finished_runs(training_runs: DataFrame) -> DataFrame:
    return training_runs.filter(col("status") == FINISHED)


def build_leaderboard(cv_scores: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Rank each run's candidates by mean accuracy. Only a candidate scored on all folds can be flagged as best."""
    candidates = materialize(_aggregate_cv_scores(cv_scores, n_folds))
    rank = col("points_so_far").cast("int")
    return with_running_totals(
        candidates, ["run_id"], _leaderboard_order(), {"points": lit(1)}
    ).select(
        *candidates.columns,
        rank.alias("place"),
        ((rank == 1) & isnotnull("mean_accuracy")).alias("is_best"),
    )


def build_run_log(
    training_runs: DataFrame, cv_scores: DataFrame, n_folds: int = N_FOLDS
) -> DataFrame:
    """Return one row per finished run with its best hyperparameters, CV accuracy, feature list and feature count."""
    candidate = struct(
        *HYPERPARAMETER_COLUMNS, col("mean_accuracy").alias("cv_accuracy")
    )
    best_candidates = (
        _aggregate_cv_scores(cv_scores, n_folds)
        .filter(isnotnull("mean_accuracy"))
        .groupBy("run_id")
        .agg(min_by(candidate, struct(*_leaderboard_order())).alias("best"))
    )
    feature_names = coalesce(array_compact("features"), array())
    return (
        filter_finished_runs(training_runs)
        .join(best_candidates, "run_id", "left")
        .select(
            "run_id",
            "run_name",
            "logical_date",
            "best.*",
            array_join(feature_names, ", ").alias("feature_list"),
            size(feature_names).alias("num_features"),
        )
    )


def _aggregate_cv_scores(cv_scores: DataFrame, n_folds: int) -> DataFrame:
    """Count scored folds per run and candidate, and compute mean accuracy if all folds were scored."""
    n_scored = count("accuracy")
    return (
        cv_scores.select("run_id", *HYPERPARAMETER_COLUMNS, "fold", "accuracy")
        .distinct()
        .groupBy("run_id", *HYPERPARAMETER_COLUMNS)
        .agg(
            n_scored.cast("int").alias("n_folds"),
            when(n_scored == n_folds, avg("accuracy")).alias("mean_accuracy"),
        )
    )


def _leaderboard_order() -> list[Column | str]:
    """Sort by descending accuracy, nulls last, breaking ties by lower learning rate and then smaller model."""
    # Round so that floating-point error from the summation order does not break ties between equal means.
    return [
        isnull("mean_accuracy"),
        -F.round("mean_accuracy", 9),
        "learning_rate",
        "max_depth",
        "n_estimators",
    ]
