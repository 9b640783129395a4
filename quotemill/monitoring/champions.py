"""Champion/challenger model selection per list. A champion is replaced only by a significantly better later run."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    least,
    lit,
    sequence,
    sqrt,
    struct,
    when,
)

from quotemill.marts.staging import PANEL_KEY
from quotemill.monitoring.predictions import evaluate_latest_predictions
from quotemill.sources.scratch import materialize

SIGNIFICANCE_LEVEL = 0.05


def select_champions(
    runs: DataFrame,
    predictions: DataFrame,
    panel: DataFrame,
    significance: float = SIGNIFICANCE_LEVEL,
) -> DataFrame:
    """Return each list's current champion, previous champion, and number of `runs` and promotions.

    A list's first run is its initial champion. Each later run is promoted if it beats the champion at that time in a
    sign test on their shared coin-days. Each iteration compares the champions of all lists with all their later runs,
    so the iteration count is the maximum number of promotions in any list, and no all-pairs join of runs is needed.
    """
    run_keys = runs.select(
        "list_id", "run_id", struct("started_at", "run_id").alias("run")
    )
    evaluations = materialize(
        evaluate_latest_predictions(predictions, panel)
        .join(run_keys, "run_id")
        .drop("run_id")
    )
    state = run_keys.groupBy("list_id").agg(
        F.min("run").alias("champion"),
        lit(None).cast(runs.schema["run_id"].dataType).alias("replaced_run_id"),
        count("*").alias("n_runs"),
        lit(0).cast("long").alias("n_takeovers"),
    )

    pending = state.select("list_id", "champion")
    while not (
        winners := materialize(
            _find_first_winning_challengers(pending, evaluations, significance)
        )
    ).isEmpty():
        is_replaced = isnotnull("winner")
        updates = {
            "champion": coalesce("winner", "champion"),
            "replaced_run_id": when(is_replaced, col("champion.run_id")).otherwise(
                col("replaced_run_id")
            ),
            "n_takeovers": col("n_takeovers") + is_replaced.cast("long"),
        }
        state = materialize(
            state.join(winners, "list_id", "left").withColumns(updates).drop("winner")
        )
        pending = winners.withColumnRenamed("winner", "champion")
    champion = col("champion.run_id").alias("champion_run_id")
    return state.select("list_id", champion, "replaced_run_id", "n_runs", "n_takeovers")


def binomial_tail_probability(successes: Column, trials: Column) -> Column:
    """Return P(X >= `successes`) for X ~ Binomial(`trials`, 0.5). Requires `successes` > `trials` / 2.

    Binomial coefficients are scaled by the central one and summed outwards until they underflow a double.
    """
    midpoint = ceil(trials / 2)

    def add_term(acc: Column, k: Column) -> Column:
        term = acc["term"]
        return struct(
            (term * (trials - k) / (k + 1)).alias("term"),
            (acc["whole"] + when(2 * k == trials, term).otherwise(2 * term)).alias(
                "whole"
            ),
            (acc["tail"] + when(k >= successes, term).otherwise(0.0)).alias("tail"),
        )

    initial = struct(
        lit(1.0).alias("term"), lit(0.0).alias("whole"), lit(0.0).alias("tail")
    )
    k_values = sequence(midpoint, least(trials, midpoint + ceil(20 * sqrt(trials))))
    return aggregate(
        k_values, initial, add_term, lambda acc: acc["tail"] / acc["whole"]
    )


def _find_first_winning_challengers(
    champions: DataFrame, evaluations: DataFrame, significance: float
) -> DataFrame:
    """For each (`list_id`, `champion`), return the earliest later run that significantly outperforms it as `winner`."""
    joined = evaluations.join(champions, "list_id")
    negated_champion_results = joined.filter(col("run") == col("champion")).select(
        "list_id", *PANEL_KEY, ~col("is_right")
    )
    join_keys = ["list_id", *PANEL_KEY, "is_right"]
    wins = col("wins")
    n_discordant = col("decided")
    return (
        joined.filter(col("run") > col("champion"))
        .join(negated_champion_results.toDF(*join_keys), join_keys, "left_semi")
        .groupBy("list_id", "run")
        .agg(count_if("is_right").alias("wins"), count("*").alias("decided"))
        .filter(
            (2 * wins > n_discordant)
            & (binomial_tail_probability(wins, n_discordant) < significance)
        )
        .groupBy("list_id")
        .agg(F.min("run").alias("winner"))
    )
