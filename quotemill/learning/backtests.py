"""Train and evaluate many models at once: one per coin list, or one per month of a walk-forward backtest."""

from collections.abc import Iterator
from functools import reduce
from itertools import batched
from typing import NamedTuple, Self

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    lit,
    trunc,
    unix_date,
    when,
    zeroifnull,
)

from quotemill.ingest.lists import explode_coin_lists
from quotemill.learning.boosting import (
    MAX_TRAINING_SETS,
    FittedSets,
    fit_each,
    fit_in_task,
)
from quotemill.learning.encoding import LEAN, frame_with_leans, leans_of_frame
from quotemill.learning.examples import (
    CHRONOLOGICAL,
    TRAIN_PERCENT,
    is_train,
    with_indexed_split,
)
from quotemill.learning.scoring import score_by_set
from quotemill.learning.trees import DEFAULT_SETTINGS, TreeSettings
from quotemill.operators.joins import lookup, salted_join
from quotemill.session import get_shuffle_partitions
from quotemill.sources.inputs import from_records
from quotemill.sources.scratch import materialize

MIN_LIST_EXAMPLES = 100
# A list is large if it exceeds the average number of examples per task, clamped to these bounds.
MIN_FAIR_SHARE, MAX_FAIR_SHARE = 10_000, 500_000
MIN_MONTH_TRAIN_EXAMPLES = 200

RESULT_COLUMNS = ("n_train", "n_test", "baseline_accuracy", "accuracy")
_RESULT_SCHEMA = "n_train bigint, n_test bigint, baseline_accuracy double, accuracy double, model string"


class Backtest(NamedTuple):
    """Output per `training_set`: `results` holds the metrics and `model` JSON, and `coins` the coin encodings."""

    results: DataFrame
    coins: DataFrame

    def union(self, other: Self) -> Self:
        return Backtest(
            self.results.unionByName(other.results), self.coins.unionByName(other.coins)
        )


def per_list_models(
    examples: DataFrame,
    coin_lists: DataFrame,
    settings: TreeSettings = DEFAULT_SETTINGS,
) -> Backtest:
    """Fit one model per coin list on a chronological split of its examples. `training_set` is the list ID.

    Small lists are fitted in a single task and large lists use distributed training. Both produce the same model.
    """
    entries = explode_coin_lists(coin_lists)
    entry_counts = lookup(entries, examples.groupBy("coin_id").count(), ["coin_id"])
    list_sizes = entry_counts.groupBy("list_id").agg(F.sum("count").alias("size"))
    members = materialize(
        lookup(
            entry_counts,
            list_sizes.where(col("size") >= MIN_LIST_EXAMPLES),
            ["list_id"],
        )
    )
    rows_per_task = members.agg(zeroifnull(F.sum("count"))).first()[
        0
    ] // get_shuffle_partitions(examples.sparkSession)
    is_small = col("size") <= min(max(rows_per_task, MIN_FAIR_SHARE), MAX_FAIR_SHARE)
    small_backtest = _fit_small_lists(members.where(is_small), examples, settings)
    return reduce(
        Backtest.union,
        _fit_large_lists(members.where(~is_small), examples, settings),
        small_backtest,
    )


def walk_forward(
    examples: DataFrame, settings: TreeSettings = DEFAULT_SETTINGS
) -> Backtest:
    """For each month, train on examples whose label was known before it and test on that month's examples.

    `training_set` is the first day of the month, in days since the Unix epoch.
    """
    report_month = unix_date(trunc("report_date", "month"))
    label_month = unix_date(trunc("label_date", "month"))
    counts = examples.groupBy(report_month, label_month).count().collect()
    months = [
        month
        for month in sorted({reported_in for reported_in, _, _ in counts})
        if sum(n for _, labelled_in, n in counts if labelled_in < month)
        >= MIN_MONTH_TRAIN_EXAMPLES
    ]
    schemas = (_RESULT_SCHEMA, f"coin_id string, {LEAN} double")
    backtest = Backtest(
        *(
            from_records(examples.sparkSession, [], f"training_set bigint, {ddl}")
            for ddl in schemas
        )
    )
    for batch in batched(months, MAX_TRAINING_SETS):
        later_months = F.filter(lit(list(batch)), lambda month: label_month < month)
        test = examples.withColumn("training_set", report_month).where(
            report_month.isin(*batch)
        )
        backtest = backtest.union(
            _evaluate(fit_each(examples, later_months, [settings]), test)
        )
    return backtest


def _fit_small_lists(
    members: DataFrame, examples: DataFrame, settings: TreeSettings
) -> Backtest:
    def fit_list(key: tuple[int], pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(list(CHRONOLOGICAL))
        n_train = len(pdf) * TRAIN_PERCENT // 100
        encodings = leans_of_frame(pdf[:n_train])
        pdf = frame_with_leans(pdf, encodings)
        model = fit_in_task(pdf[:n_train], settings)
        test = pdf[n_train:]
        baseline_accuracy = (test["label"] == model.commoner_label).mean()
        accuracy = (test["label"] == (model.prob_up(test) > 0.5)).mean()
        return pd.DataFrame(
            [
                (
                    *key,
                    n_train,
                    len(test),
                    baseline_accuracy,
                    accuracy,
                    model.to_json(),
                    encodings.to_dict(),
                )
            ]
        )

    # Salt the join to handle skew: the top coin is on every list, so its examples make up most of the output.
    list_examples = salted_join(members, examples.drop("label_date"), "coin_id")
    # Fitting is expensive relative to the input size, so the partitions must not be coalesced by size.
    repartitioned = list_examples.repartition(
        get_shuffle_partitions(examples.sparkSession), "list_id"
    )
    schema = f"training_set bigint, {_RESULT_SCHEMA}, leans map<string, double>"
    fitted = materialize(
        repartitioned.groupBy("list_id").applyInPandas(fit_list, schema)
    )
    return Backtest(
        fitted.drop("leans"),
        fitted.select("training_set", explode("leans").alias("coin_id", LEAN)),
    )


def _fit_large_lists(
    members: DataFrame, examples: DataFrame, settings: TreeSettings
) -> Iterator[Backtest]:
    all_ids = (
        list_id for (list_id,) in members.select("list_id").distinct().toLocalIterator()
    )
    for list_ids in batched(all_ids, MAX_TRAINING_SETS):
        joined = materialize(
            salted_join(
                members.where(col("list_id").isin(*list_ids)), examples, "coin_id"
            )
        )
        split = materialize(
            with_indexed_split(joined, within=["list_id"]).withColumnRenamed(
                "list_id", "training_set"
            )
        )
        yield _evaluate(
            fit_each(split.where(is_train()), array("training_set"), [settings]),
            split.where(~is_train()),
        )


def _evaluate(fitted: FittedSets, test: DataFrame) -> Backtest:
    metrics = (
        score_by_set(test, fitted)
        .groupBy("training_set")
        .agg(
            count("*").alias("n_test"),
            F.sum("label").alias("n_rises"),
            avg((col("predicted") == col("label")).cast("double")).alias("accuracy"),
        )
    )
    records = [
        {
            "training_set": set_id,
            "n_train": model.n_train,
            "guess": model.commoner_label,
            "model": model.to_json(),
        }
        for set_id, (model,) in fitted.models.items()
    ]
    models = from_records(
        test.sparkSession,
        records,
        "training_set bigint, n_train bigint, guess int, model string",
    )
    n_baseline_correct = when(col("guess") == 1, col("n_rises")).otherwise(
        col("n_test") - col("n_rises")
    )
    results = metrics.join(models, "training_set").withColumn(
        "baseline_accuracy", n_baseline_correct / col("n_test")
    )
    return Backtest(
        results.select("training_set", *RESULT_COLUMNS, "model"), fitted.coins
    )
