"""Build labelled examples, their chronological train/test split and cross-validation folds.

Examples are sorted by date and then coin, which is a total order, so splits and folds are deterministic.
Functions that sort examples scan their input several times, so it should be stored or materialized first.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    floor,
    isnotnull,
    lead,
    lit,
    posexplode,
    row_number,
    when,
)

from quotemill.functions.dates import date_literal
from quotemill.functions.planning import constant_key
from quotemill.marts.features import LABEL, NUMERIC_FEATURES, training_rows
from quotemill.marts.staging import PANEL_KEY, coin_window
from quotemill.operators.joins import broadcast_if_small
from quotemill.operators.ordered import rows_at_ranks, with_running_totals
from quotemill.sources.scratch import materialize

TRAIN, TEST = "train", "test"
TRAIN_PERCENT = 80
N_FOLDS = 5
CHRONOLOGICAL = ("report_date", "coin_id")


def labelled_examples(features: DataFrame) -> DataFrame:
    """Return training rows followed by a price rise (`label` 1) or fall (0), excluding unchanged prices.

    `label_date` is the date on which the label became known.
    """
    with_label_date = features.withColumn(
        "label_date", lead("report_date").over(coin_window())
    )
    labelled = training_rows(with_label_date).filter(col(LABEL).isin(0, 1))
    return labelled.select(
        *PANEL_KEY, *NUMERIC_FEATURES, col(LABEL).alias("label"), "label_date"
    )


def train_size(n_examples: Column) -> Column:
    return floor(n_examples * TRAIN_PERCENT / 100)


def is_train() -> Column:
    return col("split") == TRAIN


def with_indexed_split(examples: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add a zero-based chronological `row_index` and a `split`, computed globally or per `within` group."""
    index = col("n_so_far") - 1
    numbered = with_running_totals(examples, within, CHRONOLOGICAL, {"n": lit(1)})
    split = _split_name(index < train_size(col("n_total")))
    return numbered.select(
        *examples.columns, index.alias("row_index"), split.alias("split")
    )


def with_split(examples: DataFrame) -> DataFrame:
    """Add the same `split` as `with_indexed_split` without shuffling the examples, by looking up the first test row."""
    first_test = _first_test_example(examples.select(*CHRONOLOGICAL))
    if first_test is None:
        return examples.withColumn("split", lit(TEST))
    report_date = col("report_date")
    cutoff_date = date_literal(first_test.report_date)
    before_cutoff = (report_date < cutoff_date) | (
        (report_date == cutoff_date) & (col("coin_id") < first_test.coin_id)
    )
    return examples.withColumn("split", _split_name(before_cutoff))


def split_examples(features: DataFrame) -> DataFrame:
    """Materialize the labelled examples from `features` and add the `split` column."""
    return with_split(materialize(labelled_examples(features)))


def with_folds(train: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Add a stratified `fold` by splitting each label's examples into consecutive blocks, preserving class balance."""
    numbered = with_running_totals(train, ["label"], CHRONOLOGICAL, {"n": lit(1)})
    fold = floor(n_folds * (col("n_so_far") - 1) / col("n_total"))
    return numbered.select(*train.columns, fold.cast("int").alias("fold"))


def purged_folds(train: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Build purged walk-forward folds, with one row per `fold` and example dated in or before its test block.

    The distinct dates are split into `n_folds + 1` blocks, and fold k tests on block k + 1. An earlier
    example has the `role` 'train' only if its label was known before `fold_start`, and is 'purged' otherwise.
    """
    date_window = Window.partitionBy(constant_key("report_date"))
    day_index = row_number().over(date_window.orderBy("report_date")) - 1
    n_days = count("*").over(date_window)
    block = floor((n_folds + 1) * day_index / n_days).cast("int")
    days = broadcast_if_small(
        train.select("report_date").distinct().withColumn("block", block)
    )
    starts = {
        block_id: date_literal(day)
        for block_id, day in days.groupBy("block").agg(F.min("report_date")).collect()
    }
    fold_starts = array(
        *(starts.get(fold + 1, lit(None).cast("date")) for fold in range(n_folds))
    )

    test_block = col("fold") + 1
    earlier_role = when(col("label_date") < col("fold_start"), TRAIN).otherwise(
        "purged"
    )
    return (
        train.join(days, "report_date")
        .select("*", posexplode(fold_starts).alias("fold", "fold_start"))
        .filter(isnotnull("fold_start") & (col("block") <= test_block))
        .withColumn(
            "role", when(col("block") == test_block, TEST).otherwise(earlier_role)
        )
        .select("fold", *train.columns, "fold_start", "role")
    )


def latest_forecast_inputs(features: DataFrame) -> DataFrame:
    """Return the latest row per coin for forecasting, provided it has a price and a week of history."""
    is_latest = lead("report_date").over(coin_window()).isNull()
    return (
        features.withColumn("is_newest", is_latest)
        .filter("is_newest")
        .dropna(subset=["price", "lag_price_7d"])
    )


def coin_codes(examples: DataFrame) -> DataFrame:
    """Assign each coin a zero-based code in code-point order and count its `examples` in each `split`."""
    coin_counts = examples.groupBy("coin_id").agg(
        count_if(is_train()).alias("n_train"),
        count_if(~is_train()).alias("n_test"),
    )
    return with_running_totals(
        materialize(coin_counts), [], ["coin_id"], {"coins": lit(1)}
    ).select(
        "coin_id",
        (col("coins_so_far") - 1).alias("coin_code"),
        "n_train",
        "n_test",
        (col("n_train") == 0).alias("unseen"),
    )


def _first_test_example(keys: DataFrame) -> Row | None:
    """Find the first test example. Daily counts locate the cutoff date, so only that date's rows need ranking."""
    daily_counts = keys.groupBy("report_date").count().orderBy("report_date").collect()
    rank = sum(n_examples for _, n_examples in daily_counts) * TRAIN_PERCENT // 100 + 1
    for day, n_examples in daily_counts:
        if rank <= n_examples:
            day_keys = materialize(keys.filter(col("report_date") == date_literal(day)))
            return rows_at_ranks(
                day_keys, [], ["coin_id"], lambda _: [lit(rank)]
            ).first()
        rank -= n_examples
    return None


def _split_name(before_cutoff: Column) -> Column:
    return when(before_cutoff, TRAIN).otherwise(TEST)
