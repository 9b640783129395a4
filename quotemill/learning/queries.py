"""Read-only queries that compute splits, folds and single model fits from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.learning import examples, explanations, snapshots
from quotemill.learning.examples import is_train
from quotemill.learning.logistic import LOGISTIC_INPUTS, fit_logistic
from quotemill.marts.reading import read_features, read_raw_prices
from quotemill.marts.staging import PANEL_KEY
from quotemill.monitoring.searches import filter_finished_runs
from quotemill.sources.inputs import from_records, read_input
from quotemill.sources.scratch import materialize


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the examples chronologically, assigning the first 80 percent to train and the rest to test."""
    return examples.with_indexed_split(_narrow_examples(spark, data_dir))


def stratified_folds(
    spark: SparkSession, data_dir: str, n_folds: int = examples.N_FOLDS
) -> DataFrame:
    """Assign the training examples to unshuffled folds (five by default), stratified by label."""
    train = examples.with_split(_narrow_examples(spark, data_dir)).filter(is_train())
    return examples.with_folds(train.drop("split"), n_folds)


def purged_time_folds(
    spark: SparkSession, data_dir: str, n_folds: int = examples.N_FOLDS
) -> DataFrame:
    """Build walk-forward folds (five by default) that train only on labels known before each fold starts."""
    labelled = examples.labelled_examples(read_features(spark, data_dir)).select(
        *PANEL_KEY, "label", "label_date"
    )
    train = examples.with_split(materialize(labelled)).filter(is_train())
    return examples.purged_folds(train.drop("split"), n_folds)


def training_set_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each finished training run's examples and split as of its start time, along with the current labels."""
    runs = filter_finished_runs(read_input(spark, data_dir, "training_runs"))
    return snapshots.training_snapshots(
        runs,
        read_input(spark, data_dir, "coin_lists"),
        read_raw_prices(spark, data_dir),
    )


def coin_category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each coin a dense category code and flag coins that appear only in the test set."""
    return examples.coin_codes(examples.with_split(_narrow_examples(spark, data_dir)))


def direction_logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four weights of the price-direction logistic regression used as a baseline for the boosted trees."""
    train = examples.with_split(
        _narrow_examples(spark, data_dir, *LOGISTIC_INPUTS)
    ).filter(is_train())
    records = [
        {"term": term, "weight": weight} for term, weight in fit_logistic(train).items()
    ]
    return from_records(spark, records, "term string, weight double")


def _narrow_examples(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Materialize the examples with only the given feature columns, so that Spark can prune the rest."""
    return materialize(
        examples.labelled_examples(read_features(spark, data_dir)).select(
            *PANEL_KEY, *columns, "label"
        )
    )
