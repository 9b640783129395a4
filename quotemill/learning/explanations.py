"""Classifier explainability: per-feature contributions to a forecast, and ablation of the coin feature."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    explode,
    lit,
    map_from_arrays,
    pandas_udf,
    struct,
    when,
)

from quotemill.learning.bitsets import BinnedRows
from quotemill.learning.boosting import Classifier, fit_each
from quotemill.learning.encoding import ENCODED_INPUTS, with_leans
from quotemill.learning.examples import is_train
from quotemill.learning.model import DirectionModel
from quotemill.learning.scoring import score_by_set
from quotemill.learning.trees import DEFAULT_SETTINGS, Trees, TreeSettings, nodes_of
from quotemill.marts.features import MODEL_INPUTS, NUMERIC_FEATURES

_ALL_INPUTS, _WITHOUT_COIN, _COIN_ALONE = range(3)


def explain(df: DataFrame, classifier: Classifier, examples: DataFrame) -> DataFrame:
    """Return each feature's `contribution` to the log odds, along with `prob_up`, for every row of `df`.

    A node's value is the mean output of the `examples` that reach it, and each parent-to-child change is attributed to
    the split feature. Contributions therefore sum to the row's log odds minus `base_log_odds`, the mean over `examples`.
    """
    model = classifier.model
    trees = classifier.model.trees
    means = _node_means(
        trees, _leaf_counts(with_leans(examples, classifier.coins), model)
    )

    @pandas_udf("prob_up double, contributions array<double>")
    def compute_contributions(inputs: pd.DataFrame) -> pd.DataFrame:
        bins = BinnedRows(model.binning.apply(inputs))
        contribs = np.zeros((len(inputs), len(MODEL_INPUTS)))
        for tree in range(len(trees)):
            leaves = trees.route(tree, trees.depth, bins)
            for level in range(trees.depth):
                child = leaves >> (trees.depth - level - 1)
                feature = trees.feature[tree, nodes_of(level)][child >> 1]
                contribs[np.arange(len(inputs)), feature] += (
                    means[level + 1][tree, child] - means[level][tree, child >> 1]
                )
        return pd.DataFrame(
            {"prob_up": model.prob_up(inputs), "contributions": list(contribs)}
        )

    attributed = with_leans(df, classifier.coins).withColumn(
        "why", compute_contributions(struct(*ENCODED_INPUTS))
    )
    contribs_by_feature = map_from_arrays(lit(list(MODEL_INPUTS)), "why.contributions")
    base_log_odds = lit(model.base_margin + float(means[0].sum())).alias(
        "base_log_odds"
    )
    return attributed.select(
        "*", explode(contribs_by_feature).alias("feature", "contribution")
    ).select(
        "coin_id",
        "feature",
        "report_date",
        "why.prob_up",
        base_log_odds,
        "contribution",
    )


def coin_ablation(
    split_examples: DataFrame, settings: TreeSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return per-coin test accuracy with and without the coin feature, and `coin_prob` from a coin-only model.

    The three models are trained in the same passes over the data. A feature is ablated by making it constant.
    """
    variant = col("training_set")
    masked_cols = {
        name: when(variant != _COIN_ALONE, col(name)) for name in NUMERIC_FEATURES
    }
    masked_cols["coin_id"] = when(variant != _WITHOUT_COIN, col("coin_id")).otherwise(
        ""
    )
    variants = split_examples.withColumn(
        "training_set", explode(lit([_ALL_INPUTS, _WITHOUT_COIN, _COIN_ALONE]))
    )
    fitted = fit_each(
        variants.where(is_train()).withColumns(masked_cols), array(variant), [settings]
    )

    def compute_accuracy(variant_id: int) -> Column:
        return avg(
            when(
                variant == variant_id, (col("predicted") == col("label")).cast("double")
            )
        )

    is_coin_only = variant == _COIN_ALONE
    return (
        score_by_set(variants.where(is_coin_only | ~is_train()), fitted)
        .groupBy("coin_id")
        .agg(
            count_if(is_coin_only & is_train()).alias("n_train"),
            count_if(is_coin_only & ~is_train()).alias("n_test"),
            compute_accuracy(_ALL_INPUTS).alias("accuracy"),
            compute_accuracy(_WITHOUT_COIN).alias("accuracy_without_coin"),
            F.max(when(is_coin_only, col("prob_up"))).alias("coin_prob"),
        )
    )


def _leaf_counts(encoded: DataFrame, model: DirectionModel) -> np.ndarray:
    """Count the rows that reach each leaf of each tree."""
    trees = model.trees
    counts = np.zeros(model.trees.leaf.shape)

    def count_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        local_counts = np.zeros_like(counts)
        for bins in map(BinnedRows, map(model.binning.apply, batches)):
            for tree in range(len(trees)):
                local_counts[tree] += np.bincount(
                    trees.route(tree, trees.depth, bins),
                    minlength=local_counts.shape[1],
                )
        yield pd.DataFrame(
            {"leaf": np.arange(local_counts.size), "n": local_counts.ravel()}
        )

    partial_counts = encoded.select(*ENCODED_INPUTS).mapInPandas(
        count_partition, "leaf bigint, n double"
    )
    for leaf, n_rows in partial_counts.groupBy("leaf").sum("n").collect():
        counts.flat[leaf] = n_rows
    return counts


def _node_means(trees: Trees, leaf_counts: np.ndarray) -> list[np.ndarray]:
    """Return the count-weighted mean leaf value under each node, as one (trees, nodes) matrix per level."""
    means = []
    for level in range(trees.depth):
        shape = (len(trees), 2**level, 2 ** (trees.depth - level))
        sums, counts = (
            (leaf_counts * factor).reshape(shape).sum(axis=2)
            for factor in (trees.leaf, 1)
        )
        means.append(sums / np.maximum(counts, 1))
    return [*means, trees.leaf]
