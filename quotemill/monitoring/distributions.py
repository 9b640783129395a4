"""Feature distribution profiles and monthly drift metrics."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    isnotnull,
    isnull,
    log,
    percentile_approx,
    posexplode,
    trunc,
    when,
    zip_with,
)

from quotemill.functions.numbers import array_sum
from quotemill.marts.features import LAGS
from quotemill.marts.staging import MEASURES, PANEL_KEY
from quotemill.operators.ordered import rows_at_ranks
from quotemill.sources.scratch import materialize

PROFILED_FEATURES = (*MEASURES, *(f"{measure}_diff_1d" for measure in MEASURES))
# The relative rank error of a reported percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 4000

DRIFT_FEATURES = tuple(f"{measure}_diff_{lag}d" for measure in MEASURES for lag in LAGS)
DRIFT_BINS = 10


def compute_feature_percentiles(
    features: DataFrame, feature_cols: Sequence[str] = PROFILED_FEATURES
) -> DataFrame:
    """Compute approximate percentiles 1 to 99, using one mergeable sketch per feature."""
    edges = percentile_approx(
        "value", [percent / 100 for percent in range(1, 100)], PERCENTILE_ACCURACY
    )
    return (
        _unpivot_features(features, [], feature_cols)
        .groupBy("feature")
        .agg(count("*").alias("n_values"), edges.alias("edges"))
        .select("feature", "n_values", posexplode("edges").alias("position", "edge"))
        .select(
            "feature", (col("position") + 1).alias("percentile"), "n_values", "edge"
        )
    )


def compute_feature_drift(
    features: DataFrame,
    baseline_end: date,
    feature_cols: Sequence[str] = DRIFT_FEATURES,
) -> DataFrame:
    """Compute each feature's monthly population stability index (PSI) against its values before `baseline_end`.

    The bin edges are the exact deciles of the baseline. A PSI above about 0.25 usually indicates significant drift.
    """
    values = _unpivot_features(
        materialize(features.select(*PANEL_KEY, *feature_cols)), PANEL_KEY, feature_cols
    )
    is_baseline = col("report_date") < baseline_end
    bin_index = sum(
        (col("edges")[k] < col("value")).cast("int") for k in range(DRIFT_BINS - 1)
    )
    # Broadcast the deciles, which have only one row per feature. A null month identifies the baseline histogram.
    histograms = materialize(
        values.join(
            broadcast(_compute_decile_edges(values.filter(is_baseline))), "feature"
        )
        .withColumns(
            {
                "month": when(~is_baseline, trunc("report_date", "month")),
                "bin": bin_index,
            }
        )
        .groupBy("feature", "month")
        .agg(count("*").alias("n_values"), _smoothed_shares().alias("shares"))
    )
    baseline = histograms.filter(isnull("month")).select(
        "feature", col("shares").alias("baseline_shares")
    )
    psi = array_sum(
        zip_with("shares", "baseline_shares", lambda p, q: (p - q) * log(p / q))
    )
    monthly_histograms = histograms.filter(isnotnull("month")).join(baseline, "feature")
    return monthly_histograms.select("feature", "month", "n_values", psi.alias("psi"))


def _compute_decile_edges(values: DataFrame) -> DataFrame:
    def decile_ranks(n: Column) -> list[Column]:
        return [ceil(k * n / DRIFT_BINS) for k in range(1, DRIFT_BINS)]

    decile_rows = rows_at_ranks(
        values, ["feature"], ["value", *PANEL_KEY], decile_ranks
    )
    return decile_rows.groupBy("feature").agg(collect_list("value").alias("edges"))


def _smoothed_shares() -> Column:
    """Return an aggregate expression for the bin proportions, with additive smoothing of 0.5 to avoid zeros."""
    total = count("*") + DRIFT_BINS / 2
    return array(
        *((count_if(col("bin") == k) + 0.5) / total for k in range(DRIFT_BINS))
    )


def _unpivot_features(
    features: DataFrame, keys: Sequence[str], feature_cols: Sequence[str]
) -> DataFrame:
    return features.unpivot(list(keys), list(feature_cols), "feature", "value").filter(
        isnotnull("value")
    )
