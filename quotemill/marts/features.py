"""The feature model: lags, relative changes, RSI and a label for the direction of the next price move.

Offsets are measured in rows per coin, not days. All inputs must have one row per coin and day.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, isnotnull, lag, lead, stddev_samp, when

from quotemill.functions.numbers import (
    direction_label,
    gain,
    loss,
    relative_change,
    relative_strength_index,
)
from quotemill.marts.facts import moving_average_window, moving_averages
from quotemill.marts.staging import (
    MEASURES,
    PANEL_KEY,
    coin_window,
    apply_column_aliases,
)

LAGS = (1, 7)
LABEL = "target_direction"
# Numeric columns in feature view order. Together with `coin_id`, they form the model's 23 inputs.
NUMERIC_FEATURES = (
    "price",
    "lag_price_1d",
    "lag_price_7d",
    "price_moving_avg_7d",
    "cap",
    "lag_cap_1d",
    "lag_cap_7d",
    "cap_moving_avg_7d",
    "volume",
    "lag_volume_1d",
    "lag_volume_7d",
    "volume_moving_avg_7d",
    "price_diff_1d",
    "price_diff_7d",
    "price_diff_avg_7d",
    "cap_diff_1d",
    "cap_diff_7d",
    "cap_diff_avg_7d",
    "volume_diff_1d",
    "volume_diff_7d",
    "volume_diff_avg_7d",
    "rsi_7d",
)
MODEL_INPUTS = ("coin_id", *NUMERIC_FEATURES)
FEATURE_COLUMNS = (*PANEL_KEY, *NUMERIC_FEATURES, LABEL)


def price_features(facts: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Compute the 25 feature columns from deduplicated `facts`, retaining `extra_columns`. Rows are unsorted."""
    window = coin_window()
    lags, changes = {}, {}
    for measure in MEASURES:
        value = col(measure)
        for offset in LAGS:
            lags[f"lag_{measure}_{offset}d"] = lag(value, offset).over(window)
            changes[f"{measure}_diff_{offset}d"] = relative_change(
                value, col(f"lag_{measure}_{offset}d")
            )
        changes[f"{measure}_diff_avg_7d"] = relative_change(
            value, col(f"{measure}_moving_avg_7d")
        )
    label = direction_label(col("price"), lead("price").over(window))
    return (
        _with_gain_and_loss(
            apply_column_aliases(facts).withColumns({**lags, LABEL: label})
        )
        .withColumns(
            {
                **changes,
                "rsi_7d": relative_strength_index(col("avg_gain"), col("avg_loss")),
            }
        )
        .select(*FEATURE_COLUMNS, *extra_columns)
    )


def sort_by_coin_and_date(features: DataFrame) -> DataFrame:
    """Sort by coin and date. This requires a shuffle, so it is left to consumers that display or export the rows."""
    return features.orderBy(*PANEL_KEY)


def rolling_volatility(panel: DataFrame) -> DataFrame:
    """Compute the sample standard deviation of the last seven prices, and the average gain and loss for `rsi_7d`."""
    lagged = panel.withColumn("lag_price_1d", lag("price").over(coin_window()))
    volatility = (
        stddev_samp("price")
        .over(moving_average_window(coin_window()))
        .alias("volatility_7d")
    )
    return _with_gain_and_loss(lagged).select(
        *PANEL_KEY, volatility, "avg_gain", "avg_loss"
    )


def training_rows(features: DataFrame) -> DataFrame:
    """Select feature rows with a label and a week of history. Unchanged prices (label -1) are kept."""
    return features.filter(isnotnull(LABEL) & isnotnull("lag_price_7d"))


def compute_feature_upserts(
    stored: DataFrame, incoming: DataFrame, day: date
) -> DataFrame:
    """Compute upserts to the feature table from the `incoming` panel rows for `day`.

    For each coin on that day, add its new row (`action` 'insert') and fill in the label of its previous
    row ('update'). `stored` must contain each such coin's last eight feature rows before `day`.
    Stored rows on or after `day` are ignored, so reruns are idempotent.
    """
    report_date = col("report_date")
    history = stored.filter(report_date < day).select(*incoming.columns)
    averages = moving_averages(
        coin_window(), {f"{measure}_moving_avg_7d": measure for measure in MEASURES}
    )
    features = price_features(history.unionByName(incoming).withColumns(averages))
    action = when(report_date == day, "insert").when(
        lead(report_date).over(coin_window()) == day, "update"
    )
    return features.withColumn("action", action).filter(isnotnull("action"))


def _with_gain_and_loss(lagged: DataFrame) -> DataFrame:
    change = col("price") - col("lag_price_1d")
    window = moving_average_window(coin_window())
    averages = {
        "avg_gain": avg(gain(change)).over(window),
        "avg_loss": avg(loss(change)).over(window),
    }
    return lagged.withColumns(averages)
