"""Label distributions and rule-based baselines that require no trained model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    countDistinct,
    count_if,
    greatest,
    lag,
    trunc,
    try_divide,
    when,
)

from quotemill.marts.features import LABEL
from quotemill.marts.staging import coin_window

OVERSOLD_BELOW, OVERBOUGHT_ABOVE = 30, 70


def label_baselines(features: DataFrame) -> DataFrame:
    """Compute each coin's label counts and the accuracy of the majority-class and previous-label baselines."""
    label = col(LABEL)
    previous_label = col("previous_label")
    n_up = count_if(label == 1)
    n_down = count_if(label == 0)
    matches_previous = when(
        label.isin(0, 1) & previous_label.isin(0, 1),
        (label == previous_label).cast("double"),
    )
    return (
        features.withColumn("previous_label", lag(label).over(coin_window()))
        .groupBy("coin_id")
        .agg(
            n_up.alias("n_up"),
            n_down.alias("n_down"),
            count_if(label == -1).alias("n_other"),
            count_if(label.isNull()).alias("n_unlabelled"),
            try_divide(greatest(n_up, n_down), n_up + n_down).alias(
                "majority_accuracy"
            ),
            avg(matches_previous).alias("repeat_accuracy"),
        )
    )


def rsi_zone_outcomes(examples: DataFrame) -> DataFrame:
    """Compute the monthly share of price increases after oversold, neutral and overbought `rsi_7d` values."""
    # Round so that floating-point error does not push a value at a threshold into the wrong zone.
    rsi = F.round("rsi_7d", 6)
    zone = when(rsi < OVERSOLD_BELOW, "oversold").when(
        rsi > OVERBOUGHT_ABOVE, "overbought"
    )
    return (
        examples.withColumns(
            {"month": trunc("report_date", "month"), "zone": zone.otherwise("neutral")}
        )
        .groupBy("month", "zone")
        .agg(
            count("*").alias("n_examples"),
            countDistinct("coin_id").alias("n_coins"),
            avg("label").alias("up_share"),
        )
    )
