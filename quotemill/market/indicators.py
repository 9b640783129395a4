"""Per-coin technical indicators, computed with windows over the panel and a single shuffle by coin."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    first,
    isnotnull,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    struct,
    when,
    zeroifnull,
)

from quotemill.functions.dates import explode_date_range, explode_periods
from quotemill.functions.numbers import (
    gain,
    positive_or_null,
    loss,
    relative_strength_index,
)
from quotemill.marts.facts import moving_average_window
from quotemill.marts.staging import PANEL_KEY, coin_window
from quotemill.operators.smoothing import with_exponential_averages

# Relative tolerance within which a price is considered neither above nor below its moving average.
CROSSING_TOLERANCE = 1e-9


def period_candles(panel: DataFrame) -> DataFrame:
    """Aggregate rows with a positive price into weekly and monthly OHLCV candles."""
    positive_volume = positive_or_null("volume")
    return (
        panel.filter(col("price") > 0)
        .select(*PANEL_KEY, "price", "volume")
        # Repartition by coin first so that neither roll-up needs another shuffle.
        .repartition("coin_id")
        .select("*", explode_periods("report_date", "week", "month"))
        .groupBy("coin_id", "period", "period_start")
        .agg(
            min_by("price", "report_date").alias("open_price"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            max_by("price", "report_date").alias("close_price"),
            count("*").cast("int").alias("n_days"),
            zeroifnull(F.sum(positive_volume)).alias("total_volume"),
            (F.sum(col("price") * positive_volume) / F.sum(positive_volume)).alias(
                "weighted_price"
            ),
        )
    )


def calendar_filled_prices(panel: DataFrame) -> DataFrame:
    """Forward-fill prices to one row per calendar day between each coin's first and last price."""
    next_price_date = lead("report_date").over(coin_window())
    quotes = panel.filter(isnotnull("price")).select(
        "coin_id",
        "price",
        col("report_date").alias("priced_on"),
        coalesce(date_sub(next_price_date, 1), "report_date").alias("valid_through"),
    )
    return quotes.withColumn(
        "report_date", explode_date_range(col("priced_on"), col("valid_through"))
    ).select(
        *PANEL_KEY,
        "price",
        datediff("report_date", "priced_on").alias("days_stale"),
        lag("price", 7).over(coin_window()).alias("price_7_days_ago"),
        avg("price")
        .over(moving_average_window(coin_window()))
        .alias("calendar_avg_7d"),
    )


def moving_average_crossovers(panel: DataFrame) -> DataFrame:
    """Find the dates when a price crosses its seven-row moving average, with the previous trend's duration."""
    window = coin_window()
    average = col("price_moving_avg_7d")
    deviation = col("price") - average
    tolerance = CROSSING_TOLERANCE * F.abs(average)
    return (
        panel.withColumn(
            "price_moving_avg_7d", avg("price").over(moving_average_window(window))
        )
        .withColumn(
            "side",
            when(deviation > tolerance, "above").when(-deviation > tolerance, "below"),
        )
        .filter(isnotnull("side"))
        .withColumn("starts_trend", ~col("side").eqNullSafe(lag("side").over(window)))
        .filter("starts_trend")
        .withColumn(
            "days_in_trend", datediff("report_date", lag("report_date").over(window))
        )
        .filter(isnotnull("days_in_trend"))
        .select(*PANEL_KEY, "side", "price", average, "days_in_trend")
    )


def max_drawdown(panel: DataFrame) -> DataFrame:
    """Compute each coin's maximum drawdown, with its peak, trough and recovery dates."""
    cumulative_window = coin_window().rowsBetween(Window.unboundedPreceding, 0)
    unbounded_window = coin_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    price, day = col("price"), col("report_date")
    change = price / col("peak.price") - 1
    # Structs compare field by field, so ties resolve to the latest peak (max) and the earliest trough (min).
    drawdown = struct(change.alias("change"), day.alias("trough_date"), "peak")
    has_recovered = (day > col("worst.trough_date")) & (
        price >= col("worst.peak.price")
    )
    return (
        panel.filter(price > 0)
        .withColumn("peak", F.max(struct(price, day)).over(cumulative_window))
        .withColumn("worst", F.min(when(change < 0, drawdown)).over(unbounded_window))
        .groupBy("coin_id")
        .agg(
            zeroifnull(-first("worst.change")).alias("max_drawdown"),
            first("worst.peak.report_date").alias("peak_date"),
            first("worst.trough_date").alias("trough_date"),
            F.min(when(has_recovered, day)).alias("recovery_date"),
        )
    )


def ema_macd(
    panel: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Compute the fast and slow EMAs, the MACD and its signal line from positive prices."""

    def alpha(span: int) -> float:
        return 2 / (span + 1)

    ema_specs = {f"ema_{span}": ("price", alpha(span)) for span in (fast, slow)}
    return (
        panel.filter(col("price") > 0)
        .select(*PANEL_KEY, "price")
        .transform(with_exponential_averages, *PANEL_KEY, ema_specs)
        .withColumn("macd", col(f"ema_{fast}") - col(f"ema_{slow}"))
        .transform(
            with_exponential_averages,
            *PANEL_KEY,
            {"macd_signal": ("macd", alpha(signal))},
        )
        .drop("price")
    )


def smoothed_rsi(panel: DataFrame, period: int = 7) -> DataFrame:
    """Compute Wilder's RSI, seeding the smoothed averages with simple means over the first `period` changes."""
    window = coin_window()
    n_changes = col("n_changes")

    def seed_with_mean(value: Column) -> Column:
        initial_mean = (
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)) / period
        )
        return when(n_changes == period, initial_mean).otherwise(value)

    changes = panel.filter(isnotnull("price")).select(
        *PANEL_KEY,
        (col("price") - lag("price").over(window)).alias("change"),
        (row_number().over(window) - 1).alias("n_changes"),
    )
    ema_specs = {"avg_gain": ("gain", 1 / period), "avg_loss": ("loss", 1 / period)}
    return (
        changes.withColumns(
            {
                "gain": seed_with_mean(gain(col("change"))),
                "loss": seed_with_mean(loss(col("change"))),
            }
        )
        .filter(n_changes >= period)
        .transform(with_exponential_averages, *PANEL_KEY, ema_specs)
        .select(
            *PANEL_KEY,
            *ema_specs,
            relative_strength_index(col("avg_gain"), col("avg_loss")).alias("rsi"),
        )
    )
