"""The daily incremental fact model, computed with a fixed lookback period.

Moving average frames are measured in rows, whereas the lookback is measured in days. When dates are
missing, the lookback can truncate the frame; `find_lookback_divergence` reports the affected rows.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    col,
    count,
    date_sub,
    get,
    lag,
    lit,
    max_by,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from quotemill.functions.dates import days_between
from quotemill.functions.numbers import count_non_null
from quotemill.marts.facts import (
    MOVING_AVERAGES,
    PASSTHROUGH_COLUMNS,
    FACT_COLUMNS,
    WINDOW_ROWS,
    full_refresh,
    moving_average_window,
)
from quotemill.marts.staging import (
    PANEL_KEY,
    coin_window,
    days_late,
    has_non_null_key,
    get_latest_rows,
    apply_column_aliases,
)

LOOKBACK_DAYS = 7


def get_lookback_dates(first: date, last: date) -> list[date]:
    """Return the input dates needed to build the facts from `first` to `last`."""
    return days_between(first - timedelta(days=LOOKBACK_DAYS), last)


def build_daily_increment(staged: DataFrame, day: date) -> DataFrame:
    """Build one day's fact rows, including duplicates, using only that day and its lookback period."""
    recent = staged.filter(col("report_date").isin(get_lookback_dates(day, day)))
    return full_refresh(recent).filter(col("report_date") == day)


def backfill(
    staged: DataFrame, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Backfill deduplicated facts from `first` to `last` in a single pass, matching the result of daily builds."""
    report_date = col("report_date")
    if first:
        staged = staged.filter(report_date >= date_sub(lit(first), LOOKBACK_DAYS))
    if last:
        staged = staged.filter(report_date <= last)
    averages = {
        name: _lookback_average(source, "id")
        for name, source in MOVING_AVERAGES.items()
    }
    facts = _with_day_number(
        get_latest_rows(staged.select(*PASSTHROUGH_COLUMNS))
    ).withColumns(averages)
    return (facts.filter(report_date >= first) if first else facts).select(
        *FACT_COLUMNS
    )


def find_lookback_divergence(panel: DataFrame) -> DataFrame:
    """Find rows whose window frame is truncated by the lookback, with their full and incremental averages."""
    row_window, range_window = _build_windows("coin_id")
    n_dropped = count("*").over(row_window) - count("*").over(range_window)
    comparison = _with_day_number(panel).select(
        *PANEL_KEY,
        F.min("report_date").over(row_window).alias("oldest_date"),
        n_dropped.cast("int").alias("n_dropped"),
        avg("price").over(row_window).alias("full_avg"),
        avg("price").over(range_window).alias("increment_avg"),
    )
    return comparison.filter(col("n_dropped") > 0)


def point_in_time_averages(raw: DataFrame) -> DataFrame:
    """Return each coin-day's price and average as of its run date (the next day), alongside the final values.

    Each day contributes to the averages of the next seven days, each with its own cut-off. A single
    aggregation captures the price as of every cut-off, which avoids joining or exploding raw rows.
    """
    as_of_prices = {
        f"known_{index}": price for index, price in enumerate(_point_in_time_prices())
    }
    final_avg = _lookback_average("final_price", "coin_id")
    windowed = _with_day_number(_prices_by_age(raw)).withColumns(
        {**as_of_prices, "final_avg": final_avg}
    )
    known_avg = try_divide(
        sum(map(zeroifnull, as_of_prices)), count_non_null(as_of_prices)
    )
    was_known = col("days_late") <= 0
    return windowed.select(
        *PANEL_KEY,
        was_known.alias("was_known"),
        col("price_at_age")[0].alias("known_price"),
        when(was_known, known_avg).alias("known_avg"),
        "final_price",
        "final_avg",
    )


def _prices_by_age(raw: DataFrame) -> DataFrame:
    """Return each coin-day's final price, first load delay and prices as of 0 to 7 days after its run date."""
    as_of_row_ids = [
        when(col("days_late") <= age, col("row_id")) for age in range(LOOKBACK_DAYS + 1)
    ]
    return (
        apply_column_aliases(raw.filter(has_non_null_key()))
        .withColumn("days_late", days_late())
        .groupBy(*PANEL_KEY)
        .agg(
            max_by("price", "row_id").alias("final_price"),
            F.min("days_late").alias("days_late"),
            array(*(max_by("price", row_id) for row_id in as_of_row_ids)).alias(
                "price_at_age"
            ),
        )
    )


def _point_in_time_prices() -> list[Column]:
    """Return the prices in a row's window frame as of its run date, oldest first; null where unavailable."""
    window = coin_window().orderBy("day_number")
    was_loaded, prices = [], []
    for offset in range(LOOKBACK_DAYS + 1):
        age = col("day_number") - lag("day_number", offset).over(window)
        was_loaded.append(
            (age <= LOOKBACK_DAYS) & (lag("days_late", offset).over(window) <= age)
        )
        prices.append(get(lag("price_at_age", offset).over(window), age))
    # The lookback spans one day more than the frame, so its oldest row is used only if another row was missing.
    prices[-1] = when(array_contains(array(*was_loaded[:-1]), False), prices[-1])
    return prices[::-1]


def _with_day_number(df: DataFrame) -> DataFrame:
    return df.withColumn("day_number", unix_date("report_date"))


def _build_windows(key: str) -> tuple[WindowSpec, WindowSpec]:
    """Return the seven-row window and the lookback range window, which share a single sort."""
    window = coin_window(key).orderBy("day_number")
    return moving_average_window(window), window.rangeBetween(-LOOKBACK_DAYS, 0)


def _lookback_average(source: str, key: str) -> Column:
    # With one row per day, one frame always contains the other, so their intersection is the smaller frame.
    row_window, range_window = _build_windows(key)
    is_truncated = count("*").over(range_window) < WINDOW_ROWS
    return when(is_truncated, avg(source).over(range_window)).otherwise(
        avg(source).over(row_window)
    )
