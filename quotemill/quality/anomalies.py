"""Anomaly reports for rows that pass row-level checks but distort a coin's time series."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    countDistinct,
    date_add,
    date_sub,
    datediff,
    get,
    isnotnull,
    lag,
    lead,
    sort_array,
    struct,
    try_divide,
    when,
)

from quotemill.functions.numbers import count_non_null, relative_change
from quotemill.functions.planning import pushdown_barrier
from quotemill.marts.staging import (
    MEASURES,
    PANEL_KEY,
    coin_window,
    days_late,
    has_non_null_key,
    apply_column_aliases,
)
from quotemill.operators.ordered import with_trailing_window_columns

NEIGHBOURS_EACH_SIDE = 3
MIN_NEIGHBOURS = 3
OUTLIER_FACTOR = 5.0
MIN_STALE_PRICE_ROWS = 3


def find_duplicate_keys(raw_df: DataFrame) -> DataFrame:
    """Find (coin, date) keys with multiple raw rows. `n_variants` is 1 if the duplicates match on all measures."""
    return (
        apply_column_aliases(raw_df.filter(has_non_null_key()))
        .groupBy(col("coin_id").alias("id"), "report_date")
        .agg(
            count("*").alias("n_rows"),
            countDistinct("load_id").alias("n_loads"),
            countDistinct(struct(*MEASURES)).alias("n_variants"),
            F.max("row_id").alias("last_row_id"),
        )
        .filter(col("n_rows") > 1)
    )


def find_price_revisions(raw_df: DataFrame) -> DataFrame:
    """Find raw rows that changed the price of a previously loaded (coin, date) key."""

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "old_row_id": lag("row_id").over(window),
            "old_price": lag("new_price").over(window),
        }

    prices_df = apply_column_aliases(raw_df.filter(has_non_null_key())).select(
        "row_id",
        *PANEL_KEY,
        col("price").alias("new_price"),
        days_late().alias("days_late"),
    )
    old, new = col("old_price"), col("new_price")
    # Every list loads the top coin, so even a single (coin, date) key can have an unbounded number of rows.
    return (
        with_trailing_window_columns(
            prices_df, PANEL_KEY, ["row_id"], 1, build_lag_columns
        )
        .filter(isnotnull("old_row_id") & ~new.eqNullSafe(old))
        .select(
            "row_id",
            *PANEL_KEY,
            old,
            new,
            relative_change(new, old).alias("relative_change"),
            "days_late",
        )
    )


def date_gaps(panel_df: DataFrame) -> DataFrame:
    """Find the ranges of missing dates between each coin's consecutive rows."""
    gaps_df = panel_df.select(
        "coin_id",
        date_add(lag("report_date").over(coin_window()), 1).alias("gap_start"),
        date_sub("report_date", 1).alias("gap_end"),
    )
    return gaps_df.withColumn("n_days", datediff("gap_end", "gap_start") + 1).filter(
        col("n_days") > 0
    )


def price_outliers(panel_df: DataFrame, factor: float = OUTLIER_FACTOR) -> DataFrame:
    """Find prices more than `factor` times above or below the median of their neighbouring rows."""
    offsets = [
        offset
        for offset in range(-NEIGHBOURS_EACH_SIDE, NEIGHBOURS_EACH_SIDE + 1)
        if offset
    ]
    neighbour_cols = {
        f"neighbour_{i}": lead("price", offset).over(coin_window())
        for i, offset in enumerate(offsets)
    }
    n = count_non_null(neighbour_cols)
    # The array is sorted in descending order, so nulls come last.
    upper, lower = (
        get("neighbours", (position / 2).cast("int")) for position in (n - 1, n)
    )
    median = when(n >= MIN_NEIGHBOURS, (lower + upper) / 2)
    # Round so that floating-point error does not flag a ratio exactly at the threshold.
    is_outlier = ~F.round("ratio", 9).between(1 / factor, factor)
    return (
        panel_df.filter(col("price") >= 0)
        .withColumns(neighbour_cols)
        .withColumn("neighbours", sort_array(array(*neighbour_cols), asc=False))
        .select(*PANEL_KEY, "price", pushdown_barrier(median).alias("neighbour_median"))
        .withColumn("ratio", try_divide("price", "neighbour_median"))
        .filter(is_outlier)
    )


def find_stale_price_runs(
    panel_df: DataFrame, min_rows: int = MIN_STALE_PRICE_ROWS
) -> DataFrame:
    """Find runs of at least `min_rows` consecutive rows in which a coin's price is unchanged.

    `is_ongoing` is true if the run includes the coin's latest row, indicating a pegged coin or a stale quote.
    """
    window = coin_window()
    price_changed = ~col("price").eqNullSafe(lag("price").over(window))
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        panel_df.withColumns(
            {
                "has_moved": price_changed,
                "is_newest": lead("report_date").over(window).isNull(),
            }
        )
        .withColumn(
            "first_date",
            F.max(when(col("has_moved"), col("report_date"))).over(cumulative_window),
        )
        .filter(isnotnull("price"))
        .groupBy("coin_id", "first_date")
        .agg(
            F.max("report_date").alias("last_date"),
            F.max("price").alias("price"),
            count("*").alias("n_rows"),
            bool_or("is_newest").alias("is_ongoing"),
        )
        .filter(col("n_rows") >= min_rows)
    )
