"""Daily return analyses: market beta, similarity between coins and correlation with forum activity."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    count,
    covar_pop,
    lead,
    map_from_entries,
    size,
    struct,
    try_divide,
    unix_date,
    var_pop,
    when,
)

from quotemill.functions.numbers import correlation, has_multiple_values
from quotemill.marts.staging import (
    PANEL_KEY,
    coin_window,
    compute_daily_returns,
    with_daily_return,
)
from quotemill.operators.similarity import find_cosine_peers

# Minimum sample sizes; estimates from fewer observations are too unreliable to report.
MIN_DAYS = 20
MIN_DAYS_FOR_PEERS = 30
PEER_SIMILARITY_THRESHOLD = 0.9

COMMUNITY_MEASURES = {
    "posts": "posts_48h",
    "comments": "comments_48h",
    "accounts": "accounts_active_48h",
}


def market_beta(panel: DataFrame) -> DataFrame:
    """Fit an OLS regression of each coin's daily returns on the equal-weighted market return."""
    returns = compute_daily_returns(panel).select(
        *PANEL_KEY, col("daily_return").alias("own")
    )
    market_returns = returns.groupBy("report_date").agg(avg("own").alias("market"))
    beta = when(
        has_multiple_values("market"),
        try_divide(covar_pop("own", "market"), var_pop("market")),
    )
    # Broadcast the market returns (one row per calendar day) to preserve the partitioning by coin.
    return (
        returns.join(broadcast(market_returns), "report_date")
        .groupBy("coin_id")
        .agg(
            count("*").alias("n_days"),
            beta.alias("beta"),
            (avg("own") - beta * avg("market")).alias("alpha"),
            (correlation("own", "market") ** 2).alias("r_squared"),
        )
        .filter(col("n_days") >= MIN_DAYS)
    )


def community_signal(panel: DataFrame) -> DataFrame:
    """Correlate daily activity with the next day's return for each coin and forum measure."""
    # Returns require consecutive calendar days, so a non-null return in the next row is always the next day's.
    activity = with_daily_return(panel).select(
        "coin_id",
        lead("daily_return").over(coin_window()).alias("next_return"),
        *(col(column).alias(measure) for measure, column in COMMUNITY_MEASURES.items()),
    )
    return (
        activity.unpivot(
            ["coin_id", "next_return"], list(COMMUNITY_MEASURES), "measure", "activity"
        )
        .dropna()
        .groupBy("coin_id", "measure")
        .agg(
            count("*").alias("n_pairs"),
            correlation("activity", "next_return").alias("correlation"),
        )
        .filter(col("n_pairs") >= MIN_DAYS)
    )


def find_tracking_peers(
    panel: DataFrame, threshold: float = PEER_SIMILARITY_THRESHOLD
) -> DataFrame:
    """Find one peer with similar returns per coin. A few matches may be missed, but cosine similarities are exact."""
    vectors = build_return_series(panel, MIN_DAYS_FOR_PEERS).toDF("id", "vector")
    return find_cosine_peers(vectors, threshold).toDF(
        "coin_id", "peer_id", "similarity"
    )


def build_return_series(panel: DataFrame, min_days: int) -> DataFrame:
    """Collect each coin's `returns` into a map keyed by epoch day. Its size is bounded by the date range."""
    entry = struct(unix_date("report_date"), "daily_return")
    series = (
        compute_daily_returns(panel)
        .groupBy("coin_id")
        .agg(map_from_entries(collect_list(entry)).alias("returns"))
    )
    return series.filter(size("returns") >= min_days)
