"""Entry points that run the market analyses on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.market import clusters, diversification, indicators, overview, relations
from quotemill.marts.reading import read_panel
from quotemill.sources.inputs import read_input


def market_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily total cap and volume, the largest coin's dominance, market breadth and the median return."""
    return overview.compute_daily_summary(read_panel(spark, data_dir))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and losers for each day."""
    return overview.top_movers(read_panel(spark, data_dir))


def market_cap_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's daily market cap rank."""
    return overview.rank_by_market_cap(read_panel(spark, data_dir))


def cap_weighted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a chain-linked, cap-weighted market index with a base of 100."""
    return overview.cap_weighted_index(read_panel(spark, data_dir))


def period_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's weekly and monthly OHLCV candles."""
    return indicators.period_candles(read_panel(spark, data_dir))


def calendar_filled_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forward-filled daily prices per coin, so that seven rows span seven calendar days."""
    return indicators.calendar_filled_prices(read_panel(spark, data_dir))


def moving_average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates when a coin's price crosses its seven-row moving average."""
    return indicators.moving_average_crossovers(read_panel(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's maximum drawdown and recovery date."""
    return indicators.max_drawdown(read_panel(spark, data_dir))


def ema_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 12- and 26-period EMAs, the MACD and its signal line over the full history."""
    return indicators.ema_macd(read_panel(spark, data_dir))


def smoothed_rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Wilder's smoothed relative strength index over the full history."""
    return indicators.smoothed_rsi(read_panel(spark, data_dir))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's beta against the overall market."""
    return relations.market_beta(read_panel(spark, data_dir))


def community_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation between each coin's forum activity and its next-day return."""
    return relations.community_signal(read_panel(spark, data_dir))


def list_return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure diversification as the pairwise return correlations of the coins in each list."""
    return diversification.compute_list_correlations(
        read_panel(spark, data_dir), read_input(spark, data_dir, "coin_lists")
    )


def approx_tracking_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find coins that track another coin, such as wrapped tokens, and are double-counted in market metrics."""
    return relations.find_tracking_peers(read_panel(spark, data_dir))


def coin_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group coins into four clusters by price behaviour."""
    return clusters.cluster_by_behaviour(read_panel(spark, data_dir))
