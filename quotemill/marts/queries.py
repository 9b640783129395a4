"""Entry points that run the read-only models on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.marts import coins, features, lookback, views
from quotemill.marts.reading import read_features, read_panel, read_raw_prices


def staging_passthrough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging view, which passes all source rows and columns through unchanged."""
    return views.create_staging_view(read_raw_prices(spark, data_dir))


def staging_clean_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned row per coin and day with aliased columns, and register the `clean_prices` view."""
    return views.create_clean_view(read_raw_prices(spark, data_dir))


def price_features(
    spark: SparkSession, data_dir: str, ordered: bool = False
) -> DataFrame:
    """Build staging, facts and features end to end, and register the `price_features` view.

    If `ordered` is true, the result is sorted by coin and date.
    """
    features_df = read_features(spark, data_dir)
    return features.sort_by_coin_and_date(features_df) if ordered else features_df


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volatility, average gain and average loss over a seven-row rolling window per coin."""
    return features.rolling_volatility(read_panel(spark, data_dir))


def lookback_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coin-days for which an incremental build and a full refresh average different rows."""
    return lookback.find_lookback_divergence(read_panel(spark, data_dir))


def point_in_time_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare prices and averages as of their run date with the final values to expose look-ahead bias."""
    return lookback.point_in_time_averages(read_raw_prices(spark, data_dir))


def coin_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the ids under which an asset was listed and relisted, so that its history can be joined."""
    return coins.build_identity_groups(read_raw_prices(spark, data_dir))
