"""Readers that load query inputs from a data directory as raw prices, the price panel or features."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.marts.staging import build_price_panel
from quotemill.marts.views import create_feature_view_from_raw
from quotemill.sources.inputs import read_input


def read_raw_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "raw_prices")


def read_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw prices and deduplicate them to one row per coin and day."""
    return build_price_panel(read_raw_prices(spark, data_dir))


def read_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the feature view and its upstream views, and return the features."""
    return create_feature_view_from_raw(read_raw_prices(spark, data_dir))
