"""Read-only data quality reports over a directory of input tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from quotemill.marts.facts import full_refresh
from quotemill.marts.reading import read_panel, read_raw_prices
from quotemill.quality import anomalies, freshness, rules
from quotemill.sources.inputs import read_input


def rule_driven_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the quality rules against the raw table; invalid rules are reported without blocking the rest."""
    return rules.evaluate_rules(
        read_raw_prices(spark, data_dir), read_input(spark, data_dir, "quality_rules")
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate (coin, date) keys in the raw table, distinguishing matching from conflicting duplicates."""
    return anomalies.find_duplicate_keys(read_raw_prices(spark, data_dir))


def price_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report prices that changed when a (coin, date) key was reloaded."""
    return anomalies.find_price_revisions(read_raw_prices(spark, data_dir))


def date_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report date gaps in each coin's history, which make row-based lags span more days than their names imply."""
    return anomalies.date_gaps(read_panel(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report price outliers relative to neighbouring rows, such as zeros and misplaced decimal points."""
    return anomalies.price_outliers(read_panel(spark, data_dir))


def frozen_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report runs of unchanged prices, which produce no labels and register as overbought."""
    return anomalies.find_stale_price_runs(read_panel(spark, data_dir))
