"""Reports on landed responses, coin lists and load history, run against a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from quotemill.ingest import audit, currencies, lists, profile
from quotemill.marts.reading import read_raw_prices
from quotemill.session import allow_duplicate_json_keys
from quotemill.sources.inputs import read_input


def response_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the paths and types in landed documents to detect schema drift before it nulls out a column."""
    allow_duplicate_json_keys(spark)
    return profile.schema_profile(read_input(spark, data_dir, "price_responses"))


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each load attempt's rows with its coin list to find silent data loss and writes by failed attempts."""
    coin_lists = read_input(spark, data_dir, "coin_lists")
    load_runs = read_input(spark, data_dir, "load_runs")
    return audit.reconcile_loads(
        read_raw_prices(spark, data_dir), load_runs, coin_lists
    )


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the arrival delays of the first and final rows of coin-days, to help size the rebuild lookback window."""
    return audit.arrival_delays(read_raw_prices(spark, data_dir))


def coin_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find blank, duplicate, misspelled and unknown coin list entries, with a suggested id for misspellings."""
    return lists.find_invalid_entries(
        read_input(spark, data_dir, "coin_lists"), read_raw_prices(spark, data_dir)
    )


def daily_exchange_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily exchange rates implied by coin prices, for converting USD values and detecting bad quotes."""
    allow_duplicate_json_keys(spark)
    responses = read_input(spark, data_dir, "price_responses")
    coin_lists = read_input(spark, data_dir, "coin_lists")
    return currencies.daily_rates(currencies.currency_quotes(responses, coin_lists))
