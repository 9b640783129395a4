"""Dry runs of the jobs against a directory of input tables.

Each query runs the real job against a scratch warehouse in the cluster's shared directory and returns its output,
so a job can be tested on real data without modifying production tables.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from quotemill.functions.dates import days_between, report_day
from quotemill.learning.examples import N_FOLDS
from quotemill.marts.facts import FACT_COLUMNS, full_refresh
from quotemill.marts.features import LABEL
from quotemill.marts.reading import read_features, read_panel, read_raw_prices
from quotemill.marts.staging import (
    MEASURES,
    PANEL_KEY,
    has_non_null_key,
    apply_column_aliases,
)
from quotemill.monitoring.searches import build_run_log
from quotemill.quality.coverage import aggregate_coverage_by_period
from quotemill.session import allow_duplicate_json_keys
from quotemill.sources.inputs import read_input
from quotemill.sources.landing import write_responses, read_responses
from quotemill.sources.schemas import CAP, PRICE, RAW_KEY, VOLUME
from quotemill.sources.warehouse import Warehouse

_MEASURE_ALIASES = {PRICE: "price", CAP: "cap", VOLUME: "volume"}


def _read_responses_and_lists(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    allow_duplicate_json_keys(spark)
    return read_input(spark, data_dir, "price_responses"), read_input(
        spark, data_dir, "coin_lists"
    )
