"""Dry runs of the streaming jobs that replay a directory's tables into a new warehouse in arrival order."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from quotemill.functions.dates import date_literal, utc_date
from quotemill.marts.facts import MOVING_AVERAGES, PASSTHROUGH_COLUMNS
from quotemill.marts.reading import read_raw_prices
from quotemill.marts.staging import MEASURES, PANEL_KEY, apply_column_aliases
from quotemill.session import allow_duplicate_json_keys
from quotemill.sources.inputs import read_input
from quotemill.sources.schemas import CAP, PRICE, RAW_KEY, VOLUME
from quotemill.sources.scratch import scratch_space
from quotemill.sources.warehouse import Warehouse
from quotemill.streaming import answers, outcomes, prices
