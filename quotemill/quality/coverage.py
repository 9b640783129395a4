"""Approximate distinct coin and load counts per period, merged from daily sketches without rescanning raw data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    xxhash64,
)

from quotemill.functions.dates import explode_periods
from quotemill.marts.staging import has_non_null_key

# A HyperLogLog sketch of 2**14 registers has a standard error of about 0.8 percent.
SKETCH_BITS = 14


def build_daily_summaries(raw_df: DataFrame) -> DataFrame:
    """Compute each day's exact row count and HyperLogLog sketches of its distinct coins and loads."""
    return (
        raw_df.filter(has_non_null_key())
        .groupBy("report_date")
        .agg(
            count("*").alias("n_rows"),
            # Hash first because the sketch ignores empty strings, which are valid IDs.
            hll_sketch_agg(xxhash64("id"), SKETCH_BITS).alias("coins"),
            hll_sketch_agg("load_id", SKETCH_BITS).alias("loads"),
        )
    )


def aggregate_coverage_by_period(summaries_df: DataFrame) -> DataFrame:
    """Roll up daily summaries by day, week and month."""
    return (
        summaries_df.select("*", explode_periods("report_date", "day", "week", "month"))
        .groupBy("period", "period_start")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("coins")).alias("approx_coins"),
            hll_sketch_estimate(hll_union_agg("loads")).alias("approx_loads"),
        )
    )
