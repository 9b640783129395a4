"""Data freshness checks. The reference time is always passed in, so results are reproducible."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, floor, isnotnull, lit, when

from quotemill.functions.dates import hours_since
from quotemill.ingest.lists import explode_coin_lists
from quotemill.quality.checks import ERROR, WARN
from quotemill.sources.schemas import PRICE

WARN_AFTER_HOURS = 24


def check_source_freshness(
    raw_df: DataFrame,
    as_of: datetime,
    warn_after: float = WARN_AFTER_HOURS,
    error_after: float | None = None,
) -> DataFrame:
    """Return one row with the latest report date, its age in hours and a status. A source with no dates is stale."""
    latest_df = raw_df.agg(F.max("report_date").alias("max_report_date"))
    age = hours_since("max_report_date", as_of)
    status = _freshness_status(
        coalesce(age, lit(float("inf"))), warn_after, error_after
    )
    return latest_df.withColumns({"age_hours": age, "status": status})


def check_coin_freshness(
    raw_df: DataFrame,
    coin_lists_df: DataFrame,
    as_of: datetime,
    warn_after: float = WARN_AFTER_HOURS,
) -> DataFrame:
    """Check freshness per configured coin to catch stale or missing coins that a source-level check would miss."""
    configured_df = (
        explode_coin_lists(coin_lists_df)
        .groupBy("coin_id")
        .agg(count("*").alias("n_lists"))
    )
    latest_df = raw_df.groupBy(col("id").alias("coin_id")).agg(
        F.max("report_date").alias("last_report_date"),
        F.max(when(isnotnull(PRICE), col("report_date"))).alias("last_priced_date"),
    )
    age = hours_since("last_report_date", as_of)
    status = when(age.isNull(), "missing").otherwise(
        _freshness_status(age, warn_after, None)
    )
    return configured_df.join(latest_df, "coin_id", "left").withColumns(
        {"age_hours": floor(age), "status": status}
    )


def _freshness_status(
    age: Column, warn_after: float, error_after: float | None
) -> Column:
    return (
        when(age > lit(error_after), ERROR)
        .when(age > warn_after, WARN)
        .otherwise("pass")
    )
