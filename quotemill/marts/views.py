"""Temporary views that expose the models to `spark.sql` and `spark.table`.

Each function registers its view and returns the same DataFrame, so models compose in dependency order and
Spark runs any chain of them as a single plan.
"""

from pyspark.sql import DataFrame

from quotemill.marts.facts import build_unique_facts
from quotemill.marts.features import price_features
from quotemill.marts.staging import clean_prices

SOURCE_VIEW = "source_prices"
STAGING_VIEW = "staged_prices"
CLEAN_VIEW = "clean_prices"
FACT_VIEW = "price_facts"
FEATURE_VIEW = "price_features"


def create_staging_view(raw: DataFrame) -> DataFrame:
    """Register `raw`, unchanged, as both the source view and the staging view."""
    return _publish(STAGING_VIEW, _publish(SOURCE_VIEW, raw))


def create_clean_view(raw: DataFrame) -> DataFrame:
    """Register the staging view and a cleaned view with one row per coin and day."""
    return _publish(CLEAN_VIEW, clean_prices(create_staging_view(raw)))


def create_feature_view(facts: DataFrame) -> DataFrame:
    """Register the fact and feature views. `facts` must be unique by coin and day."""
    return _publish(FEATURE_VIEW, price_features(_publish(FACT_VIEW, facts)))


def create_feature_view_from_raw(raw: DataFrame) -> DataFrame:
    """Register the staging, fact and feature views in dependency order."""
    return create_feature_view(build_unique_facts(create_staging_view(raw)))


def _publish(name: str, df: DataFrame) -> DataFrame:
    df.createOrReplaceTempView(name)
    return df
