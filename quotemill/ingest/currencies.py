"""Price, market cap and volume in every currency quoted by the provider. The raw table stores only USD."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    map_keys,
    try_element_at,
)

from quotemill.functions.documents import numbers_at
from quotemill.functions.numbers import positive_or_null
from quotemill.ingest.answers import usable_answers
from quotemill.operators.joins import lookup
from quotemill.operators.keyed import latest_per_key
from quotemill.operators.ordered import compute_exact_medians
from quotemill.sources.schemas import RAW_KEY
from quotemill.sources.scratch import materialize

# Maps each measure to the object under `market_data` that holds its per-currency values.
QUOTED_MEASURES = {
    "price": "current_price",
    "cap": "market_cap",
    "volume": "total_volume",
}
RATE_TOLERANCE = 0.05


def currency_quotes(responses: DataFrame, coin_lists: DataFrame) -> DataFrame:
    """Explode the latest usable response for each coin and day into one row per currency found in any measure.

    `per_usd` is the exchange rate implied by the local and USD prices, or null unless both are positive.
    """
    maps = (
        numbers_at(col("document"), "market_data", key).alias(name)
        for name, key in QUOTED_MEASURES.items()
    )
    latest_responses = latest_per_key(
        usable_answers(responses, coin_lists, *maps), RAW_KEY, "response_id"
    )
    currencies = array_distinct(concat(*map(map_keys, QUOTED_MEASURES)))
    measure_cols = {name: try_element_at(name, "currency") for name in QUOTED_MEASURES}
    return (
        latest_responses.withColumn("currency", explode(currencies))
        .withColumns({**measure_cols, "usd_price": try_element_at("price", lit("usd"))})
        .withColumn(
            "per_usd", positive_or_null("price") / positive_or_null("usd_price")
        )
        .select(*RAW_KEY, "currency", "response_id", *QUOTED_MEASURES, "per_usd")
    )


def daily_rates(quotes: DataFrame, tolerance: float = RATE_TOLERANCE) -> DataFrame:
    """Compute `per_usd`, the exact median implied rate across `n_coins` coins, for each day and non-USD currency.

    `n_deviating` counts rates whose relative deviation exceeds `tolerance`, a sign of stale or erroneous quotes.
    """
    keys = ["report_date", "currency"]
    rate = col("per_usd")
    rates = materialize(
        quotes.filter((col("currency") != "usd") & (rate > 0)).select(*keys, "id", rate)
    )
    # Round so that floating-point error does not flag a deviation exactly equal to the tolerance.
    is_outlier = F.round(F.abs(rate / col("median") - 1), 9) > tolerance
    return (
        lookup(rates, compute_exact_medians(rates, keys, "per_usd", "id"), keys)
        .groupBy(*keys)
        .agg(
            F.max("median").alias("per_usd"),
            count("*").alias("n_coins"),
            count_if(is_outlier).alias("n_deviating"),
        )
    )
