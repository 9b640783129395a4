"""Daily market-wide metrics. Each date spans all coins, so these avoid sorting a whole date in a single task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    isnotnull,
    min_by,
    product,
    row_number,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from quotemill.functions.numbers import positive_or_null, ratio_or_zero
from quotemill.marts.staging import (
    PANEL_KEY,
    coin_window,
    compute_daily_returns,
    previous_day_value,
    with_daily_return,
)
from quotemill.operators.ordered import compute_exact_medians, with_running_totals
from quotemill.sources.scratch import materialize

INDEX_BASE = 100.0


def compute_daily_summary(panel: DataFrame) -> DataFrame:
    """Compute daily totals, the largest coin's dominance, advance/decline counts and the exact median return."""
    returns = materialize(
        with_daily_return(panel).select(*PANEL_KEY, "cap", "volume", "daily_return")
    )
    daily_return = col("daily_return")
    totals = returns.groupBy("report_date").agg(
        count("*").alias("n_coins"),
        zeroifnull(F.sum(positive_or_null("cap"))).alias("total_cap"),
        zeroifnull(F.sum(positive_or_null("volume"))).alias("total_volume"),
        min_by("coin_id", when(col("cap") > 0, struct(-col("cap"), "coin_id"))).alias(
            "top_coin_id"
        ),
        (F.max(positive_or_null("cap")) / F.sum(positive_or_null("cap"))).alias(
            "dominance"
        ),
        count_if(daily_return > 0).alias("n_up"),
        count_if(daily_return < 0).alias("n_down"),
    )
    medians = compute_exact_medians(returns, ["report_date"], "daily_return", "coin_id")
    return totals.join(
        medians.select("report_date", col("median").alias("median_return")),
        "report_date",
        "left",
    )


def top_movers(panel: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's top gainers and losers among coins with positive volume.

    Spark pushes the `row_number` limit into each task, so only the top rows are shuffled.
    """
    change = col("change")
    rank_window = Window.partitionBy("report_date", "side").orderBy(
        desc(F.abs(change)), "coin_id"
    )
    return (
        compute_daily_returns(panel)
        .filter(col("volume") > 0)
        # Round so that equal returns at different prices tie despite floating-point error.
        .withColumn("change", F.round("daily_return", 9))
        .filter(change != 0)
        .withColumn("side", when(change > 0, "gainer").otherwise("loser"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(
            "report_date", "side", "place", "coin_id", "daily_return", "price", "volume"
        )
    )


def rank_by_market_cap(panel: DataFrame) -> DataFrame:
    """Compute each coin's daily market cap rank, seven-day rank gain and cumulative market share.

    Ranks are computed per distinct cap, so tied coins contribute only one row to the sort.
    """
    caps = materialize(panel.filter(col("cap") > 0).select(*PANEL_KEY, "cap"))
    cap_counts = materialize(caps.groupBy("report_date", "cap").count())
    amounts = {"coins": col("count"), "value": col("count") * col("cap")}
    ranks = with_running_totals(
        cap_counts, ["report_date"], [-col("cap")], amounts
    ).select(
        "report_date",
        "cap",
        (col("coins_so_far") - col("count") + 1).alias("cap_rank"),
        when(col("coins_so_far") == col("coins_total"), 1.0)
        .otherwise(col("value_so_far") / col("value_total"))
        .alias("cumulative_share"),
    )
    week_ago_window = (
        coin_window().orderBy(unix_date("report_date")).rangeBetween(-7, -7)
    )
    rank_gain = F.max("cap_rank").over(week_ago_window) - col("cap_rank")
    ranked = caps.join(ranks, ["report_date", "cap"])
    return ranked.select(
        *PANEL_KEY,
        "cap",
        "cap_rank",
        rank_gain.alias("rank_gain_7d"),
        "cumulative_share"
    )


def cap_weighted_index(panel: DataFrame) -> DataFrame:
    """Chain-link daily returns weighted by the previous day's cap, so new listings cause no jumps in the index."""
    weighted = with_daily_return(panel).withColumn(
        "weight", previous_day_value(positive_or_null("cap"))
    )
    weight = when(isnotnull("daily_return"), col("weight"))
    index_returns = weighted.groupBy("report_date").agg(
        count(weight).alias("n_members"),
        ratio_or_zero(F.sum(weight * col("daily_return")), F.sum(weight)).alias(
            "index_return"
        ),
    )
    # Only one row per calendar day remains, so an unpartitioned window is safe.
    cumulative_window = Window.orderBy("report_date").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return index_returns.withColumn(
        "index_level",
        INDEX_BASE * product(1 + col("index_return")).over(cumulative_window),
    )
