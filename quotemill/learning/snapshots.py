"""Point-in-time snapshots of the examples available to past training runs, alongside their current labels."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lag, lead, struct, when

from quotemill.functions.numbers import move
from quotemill.ingest.lists import explode_coin_lists
from quotemill.learning.examples import with_indexed_split
from quotemill.marts.features import LAGS
from quotemill.marts.staging import (
    PANEL_KEY,
    has_non_null_key,
    build_price_panel,
    apply_column_aliases,
)
from quotemill.operators.joins import salted_join
from quotemill.operators.ordered import with_running_max
from quotemill.sources.scratch import materialize


def training_snapshots(
    runs: DataFrame, coin_lists: DataFrame, raw: DataFrame
) -> DataFrame:
    """Reconstruct the examples and `split` for each run's coin list from the rows loaded as of its `started_at`.

    `current_label` is computed from all raw rows, and is null if the coin-day no longer qualifies as an example.
    """
    as_of_panels = _panels_at_start(runs, coin_lists, raw).withColumn(
        "label", _label("run_id", "coin_id")
    )
    examples = with_indexed_split(
        materialize(as_of_panels.dropna(subset="label")), within=["run_id"]
    )
    current_labels = build_price_panel(raw).select(
        *PANEL_KEY, _label("coin_id").alias("current_label")
    )
    return examples.join(current_labels, list(PANEL_KEY), "left").select(
        "run_id", *PANEL_KEY, "row_id", "price", "label", "split", "current_label"
    )


def _panels_at_start(
    runs: DataFrame, coin_lists: DataFrame, raw: DataFrame
) -> DataFrame:
    """Return the latest raw row per coin and day as of each run's start time.

    A popular coin has many versions per day and is used by many runs. To avoid a many-to-many join, this as-of join
    unions both into one timeline, where each run takes the latest preceding version.
    """
    versions = apply_column_aliases(raw.filter(has_non_null_key())).select(
        *PANEL_KEY, col("loaded_at").alias("at"), "row_id", "price"
    )
    coin_days = versions.groupBy(*PANEL_KEY).agg(F.min("at").alias("first_loaded_at"))
    run_coins = runs.join(explode_coin_lists(coin_lists), "list_id").select(
        "run_id", "coin_id", col("started_at").alias("at")
    )
    lookups = salted_join(materialize(run_coins), coin_days, "coin_id").filter(
        col("first_loaded_at") <= col("at")
    )
    timeline = materialize(
        versions.unionByName(lookups.drop("first_loaded_at"), allowMissingColumns=True)
    )

    is_lookup = isnotnull("run_id")
    order_by = ["at", is_lookup, coalesce("run_id", "row_id")]
    resolved = with_running_max(
        timeline, PANEL_KEY, order_by, struct("row_id", "price"), "newest"
    )
    return resolved.filter(is_lookup).select("run_id", *PANEL_KEY, "newest.*")


def _label(*partition_cols: str) -> Column:
    """Return 1 if the next price rises and 0 if it falls, for panel rows that qualify as examples."""
    window = Window.partitionBy(*partition_cols).orderBy("report_date")
    has_history = lag("price", max(LAGS)).over(window).isNotNull()
    return when(has_history, move(col("price"), lead("price").over(window)))
