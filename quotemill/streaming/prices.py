"""Streaming jobs over raw price rows. Their output tables converge to the same state regardless of arrival order."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from quotemill.functions.dates import shifted_days
from quotemill.marts.staging import (
    MEASURES,
    PANEL_KEY,
    compute_daily_returns,
    has_non_null_key,
    apply_column_aliases,
)
from quotemill.operators.keyed import latest_per_key
from quotemill.plans.building import absorb_arrivals
from quotemill.sources.scratch import materialize
from quotemill.sources.warehouse import Warehouse
from quotemill.streaming.quotes import get_latest_quotes, get_quote_log
from quotemill.streaming.runner import start

LATEST_PRICE_BUCKETS = 8
ALERT_RETURN_THRESHOLD = 0.2


def maintain_facts(
    warehouse: Warehouse, raw: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain one current fact row per coin and day. Late rows also update subsequent moving averages."""
    return start(
        raw,
        warehouse,
        "facts",
        partial(absorb_arrivals, warehouse.current_facts),
        every,
    )


def maintain_latest_prices(
    warehouse: Warehouse, raw: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain each coin's latest row with a non-null price. Backfilled older dates never replace it.

    Each micro-batch appends only the coins that changed. The table is merged on read and compacted periodically.
    """
    latest_prices_df = (
        apply_column_aliases(raw.filter(has_non_null_key()))
        .filter(isnotnull("price"))
        .groupBy("coin_id")
        .agg(
            F.max(struct("report_date", "row_id", *MEASURES)).alias("newest"),
            count("*").alias("n_rows"),
            F.min("report_date").alias("first_date"),
        )
        .select("coin_id", "newest.*", "n_rows", "first_date")
    )

    def append_batch(batch_df: DataFrame) -> None:
        bucket = pmod(xxhash64("coin_id"), lit(LATEST_PRICE_BUCKETS))
        warehouse.latest_prices.add(materialize(batch_df.withColumn("bucket", bucket)))

    return start(
        latest_prices_df,
        warehouse,
        "latest_prices",
        append_batch,
        every,
        output_mode="update",
    )


def maintain_alerts(
    warehouse: Warehouse,
    raw: DataFrame,
    every: str | None = None,
    min_move: float = ALERT_RETURN_THRESHOLD,
) -> StreamingQuery:
    """Maintain an alert for each absolute daily return of at least `min_move`.

    When a price revision invalidates an alert, its row is kept with `is_standing` set to false, so that consumers
    can see that it was retracted. Each micro-batch reads and writes only its own dates and the adjacent ones.
    """
    quote_log = get_quote_log(warehouse, "alerts")
    alerts_table = warehouse.price_alerts

    def update_alerts(batch_df: DataFrame) -> None:
        affected_dates = shifted_days(
            quote_log.add(get_latest_quotes(batch_df)), [0, 1]
        )
        panel = quote_log.read(shifted_days(affected_dates, [-1, 0]))
        alerts_df = filter_large_moves(panel, min_move).withColumn(
            "is_standing", lit(True)
        )
        if alerts_table.exists():
            existing_df = alerts_table.read(affected_dates).withColumn(
                "is_standing", lit(False)
            )
            alerts_df = latest_per_key(
                alerts_df.unionByName(existing_df), PANEL_KEY, "is_standing"
            )
        alerts_table.upsert(
            materialize(alerts_df), PANEL_KEY, partitions=affected_dates
        )

    return start(raw, warehouse, "alerts", update_alerts, every)


def filter_large_moves(
    panel: DataFrame, min_move: float = ALERT_RETURN_THRESHOLD
) -> DataFrame:
    """Return the panel rows whose absolute daily return is at least `min_move`."""
    direction = when(col("daily_return") > 0, "up").otherwise("down")
    # Round so that a return exactly at the threshold is included despite floating-point error.
    large_moves_df = compute_daily_returns(panel).filter(
        F.abs(F.round("daily_return", 9)) >= min_move
    )
    return large_moves_df.select(
        *PANEL_KEY,
        direction.alias("direction"),
        "previous_price",
        "price",
        "daily_return"
    )
