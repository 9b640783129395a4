"""The price fact model: staged rows with seven-row moving averages per coin.

Window frames here cover the last seven rows regardless of date gaps. See `lookback` for the daily
incremental variant, which reads only the last few days.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, isnull, lead, lit, when

from quotemill.marts.staging import coin_window, pre_deduplicate, get_latest_rows
from quotemill.operators.ordered import with_trailing_window_columns
from quotemill.sources.schemas import CAP, PRICE, RAW_KEY, VOLUME

WINDOW_ROWS = 7

PASSTHROUGH_COLUMNS = (
    "row_id",
    "id",
    "symbol",
    "name",
    "image__small",
    "report_date",
    PRICE,
    CAP,
    VOLUME,
)
MOVING_AVERAGES = {
    "price_moving_avg_7d": PRICE,
    "cap_moving_avg_7d": CAP,
    "volume_moving_avg_7d": VOLUME,
}
FACT_COLUMNS = (*PASSTHROUGH_COLUMNS, *MOVING_AVERAGES)


def moving_average_window(series: WindowSpec) -> WindowSpec:
    return series.rowsBetween(1 - WINDOW_ROWS, 0)


def moving_averages(
    series: WindowSpec, sources: Mapping[str, str] = MOVING_AVERAGES
) -> dict[str, Column]:
    """Build a moving average expression, ignoring nulls, for each `name: source column` entry."""
    return {
        name: avg(source).over(moving_average_window(series))
        for name, source in sources.items()
    }


def full_refresh(staged: DataFrame) -> DataFrame:
    """Build one fact row per staged row. Duplicate and null keys are kept and count towards the window frame.

    Duplicates can heavily skew the table towards a popular coin, so its window is computed in blocks.
    """
    order_by = [isnull("report_date"), "report_date", "row_id"]
    return with_trailing_window_columns(
        staged.select(*PASSTHROUGH_COLUMNS),
        ["id"],
        order_by,
        WINDOW_ROWS - 1,
        moving_averages,
    )


def build_unique_facts(staged: DataFrame) -> DataFrame:
    """Build one fact row per coin and day from the most recently appended row."""
    latest = get_latest_rows(staged.select(*PASSTHROUGH_COLUMNS))
    return latest.withColumns(moving_averages(coin_window("id"))).select(*FACT_COLUMNS)


def build_unique_facts_single_shuffle(staged: DataFrame) -> DataFrame:
    """Like `build_unique_facts`, with one shuffle instead of two. Meant for writes, as it blocks predicate pushdown."""
    candidates = pre_deduplicate(staged.select(*PASSTHROUGH_COLUMNS))
    latest = candidates.withColumn(
        "is_last",
        _is_last_row_of_day(coin_window("id").orderBy("report_date", "row_id")),
    ).filter("is_last")
    return latest.withColumns(moving_averages(coin_window("id"))).select(*FACT_COLUMNS)


def compute_fact_upserts(history: DataFrame, incoming: DataFrame) -> DataFrame:
    """Compute upserts to the deduplicated fact table for `incoming`, the output of `pre_deduplicate`.

    Returns new and revised coin-days, plus later rows whose window frames include them. `history` must
    contain each coin's stored rows from six before its first incoming row to six after its last. `action` is
    'insert' or 'update', and `old_avg` is the price average being replaced. Incoming rows that are no newer
    than the stored row are ignored, so the upsert is idempotent and handles out-of-order data.
    """
    is_new = ~col("row_id").eqNullSafe(col("old_row_id"))
    frame_changed = bool_or(is_new).over(moving_average_window(coin_window("id")))
    action = when(isnull("old_row_id"), "insert").otherwise("update")
    return (
        _merge_latest_rows(history, incoming)
        .withColumns(
            {**moving_averages(coin_window("id")), "frame_changed": frame_changed}
        )
        .filter("frame_changed")
        .select(*FACT_COLUMNS, action.alias("action"), "old_avg")
    )


def _merge_latest_rows(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Keep the latest row per coin and day, adding `old_row_id` and `old_avg` from the stored row."""
    existing = stored.select(
        *PASSTHROUGH_COLUMNS,
        lit(True).alias("is_stored"),
        col("price_moving_avg_7d").alias("avg"),
    )
    # Both inputs have at most a few rows per key, so this merge and downstream windows can share one shuffle by coin.
    version_window = Window.partitionBy(*RAW_KEY).orderBy("row_id", "is_stored")
    cumulative_window = version_window.rowsBetween(Window.unboundedPreceding, 0)
    combined = existing.unionByName(incoming, allowMissingColumns=True).repartition(
        "id"
    )
    return combined.select(
        *PASSTHROUGH_COLUMNS,
        F.max(when(col("is_stored"), col("row_id")))
        .over(cumulative_window)
        .alias("old_row_id"),
        F.max("avg").over(cumulative_window).alias("old_avg"),
        _is_last_row_of_day(version_window).alias("is_last"),
    ).filter("is_last")


def _is_last_row_of_day(version_window: WindowSpec) -> Column:
    return ~lead("report_date").over(version_window).eqNullSafe(col("report_date"))
