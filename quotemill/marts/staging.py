"""The staging layer and the deduplicated price panel used by most analyses.

The raw table may have any number of rows per coin. The panel has at most one per coin and calendar day,
so per-coin window partitions stay small even for hot keys. The number of rows per date has no such bound,
so cross-coin computations use aggregations or `operators.ordered`.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    isnotnull,
    lag,
    lit,
    nullif,
    trim,
    unix_date,
    when,
)

from quotemill.functions.dates import utc_date
from quotemill.functions.numbers import positive_or_null
from quotemill.operators.keyed import keep_latest_within_batches, latest_per_key
from quotemill.sources.schemas import (
    ACCOUNTS,
    CAP,
    COMMENTS,
    POSTS,
    PRICE,
    RAW_KEY,
    VOLUME,
)

COLUMN_ALIASES = {
    "id": "coin_id",
    PRICE: "price",
    CAP: "cap",
    VOLUME: "volume",
    POSTS: "posts_48h",
    COMMENTS: "comments_48h",
    ACCOUNTS: "accounts_active_48h",
}
PANEL_KEY = ("coin_id", "report_date")
MEASURES = ("price", "cap", "volume")
FORUM_MEASURES = ("posts_48h", "comments_48h", "accounts_active_48h")


def has_non_null_key() -> Column:
    """Check that a raw row has a non-null coin id and report date."""
    return isnotnull("id") & isnotnull("report_date")


def days_late() -> Column:
    """Return a raw row's load delay in days, relative to its run date (the day after its report date)."""
    return datediff(utc_date("loaded_at"), "report_date") - 1


def get_latest_rows(raw: DataFrame, count_as: str | None = None) -> DataFrame:
    """Return the most recently appended row per coin and day. Its nulls are not filled from earlier rows."""
    return latest_per_key(raw.filter(has_non_null_key()), RAW_KEY, "row_id", count_as)


def sort_partitions_by_key(raw: DataFrame) -> DataFrame:
    """Sort each partition by coin id hash and date, so that repeated strings compress well in a shuffle."""
    # A single numeric key lets Spark use radix sort, which is several times faster than comparing the ids.
    return raw.sortWithinPartitions(
        F.hash("id").cast("long") * 2**24 + unix_date("report_date")
    )


def pre_deduplicate(raw: DataFrame) -> DataFrame:
    """Deduplicate map-side ahead of a shuffle by coin. Keeps all latest rows, but a few superseded ones may remain."""
    return keep_latest_within_batches(
        sort_partitions_by_key(raw.filter(has_non_null_key())), RAW_KEY, "row_id"
    )


def apply_column_aliases(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed(COLUMN_ALIASES)


def build_price_panel(raw: DataFrame) -> DataFrame:
    """Return the latest row per coin and day, with column aliases applied."""
    return apply_column_aliases(get_latest_rows(raw))


def clean_prices(raw: DataFrame) -> DataFrame:
    """Build the panel for external consumers, with trimmed strings and the raw row count per key."""
    trimmed = [nullif(trim(name), lit("")).alias(name) for name in ("symbol", "name")]
    panel = apply_column_aliases(get_latest_rows(raw, count_as="n_versions"))
    return panel.select(
        *PANEL_KEY, "row_id", *trimmed, *MEASURES, *FORUM_MEASURES, "n_versions"
    )


def coin_window(key: str = "coin_id") -> WindowSpec:
    """Return a window partitioned by coin and ordered by date. Expressions over it share one shuffle and sort."""
    return Window.partitionBy(key).orderBy("report_date")


def previous_day_value(value: Column) -> Column:
    """Return the coin's `value` on the previous calendar day, or null if that day is missing."""
    is_adjacent = datediff("report_date", lag("report_date").over(coin_window())) == 1
    return when(is_adjacent, lag(value).over(coin_window()))


def with_daily_return(panel: DataFrame) -> DataFrame:
    """Add `daily_return` relative to the previous calendar day; null unless both prices are positive."""
    price = positive_or_null("price")
    with_previous = panel.withColumn("previous_price", previous_day_value(price))
    return with_previous.withColumn("daily_return", price / col("previous_price") - 1)


def compute_daily_returns(panel: DataFrame) -> DataFrame:
    """Add `daily_return` to the panel and drop rows where it is null."""
    return with_daily_return(panel).filter(isnotnull("daily_return"))
