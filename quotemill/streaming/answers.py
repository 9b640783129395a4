"""Streaming jobs over the provider's API responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, window
from pyspark.sql.streaming import StreamingQuery

from quotemill.functions.dates import utc_date
from quotemill.ingest.answers import HTTP_OK, flatten_answers
from quotemill.operators.keyed import deduplicate_within_batches
from quotemill.plans.loading import append_new
from quotemill.sources.warehouse import Warehouse
from quotemill.streaming.runner import start

COUNTED_STATUSES = {"n_ok": HTTP_OK, "n_not_found": 404, "n_rate_limited": 429}
HEALTH_WINDOW = "1 hour"
HEALTH_SLIDE = "15 minutes"


def ingest(
    warehouse: Warehouse,
    responses: DataFrame,
    coin_lists: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Append each valid response to the raw table exactly once, deduplicating against the table itself."""

    def append_batch(batch_df: DataFrame) -> None:
        append_new(warehouse, flatten_answers(batch_df, coin_lists))

    return start(responses, warehouse, "ingest", append_batch, every)


def start_fetch_health_stream(
    warehouse: Warehouse,
    responses: DataFrame,
    every: str | None = None,
    forget_after: str | None = None,
) -> StreamingQuery:
    """Maintain response counts by HTTP status over sliding windows of fetch time.

    By default every response is counted, however late. Setting `forget_after` to a duration such as '30 days'
    adds a watermark, which bounds the streaming state but drops responses that arrive later than that.
    """
    metadata_df = responses.select("response_id", "fetched_at", "http_status").filter(
        isnotnull("response_id")
    )
    deduplicated_df = deduplicate_within_batches(metadata_df)
    if forget_after:
        deduplicated_df = deduplicated_df.withWatermark("fetched_at", forget_after)

    def upsert_batch(batch_df: DataFrame) -> None:
        with_date_df = batch_df.withColumn("window_date", utc_date("window_start"))
        warehouse.fetch_health.upsert(with_date_df, ["window_date", "window_start"])

    window_counts_df = _count_by_status(
        deduplicated_df.dropDuplicates(["response_id", "fetched_at"])
    )
    return start(
        window_counts_df,
        warehouse,
        "fetch_health",
        upsert_batch,
        every,
        output_mode="update",
    )


def _count_by_status(responses: DataFrame) -> DataFrame:
    n_responses = F.count("*")
    counts = {
        name: count_if(col("http_status") == status)
        for name, status in COUNTED_STATUSES.items()
    }
    return (
        responses.groupBy(window("fetched_at", HEALTH_WINDOW, HEALTH_SLIDE))
        .agg(
            n_responses.alias("n_answers"),
            *(count.alias(name) for name, count in counts.items()),
            (n_responses - sum(counts.values())).alias("n_other"),
            ((n_responses - counts["n_ok"]) / n_responses).alias("failure_share"),
        )
        .select(col("window.start").alias("window_start"), "*")
        .drop("window")
    )
