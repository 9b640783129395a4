"""Price history for streaming jobs whose results can be changed by any later revision."""

from functools import partial

from pyspark.sql import DataFrame

from quotemill.marts.staging import PANEL_KEY, build_price_panel
from quotemill.operators.keyed import latest_per_key
from quotemill.sources.incremental import MergeOnReadTable
from quotemill.sources.scratch import materialize
from quotemill.sources.warehouse import Warehouse


def get_quote_log(warehouse: Warehouse, job: str) -> MergeOnReadTable:
    """Return a job's date-partitioned price log, deduplicated on read to the latest row per coin and day.

    Merging on read means that late rows never force a partition rewrite and replaying a batch is idempotent.
    """
    return warehouse.working_log(
        job, "quotes", partial(latest_per_key, keys=PANEL_KEY, version="row_id")
    )


def get_latest_quotes(raw: DataFrame) -> DataFrame:
    """Return the latest quote per coin and day in a batch of raw rows, materialized for appending to a quote log."""
    return materialize(build_price_panel(raw).select(*PANEL_KEY, "row_id", "price"))
