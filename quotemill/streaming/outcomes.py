"""Streaming query that evaluates logged predictions as their outcomes arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lead, lit, trunc
from pyspark.sql.streaming import StreamingQuery

from quotemill.functions.numbers import move
from quotemill.marts.staging import PANEL_KEY, coin_window
from quotemill.monitoring.predictions import daily_accuracy, has_predicted_direction
from quotemill.sources.incremental import DayIndex
from quotemill.sources.schemas import PRICE, RAW_KEY
from quotemill.sources.scratch import materialize
from quotemill.sources.warehouse import Warehouse
from quotemill.streaming.quotes import get_latest_quotes, get_quote_log
from quotemill.streaming.runner import start

_PREDICTION_COLUMNS = ("prediction_id", *PANEL_KEY, "predicted")
_QUOTE_COLUMNS = ("row_id", *RAW_KEY, PRICE)


def track_outcomes(
    warehouse: Warehouse,
    predictions: DataFrame,
    raw: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update the daily accuracy of logged predictions as predictions and prices arrive.

    An outcome depends on the coin's next row, regardless of the time gap, and a revision can change it at
    any time, so a time-bounded stream-stream join cannot be used. Outcomes are stored by coin and day instead.
    Each micro-batch recomputes the outcomes affected by its prices, then re-aggregates accuracy only for
    days with affected outcomes or new predictions.
    """
    quote_log = get_quote_log(warehouse, "outcomes")
    prediction_log = warehouse.working_log(
        "outcomes", "calls", _deduplicate_predictions
    )
    quote_day_index = DayIndex(quote_log, "coin_id")
    outcomes_table = warehouse.working_table("outcomes", "moves")

    def process_batch(batch_df: DataFrame) -> None:
        new_predictions = batch_df.filter(
            has_predicted_direction() & isnotnull("report_date")
        ).select(*_PREDICTION_COLUMNS)
        new_quotes = get_latest_quotes(batch_df.select(*_QUOTE_COLUMNS))
        prediction_days = prediction_log.add(new_predictions.distinct())
        quote_day_index.record(new_quotes)
        quote_log.add(new_quotes)

        affected_outcomes = materialize(
            _compute_affected_outcomes(
                new_quotes, quote_day_index.rows_around(new_quotes, before=1, after=1)
            )
        )
        outcome_days = outcomes_table.partitions_of(affected_outcomes)
        outcomes_table.upsert(affected_outcomes, PANEL_KEY, partitions=outcome_days)
        if affected_days := {*outcome_days, *prediction_days}:
            accuracy = daily_accuracy(
                prediction_log.read(affected_days), outcomes_table.read(affected_days)
            )
            accuracy_with_month = accuracy.withColumn(
                "month", trunc("report_date", "month")
            )
            warehouse.daily_accuracy.upsert(
                accuracy_with_month, ["month", "report_date"]
            )

    combined_stream = predictions.select(*_PREDICTION_COLUMNS).unionByName(
        raw.select(*_QUOTE_COLUMNS), allowMissingColumns=True
    )
    return start(combined_stream, warehouse, "outcomes", process_batch, every)


def _compute_affected_outcomes(
    new_quotes: DataFrame, surrounding_quotes: DataFrame
) -> DataFrame:
    """Return the `actual` price move, or null, for each new quote's coin-day and the coin's preceding row."""
    flagged_quotes = surrounding_quotes.join(
        new_quotes.select(*PANEL_KEY, lit(True).alias("is_new")),
        list(PANEL_KEY),
        "left",
    )
    return (
        flagged_quotes.withColumn(
            "actual", move(col("price"), lead("price").over(coin_window()))
        )
        .withColumn("is_decided", col("is_new") | lead("is_new").over(coin_window()))
        .filter("is_decided")
        .select(*PANEL_KEY, "actual")
    )


def _deduplicate_predictions(calls: DataFrame) -> DataFrame:
    return calls.distinct()
