"""Check that streaming results match batch results regardless of arrival order and after a mid-batch failure."""

import random
from datetime import date
from functools import partial
from pathlib import Path

import pytest
from quotemill.marts.facts import build_unique_facts
from quotemill.marts.staging import build_price_panel
from quotemill.marts.views import create_feature_view_from_raw
from quotemill.sources import incremental
from quotemill.sources.landing import write_responses, stream_responses
from quotemill.sources.schemas import INPUT_SCHEMAS, PRICE
from quotemill.sources.table import ParquetTable
from quotemill.streaming import answers, outcomes, prices
from tests.builders import (
    answer,
    make_coin_list,
    day,
    morning_timestamp,
    assign_row_ids,
    make_price_response,
    make_quote,
    raw_table,
    make_price_series,
    table,
    write_rows,
)
from tests.comparing import assert_rows_equal, assert_tables_equal, list_data_files
from tests.stopping import stopped_at


class FileStreamSource:
    """A streaming source for an input table, backed by a directory that tests write Parquet files to."""

    def __init__(self, spark, root: Path, name: str):
        self.name, self.folder = name, root / name
        self.folder.mkdir()
        self.stream = spark.readStream.schema(INPUT_SCHEMAS[name]).parquet(
            str(self.folder)
        )

    def deliver(self, rows: list[dict]) -> None:
        write_rows(
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet", self.name, rows
        )


@pytest.fixture
def raw_feed(spark, tmp_path) -> FileStreamSource:
    return FileStreamSource(spark, tmp_path, "raw_prices")


@pytest.fixture(scope="module")
def shuffled() -> list[dict]:
    rng = random.Random(8)
    coins = ["a", "b", None]
    days = [*range(1, 15), None]
    values = [None, 0.0, 10.0, 11.0, 12.0, 20.0]
    rows = assign_row_ids(
        make_quote(rng.choice(coins), rng.choice(days), rng.choice(values))
        for _ in range(99)
    )
    return rng.sample(rows, len(rows))


def deliver_with_crash_and_retry(
    start_stream,
    source: FileStreamSource,
    rows: list[dict],
    stop: str = "_overwrite_partitions",
) -> None:
    """Deliver `rows` in two batches, interrupting the second after its write is staged and then retrying it."""
    source.deliver(rows[: len(rows) // 2])
    start_stream().awaitTermination()
    source.deliver(rows[len(rows) // 2 :])
    with stopped_at(ParquetTable, stop):
        start_stream().awaitTermination()
    start_stream().awaitTermination()


def test_streaming_facts_match_batch_after_retry(spark, warehouse, raw_feed, shuffled):
    deliver_with_crash_and_retry(
        lambda: prices.maintain_facts(warehouse, raw_feed.stream), raw_feed, shuffled
    )
    assert_tables_equal(
        warehouse.current_facts.read(), build_unique_facts(raw_table(spark, shuffled))
    )


def test_streaming_alerts_match_batch_after_retry(spark, warehouse, raw_feed, shuffled):
    deliver_with_crash_and_retry(
        lambda: prices.maintain_alerts(warehouse, raw_feed.stream), raw_feed, shuffled
    )
    active_alerts_df = (
        warehouse.price_alerts.read().filter("is_standing").drop("is_standing")
    )
    assert_tables_equal(
        active_alerts_df,
        prices.filter_large_moves(build_price_panel(raw_table(spark, shuffled))),
    )


def test_price_revision_retracts_alert_and_updates_next_alert(warehouse, raw_feed):
    for rows in (
        assign_row_ids(make_price_series("a", [10.0, 12.0, 6.0])),
        assign_row_ids([make_quote("a", 2, 10.0)], first=9),
    ):
        raw_feed.deliver(rows)
        prices.maintain_alerts(warehouse, raw_feed.stream).awaitTermination()
    alerts_df = warehouse.price_alerts.read().select(
        "report_date", "direction", "daily_return", "is_standing"
    )
    assert_rows_equal(
        alerts_df, [(day(2), "up", 0.2, False), (day(3), "down", -0.4, True)]
    )


def test_backfill_does_not_overwrite_latest_price(warehouse, raw_feed):
    rows = [
        make_quote("a", 5, 5.0, row_id=9),
        make_quote("quiet", 1, 1.0),
        make_quote("a", 6, None),
    ]
    rows += [make_quote("a", 2, 2.0), make_quote("a", 5, 4.0), make_quote(None, 7, 7.0)]
    start_stream = partial(prices.maintain_latest_prices, warehouse, raw_feed.stream)
    deliver_with_crash_and_retry(
        start_stream, raw_feed, assign_row_ids(rows), stop="partitions_of"
    )
    latest_df = warehouse.latest_prices.read().select(
        "coin_id", "report_date", "price", "n_rows", "first_date"
    )
    assert_rows_equal(
        latest_df, [("a", day(5), 5.0, 3, day(2)), ("quiet", day(1), 1.0, 1, day(1))]
    )


def test_latest_prices_append_only_changed_coins_until_compaction(
    spark, warehouse, raw_feed, monkeypatch
):
    monkeypatch.setattr(incremental, "MAX_APPENDS", 2)
    batches = [assign_row_ids(make_quote(str(coin), 1, 1.0) for coin in range(40))]
    batches += [
        [make_quote("7", day_number, float(day_number), row_id=100 + day_number)]
        for day_number in (2, 3)
    ]
    stored_row_counts = []
    for rows in batches:
        raw_feed.deliver(rows)
        prices.maintain_latest_prices(warehouse, raw_feed.stream).awaitTermination()
        stored_row_counts.append(
            spark.read.parquet(str(warehouse.latest_prices.path)).count()
        )
    assert stored_row_counts == [40, 41, 40]
    assert_rows_equal(
        warehouse.latest_prices.read().groupBy("price").count(), [(1.0, 39), (3.0, 1)]
    )


def test_fetch_health_counts_late_and_duplicate_responses_once(
    spark, warehouse, tmp_path
):
    source = FileStreamSource(spark, tmp_path, "price_responses")
    early_response = answer(1, "a", day(1), None)
    latest_response = answer(2, "a", day(90), None, http_status=None)
    rows = [
        early_response,
        latest_response,
        early_response,
        answer(3, "a", day(1), None, http_status=429),
    ]
    deliver_with_crash_and_retry(
        lambda: answers.start_fetch_health_stream(warehouse, source.stream),
        source,
        rows,
    )
    counts_df = warehouse.fetch_health.read().select(
        "window_date", "n_ok", "n_rate_limited", "n_other", "failure_share"
    )
    assert_rows_equal(counts_df, [(day(2), 1, 1, 0, 0.5), (day(91), 0, 0, 1, 1.0)] * 4)


def test_fetch_health_drops_responses_older_than_watermark(spark, warehouse, tmp_path):
    source = FileStreamSource(spark, tmp_path, "price_responses")
    for response_id, day_number in enumerate([90, 1]):
        source.deliver([answer(response_id, "a", day(day_number), None)])
        answers.start_fetch_health_stream(
            warehouse, source.stream, forget_after="30 days"
        ).awaitTermination()
    assert_rows_equal(
        warehouse.fetch_health.read().select("window_date"), [(day(91),)] * 4
    )


def test_ingest_appends_each_response_once_on_batch_replay(
    spark, warehouse, monkeypatch
):
    coin_lists_df = table(spark, "coin_lists", make_coin_list(["a"]))
    first = make_price_response(1, "a", day(1), 1)
    second = make_price_response(2, "a", day(1), 2)

    def ingest():
        answers.ingest(
            warehouse, stream_responses(warehouse.landing), coin_lists_df
        ).awaitTermination()

    write_responses(
        table(spark, "price_responses", [first, answer(3, "a", day(1), "{")]),
        warehouse.landing,
    )
    ingest()
    write_responses(table(spark, "price_responses", [first, second]), warehouse.landing)
    ingest()
    # Without its checkpoint, the stream reprocesses every file.
    monkeypatch.setattr(warehouse, "stream_checkpoints", warehouse.root / "elsewhere")
    ingest()
    assert_rows_equal(
        warehouse.raw.read().select("row_id", "response_id", PRICE),
        [(1, 1, 1.0), (2, 2, 2.0)],
    )


def test_outcomes_resolve_across_date_gaps_and_update_on_late_data(
    spark, warehouse, raw_feed, tmp_path
):
    prediction_source = FileStreamSource(spark, tmp_path, "logged_predictions")
    prediction = {
        "prediction_id": 1,
        "run_id": 1,
        "coin_id": "a",
        "report_date": day(1),
        "predicted": 1,
    }

    def refresh_accuracy():
        outcomes.track_outcomes(
            warehouse, prediction_source.stream, raw_feed.stream
        ).awaitTermination()
        return warehouse.daily_accuracy.read().drop("month")

    prediction_source.deliver(
        [{**prediction, "scored_at": morning_timestamp(day(2))}] * 2
    )
    raw_feed.deliver([make_quote("a", 1, 10.0, row_id=1)])
    assert_rows_equal(refresh_accuracy(), [(day(1), 1, 0, 0, None)])
    raw_feed.deliver([make_quote("a", 60, 11.0, row_id=2)])
    assert_rows_equal(refresh_accuracy(), [(day(1), 1, 1, 1, 1.0)])
    raw_feed.deliver([make_quote("a", 30, 9.0, row_id=3)])
    with stopped_at(ParquetTable, "upsert"):
        refresh_accuracy()
    assert_rows_equal(refresh_accuracy(), [(day(1), 1, 1, 0, 0.0)])


def test_price_revision_recomputes_only_revised_and_previous_day(
    spark, warehouse, raw_feed, tmp_path
):
    prediction_source = FileStreamSource(spark, tmp_path, "logged_predictions")
    moves_table = warehouse.working_table("outcomes", "moves")
    file_snapshots = []
    for rows in (
        assign_row_ids(
            make_price_series("a", [1.0] * 9) + make_price_series("b", [1.0] * 9)
        ),
        [make_quote("a", 4, 2.0, row_id=99)],
    ):
        raw_feed.deliver(rows)
        outcomes.track_outcomes(
            warehouse, prediction_source.stream, raw_feed.stream
        ).awaitTermination()
        file_snapshots.append(list_data_files(moves_table))
    assert file_snapshots[1] - file_snapshots[0] == list_data_files(
        moves_table, day(3)
    ) | list_data_files(moves_table, day(4))
    assert_rows_equal(moves_table.read().dropna(), [("a", day(3), 1), ("a", day(4), 0)])
