"""Builders for small test inputs. All coins, prices and provider responses are synthetic."""

import json
import random
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, time, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from quotemill.marts.features import NUMERIC_FEATURES
from quotemill.marts.staging import COLUMN_ALIASES
from quotemill.sources.inputs import from_records
from quotemill.sources.schemas import INPUT_SCHEMAS

_RAW_COLUMN_BY_ALIAS = {alias: raw_name for raw_name, alias in COLUMN_ALIASES.items()}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def day(number: int) -> date:
    """Convert a day number to a date, where day 1 is 1 February 2025."""
    return date(2025, 1, 31) + timedelta(days=number)


def morning_timestamp(calendar_date: date) -> datetime:
    return datetime.combine(calendar_date, time(8, 30), UTC)


def make_quote(
    coin: str | None, quote_date: date | int | None, price: float | None, **overrides
) -> dict:
    """Build a raw price row, by default loaded the next morning. `overrides` takes columns by their aliases."""
    quote_date = day(quote_date) if isinstance(quote_date, int) else quote_date
    loaded_at = morning_timestamp(
        quote_date + timedelta(days=1)
        if quote_date and 2000 < quote_date.year < 3000
        else day(1)
    )
    row = {
        "load_id": 1,
        "loaded_at": loaded_at,
        "coin_id": coin,
        "report_date": quote_date,
        "price": price,
        **overrides,
    }
    return {_RAW_COLUMN_BY_ALIAS.get(name, name): value for name, value in row.items()}


def make_price_series(
    coin: str, prices: Iterable[float | None], first: int = 1
) -> list[dict]:
    """Build rows for one coin on consecutive days, with market cap and volume equal to the price."""
    return [
        make_quote(coin, first + i, price, cap=price, volume=price)
        for i, price in enumerate(prices)
    ]


def make_trending_series(
    coin: str, n_days: int, first: int = 1, persistence: float = 0.85
) -> list[dict]:
    """Build a random walk with momentum, which gives a classifier a learnable signal."""
    rng = random.Random(coin)
    prices, direction = [100.0], 1
    for _ in range(n_days - 1):
        direction *= 1 if rng.random() < persistence else -1
        prices.append(prices[-1] * (1 + direction * rng.uniform(0.005, 0.04)))
    return make_price_series(coin, prices, first)


def assign_row_ids(rows: Iterable[dict], first: int = 1) -> list[dict]:
    """Assign ascending IDs to raw rows, preserving any existing `row_id`."""
    return [{"row_id": row_id, **row} for row_id, row in enumerate(rows, first)]


def document(coin: str, price: object) -> str:
    return json.dumps({"id": coin, "market_data": {"current_price": {"usd": price}}})


def answer(
    response_id: int, coin: str | None, quote_date: date, body: str | None, **overrides
) -> dict:
    metadata = {
        "response_id": response_id,
        "list_id": 1,
        "coin_id": coin,
        "request_date": f"{quote_date:%d-%m-%Y}",
    }
    return {
        **metadata,
        "fetched_at": morning_timestamp(quote_date + timedelta(days=1)),
        "http_status": 200,
        "body": body,
        **overrides,
    }


def make_price_response(
    response_id: int, coin: str, quote_date: date, price: object, **overrides
) -> dict:
    return answer(response_id, coin, quote_date, document(coin, price), **overrides)


def make_coin_list(coins: Sequence[str | None], list_id: int = 1) -> list[dict]:
    return [
        {"list_id": list_id, "slot": slot, "coin_id": coin}
        for slot, coin in enumerate(coins, 1)
    ]


def make_training_run(run_id: int, day_number: int, **overrides) -> dict:
    """Build a finished training run for coin list 1, started on the morning of the given day."""
    time_fields = {
        "logical_date": day(day_number),
        "started_at": morning_timestamp(day(day_number)),
    }
    return {
        "run_id": run_id,
        "list_id": 1,
        "status": "FINISHED",
        **time_fields,
        **overrides,
    }


def make_logged_predictions(
    *predictions: tuple[int, int, int | None, float | None], coin: str = "a"
) -> list[dict]:
    """Build prediction rows with ascending IDs from (run_id, day_number, predicted, prob_up) tuples."""
    fields = ("run_id", "report_date", "predicted", "prob_up")
    rows = (
        dict(zip(fields, (run_id, day(day_number), *outputs), strict=True))
        for run_id, day_number, *outputs in predictions
    )
    return [
        {
            "prediction_id": i,
            "coin_id": coin,
            "scored_at": morning_timestamp(day(99)),
            **row,
        }
        for i, row in enumerate(rows)
    ]


def make_training_examples(n_rows: int, seed: int = 0) -> pd.DataFrame:
    """Build examples with about 5% missing feature values and a label driven by one feature and one interaction."""
    rng = np.random.default_rng(seed)
    features = pd.DataFrame(
        rng.standard_normal((n_rows, len(NUMERIC_FEATURES))), columns=NUMERIC_FEATURES
    )
    logits = 2.5 * features["price_diff_1d"] + 2 * (
        (features["rsi_7d"] > 0) & (features["volume"] < 0)
    )
    return features.mask(rng.random(features.shape) < 0.05).assign(
        coin_id=[f"coin-{i % 6}" for i in range(n_rows)],
        report_date=[day(i // 6) for i in range(n_rows)],
        label=(logits > rng.logistic(size=n_rows)).astype("int32"),
    )


def examples_to_df(spark: SparkSession, examples: pd.DataFrame) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pandas(examples))


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    names = [field.split(" ")[0] for field in schema.split(", ")]
    return from_records(
        spark, [dict(zip(names, row, strict=True)) for row in rows], schema
    )


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return from_records(spark, rows, INPUT_SCHEMAS[name])


def raw_table(spark: SparkSession, rows: Iterable[dict], first: int = 1) -> DataFrame:
    return table(spark, "raw_prices", assign_row_ids(rows, first))


def write_rows(path: Path, name: str, rows: Iterable[dict]) -> None:
    """Write rows of the input table `name` as one Parquet file."""
    fields = (field.split(" ") for field in INPUT_SCHEMAS[name].split(", "))
    schema = pa.schema(
        (column, _ARROW_TYPES[data_type]) for column, data_type in fields
    )
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_inputs(input_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to `input_dir`. Tables that are not provided are written empty."""
    for name in INPUT_SCHEMAS:
        write_rows(input_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(input_dir)
