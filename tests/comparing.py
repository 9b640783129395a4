"""Helpers for comparing results regardless of row order, with a floating-point tolerance."""

import io
import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from quotemill.definitions import with_shared_ctes
from quotemill.sources.schemas import INPUT_SCHEMAS
from quotemill.sources.table import ParquetTable

RELATIVE_TOLERANCE = 1e-9
# These columns hold differences or scores near zero, so they need an absolute tolerance.
NEAR_ZERO_COLUMN_PATTERNS = (
    "_diff_",
    "rsi",
    "return",
    "correlation",
    "beta",
    "alpha",
    "r_squared",
    "drawdown",
)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql).to_arrow_table()


def run_sql_with_shared_relations(statement: str, data_dir: str) -> pa.Table:
    """Run a statement that may reference the shared CTEs from the SQL definitions."""
    return run_sql(with_shared_ctes(statement), data_dir)


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def list_data_files(
    table: ParquetTable, partition_date: date | None = None
) -> set[Path]:
    """Return the data files of a table or one date partition. Every write generates new file names."""
    files = set(
        Path(str(table.path)).glob(
            f"{table.partition_by}={partition_date or '*'}/*.parquet"
        )
    )
    assert files
    return files


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, column types and rows match, ignoring row order."""
    actual, expected = (_to_normalized_arrow(table) for table in (actual, expected))
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_rows_equal(actual, _to_tuples(expected))


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: Iterable[Sequence]
) -> None:
    actual = _to_normalized_arrow(actual)
    sort_column_indices = sorted(
        range(actual.num_columns),
        key=lambda i: pa.types.is_floating(actual.schema.types[i]),
    )

    def sort_rows(rows: Iterable[Sequence]) -> list[Sequence]:
        return sorted(
            rows,
            key=lambda row: [(row[i] is None, row[i]) for i in sort_column_indices],
        )

    actual_rows = sort_rows(_to_tuples(actual))
    expected_rows = sort_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {actual_rows[:20]}"
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        expected_record = dict(zip(actual.column_names, expected_row, strict=True))
        for name, value in zip(actual.column_names, actual_row, strict=True):
            assert _value_matches(
                value, name, expected_record
            ), f"{name} differs: {actual_row} instead of {expected_row}"


def _value_matches(value: object, name: str, expected: dict) -> bool:
    if not isinstance(value, float) or expected[name] is None:
        return value == expected[name]
    scale = (
        expected["ema_26"]
        if name.startswith("macd")
        else any(pattern in name for pattern in NEAR_ZERO_COLUMN_PATTERNS)
    )
    return math.isclose(
        value,
        expected[name],
        rel_tol=RELATIVE_TOLERANCE,
        abs_tol=RELATIVE_TOLERANCE * scale,
    )


def _to_normalized_arrow(data: DataFrame | pa.Table) -> pa.Table:
    """Convert to an Arrow table with timezone-naive UTC timestamps."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types, strict=True)))


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))
