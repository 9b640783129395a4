"""Helpers for reading input tables and creating DataFrames from local records."""

from collections.abc import Iterable, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotemill.sources.schemas import INPUT_SCHEMAS

CATALOG_PREFIX = "catalog:"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table `name` from the Parquet file or directory `<data_dir>/<name>.parquet`.

    Set `data_dir` to 'catalog:' to read the session's tables and views, or 'catalog:db' to read from a database.
    """
    if str(data_dir).startswith(CATALOG_PREFIX):
        database = data_dir.removeprefix(CATALOG_PREFIX)
        table = f"{database}.{name}" if database else name
        if not spark.catalog.tableExists(table):
            raise FileNotFoundError(f"the input table {table} is not in the catalog")
        return spark.table(table)
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def from_records(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from local records, using Arrow so that reading it starts no Python workers."""
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(struct)), struct
    )
