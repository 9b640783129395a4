"""Project configuration: warehouse location, coins to load and model tuning settings."""

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from pathlib import Path
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from quotemill.learning.examples import N_FOLDS
from quotemill.learning.search import FULL_GRID, settings_grid
from quotemill.learning.trees import TreeSettings
from quotemill.sources.inputs import from_records
from quotemill.sources.schemas import INPUT_SCHEMAS
from quotemill.sources.warehouse import DEFAULT_RAW_TABLE, Warehouse

# The list ID assigned to coins defined inline in the project file.
INLINE_LIST_ID = 1


class ProjectError(Exception):
    """Raised when the project file is unreadable or its settings are invalid."""


@dataclass(frozen=True)
class Project:
    """Project settings. Set either `coins` (one inline list) or `coin_lists` (path to a Parquet table of lists)."""

    warehouse: str
    raw_table: str = DEFAULT_RAW_TABLE
    coins: Sequence[str] = ()
    coin_lists: str | None = None
    n_folds: int = N_FOLDS
    grid: Sequence[TreeSettings] = FULL_GRID
    spark: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        if bool(self.coins) == bool(self.coin_lists) or isinstance(self.coins, str):
            raise ProjectError(
                "set either `coins` to a list of ids or `coin_lists` to the path of a table"
            )

    @classmethod
    def from_file(cls, path: Path) -> Self:
        """Load a TOML file whose keys match this class's fields; `grid` lists the hyperparameter values to search."""
        try:
            settings = tomllib.loads(path.read_text())
            return cls(
                **{**settings, "grid": settings_grid(**settings.get("grid", {}))}
            )
        except (OSError, tomllib.TOMLDecodeError, TypeError) as error:
            raise ProjectError(f"{path}: {error}") from error

    def open_warehouse(self, spark: SparkSession) -> Warehouse:
        return Warehouse(spark, self.warehouse, self.raw_table)

    def read_coin_lists(self, spark: SparkSession) -> DataFrame:
        schema = INPUT_SCHEMAS["coin_lists"]
        if self.coin_lists:
            return spark.read.schema(schema).parquet(self.coin_lists)
        records = [
            {"list_id": INLINE_LIST_ID, "slot": slot, "coin_id": coin}
            for slot, coin in enumerate(self.coins, 1)
        ]
        return from_records(spark, records, schema)
