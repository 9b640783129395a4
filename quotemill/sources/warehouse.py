"""Table definitions and directory layout of a warehouse."""

from collections.abc import Callable
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators.keyed import latest_per_key
from quotemill.sources.incremental import MergeOnReadTable
from quotemill.sources.paths import CompletionMarkers, HadoopPath
from quotemill.sources.schemas import (
    ACCURACY_SCHEMA,
    FACT_SCHEMA,
    LIVE_SCORE_SCHEMA,
    LOAD_SCHEMA,
    STORED_RAW_SCHEMA,
)
from quotemill.sources.scratch import create_scratch_dir
from quotemill.sources.table import ParquetTable

DEFAULT_RAW_TABLE = "raw_data/prices"


class Warehouse:
    """All tables stored under one root directory. Each table is created on its first write."""

    def __init__(
        self, spark: SparkSession, root: str, raw_table: str = DEFAULT_RAW_TABLE
    ):
        self.spark = spark
        self.root = HadoopPath(spark, root)

        self.landing = self.root / "landing"
        self.raw = self._table(raw_table, "report_date", STORED_RAW_SCHEMA)
        self.published_prices = self._table("staging/published_prices", "report_date")
        self.passing_rows = self._table("staging/passing_rows", "report_date")

        self.loads = self._table("progress/loads", columns=LOAD_SCHEMA)
        self.finished_days = CompletionMarkers(self.root / "progress/finished_days")
        self.screened_loads = CompletionMarkers(self.root / "progress/screened_loads")
        self.stream_checkpoints = self.root / "progress/streams"

        self.rejected_answers = self._table("quarantine/rejected_answers")
        self.failing_rows = self._table("quarantine/failing_rows")
        self.blocked_rows = self._table("quarantine/blocked_rows")
        self.held_loads = self._table("quarantine/held_loads")
        self.check_results = self._table("quality/check_results", "logical_date")
        self.daily_coverage = self._table("quality/daily_coverage", "month")
        self.fetch_health = self._table("quality/fetch_health", "window_date")

        # Built one day at a time. A day's moving averages are not recomputed afterwards.
        self.facts = self._table("marts/facts", "report_date", FACT_SCHEMA)
        # One row per coin and day, with moving averages recomputed for every late or revised row.
        self.current_facts = self._table(
            "marts/current_facts", "report_date", FACT_SCHEMA
        )
        # Like `current_facts`, but built only from rows that pass the error-severity checks.
        self.screened_facts = self._table(
            "marts/screened_facts", "report_date", FACT_SCHEMA
        )
        self.features = self._table("marts/features", "report_date")
        self.training_rows = self._table("marts/training_rows")
        self.coin_history = self._table("marts/coin_history")
        self.currency_quotes = self._table("marts/currency_quotes", "report_date")
        # A coin's row count increases monotonically, so it serves as the version column.
        latest_per_coin = partial(
            latest_per_key, keys=["bucket", "coin_id"], version="n_rows"
        )
        self.latest_prices = MergeOnReadTable(
            self.root / "marts/latest_prices", "bucket", latest_per_coin
        )
        self.price_alerts = self._table("marts/price_alerts", "report_date")

        self.model_runs = self._table("models/model_runs")
        self.saved_models = self._table("models/saved_models")
        self.saved_coins = self._table("models/saved_coins")
        self.search_results = self._table("models/search_results")
        self.test_predictions = self._table("models/test_predictions", "run_id")
        self.confusion_matrices = self._table("models/confusion_matrices")
        self.feature_importances = self._table("models/feature_importances")
        self.imported_runs = self._table("models/imported_runs")
        self.forecasts = self._table("models/forecasts")
        self.live_scores = self._table(
            "models/live_scores", "report_date", LIVE_SCORE_SCHEMA
        )
        self.daily_accuracy = self._table(
            "models/daily_accuracy", "month", ACCURACY_SCHEMA
        )

    @classmethod
    def temporary(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse in the cluster's shared scratch directory."""
        return cls(spark, str(create_scratch_dir(spark, "warehouse")))

    def tables(self) -> dict[str, ParquetTable]:
        """Return the warehouse tables that exist in storage, keyed by attribute name."""
        return {
            name: table
            for name, table in vars(self).items()
            if isinstance(table, ParquetTable) and table.exists()
        }

    def working_table(self, job: str, name: str) -> ParquetTable:
        """Return a date-partitioned table that is private to one job."""
        return self._table(f"progress/{job}/{name}", "report_date")

    def working_log(
        self, job: str, name: str, merge: Callable[[DataFrame], DataFrame]
    ) -> MergeOnReadTable:
        """Return a merge-on-read `working_table`, which is updated by appending."""
        return MergeOnReadTable(
            self.working_table(job, name).path, "report_date", merge
        )

    def _table(
        self, name: str, partition_by: str | None = None, columns: str | None = None
    ) -> ParquetTable:
        return ParquetTable(self.root / name, partition_by, columns)
