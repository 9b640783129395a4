"""The project jobs exposed as CLI commands. They can also be called directly from a Python scheduler."""

from collections.abc import Iterable
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from quotemill.functions.dates import days_between, report_day
from quotemill.marts import views
from quotemill.plans import building, checking, daily, loading, training
from quotemill.project import Project
from quotemill.quality.checks import DataQualityError, gate
from quotemill.quality.freshness import check_source_freshness
from quotemill.registry import Query
from quotemill.sources.inputs import CATALOG_PREFIX
from quotemill.sources.landing import read_responses, stream_responses
from quotemill.sources.schemas import INPUT_SCHEMAS
from quotemill.sources.table import ParquetTable
from quotemill.streaming import answers, outcomes, prices, retraining

_RAW_STREAMS = {
    "facts": prices.maintain_facts,
    "latest-prices": prices.maintain_latest_prices,
    "alerts": prices.maintain_alerts,
    "retraining": retraining.retrain_and_score,
}
STREAMS = ("ingest", "fetch-health", *_RAW_STREAMS)


class Commands:
    """One method per command. Each returns the rows to display, if any, and raises if a blocking check fails."""

    def __init__(self, spark: SparkSession, project: Project):
        self.spark = spark
        self.project = project
        self.warehouse = project.open_warehouse(spark)

    def adopt(
        self,
        location: str | None,
        source: str = "parquet",
        options: Iterable[tuple[str, str]] = (),
    ) -> None:
        """Bootstrap the warehouse from an existing raw table in any Spark data source."""
        loading.adopt_raw(
            self.warehouse,
            self.spark.read.format(source).options(**dict(options)).load(location),
        )

    def daily(self, logical_date: date, quarantine: bool = False) -> None:
        """Load the previous day, build and validate its facts, and retrain the model."""
        inputs = (
            self.warehouse,
            self._answers([report_day(logical_date)]),
            self._coin_lists(),
            logical_date,
        )
        if quarantine:
            daily.run_day_with_quarantine(
                *inputs, self.project.grid, self.project.n_folds
            )
        elif not daily.run_day(
            *inputs, self.project.grid, self.project.n_folds
        ).gate_passed:
            raise DataQualityError(
                f"the facts failed their checks; see {self.warehouse.check_results.path}"
            )

    def catch_up(self, first: date, last: date) -> None:
        """Load and build the missed report dates in a range, in chronological order."""
        daily.catch_up(
            self.warehouse,
            self._answers(days_between(first, last)),
            self._coin_lists(),
            first,
            last,
        )

    def load(self, logical_date: date) -> None:
        """Append the previous day's landed responses to the raw table."""
        loading.load_day(
            self.warehouse,
            self._answers([report_day(logical_date)]),
            self._coin_lists(),
            logical_date,
        )

    def reload(self, first: date, last: date) -> None:
        """Reload the latest responses for a range of report dates, replacing their raw rows."""
        loading.reload_answers(
            self.warehouse, self._answers(days_between(first, last)), self._coin_lists()
        )

    def rejects(self) -> DataFrame:
        """Quarantine landed responses that cannot be loaded and count them by reason."""
        loading.quarantine_answers(self.warehouse, self._answers(), self._coin_lists())
        return self.warehouse.rejected_answers.read().groupBy("reason").count()

    def facts(self, day: date | None = None, full_refresh: bool = False) -> None:
        """Build the fact table for a single day or in full."""
        if full_refresh:
            building.refresh_facts(self.warehouse, self._raw())
        else:
            building.build_facts(self.warehouse, self._raw(), day)

    def backfill(self, first: date | None = None, last: date | None = None) -> None:
        """Rebuild a date range of the fact table in one pass, with one row per coin and day."""
        building.backfill_facts(self.warehouse, self._raw(), first, last)

    def features(self, day: date | None = None) -> None:
        """Build the feature table from the full history, or incrementally add the latest day."""
        if day and self.warehouse.features.exists():
            building.update_features(self.warehouse, self._raw(), day)
        else:
            building.refresh_features(self.warehouse, self._raw())

    def check(self, logical_date: date) -> DataFrame:
        """Run the data quality checks on the raw and fact tables and store the results."""
        results = checking.record_checks(
            self.warehouse, logical_date, source=self._raw(), fact=self._facts()
        )
        gate(results)
        return results

    def freshness(self, as_of: datetime | None = None) -> DataFrame:
        """Report the age of the latest date in the raw table."""
        return check_source_freshness(self._raw(), as_of or datetime.now(UTC))

    def train(self, logical_date: date) -> DataFrame:
        """Run the project's grid search, then evaluate, log and save the best model."""
        features = views.create_feature_view_from_raw(self._raw())
        run = training.search_and_train(
            self.warehouse,
            features,
            self.project.grid,
            self.project.n_folds,
            logical_date,
        )
        results = self.warehouse.search_results.read()
        return results.filter(results.run_id == run.run_id).orderBy(
            results.cv_accuracy.desc()
        )

    def forecast(self, run_id: str | None = None) -> DataFrame:
        """Store each coin's probability of a price increase, using a saved model or training one on all history."""
        features = views.create_feature_view_from_raw(self._raw())
        training.forecast(
            self.warehouse,
            features,
            run_id or training.train_on_all_history(self.warehouse, features),
        )
        return self.warehouse.forecasts.read()

    def stream(self, name: str, every: str | None = None) -> None:
        """Run a streaming query over the landed responses or the raw table, resuming from its checkpoint."""
        if name == "ingest":
            query = answers.ingest(
                self.warehouse,
                stream_responses(self.warehouse.landing),
                self._coin_lists(),
                every,
            )
        elif name == "fetch-health":
            query = answers.start_fetch_health_stream(
                self.warehouse, stream_responses(self.warehouse.landing), every
            )
        else:
            query = _RAW_STREAMS[name](
                self.warehouse, self.warehouse.raw.stream(), every
            )
        query.awaitTermination()

    def track_outcomes(self, path: str, every: str | None = None) -> None:
        """Stream logged predictions from a Parquet directory and track their daily accuracy against the raw table."""
        predictions = self.spark.readStream.schema(
            INPUT_SCHEMAS["logged_predictions"]
        ).parquet(path)
        outcomes.track_outcomes(
            self.warehouse, predictions, self.warehouse.raw.stream(), every
        ).awaitTermination()

    def sql(self, statement: str) -> DataFrame:
        """Run Spark SQL over the stored tables and the model views."""
        for name, table in self.warehouse.tables().items():
            table.read().createOrReplaceTempView(name)
        raw = self._raw()
        views.create_clean_view(raw)
        views.create_feature_view_from_raw(raw)
        return self.spark.sql(statement)

    def run_query(self, query: Query) -> DataFrame:
        """Run a named query on the warehouse, falling back to the session catalog for any missing input."""
        self._raw().createOrReplaceTempView("raw_prices")
        self._answers().dropna(subset="response_id").createOrReplaceTempView(
            "price_responses"
        )
        self._coin_lists().createOrReplaceTempView("coin_lists")
        if self.warehouse.test_predictions.exists():
            self.warehouse.test_predictions.read().createOrReplaceTempView(
                "logged_predictions"
            )
        return query(self.spark, CATALOG_PREFIX)

    def _answers(self, days: list[date] | None = None) -> DataFrame:
        return read_responses(self.warehouse.landing, days)

    def _coin_lists(self) -> DataFrame:
        return self.project.read_coin_lists(self.spark)

    def _raw(self) -> DataFrame:
        return _read_existing(self.warehouse.raw)

    def _facts(self) -> DataFrame:
        return _read_existing(self.warehouse.facts)


def _read_existing(table: ParquetTable) -> DataFrame:
    """Read `table`, raising if it is missing. Otherwise a mistyped path would read as empty and pass every check."""
    if not table.exists():
        raise FileNotFoundError(f"there is no table at {table.path} yet")
    return table.read()
