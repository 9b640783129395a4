import os
from contextlib import chdir
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import DataFrame, SparkSession

from quotemill.registry import discover_queries
from quotemill.session import build_session
from quotemill.sources.warehouse import Warehouse
from tests.awkward import make_edge_case_tables, force_large_data_paths
from tests.builders import assign_row_ids, write_inputs

pytest.register_assert_rewrite("tests.comparing")

settings.register_profile(
    "spark",
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    # Start Spark outside the repo so workers cannot import the package, as on a cluster where it is not installed.
    with chdir(tmp_path_factory.mktemp("spark")):
        session = build_session(
            "local[*]",
            {
                "spark.sql.shuffle.partitions": "4",
                "spark.default.parallelism": "4",
                # Use a large UTC offset to expose any dependence on the session time zone.
                "spark.sql.session.timeZone": "Pacific/Chatham",
                "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
                "spark.sql.maxMetadataStringLength": "1000",
                "spark.driver.memory": "4g",
                "spark.ui.showConsoleProgress": "false",
            },
        )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_dir() -> str:
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def run_on(spark, tmp_path_factory):
    """Return a function that runs a named query on the given raw price rows and other input tables."""

    def run_query(
        query_name: str, raw_rows: list[dict], *args: object, **tables: list[dict]
    ) -> DataFrame:
        data_dir = write_inputs(
            tmp_path_factory.mktemp("inputs"),
            raw_prices=assign_row_ids(raw_rows),
            **tables
        )
        return discover_queries()[query_name](spark, data_dir, *args)

    return run_query


@pytest.fixture
def everything_is_hot(monkeypatch) -> None:
    force_large_data_paths(monkeypatch)


def _get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytest.ExitCode.USAGE_ERROR,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name).absolute())
