"""Check query plans for scalability problems that results on small inputs would not reveal."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

from quotemill.ingest.audit import reconcile_loads
from quotemill.marts.features import price_features
from quotemill.operators.keyed import upsert
from quotemill.registry import discover_queries
from quotemill.session import temporary_settings
from quotemill.sources.schemas import CAP, PRICE, RAW_KEY, VOLUME
from quotemill.sources.scratch import materialize
from tests.builders import day, raw_table
from tests.comparing import list_data_files, get_query_plan

# Per-coin time series queries, mapped to the measure columns they require.
SERIES_QUERIES = {
    "price_features": {PRICE, CAP, VOLUME},
    "period_candles": {PRICE, VOLUME},
    "rolling_volatility": {PRICE},
    "lookback_divergence": {PRICE},
    "label_baselines": {PRICE},
    "price_outliers": {PRICE},
    "frozen_price_runs": {PRICE},
    "calendar_filled_prices": {PRICE},
    "moving_average_crossovers": {PRICE},
    "max_drawdown": {PRICE},
    "ema_macd": {PRICE},
    "smoothed_rsi": {PRICE},
}


@pytest.mark.parametrize("name", SERIES_QUERIES)
def test_series_query_scans_required_columns_once_and_deduplicates_before_windows(
    spark, sample_dir, name
):
    plan = get_query_plan(discover_queries()[name](spark, sample_dir))
    (scanned_columns,) = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert set(re.findall(r"(\w+)#", scanned_columns)) == {
        "row_id",
        "id",
        "report_date",
        *SERIES_QUERIES[name],
    }
    _, final_agg_stage, scan_stage = plan.split("Exchange ")
    assert "partial_max_by" in scan_stage and "Window" not in final_agg_stage
    assert "Python" not in plan and "Join" not in plan and "SinglePartition" not in plan


def test_coin_filter_is_pushed_down_through_windows_to_scan(spark, sample_dir):
    assert "EqualTo(id,x)" in get_query_plan(
        discover_queries()["price_features"](spark, sample_dir).where("coin_id = 'x'")
    )


def test_top_movers_uses_partial_window_group_limit(spark, sample_dir):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial",
        get_query_plan(discover_queries()["top_movers"](spark, sample_dir)),
    )


@pytest.fixture
def hot_rows(spark):
    """Yield a skewed DataFrame (a third of its rows share a coin, date and load) with a 32 kB target partition size."""
    settings = {
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    }
    key_expr = "if(id % 3 = 0, 0, id)"
    columns = [
        f"string({key_expr}) AS id",
        f"{key_expr} AS load_id",
        f"date_from_unix_date(int({key_expr} % 7)) AS report_date",
    ]
    with temporary_settings(spark, settings):
        yield spark.range(90_000, numPartitions=12).selectExpr(
            "xxhash64(id) AS row_id", *columns
        )


def largest_task_share(df: DataFrame) -> float:
    partition_ids = df.withColumn("task", spark_partition_id()).toPandas()["task"]
    return partition_ids.value_counts(normalize=True).max()


def test_upsert_anti_join_splits_hot_key(hot_rows):
    batch_df = hot_rows.where("load_id % 1000 = 1")
    assert largest_task_share(upsert(hot_rows, batch_df, RAW_KEY)) < 0.1


def test_skewed_date_partition_is_written_by_multiple_tasks(warehouse, hot_rows):
    table = warehouse.working_table("test", "hot")
    table.replace(hot_rows)
    file_sizes = [file.stat().st_size for file in list_data_files(table)]
    assert max(file_sizes) < 0.1 * sum(file_sizes)


def test_reconciliation_uses_skew_join_for_hot_load_id(hot_rows):
    raw_df = hot_rows.withColumn("id", col("row_id").cast("string"))
    runs_df = hot_rows.selectExpr(
        "load_id",
        "load_id AS list_id",
        "report_date + 1 AS logical_date",
        "'success' AS state",
    )
    coin_lists_df = raw_df.selectExpr("load_id AS list_id", "id AS coin_id")
    reconciled_df = reconcile_loads(
        raw_df, materialize(runs_df.distinct()), coin_lists_df
    )
    assert sum(reconciled_df.toArrow()["n_unexpected"].to_pylist()) == 0
    assert "SortMergeJoin(skew=true) [load_id" in get_query_plan(reconciled_df)
