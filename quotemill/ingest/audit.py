"""Load audits: missing data, pending runs, reconciliation and arrival delays."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
    zeroifnull,
)

from quotemill.functions.dates import explode_date_range, format_request_date
from quotemill.ingest.lists import LIST_ENTRY, explode_coin_lists
from quotemill.marts.staging import days_late, has_non_null_key
from quotemill.operators.joins import lookup
from quotemill.sources.schemas import PRICE, RAW_KEY


def missing_requests(
    raw: DataFrame, coin_lists: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return one provider request for each configured coin and day in the inclusive date range that has no price."""
    expected = (
        coin_lists.filter(isnotnull("coin_id"))
        .groupBy("coin_id")
        .agg(F.min("list_id").alias("list_id"))
        .withColumn("report_date", explode_date_range(start_date, end_date))
    )
    loaded = (
        raw.filter(col("report_date").between(start_date, end_date))
        .groupBy(col("id").alias("coin_id"), "report_date")
        .agg(bool_or(isnotnull(PRICE)).alias("has_price"))
    )
    return (
        expected.join(loaded, ["coin_id", "report_date"], "left")
        .filter(~col("has_price").eqNullSafe(True))
        .select(
            "coin_id",
            "report_date",
            "list_id",
            date_add("report_date", 1).alias("logical_date"),
            format_request_date("report_date").alias("request_date"),
            when(isnull("has_price"), "absent").otherwise("no_price").alias("reason"),
        )
    )


def pending_runs(
    coin_lists: DataFrame, load_runs: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return each list's logical dates in the inclusive range that have no successful run, with their run order."""
    expected = (
        coin_lists.select("list_id")
        .distinct()
        .withColumn("logical_date", explode_date_range(start_date, end_date))
    )
    attempts = (
        load_runs.filter(col("logical_date").between(start_date, end_date))
        .groupBy("list_id", "logical_date")
        .agg(
            count("*").alias("n_attempts"),
            bool_or(col("state") == "success").alias("succeeded"),
            max_by("state", struct("started_at", "load_id")).alias("last_state"),
        )
    )
    return (
        expected.join(attempts, ["list_id", "logical_date"], "left")
        .filter(~col("succeeded").eqNullSafe(True))
        .select(
            "list_id",
            "logical_date",
            date_sub("logical_date", 1).alias("report_date"),
            zeroifnull("n_attempts").alias("n_attempts"),
            "last_state",
            row_number()
            .over(Window.partitionBy("list_id").orderBy("logical_date"))
            .alias("run_order"),
        )
    )


def reconcile_loads(
    raw: DataFrame, load_runs: DataFrame, coin_lists: DataFrame
) -> DataFrame:
    """Reconcile each load attempt against its coin list, counting missing, duplicate and unexpected rows.

    A row is expected if its coin is on the load's list and it is dated the day before the logical date.
    If a load is missing from `load_runs`, all of its rows are unexpected.
    """
    entries = explode_coin_lists(coin_lists)
    row_counts = raw.groupBy(
        "load_id", col("id").alias("coin_id"), "report_date"
    ).count()
    expected_dates = load_runs.select(
        "load_id", "list_id", date_sub("logical_date", 1).alias("report_date")
    )
    load_totals = (
        row_counts.join(expected_dates, ["load_id", "report_date"], "left")
        .transform(
            lookup, entries.withColumn("is_expected", lit(True)), LIST_ENTRY, "left"
        )
        .groupBy("load_id")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(when(col("is_expected"), col("count"))).alias("n_expected"),
            count("is_expected").alias("n_found"),
        )
    )
    list_sizes = entries.groupBy("list_id").agg(count("*").alias("n_listed"))
    return (
        lookup(load_runs, list_sizes, ["list_id"], "left")
        .join(load_totals, "load_id", "full")
        .fillna(0, ["n_listed", "n_rows", "n_expected", "n_found"])
        .select(
            "load_id",
            "list_id",
            "state",
            "n_listed",
            "n_rows",
            (col("n_listed") - col("n_found")).alias("n_missing"),
            (col("n_expected") - col("n_found")).alias("n_repeated"),
            (col("n_rows") - col("n_expected")).alias("n_unexpected"),
        )
    )


def arrival_delays(raw: DataFrame) -> DataFrame:
    """Count coin-days by the arrival delay, in days, of their first and final rows, with cumulative shares.

    `known_share` is the fraction of coin-days that have arrived within that delay, and `settled_share` is the
    fraction that have received their final row and are not reloaded later.
    """
    coin_day_delays = (
        raw.filter(has_non_null_key())
        .groupBy(*RAW_KEY)
        .agg(
            min_by(days_late(), "row_id").alias("first"),
            max_by(days_late(), "row_id").alias("final"),
        )
    )
    histogram = (
        coin_day_delays.unpivot([], ["first", "final"], "row", "days_late")
        .groupBy("days_late")
        .agg(
            *(
                count_if(col("row") == row_type).alias(f"n_{row_type}")
                for row_type in ("first", "final")
            )
        )
    )
    # There is only one row per delay at this point, so an unpartitioned window is cheap.
    running_window = Window.orderBy("days_late")
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    shares = {"known_share": "n_first", "settled_share": "n_final"}
    return histogram.withColumns(
        {
            name: F.sum(n).over(running_window) / F.sum(n).over(total_window)
            for name, n in shares.items()
        }
    )
