"""Tests on a small, hand-checkable panel with repeated, null and zero prices, a date gap and a constant-price coin."""

import pytest
from pyspark.sql import functions as F

from quotemill.marts import facts, features, lookback, views
from quotemill.marts.staging import PANEL_KEY, build_price_panel
from tests.builders import day, make_quote, raw_table
from tests.comparing import assert_rows_equal

COLUMNS = (
    "price_moving_avg_7d",
    "lag_price_1d",
    "lag_price_7d",
    "volatility_7d",
    "price_diff_1d",
    "price_diff_avg_7d",
    "avg_gain",
    "avg_loss",
    "rsi_7d",
    "target_direction",
)
# Each row holds the coin, day and price, followed by the expected COLUMNS values rounded to four decimals.
PANEL = [
    ("a", 1, 10, 10, None, None, None, None, 0, 0, 0, 100, 1),
    ("a", 2, 12, 11, 10, None, 1.4142, 0.2, 0.0909, 1, 0, 100, -1),
    ("a", 3, 12, 11.3333, 12, None, 1.1547, 0, 0.0588, 0.6667, 0, 100, 0),
    ("a", 4, 9, 10.75, 12, None, 1.5, -0.25, -0.1628, 0.5, 0.75, 40, None),
    ("a", 5, None, 10.75, 9, None, 1.5, None, None, 0.4, 0.6, 40, -1),
    ("a", 6, 0, 8.6, None, None, 4.98, None, -1, 0.3333, 0.5, 40, 1),
    ("a", 7, 6, 8.1667, 0, None, 4.5789, None, -0.2653, 1.1429, 0.4286, 72.7273, 1),
    ("a", 8, 8, 7.8333, 6, 10, 4.4907, 0.3333, 0.0213, 1.4286, 0.4286, 76.9231, 0),
    ("a", 11, 7, 7, 8, 12, 4, -0.125, 0, 1.1429, 0.5714, 66.6667, 1),
    ("a", 12, 7.5, 6.25, 7, 12, 3.221, 0.0714, 0.2, 1.2143, 0.5714, 68, None),
    ("b", 11, 1, 1, None, None, None, None, 0, 0, 0, 100, -1),
    ("b", 12, 1, 1, 1, None, 0, 0, 0, 0, 0, 100, None),
]


@pytest.fixture(scope="module")
def raw(spark):
    return raw_table(
        spark,
        [
            make_quote(coin, day_number, price, cap=price, volume=price)
            for coin, day_number, price, *_ in PANEL[::-1]
        ],
    )


def test_features_and_volatility(raw):
    joined_df = views.create_feature_view_from_raw(raw).join(
        features.rolling_volatility(build_price_panel(raw)), list(PANEL_KEY)
    )
    actual_df = joined_df.select(
        *PANEL_KEY, "price", *(F.round(name, 4).alias(name) for name in COLUMNS)
    )
    assert_rows_equal(
        actual_df,
        [(coin, day(day_number), *values) for coin, day_number, *values in PANEL],
    )


def test_price_cap_and_volume_features_match_for_equal_inputs(raw):
    price_columns = [name for name in features.NUMERIC_FEATURES if "price" in name]
    for row in views.create_feature_view_from_raw(raw).collect():
        for measure in ("cap", "volume"):
            assert [row[name.replace("price", measure)] for name in price_columns] == [
                row[name] for name in price_columns
            ]


@pytest.mark.parametrize(("on", "average"), [(11, 6.0), (12, 5.7)])
def test_daily_increment_averages_fewer_rows_after_two_day_gap(raw, on, average):
    increment_df = lookback.build_daily_increment(raw, day(on))
    assert_rows_equal(
        increment_df.select("id", "price_moving_avg_7d"), [("a", average), ("b", 1.0)]
    )


def test_lookback_divergence_reports_only_rows_affected_by_gap(raw):
    expected = [
        ("a", day(11), day(3), 1, 7.0, 6.0),
        ("a", day(12), day(4), 1, 6.25, 5.7),
    ]
    assert_rows_equal(
        lookback.find_lookback_divergence(build_price_panel(raw)), expected
    )


def test_training_rows_require_label_and_week_of_history(raw):
    training_df = features.training_rows(views.create_feature_view_from_raw(raw))
    assert_rows_equal(
        training_df.select("report_date", "target_direction"),
        [(day(8), 0), (day(11), 1)],
    )


def test_views_are_queryable_by_name_and_features_sort_by_coin_and_date(spark, raw):
    views.create_feature_view_from_raw(raw)
    views.create_clean_view(raw)
    for name in ("source_prices", "staged_prices", "clean_prices", "price_facts"):
        assert spark.sql(f"SELECT count(*) FROM {name}").first()[0] == len(PANEL)
    sorted_df = features.sort_by_coin_and_date(spark.table("price_features")).select(
        *PANEL_KEY
    )
    assert sorted_df.collect() == [
        (coin, day(day_number)) for coin, day_number, *_ in PANEL
    ]


def test_full_refresh_keeps_duplicates_and_sorts_null_dates_last(spark):
    rows = [
        make_quote("a", None, 9.0),
        make_quote("a", 1, 1.0),
        make_quote("a", 1, 2.0),
        make_quote(None, 2, 6.0),
        make_quote(None, 1, 4.0),
    ]
    facts_df = facts.full_refresh(raw_table(spark, rows))
    assert_rows_equal(
        facts_df.select("row_id", "price_moving_avg_7d"),
        [(1, 4.0), (2, 1.0), (3, 1.5), (4, 5.0), (5, 4.0)],
    )
