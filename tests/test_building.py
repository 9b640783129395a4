"""Test that incrementally maintained marts match a full rebuild."""

import random
from functools import reduce

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import DataFrame

from quotemill.marts import facts, lookback
from quotemill.marts.staging import pre_deduplicate
from quotemill.marts.views import create_feature_view_from_raw
from quotemill.session import temporary_settings
from tests.builders import day, assign_row_ids, make_quote, raw_table, make_price_series
from tests.comparing import assert_tables_equal, get_query_plan

PRICES = st.none() | st.integers(-3, 99).map(float)
PANELS = st.dictionaries(
    st.tuples(st.sampled_from("ab"), st.integers(1, 14)), PRICES, min_size=16
)


@pytest.fixture(scope="module")
def rows() -> list[dict]:
    """Return quotes for two coins with gaps, nulls and revisions, and a third that resumes after a long gap."""
    rng = random.Random(6)
    rows = [
        make_quote(coin, rng.randint(1, 30), rng.choice([None, 1.0, 2.5, 7.0]))
        for coin in "ab" * 35
    ]
    return assign_row_ids(
        [
            *rows,
            *make_price_series("back", [1.0, 2.0, 3.0] * 3, first=-40),
            make_quote("back", 30, 9.0),
        ]
    )


@pytest.fixture(scope="module")
def raw(spark, rows):
    return raw_table(spark, rows)


@given(PANELS)
def test_single_pass_backfill_matches_daily_increments(spark, panel):
    raw_df = raw_table(
        spark,
        [
            make_quote(coin, day_num, price, volume=price)
            for (coin, day_num), price in panel.items()
        ],
    ).coalesce(1)
    incremental_df = reduce(
        DataFrame.unionByName,
        (
            lookback.build_daily_increment(raw_df, day(day_num))
            for day_num in range(8, 15)
        ),
    )
    assert_tables_equal(lookback.backfill(raw_df, first=day(8)), incremental_df)


def test_facts_pre_deduplicate_skewed_key_before_single_shuffle(spark, rows):
    hot_key_rows = assign_row_ids(
        [make_quote("a", 5, float(price)) for price in range(500)], first=1000
    )
    raw_df = raw_table(
        spark, random.Random(9).sample(rows + hot_key_rows * 2, len(rows) + 1000)
    )
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        assert pre_deduplicate(raw_df).count() < len(rows) + 50
        assert (
            get_query_plan(facts.build_unique_facts_single_shuffle(raw_df)).count(
                "Exchange "
            )
            == 1
        )
        assert_tables_equal(
            facts.build_unique_facts_single_shuffle(raw_df),
            facts.build_unique_facts(raw_df),
        )
