from datetime import datetime

import pytest

from quotemill.ingest.lists import find_invalid_entries
from quotemill.marts.facts import full_refresh
from quotemill.quality import rules
from quotemill.quality.freshness import check_source_freshness
from quotemill.sources.schemas import PRICE
from tests.builders import make_coin_list, day, make_quote, raw_table, table
from tests.comparing import assert_rows_equal


@pytest.mark.parametrize(
    ("as_of", "status"),
    [
        (datetime(2025, 2, 2), "pass"),
        (datetime(2025, 2, 2, 0, 0, 1), "warn"),
        (datetime(2025, 2, 4), "error"),
    ],
)
def test_freshness_levels(spark, as_of, status):
    assert (
        check_source_freshness(
            raw_table(spark, [make_quote(None, 1, None)]), as_of, error_after=48
        )
        .first()
        .status
        == status
    )


def test_evaluates_all_rules_across_multiple_scans(spark, monkeypatch):
    monkeypatch.setattr(rules, "RULES_PER_SCAN", 2)
    rule_definitions = [
        {
            "rule_id": min_value,
            "column_name": PRICE,
            "test": "accepted_range",
            "min_value": min_value,
        }
        for min_value in range(5)
    ]
    raw_df = raw_table(spark, [make_quote("a", 1, float(price)) for price in range(9)])
    results_df = rules.evaluate_rules(
        raw_df, table(spark, "quality_rules", rule_definitions)
    )
    assert_rows_equal(
        results_df.select("rule_id", "failures"),
        [(min_value, min_value) for min_value in range(5)],
    )


def test_flags_invalid_entries_and_suggests_loaded_id_for_misspelling(spark):
    coin_lists_df = table(
        spark,
        "coin_lists",
        make_coin_list(["ether", "ether", " ÉTHER ", "other", "  ", None]),
    )
    invalid_df = find_invalid_entries(
        coin_lists_df, raw_table(spark, [make_quote("ether", 1, 1.0)])
    ).select("slot", "problem", "suggestion")
    problems = [
        ("repeated", None),
        ("misspelt", "ether"),
        ("unknown", None),
        ("blank", None),
        ("blank", None),
    ]
    assert_rows_equal(
        invalid_df, [(slot, *problem) for slot, problem in enumerate(problems, 2)]
    )
