"""Tests for finding the cutoff of the chronological split."""

from unittest.mock import Mock

import pytest

from quotemill.learning import examples
from tests.comparing import assert_tables_equal


@pytest.mark.parametrize("n_examples", [1, 99, 100, 107])
def test_split_ranks_only_examples_on_cutoff_date(spark, monkeypatch, n_examples):
    columns = [
        "string(id * 7 % 10) AS coin_id",
        "date_from_unix_date(int(id DIV 10)) AS report_date",
    ]
    df = spark.range(n_examples).selectExpr(*columns)
    monkeypatch.setattr(
        examples, "rows_at_ranks", ranking_spy := Mock(wraps=examples.rows_at_ranks)
    )
    assert_tables_equal(
        examples.with_split(df), examples.with_indexed_split(df).drop("row_index")
    )
    assert ranking_spy.call_args.args[0].count() <= 10
