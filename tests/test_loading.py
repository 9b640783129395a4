from itertools import groupby

import pyarrow.parquet as pq
import pytest
from quotemill.sources.landing import write_responses, read_responses
from tests.builders import answer, day, make_price_response, raw_table, table
from tests.comparing import assert_rows_equal, assert_tables_equal

RESPONSES = [
    make_price_response(7, "b", day(2), 20),
    make_price_response(5, "a", day(2), 10),
    make_price_response(5, "a", day(2), 10),
    make_price_response(6, "a", day(2), 11),
    make_price_response(8, "a", day(3), 12),
    make_price_response(9, "off-list", day(2), 1),
    answer(10, "b", day(2), None, http_status=429),
]


def test_responses_round_trip_through_landing_area(spark, warehouse):
    invalid_date_response = answer(
        11, None, day(2), 'two\nlines "é"', request_date="soon", http_status=None
    )
    responses_df = table(
        spark,
        "price_responses",
        [*RESPONSES, invalid_date_response, answer(12, "", day(2), "")],
    )
    write_responses(responses_df, warehouse.landing)
    assert_tables_equal(read_responses(warehouse.landing), responses_df)
    assert_rows_equal(
        read_responses(warehouse.landing, [day(3), day(4)]).select(
            "response_id", "coin_id"
        ),
        [(8, "a")],
    )
