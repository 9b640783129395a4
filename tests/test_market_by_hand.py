"""Test market reports on small inputs against manually calculated results."""

from datetime import date

from tests.builders import make_coin_list, day, make_quote, make_price_series
from tests.comparing import assert_rows_equal


def test_market_cap_ranks_allow_ties_and_exclude_non_positive_caps(run_on):
    caps = [("a", 1, 10.0), ("b", 1, 30.0), ("a", 9, 5.0)]
    caps += [("a", 8, 40.0), ("b", 8, 20.0), ("c", 8, 40.0), ("d", 8, 0.0)]
    assert_rows_equal(
        run_on(
            "market_cap_ranks",
            [make_quote(coin, day_num, 1.0, cap=cap) for coin, day_num, cap in caps],
        ),
        [
            ("a", day(1), 10.0, 2, None, 1.0),
            ("b", day(1), 30.0, 1, None, 0.75),
            ("a", day(8), 40.0, 1, 1, 0.8),
            ("c", day(8), 40.0, 1, None, 0.8),
            ("b", day(8), 20.0, 3, -2, 1.0),
            ("a", day(9), 5.0, 1, None, 1.0),
        ],
    )


def test_max_drawdown_spans_last_peak_to_first_trough(run_on):
    rows = make_price_series(
        "twice", [8.0, 8.0, 4.0, 0.0, 4.0, 8.0, 4.0]
    ) + make_price_series("sunk", [4.0, 1.0, None, 3.0])
    assert_rows_equal(
        run_on(
            "max_drawdown",
            rows
            + make_price_series("rising", [1.0, 1.0, 2.0])
            + make_price_series("unpriced", [None, -1.0]),
        ),
        [
            ("twice", 0.5, day(2), day(3), day(6)),
            ("sunk", 0.75, day(1), day(2), None),
            ("rising", 0.0, None, None, None),
        ],
    )


def test_smoothed_rsi_is_seeded_with_simple_averages_and_skips_null_prices(run_on):
    rows = make_price_series(
        "a", [1.0, 2.0, 3.0, None, 4.0, 5.0, 6.0, 7.0, 8.0, 6.0]
    ) + make_price_series("short", [1.0] * 7)
    assert_rows_equal(
        run_on("smoothed_rsi", rows),
        [("a", day(9), 1.0, 0.0, 100.0), ("a", day(10), 6 / 7, 2 / 7, 75.0)],
    )


def test_daily_summary_breaks_top_coin_ties_by_id(run_on):
    rows = (
        make_price_series("b", [2.0, 4.0, None])
        + make_price_series("a", [8.0, 4.0])
        + make_price_series("c", [-1.0, 2.0])
    )
    assert_rows_equal(
        run_on("market_daily_summary", rows),
        [
            (day(1), 3, 10.0, 10.0, "a", 0.8, 0, 0, None),
            (day(2), 3, 10.0, 10.0, "a", 0.4, 1, 1, 0.25),
            (day(3), 1, 0.0, 0.0, None, None, 0, 0, None),
        ],
    )


def test_top_movers_are_limited_to_ten_and_require_volume_and_price_change(run_on):
    rows = [
        row for coin in "abcdefghijk" for row in make_price_series(coin, [1.0, 2.0])
    ] + make_price_series("down", [4.0, 3.0])
    rows += [
        *make_price_series("flat", [1.0, 1.0]),
        make_quote("idle", 1, 1.0),
        make_quote("idle", 2, 9.0, volume=0.0),
    ]
    gainers = [
        (day(2), "gainer", rank, coin, 1.0, 2.0, 2.0)
        for rank, coin in enumerate("abcdefghij", 1)
    ]
    assert_rows_equal(
        run_on("top_movers", rows),
        [*gainers, (day(2), "loser", 1, "down", -0.25, 3.0, 3.0)],
    )


def test_cap_weighted_index_is_continuous_across_new_listings_and_date_gaps(run_on):
    rows = (
        make_price_series("a", [1.0, 2.0, 1.0])
        + make_price_series("b", [3.0, 3.0])
        + make_price_series("new", [500.0], 3)
        + make_price_series("a", [9.0], 5)
    )
    assert_rows_equal(
        run_on("cap_weighted_index", rows),
        [
            (day(1), 0, 0.0, 100.0),
            (day(2), 2, 0.25, 125.0),
            (day(3), 1, -0.5, 62.5),
            (day(5), 0, 0.0, 62.5),
        ],
    )


def test_weekly_candles_start_on_monday_and_vwap_uses_only_positive_volumes(run_on):
    assert_rows_equal(
        run_on(
            "period_candles",
            [*make_price_series("a", [3.0, 1.0, 0.0]), make_quote("a", 4, 2.0)],
        ),
        [
            ("a", "week", date(2025, 1, 27), 3.0, 3.0, 1.0, 1.0, 2, 4.0, 2.5),
            ("a", "week", day(3), 2.0, 2.0, 2.0, 2.0, 1, 0.0, None),
            ("a", "month", day(1), 3.0, 3.0, 1.0, 2.0, 3, 4.0, 2.5),
        ],
    )


def test_forward_fills_dates_between_first_and_last_price(run_on):
    filled = run_on(
        "calendar_filled_prices",
        make_price_series("a", [None, 7.0, None], 0)
        + make_price_series("a", [0.0, None], 8),
    )
    forward_filled_rows = [
        ("a", day(day_num), 7.0, day_num - 1, None, 7.0) for day_num in range(1, 8)
    ]
    assert_rows_equal(filled, [*forward_filled_rows, ("a", day(8), 0.0, 0, 7.0, 6.0)])


def test_crossovers_ignore_initial_position_and_prices_equal_to_moving_average(run_on):
    assert_rows_equal(
        run_on(
            "moving_average_crossovers",
            make_price_series("a", [4.0, 8.0, 6.0, None, 2.0, 10.0]),
        ),
        [("a", day(5), "below", 2.0, 5.0, 3), ("a", day(6), "above", 10.0, 6.0, 1)],
    )


def test_ema_skips_null_and_non_positive_prices(run_on):
    assert_rows_equal(
        run_on("ema_macd", make_price_series("a", [1.0, None, 0.0, 352.0])),
        [("a", day(1), 1.0, 1.0, 0.0, 0.0), ("a", day(4), 55.0, 27.0, 28.0, 5.6)],
    )


def test_beta_requires_twenty_returns_and_r_squared_is_null_for_constant_prices(run_on):
    rows = (
        make_price_series("wild", [1.0, 2.0] * 10 + [1.0])
        + make_price_series("flat", [1.0] * 21)
        + make_price_series("short", [1.0, 3.0] * 10, 50)
    )
    assert_rows_equal(
        run_on("market_beta", rows),
        [("wild", 20, 2.0, 0.0, 1.0), ("flat", 20, 0.0, 0.0, None)],
    )


def test_community_signal_correlates_activity_with_next_day_return(run_on):
    rows = [
        make_quote(
            "a",
            day_num,
            1.0 + day_num % 2,
            posts_48h=5.0 * (day_num % 2),
            comments_48h=3.0,
        )
        for day_num in range(21)
    ]
    assert_rows_equal(
        run_on("community_signal", rows),
        [("a", "posts", 20, -1.0), ("a", "comments", 20, None)],
    )


def test_return_correlations_deduplicate_pairs_across_lists(run_on):
    rows = (
        make_price_series("a", [1.0, 2.0] * 11)
        + make_price_series("B", [2.0, 1.0] * 11)
        + make_price_series("flat", [1.0] * 21)
    )
    coin_lists = (
        make_coin_list(["a", "B", "a", None, "short"])
        + make_coin_list(["B", "a"], 2)
        + make_coin_list(["flat", "a"], 3)
    )
    assert_rows_equal(
        run_on(
            "list_return_correlations",
            rows + make_price_series("short", [1.0, 2.0] * 10),
            coin_lists=coin_lists,
        ),
        [("B", "a", 2, 21, -1.0), ("a", "flat", 1, 20, None)],
    )
