"""Synthetic input tables that cover edge cases and adversarial inputs in a few thousand rows."""

import random
from datetime import UTC, date, datetime, time, timedelta
from itertools import product

import pytest

from quotemill.functions.dates import days_between
from quotemill.market import diversification
from quotemill.operators import joins, ordered
from quotemill.sources.schemas import CAP, PRICE, VOLUME
from tests.builders import (
    answer,
    make_coin_list,
    document,
    morning_timestamp,
    make_quote,
)

DAYS = [
    *days_between(date(2025, 2, 24), date(2025, 3, 2)),
    *days_between(date(2025, 4, 22), date(2025, 6, 3)),
]
# Minimum and maximum dates, dates skipped by the Gregorian cutover, and a decades-long gap at the Unix epoch.
EXTREME_DATES = {
    "ancient": [date.min, date(1, 1, 2), date(1, 2, 1)],
    "reformed": [date(1582, 10, 4), date(1582, 10, 9), date(1582, 10, 10)],
    "timeless": [date(1969, 12, 31), date(1970, 1, 1), date(1990, 1, 1)],
    "final": [date(9999, 11, 1), date(9999, 12, 30), date.max],
}
# The last two IDs sort in opposite order by code point and by UTF-16 code unit.
COINS = [
    "hot",
    "HOT",
    "hot ",
    "",
    "é",
    "it's",
    "flat",
    "twin-a",
    "twin-b",
    "sparse",
    "￮",
    "😀",
]
NAMES = ["One", " one ", "ONE\t", "É", "é", "", "  ", None, "same.png"]


def force_large_data_paths(monkeypatch: pytest.MonkeyPatch) -> None:
    """Override task-size and broadcast thresholds so that small inputs exercise the large-data code paths."""
    monkeypatch.setattr(ordered, "MIN_BLOCK_ROWS", 1)
    monkeypatch.setattr(ordered, "SAMPLES_PER_BLOCK", 6)
    monkeypatch.setattr(ordered, "BLOCKS_PER_TASK", 32)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 2)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(diversification, "TILE_COINS", 3)


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "raw_prices": _make_raw_prices(rng),
        "price_responses": _answers(rng),
        "coin_lists": make_coin_list([*COINS[:9], "hot", None, "never"])
        + make_coin_list(COINS[::2], 2)
        + make_coin_list([None], 3),
        "load_runs": _make_load_runs(rng),
        "quality_rules": _make_rules(),
        "training_runs": _make_training_runs(rng),
        "cv_scores": _make_cv_scores(rng),
        "logged_predictions": _make_predictions(rng),
    }


def _make_raw_prices(rng: random.Random) -> list[dict]:
    def sample_measure() -> float | None:
        return rng.choice(
            [
                None,
                0.0,
                -3.25,
                120.0,
                10.0,
                12.0,
                8.0,
                *(rng.uniform(8, 12) for _ in range(20)),
            ]
        )

    def sample_quote(coin: str | None, day: date | None) -> dict:
        return make_quote(
            coin,
            day,
            sample_measure(),
            cap=sample_measure(),
            volume=sample_measure(),
            posts_48h=sample_measure(),
            comments_48h=2.0,
        )

    stable_prices = {
        "flat": dict.fromkeys(DAYS, 0.1),
        "twin-a": {day: rng.uniform(1, 2) for day in DAYS},
    }
    stable_prices["twin-b"] = stable_prices["twin-a"]
    rows = [
        make_quote(coin, day, price, cap=10.0, volume=1.0)
        for coin in stable_prices
        for day, price in stable_prices[coin].items()
    ]
    for coin, day in product(COINS, DAYS):
        if coin not in stable_prices and rng.random() < (
            0.3 if coin == "sparse" else 0.92
        ):
            rows += [
                sample_quote(coin, day) for _ in range(rng.choice([1, 1, 1, 2, 3]))
            ]
    rows += [sample_quote("hot", rng.choice(DAYS)) for _ in range(300)]
    rows += [sample_quote("hot", date(2025, 5, 20)) for _ in range(300)]
    rows += [
        sample_quote(
            *rng.choice([(None, None), (None, date(2025, 5, 20)), ("hot", None)])
        )
        for _ in range(90)
    ]
    for coin, days in EXTREME_DATES.items():
        rows += [
            make_quote(coin, day, 1.0 + i, cap=5.0, volume=2.0)
            for i, day in enumerate(days)
        ]
    rows += [
        make_quote("back-again", day, 3.0 + day.day % 3)
        for day in [*DAYS[:9], date(2025, 5, 31)]
    ]
    rows += [
        make_quote("one-day", date(2025, 5, 31), 4.0),
        make_quote("unpriced", DAYS[9], None),
    ]
    rows += [
        make_quote("signed-zero", DAYS[9], zero, cap=zero) for zero in (0.0, -0.0, -0.0)
    ]

    for row in rows:
        if row["report_date"] in DAYS and rng.random() < 0.4:
            load_date = row["report_date"] + timedelta(
                days=rng.choice([-1, 1, 2, 2, 3, 8, 9, 30])
            )
            row["loaded_at"] = datetime.combine(
                load_date, rng.choice([time.min, time.max]), UTC
            )
        row["load_id"] = rng.randrange(60)
        if rng.random() < 0.01:
            row.update(
                name=rng.choice(NAMES),
                symbol=rng.choice(NAMES),
                image__small=rng.choice(["", None]),
            )
    # A chain of relistings linked alternately by name and image, and a name equal to another coin's image filename.
    rows += [
        make_quote(
            f"link-{i}",
            DAYS[-5],
            1.0,
            name=f"n{i // 2}",
            image__small=f"p{(i + 1) // 2}",
        )
        for i in range(24)
    ]
    rows += [
        make_quote("pictured", DAYS[-5], 1.0, image__small="same.png"),
        make_quote("named", DAYS[-5], 1.0, name="same.png"),
    ]
    rows[0]["loaded_at"] = datetime(1969, 12, 31, 23, 59, tzinfo=UTC)
    row_ids = rng.sample(range(-5000, 5000), len(rows))
    return [
        {"row_id": row_id, **row} for row_id, row in zip(row_ids, rows, strict=True)
    ]


def _answers(rng: random.Random) -> list[dict]:
    rows = []
    # 2 June has stored rows but no responses, and 6 June has neither.
    days = [
        date(2025, 5, 20),
        *(
            date(2025, 6, day_of_month)
            for day_of_month in (1, 1, 1, 3, 4, 5, 7, 8, 9, 10, 11)
        ),
    ]
    for response_id in rng.sample(range(-500, 500), 400):
        coin = rng.choice([*COINS, "hot", "hot", "never", None])
        price = rng.choice([1, 2.5, "3.5", "NaN", None, [], -1, 1e-12])
        payload = document(rng.choice([coin] * 9 + ["renamed"]), price)
        payload = payload.replace('"usd"', f'"eur": {response_id % 5 - 1}, "usd"')
        body = rng.choice(
            [payload] * 20
            + [
                None,
                "",
                " \r\n\t",
                payload[:-3],
                f"[{payload}]",
                "<html>",
                "7",
                '{"id": 7}',
            ]
        )
        row = answer(
            response_id,
            coin,
            rng.choice(days),
            body,
            list_id=rng.choice([1, 1, 1, 2, 9]),
        )
        row["fetched_at"] += timedelta(
            minutes=rng.choice([0, 15, 44]), microseconds=rng.choice([0, -1])
        )
        row["http_status"] = rng.choice([200] * 16 + [404, 429, 500, None])
        if rng.random() < 0.1:
            row["request_date"] = rng.choice(
                [None, "", "1-6-2025", "31-06-2025", "01-06-2025\n", "2025-06-01"]
            )
        rows += [row] * rng.choice([1, 1, 1, 3])
    rng.shuffle(rows)
    return rows


def _make_load_runs(rng: random.Random) -> list[dict]:
    return [
        {
            "load_id": load_id,
            "list_id": rng.choice([1, 1, 2, 3, 9]),
            "logical_date": rng.choice(
                [
                    date(2025, 5, 21),
                    date(2025, 5, 22),
                    date(2025, 6, 11),
                    date(2030, 1, 1),
                ]
            ),
            "run_type": "scheduled",
            "attempt": 1,
            "state": rng.choice(
                ["success", "Success", "failed", "failed", "failed", "running"]
            ),
            "started_at": morning_timestamp(rng.choice(DAYS[:2])),
        }
        for load_id in range(10, 70)
    ]


def _make_rules() -> list[dict]:
    rules = [
        *(
            {"column_name": name, "test": "unique"}
            for name in ("id", "row_id", "loaded_at", PRICE)
        ),
        *(
            {"column_name": name, "test": "not_null", "severity": "WARN"}
            for name in ("name", "ID", "id`", "")
        ),
        {"column_name": "id", "test": "NOT_NULL"},
        {"column_name": "row_id", "test": "accepted_range", "min_value": 0.0},
        *(
            {
                "column_name": CAP,
                "test": "accepted_range",
                "min_value": low,
                "max_value": high,
                "inclusive": inclusive,
            }
            for low, high, inclusive in product(
                [None, 0.0], [None, 12.0], [None, False]
            )
        ),
        *(
            {
                "column_name": VOLUME,
                "test": "expression_is_true",
                "expression": expr,
                "severity": "fatal",
            }
            for expr in (
                "< 10",
                "<= 10.0",
                "> -3.25",
                "= 0",
                "<> 0",
                "!= 0",
                ">=0",
                "> 1e3",
                "> 0 or 1",
                "> 0\n",
                None,
            )
        ),
    ]
    return [{"rule_id": rule_id, **rule} for rule_id, rule in enumerate(rules)]


def _make_training_runs(rng: random.Random) -> list[dict]:
    return [
        {
            "run_id": run_id,
            "list_id": rng.choice([1, 1, 1, 2]),
            "run_name": rng.choice(["daily", None]),
            "logical_date": DAYS[-1],
            "status": rng.choice(["FINISHED"] * 6 + ["finished", "FAILED"]),
            "started_at": morning_timestamp(
                rng.choice([*DAYS[:2], DAYS[15], DAYS[-2]])
            ),
            "features": rng.choice([None, [], [None], ["b", None, "a", "b"], [""]]),
        }
        for run_id in range(24)
    ]


def _make_cv_scores(rng: random.Random) -> list[dict]:
    rows = []
    for values in product(range(4, 26, 3), (50, 100), (3, 5), (0.1, 0.2), range(6)):
        if rng.random() < (0.1 if values[-1] == 5 else 0.95):
            row = dict(
                zip(
                    ("run_id", "n_estimators", "max_depth", "learning_rate", "fold"),
                    values,
                    strict=True,
                )
            )
            rows += [
                {**row, "accuracy": rng.choice([0.1, 0.7] * 8 + [None])}
            ] * rng.choice([1, 1, 2])
    return rows


def _make_predictions(rng: random.Random) -> list[dict]:
    rows = [
        {"prediction_id": -1, "run_id": 99, "scored_at": morning_timestamp(DAYS[0])}
    ]
    for prediction_id in range(1500):
        coin = rng.choice([*COINS, "hot", "hot", "back-again", *EXTREME_DATES, None])
        row = {
            "prediction_id": prediction_id,
            "run_id": rng.choice([0, rng.randrange(26)]),
            "coin_id": coin,
            "report_date": rng.choice(
                EXTREME_DATES.get(coin, [*DAYS[4:20], *DAYS[-3:], None])
            ),
            "predicted": rng.choice([0, 1] * 5 + [-1, 2, None]),
            "prob_up": rng.choice(
                [0.0, 1.0, 0.5, 0.3, -0.1, 1.5, None, rng.random(), rng.random()]
            ),
            "scored_at": morning_timestamp(rng.choice(DAYS[-3:])),
        }
        rows += [row] * rng.choice([1, 1, 2])
    return rows
