from pathlib import Path

import pytest

from quotemill.cli import main
from quotemill.project import Project, ProjectError
from quotemill.sources.landing import write_responses
from tests.builders import (
    answer,
    make_coin_list,
    day,
    morning_timestamp,
    assign_row_ids,
    make_price_response,
    table,
    make_trending_series,
    write_rows,
)
from tests.comparing import assert_rows_equal

REPO_ROOT = Path(__file__).parent.parent


@pytest.fixture
def run(spark, warehouse, tmp_path):
    """Return a CLI runner for a project with 20 days of one coin's history and landed responses for three more days."""
    config_path = tmp_path / "project.toml"
    grid = "{ n_estimators = [2], max_depth = [1], learning_rate = [0.1, 0.2] }"
    config_path.write_text(
        f'warehouse = "{warehouse.root}"\ncoins = ["a"]\nn_folds = 2\ngrid = {grid}'
    )
    write_rows(
        tmp_path / "history.parquet",
        "raw_prices",
        assign_row_ids(make_trending_series("a", 20)),
    )
    responses = [
        make_price_response(day_num, "a", day(day_num), price)
        for day_num, price in {21: 50, 22: 51, 23: -1}.items()
    ]
    write_responses(
        table(spark, "price_responses", [*responses, answer(1, "b", day(21), None)]),
        warehouse.landing,
    )

    def run_command(*arguments: object) -> int:
        return main(["--project", str(config_path), *map(str, arguments)])

    assert run_command("adopt", tmp_path / "history.parquet") == 0
    return run_command


def test_daily_run_fails_on_invalid_price_unless_quarantined(run, warehouse):
    assert run("daily", "--logical-date", day(22)) == 0
    assert warehouse.search_results.read().count() == 2
    assert run("catch-up", day(22), day(22)) == 0
    assert run("check") == 0
    assert run("daily", "--logical-date", day(24)) == run("check") == 1
    assert run("daily", "--logical-date", day(24), "--quarantine") == 0
    assert (
        warehouse.facts.read().count(),
        warehouse.screened_facts.read().count(),
    ) == (23, 22)


def test_pipeline_steps_run_individually(run, spark, warehouse, tmp_path, capsys):
    steps = [
        ("facts", "--full-refresh"),
        ("features",),
        ("load", "--logical-date", day(22)),
        ("facts", "--day", day(21)),
        ("features", "--day", day(21)),
        ("reload", day(21), day(22)),
        ("backfill", "--first", day(22)),
        ("rejects",),
        ("train",),
        ("freshness", "--as-of", f"{day(23)}T06:00"),
    ]
    assert [run(*step) for step in steps] == [0] * len(steps)
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|unlisted|1|" in stdout and f"|{day(22)}|30.0|warn|" in stdout
    assert run("forecast", "--run-id", warehouse.model_runs.read().first().run_id) == 0

    counts = ", ".join(
        f"(SELECT count(*) FROM {name}) AS {name}"
        for name in ("facts", "features", "price_features")
    )
    assert (
        run(
            "--output",
            tmp_path / "counts",
            "sql",
            f"SELECT {counts}, report_date FROM forecasts",
        )
        == 0
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "counts")), [(22, 21, 22, day(22))]
    )


def test_streams_from_landing_area_through_raw_table(run, warehouse, tmp_path):
    prediction = {
        "prediction_id": 1,
        "run_id": 1,
        "coin_id": "a",
        "report_date": day(21),
        "predicted": 1,
    }
    (tmp_path / "calls").mkdir()
    write_rows(
        tmp_path / "calls" / "0.parquet",
        "logged_predictions",
        [{**prediction, "scored_at": morning_timestamp(day(22))}],
    )
    assert [
        run("stream", name) for name in ("ingest", "fetch-health", "latest-prices")
    ] == [0, 0, 0]
    assert run("track-outcomes", tmp_path / "calls") == 0
    assert_rows_equal(
        warehouse.latest_prices.read().select("report_date", "n_rows"), [(day(23), 23)]
    )
    assert_rows_equal(
        warehouse.daily_accuracy.read().select("report_date", "accuracy"),
        [(day(21), 1.0)],
    )
    assert warehouse.fetch_health.read().count() == 3 * 4


@pytest.mark.parametrize(
    "line",
    [
        "--project missing.toml load",
        "query pending_runs . --set first=soon",
        "query date_gaps . --set other=1",
    ],
)
def test_usage_error_exits_with_code_2(line):
    with pytest.raises(SystemExit, match="2"):
        main(line.split())


def test_check_fails_on_missing_warehouse(spark, tmp_path, capsys):
    (tmp_path / "project.toml").write_text(
        f'warehouse = "{tmp_path / "mistyped"}"\ncoins = ["a"]'
    )
    with pytest.raises(SystemExit, match="2"):
        main(["--project", str(tmp_path / "project.toml"), "check"])
    assert "there is no table at" in capsys.readouterr().err


def test_reads_coin_lists_from_table(spark, tmp_path):
    write_rows(tmp_path / "lists.parquet", "coin_lists", make_coin_list(["a"], 7))
    config = Project(warehouse="unused", coin_lists=str(tmp_path / "lists.parquet"))
    assert_rows_equal(config.read_coin_lists(spark), [(7, 1, "a")])


@pytest.mark.parametrize(
    "text",
    [
        "",
        'coins = "a"',
        'coins = ["a"]\ncoin_lists = "b"',
        'coins = ["a"]\ntypo = 1',
        "coins = [",
    ],
)
def test_rejects_invalid_project_config(tmp_path, text):
    (tmp_path / "project.toml").write_text(f'warehouse = "unused"\n{text}')
    with pytest.raises(ProjectError):
        Project.from_file(tmp_path / "project.toml")
