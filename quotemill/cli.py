"""Run the jobs and the named queries of a coin-price warehouse."""

import argparse
import logging
from collections.abc import Sequence
from datetime import date
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame

from quotemill.commands import STREAMS, Commands
from quotemill.functions.dates import parse_instant, utc_today
from quotemill.project import Project, ProjectError
from quotemill.quality.checks import DataQualityError
from quotemill.registry import discover_queries, parse_arguments, summary
from quotemill.session import build_session

logger = logging.getLogger("quotemill")

# Maps each command to its CLI parameters, which are defined in `_option_specs`.
_COMMANDS = {
    Commands.adopt: ("location", "source", "options"),
    Commands.daily: ("logical_date", "quarantine"),
    Commands.catch_up: ("first", "last"),
    Commands.load: ("logical_date",),
    Commands.reload: ("first", "last"),
    Commands.rejects: (),
    Commands.facts: ("day", "full_refresh"),
    Commands.backfill: ("optional_first", "optional_last"),
    Commands.features: ("day",),
    Commands.check: ("logical_date",),
    Commands.freshness: ("as_of",),
    Commands.train: ("logical_date",),
    Commands.forecast: ("run_id",),
    Commands.stream: ("stream", "every"),
    Commands.track_outcomes: ("path", "every"),
    Commands.sql: ("statement",),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI and return 0, or 1 if an error-level check fails. Invalid usage or a missing table exits with 2."""
    parser = _build_parser()
    arguments = vars(parser.parse_args(argv))
    handler = arguments.pop("run")
    output_path = arguments.pop("output")
    n_rows = arguments.pop("rows")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        result = handler(**arguments)
    except (
        ProjectError,
        argparse.ArgumentError,
        FileNotFoundError,
        FileExistsError,
    ) as error:
        parser.error(str(error))
    except DataQualityError as error:
        logger.error("%s", error)
        return 1
    if result is not None and output_path:
        result.write.parquet(output_path)
    elif result is not None:
        result.show(n_rows, truncate=False)
    return 0


def _build_commands(project_file: Path) -> Commands:
    project = Project.from_file(project_file)
    return Commands(build_session(settings=project.spark), project)


def _run_command(
    method_name: str, /, project: Path, **arguments: object
) -> DataFrame | None:
    return getattr(_build_commands(project), method_name)(**arguments)


def _run_query(
    project: Path, name: str, data_dir: str | None, texts: list[tuple[str, str]]
) -> DataFrame:
    query = discover_queries()[name]
    try:
        query = partial(query, **parse_arguments(query, dict(texts)))
    except ValueError as error:
        raise argparse.ArgumentError(None, str(error)) from error
    return (
        query(build_session(), data_dir)
        if data_dir
        else _build_commands(project).run_query(query)
    )


def _list_queries(**_: object) -> None:
    for name, query in discover_queries().items():
        print(f"{name:30} {summary(query)}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quotemill", description=__doc__)
    parser.add_argument(
        "--project",
        type=Path,
        default="quotemill.toml",
        help="the project file (%(default)s)",
    )
    parser.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing it",
    )
    parser.add_argument(
        "--rows",
        type=int,
        default=30,
        help="how many rows of the result to show (%(default)s)",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    option_specs = _option_specs()
    for method, option_names in _COMMANDS.items():
        help_text = summary(method)
        subparser = subparsers.add_parser(
            method.__name__.replace("_", "-"), help=help_text, description=help_text
        )
        subparser.set_defaults(run=partial(_run_command, method.__name__))
        for flag, kwargs in map(option_specs.get, option_names):
            subparser.add_argument(flag, **kwargs)

    subparsers.add_parser("queries", help="List the named queries.").set_defaults(
        run=_list_queries
    )
    query_parser = subparsers.add_parser(
        "query",
        help="Run a named query on the warehouse or on a folder of input tables.",
    )
    query_parser.set_defaults(run=_run_query)
    query_parser.add_argument(
        "name",
        choices=discover_queries(),
        metavar="name",
        help="one of those that `queries` lists",
    )
    query_parser.add_argument(
        "data_dir",
        nargs="?",
        help="a folder of <table>.parquet, to use instead of the project",
    )
    query_parser.add_argument(
        "--set",
        dest="texts",
        help="an argument of the query, such as first=2025-06-01",
        **_key_value_option(),
    )
    return parser


def _option_specs() -> dict[str, tuple[str, dict]]:
    date_arg = {"type": date.fromisoformat}
    flag_arg = {"action": "store_true"}
    return {
        "logical_date": (
            "--logical-date",
            {**date_arg, "default": utc_today(), "help": "the date of the run (today)"},
        ),
        "day": ("--day", {**date_arg, "help": "the report day, as YYYY-MM-DD"}),
        "first": ("first", {**date_arg, "help": "the first report day, as YYYY-MM-DD"}),
        "last": ("last", {**date_arg, "help": "the last report day"}),
        "optional_first": (
            "--first",
            {**date_arg, "help": "the first report day (the earliest)"},
        ),
        "optional_last": (
            "--last",
            {**date_arg, "help": "the last report day (the latest)"},
        ),
        "as_of": (
            "--as-of",
            {
                "type": parse_instant,
                "help": "the judging time (now); UTC unless it names a zone",
            },
        ),
        "quarantine": (
            "--quarantine",
            {**flag_arg, "help": "set failing rows aside instead of stopping at them"},
        ),
        "full_refresh": (
            "--full-refresh",
            {**flag_arg, "help": "replace the whole table"},
        ),
        "run_id": ("--run-id", {"help": "the run whose saved model to use"}),
        "stream": ("name", {"choices": STREAMS}),
        "every": (
            "--every",
            {
                "help": "keep running at an interval such as '5 minutes', instead of only catching up"
            },
        ),
        "path": ("path", {"help": "a Parquet folder to which new files are added"}),
        "location": (
            "location",
            {"nargs": "?", "help": "a file or folder, if the source takes one"},
        ),
        "source": (
            "--source",
            {"default": "parquet", "help": "such as csv or jdbc (%(default)s)"},
        ),
        "options": (
            "--option",
            {
                **_key_value_option(),
                "dest": "options",
                "help": "an option of the source",
            },
        ),
        "statement": ("statement", {"help": "a query in Spark SQL"}),
    }


def _key_value_option() -> dict:
    """Return the argparse settings for a repeatable NAME=VALUE option."""

    def parse_key_value(text: str) -> tuple[str, str]:
        key, value = text.split("=", 1)
        return key, value

    return {
        "type": parse_key_value,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
