"""The named queries: the public functions of each package's `queries` module.

Every one takes a session and a folder of input tables, and returns a DataFrame.
"""

import inspect
from collections.abc import Callable, Mapping
from datetime import date, datetime
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from quotemill.functions.dates import parse_instant

PACKAGES = (
    "ingest",
    "marts",
    "quality",
    "plans",
    "learning",
    "monitoring",
    "market",
    "streaming",
)

type Query = Callable[[SparkSession, str], DataFrame]

_PARSERS = {
    date: date.fromisoformat,
    date | None: date.fromisoformat,
    datetime: parse_instant,
    int: int,
    bool: {"true": True, "false": False}.__getitem__,
}


def discover_queries() -> dict[str, Query]:
    modules = [import_module(f"quotemill.{package}.queries") for package in PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def parse_arguments(query: Query, texts: Mapping[str, str]) -> dict[str, object]:
    """Values for a query's further parameters, such as its dates, from their texts."""
    types = inspect.get_annotations(query)
    try:
        return {name: _PARSERS[types[name]](text) for name, text in texts.items()}
    except (KeyError, ValueError) as error:
        settable = [name for name, kind in types.items() if kind in _PARSERS]
        raise ValueError(
            f"{query.__name__} takes {settable}, and cannot use {dict(texts)}"
        ) from error


def summary(function: Callable) -> str:
    """The first line of a function's docstring."""
    return inspect.getdoc(function).splitlines()[0]
