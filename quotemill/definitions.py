"""DuckDB SQL reference implementations of the exact queries.

Each query's SQL is stored next to its module as `sql/<name>.sql`. The SQL favors readability over
scalability, and the tests compare the output of the Spark jobs against it.
"""

from importlib.resources import files
from importlib.resources.abc import Traversable

from quotemill.registry import Query


def has_sql_definition(query: Query) -> bool:
    return _statement_file(query).is_file()


def sql_definition(query: Query) -> str:
    """Return the self-contained SQL for `query`. Each input table must be available as a view of the same name."""
    return with_shared_ctes(_statement_file(query).read_text())


def with_shared_ctes(statement: str) -> str:
    """Prepend the CTEs shared by all definitions, such as `panel` and `examples`, to `statement`."""
    shared_ctes = (files("quotemill") / "sql" / "shared_relations.sql").read_text()
    return f"{shared_ctes}\nSELECT * FROM (\n{statement})"


def _statement_file(query: Query) -> Traversable:
    package = query.__module__.rpartition(".")[0]
    return files(package) / "sql" / f"{query.__name__}.sql"
