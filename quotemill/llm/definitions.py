"""DuckDB reference implementations, in the `sql` folder, of the parts of the corpus queries expressible in SQL.

The statements expect each input table as a view of the same name. `unigram_scores` also requires a `crc32` function.
"""

from importlib.resources import files


def statement(name: str) -> str:
    return (files(__package__) / "sql" / f"{name}.sql").read_text()
