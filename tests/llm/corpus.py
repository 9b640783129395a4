"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import string
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "key row kept score label stratum n_tokens n_words n_shingles node count tail clean start ids digest words".split()

_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text: str | None, lower: bool = True) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER_ASCII if lower else {})
    )


def generate_words(seed: object, n_words: int, vocabulary: int = 5000) -> list[str]:
    """Generate words of at least two letters, with frequencies skewed towards the start of the vocabulary."""
    rng = random.Random(str(seed))
    word_ranks = (int(vocabulary ** rng.random()) for _ in range(n_words))
    return [
        "".join(
            "bdgklmnprv"[int(digit)] + "aeiou"[int(digit) % 5] for digit in str(rank)
        )
        for rank in word_ranks
    ]


def prose(seed: object, n_words: int = 60, vocabulary: int = 5000) -> str:
    return " ".join(generate_words(seed, n_words, vocabulary))


def make_edge_case_texts() -> list[str | None]:
    return [
        None,
        "",
        " \t\n\x0b\x0c\r ",
        "one",
        "ONE",
        "two  words\n",
        "Été ÉTÉ straße İstanbul 東京 😀😀 no break line end \x00 \x1c",
        "same line\nsame line\n\n \n \nsame line \nsame line",
        "again " * 40,
        "x" * 30_000,
        "#$% *** <a> | & " * 5,
        prose("long", 30_000),
    ]


def make_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table with the named schema, filling missing trailing values with null."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=False)) for row in rows], schema
    )


def table(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(name, rows), StructType.fromDDL(SCHEMAS[name])
    )


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Build a documents DataFrame from `texts`, with sequential IDs starting at 0."""
    return table(
        spark,
        "documents",
        [
            (doc_id, text, "en", "web", len(text or ""))
            for doc_id, text in enumerate(texts)
        ],
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(f"my {name}") for name in [*CONFLICTING_COLUMN_NAMES, "dotted.name"]}
    )


def write_tables(data_dir: Path, **rows_by_table: list[tuple]) -> str:
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def collect_sorted_by_id(df: DataFrame, *columns: str) -> list:
    """Collect `columns` sorted by the first column of `df`, as scalars for one column or tuples for several."""
    sorted_rows = sorted(df.collect(), key=lambda row: row[0])
    return [
        row[columns[0]] if len(columns) == 1 else tuple(row[name] for name in columns)
        for row in sorted_rows
    ]
