"""Helpers for building document keys, filtering documents by key and joining labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)

from quotemill.operators.joins import broadcast_if_small

_SAMPLE_RESOLUTION = 1 << 40


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, so that Python can decode the text."""
    return make_valid_utf8(coalesce(column, lit(""))).alias("text")


def document_key(docs: DataFrame) -> Column:
    """Build the join key for `docs`: a struct of `doc_id` and a text hash. It is never null, so joins are null-safe."""
    return struct(
        docs["doc_id"].cast("long").alias("doc_id"),
        xxhash64(docs["text"]).alias("text_hash"),
    )


def document_keys(docs: DataFrame) -> DataFrame:
    """Return the `key` of each row."""
    return docs.select(document_key(docs).alias("key"))


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Return the `key` and the full sanitized `text` of each row."""
    return docs.select(document_key(docs).alias("key"), sanitize_text())


def filter_by_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose `key` is in `keys`."""
    return _join_on_keys(docs, keys, "left_semi")


def exclude_by_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose `key` is not in `keys`."""
    return _join_on_keys(docs, keys, "left_anti")


def with_labels(
    texts: DataFrame, labels: DataFrame, column: str, how: str = "inner"
) -> DataFrame:
    """Join `labels[column]` to `texts` on `doc_id` as a binary `label` column.

    Labels are deduplicated. Values other than 0 or 1, null ids and ids with conflicting labels are ignored.
    """
    valid_labels = labels.filter(col(column).isin(0, 1)).select(
        "doc_id", col(column).cast("int").alias("label")
    )
    label_ranges = valid_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("greatest")
    )
    consistent_labels = label_ranges.filter(col("label") == col("greatest")).drop(
        "greatest"
    )
    return texts.join(broadcast_if_small(consistent_labels), "doc_id", how)


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash `columns` to a pseudo-random number in [0, 1) that is stable across task retries."""
    return pmod(xxhash64(*columns), lit(_SAMPLE_RESOLUTION)) / _SAMPLE_RESOLUTION


def _join_on_keys(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    join_keys = broadcast_if_small(keys.select("key"))
    return docs.join(join_keys, document_key(docs) == join_keys["key"], how)
