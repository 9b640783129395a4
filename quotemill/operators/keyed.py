"""Deduplication and upsert operators for keyed data."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_contains, count, isnull, max_by

from quotemill.operators.joins import lookup


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], version: str, count_as: str | None = None
) -> DataFrame:
    """Return the row with the highest `version` for each key. Tied rows must be exact duplicates.

    Uses an aggregation rather than a ranking window, so hot keys are partially aggregated before the
    shuffle and Spark can prune columns that are unused downstream.
    """
    agg_exprs = [
        max_by(name, version).alias(name) for name in rows.columns if name not in keys
    ]
    if count_as:
        agg_exprs.append(count("*").alias(count_as))
    return rows.groupBy(*keys).agg(*agg_exprs)


def deduplicate_within_batches(rows: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch, without a shuffle.

    Streaming deduplication shuffles every row without partial aggregation, so a heavily duplicated row
    would otherwise overload one task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return rows.mapInArrow(deduplicate, rows.schema)


def keep_latest_within_batches(
    rows: DataFrame, keys: Sequence[str], version: str
) -> DataFrame:
    """Keep one row with the highest `version` among consecutive rows with equal `keys` in each Arrow batch.

    `keys` must be non-null and `version` must be an integer column. This needs no shuffle, and reduces skew
    enough that the result can be repartitioned by a subset of the keys.
    """

    def keep_latest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key_changes = [
                np.asarray(pc.not_equal(batch[key][:-1], batch[key][1:]))
                for key in keys
            ]
            is_group_start = np.append(True, np.any(key_changes, axis=0))[: len(batch)]
            versions = batch[version].cast(pa.int64()).fill_null(-(2**63)).to_numpy()
            yield batch.take(
                np.lexsort((~versions, is_group_start.cumsum()))[is_group_start]
            )

    return rows.mapInArrow(keep_latest, rows.schema)


def upsert(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    identity: str | None = None,
) -> DataFrame:
    """Delete the rows of `target` whose keys occur in `updates`, then insert all rows of `updates`.

    Null keys never match, duplicate keys in `updates` are preserved, and columns missing from either side
    are filled with nulls. `identity` optionally names a unique row ID column, which makes the upsert
    idempotent for rows with null keys as well.
    """
    unmatched = lookup(target, updates.select(*keys).distinct(), keys, "left_anti")
    if identity:
        has_null_key = array_contains(array(*(isnull(key) for key in keys)), True)
        unmatched = unmatched.join(
            updates.filter(has_null_key).select(identity), identity, "left_anti"
        )
    return unmatched.select(*target.columns).unionByName(
        updates, allowMissingColumns=True
    )
