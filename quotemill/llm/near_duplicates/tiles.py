"""Candidate verification in tiles: size-bounded batches of shingle sets that one task compares in memory.

Candidate pairs are never materialized. Buckets with the same minimum node id are merged into one neighbourhood, so a
set is shuffled once for all bands in which it collides with the same texts. Each tile returns only a spanning forest.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit

from quotemill.llm.near_duplicates.signatures import Resemblance
from quotemill.operators.joins import lookup

# Capacity of one block of a tile. These limits affect how the work is partitioned, not which matches are found.
BLOCK_SETS = 128
BLOCK_SHINGLES = 1 << 19

# Bounds memory use and keeps every partial count exact in float32.
_MAX_CELLS_PER_CHUNK = 1 << 23


def block_fraction() -> Column:
    """Return the fraction of a block's capacity used by a set of size `n_shingles`."""
    return greatest(col("n_shingles") / BLOCK_SHINGLES, lit(1 / BLOCK_SETS))


def build_neighbourhoods(entries: DataFrame, distinct_in: str) -> DataFrame:
    """Aggregate `entries` (`bucket`, `node`, ...) into (`leader`, `node`, ..., `reach`), one row per leader and node.

    Only buckets with multiple distinct values in the column `distinct_in` are kept. A bucket's leader is its minimum
    node id. `reach` is the total size of the buckets that connect the node to that leader.
    """
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("leader"),
        count("*").alias("bucket_size"),
        (F.min(distinct_in) < F.max(distinct_in)).alias("mixed"),
    )
    members = lookup(entries, buckets.filter("mixed"), ["bucket"])
    return members.groupBy("leader", *entries.drop("bucket").columns).agg(
        F.sum("bucket_size").alias("reach")
    )


def verify_tiles(
    tiles: DataFrame, sets: DataFrame, resemblance: Resemblance
) -> DataFrame:
    """Compare the sets in each of `tiles` (`tile`, `node`) and return spanning forest edges (`a`, `b`) of matches."""
    by_tile = (
        tiles.join(sets, "node").select("tile", "node", "shingles").groupBy("tile")
    )
    return by_tile.applyInArrow(
        lambda tile: _spanning_forest(resemblance, tile), "a long, b long"
    )


def _spanning_forest(resemblance: Resemblance, tile: pa.Table) -> pa.Table:
    nodes = tile["node"].to_numpy()
    sets = tile["shingles"].combine_chunks()
    sizes = np.diff(sets.offsets.to_numpy()).astype(np.int64)
    adjacency = resemblance.links(
        _intersection_sizes(sets.flatten(), sizes), sizes[:, None], sizes[None, :]
    )
    roots, prev_roots = nodes, None
    while not np.array_equal(roots, prev_roots):
        roots, prev_roots = (
            np.where(adjacency, roots[None, :], roots[:, None]).min(axis=1),
            roots,
        )
    return pa.table({"a": roots[roots != nodes], "b": nodes[roots != nodes]})


def _intersection_sizes(shingles: pa.Array, sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise overlaps by multiplying the set-by-shingle incidence matrix by its transpose in bounded chunks.

    Shingles that occur in only one set are omitted, so the diagonal is not meaningful.
    """
    shingle_ids = shingles.dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(shingle_ids) > 1
    rows = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)[
        is_shared[shingle_ids]
    ]
    columns = (
        np.cumsum(is_shared, dtype=np.int32)[shingle_ids[is_shared[shingle_ids]]] - 1
    )
    n_columns = int(is_shared.sum())
    chunk_size = _MAX_CELLS_PER_CHUNK // len(sizes)

    overlaps = np.zeros((len(sizes), len(sizes)), np.int64)
    for start in range(0, n_columns, chunk_size):
        in_chunk = (columns >= start) & (columns < start + chunk_size)
        incidence = np.zeros(
            (len(sizes), min(chunk_size, n_columns - start)), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps
