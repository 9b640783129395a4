"""Grouping and removal of near-duplicate documents.

Documents with identical shingle sets are first collapsed into one node, so exact duplicates cost one row each. The
corpus is scanned twice: to compute signatures, then to build full sets for only those nodes that share an LSH band.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    first,
    isnull,
    min_by,
    monotonically_increasing_id,
    struct,
    to_json,
)

from quotemill.llm.batches import map_texts
from quotemill.llm.documents import (
    document_key,
    filter_by_keys,
    exclude_by_keys,
    keyed_texts,
)
from quotemill.llm.near_duplicates.crowds import split_hot_buckets
from quotemill.llm.near_duplicates.signatures import (
    SET_SCHEMA,
    SKETCH_SCHEMA,
    Resemblance,
)
from quotemill.llm.near_duplicates.tiles import (
    block_fraction,
    verify_tiles,
    build_neighbourhoods,
)
from quotemill.llm.tables import materialize_to_parquet
from quotemill.operators.components import connected_components
from quotemill.operators.joins import broadcast_if_small, lookup
from quotemill.sources.paths import HadoopPath
from quotemill.sources.scratch import materialize, scratch_space


def near_duplicate_groups(
    docs: DataFrame, resemblance: Resemblance = Resemblance()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (smallest id in the connected component) and `kept` for each row.

    A text that is null or has no words has no shingles and forms its own group. The document with the smallest id in
    each group is kept; null ids sort last, and ties are broken by text hash. Duplicate rows get the same result. Texts
    are never truncated, other columns are ignored, and empty input returns no rows.
    """
    return _assign_representatives(docs, resemblance).select(
        "key.doc_id",
        "n_shingles",
        col("keeper.doc_id").alias("component_id"),
        (col("key") == col("keeper")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, resemblance: Resemblance = Resemblance()
) -> DataFrame:
    """Deduplicate `docs` to one row per group. If the kept document has several rows, keep the first in JSON order."""
    is_representative = (col("key") == col("keeper")).alias("kept")
    key_counts = (
        _assign_representatives(docs, resemblance)
        .groupBy("key", is_representative)
        .count()
    )
    duplicate_keys = materialize(key_counts.filter(~col("kept") | (col("count") > 1)))
    tied_docs = filter_by_keys(docs, duplicate_keys.filter("kept"))
    keyed_rows = tied_docs.select(
        document_key(tied_docs).alias("key"), struct("*").alias("row")
    )
    deduplicated = (
        keyed_rows.groupBy("key")
        .agg(min_by("row", to_json("row")).alias("row"))
        .select("row.*")
    )
    return exclude_by_keys(docs, duplicate_keys).union(deduplicated)


def _assign_representatives(docs: DataFrame, resemblance: Resemblance) -> DataFrame:
    """Return each row's `key`, `n_shingles`, and the key of its group's representative (`keeper`)."""
    with scratch_space(docs.sparkSession, "near-duplicates") as folder:
        texts = keyed_texts(docs)
        sketches = materialize_to_parquet(
            map_texts(texts, resemblance.sketch, SKETCH_SCHEMA), folder / "sketches"
        )
        distinct_sets = (
            sketches.filter(col("n_shingles") > 0)
            .groupBy("fingerprint", "n_shingles")
            .agg(_min_key().alias("key"), first("bands").alias("bands"))
        )
        nodes = materialize_to_parquet(
            distinct_sets.withColumn("node", monotonically_increasing_id()),
            folder / "nodes",
        )

        components = connected_components(
            _build_similarity_edges(texts, nodes, resemblance, folder)
        )
        grouped = nodes.join(components, "node", "left").select(
            "fingerprint", "key", coalesce("component", "node").alias("group")
        )
        representatives = grouped.groupBy("group").agg(_min_key().alias("keeper"))
        by_fingerprint = lookup(grouped, representatives, ["group"]).select(
            "fingerprint", "keeper"
        )
        assigned = sketches.join(by_fingerprint, "fingerprint", "left")
        return materialize(
            assigned.select(
                "key", "n_shingles", coalesce("keeper", "key").alias("keeper")
            )
        )


def _build_similarity_edges(
    texts: DataFrame, nodes: DataFrame, resemblance: Resemblance, folder: HadoopPath
) -> DataFrame:
    """Return edges with the same connected components as the graph of all matching pairs that share an LSH band."""
    entries = nodes.select("node", "n_shingles", explode("bands").alias("bucket"))
    members = materialize_to_parquet(
        build_neighbourhoods(entries, distinct_in="node"), folder / "members"
    )
    candidates = broadcast_if_small(
        nodes.join(members, "node", "left_semi").select("key", "node")
    )
    candidate_texts = (
        texts.join(candidates, "key").groupBy("node").agg(first("text").alias("text"))
    )
    sets = materialize_to_parquet(
        map_texts(candidate_texts, resemblance.whole_sets, SET_SCHEMA), folder / "sets"
    )

    loads = members.groupBy("leader").agg(F.sum(block_fraction()).alias("blocks"))
    hot_leaders = broadcast_if_small(loads.filter(col("blocks") > 1).select("leader"))
    tiles = members.join(hot_leaders, "leader", "left_anti").select(
        array("leader").alias("tile"), "node"
    )
    if hot_leaders.isEmpty():
        return verify_tiles(tiles, sets, resemblance)
    pivot_edges, hot_tiles = split_hot_buckets(
        members.join(hot_leaders, "leader", "left_semi"), sets, resemblance, folder
    )
    return verify_tiles(tiles.union(hot_tiles), sets, resemblance).union(pivot_edges)


def _min_key() -> Column:
    return min_by("key", struct(isnull("key.doc_id"), "key"))
