"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from quotemill.operators.joins import lookup
from quotemill.sources.scratch import materialize

# Initial passes that merge by minimum node ID instead of by hash, collapsing the stars that dominate most real graphs.
ORDERED_PASSES = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges (`a`, `b`) with its `component` (minimum node ID) and component `size`.

    Each pass merges every node into a neighbour chosen by a reseeded hash. This shrinks any graph by a
    constant factor, so even a long chain takes a logarithmic number of progressively cheaper passes. Neighbours
    are aggregated without building adjacency lists. Both sides of each join are checkpointed, which allows
    adaptive query execution (AQE) to split the rows of a high-degree node across tasks.
    """
    edges = materialize(edges.select("a", "b"))
    mappings = []
    while not mappings or not edges.isEmpty():
        mappings.append(materialize(_select_representatives(edges, seed=len(mappings))))
        edges = materialize(_contract_edges(edges, mappings[-1]))

    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = _map_to_representatives(mapping, "leader", labels)
    labels = materialize(labels)
    components = labels.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return lookup(labels, components, ["leader"]).select("node", "component", "size")


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Select each node's representative (`leader`): the minimum by (hash, ID) among itself and its neighbours."""

    def sort_key(node_col: str) -> Column:
        node_hash = lit(0) if seed < ORDERED_PASSES else xxhash64(lit(seed), node_col)
        return struct(node_hash.alias("hash"), col(node_col).alias("node"))

    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        least(sort_key("a"), sort_key("b")).alias("best"),
    )
    return candidates.groupBy("node").agg(F.min("best")["node"].alias("leader"))


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    """Map both endpoints to their representatives, dropping self-loops and duplicate edges."""
    contracted = _map_to_representatives(
        _map_to_representatives(edges, "a", representatives), "b", representatives
    ).filter(col("a") != col("b"))
    return contracted.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _map_to_representatives(
    df: DataFrame, node_col: str, representatives: DataFrame
) -> DataFrame:
    """Replace each node in `node_col` with its representative, leaving unmapped nodes unchanged."""
    mapping = representatives.select(
        col("node").alias(node_col), col("leader").alias("_next")
    )
    return (
        df.join(mapping, node_col, "left")
        .withColumn(node_col, coalesce("_next", node_col))
        .drop("_next")
    )
