"""Skew handling for neighbourhoods too large for one tile, without losing any matches among their members.

An oversized neighbourhood holds either many near duplicates of one text, or unrelated texts that share a passage.
The first case is resolved by comparing each member with a central pivot. The second is split by prefix filtering
(Xiao, Wang, Lin and Yu, 2008): matching sets must share one of their rarest shingles. The remaining candidates are
partitioned into as many tiles as needed. That work can still be quadratic in the neighbourhood size if many members
fall just below the similarity threshold with their pivot.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_intersect,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    explode,
    floor,
    greatest,
    least,
    lit,
    map_concat,
    map_from_arrays,
    map_from_entries,
    map_values,
    map_zip_with,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from quotemill.functions.planning import pushdown_barrier
from quotemill.llm.near_duplicates.signatures import Resemblance
from quotemill.llm.near_duplicates.tiles import block_fraction, build_neighbourhoods
from quotemill.llm.tables import materialize_to_parquet
from quotemill.operators.joins import lookup
from quotemill.sources.paths import HadoopPath
from quotemill.sources.scratch import materialize

# Each extra block replicates the non-core members again, so past _FEW_BLOCKS blocks, the block size grows by up to
# a factor of _BLOCK_GROWTH before more are added.
_FEW_BLOCKS, _BLOCK_GROWTH = 8, 6


def split_hot_buckets(
    hot_members: DataFrame,
    sets: DataFrame,
    resemblance: Resemblance,
    folder: HadoopPath,
) -> tuple[DataFrame, DataFrame]:
    """Return verified edges and tiles covering all other matches among `hot_members` (`leader`, `node`, `reach`)."""
    labelled = materialize_to_parquet(
        _label_by_pivot(hot_members, sets, resemblance), folder / "labelled"
    )
    edges = labelled.filter(col("label") != col("node")).select(
        col("label").alias("a"), col("node").alias("b")
    )
    frequencies = materialize_to_parquet(
        _shingle_frequencies(labelled), folder / "frequencies"
    )
    prefixes = materialize_to_parquet(
        _prefix_filter_buckets(labelled, frequencies, resemblance), folder / "prefixes"
    )
    min_sizes = prefixes.groupBy("bucket").agg(F.min("n_shingles").alias("smallest"))
    candidates = lookup(prefixes, min_sizes, ["bucket"]).filter(
        col("largest_partner") >= col("smallest")
    )
    # Materialize so the next join does not reuse this one's partitioning, which would prevent splitting a hot shingle.
    entries = materialize(
        candidates.select("bucket", "node", "label", "n_shingles", "partner_limit")
    )
    members = build_neighbourhoods(entries, distinct_in="label")
    return edges, _tiles_across_labels(materialize(members))


def _label_by_pivot(
    hot_members: DataFrame, sets: DataFrame, resemblance: Resemblance
) -> DataFrame:
    """Label each member's set with its pivot if they match, else with its own id. Nodes sharing a label are connected.

    The pivot is the member with the largest total bucket size, which among near duplicates is the least edited one.
    `added` holds the member's shingles that are not in its `pivot`.
    """
    centrality = struct(F.sum("reach").over(Window.partitionBy("node")), "node").alias(
        "centrality"
    )
    most_central = (
        hot_members.select("leader", centrality)
        .groupBy("leader")
        .agg(F.max("centrality").alias("best"))
    )
    pivots = (
        lookup(hot_members, most_central, ["leader"])
        .groupBy("node")
        .agg(F.max("best")["node"].alias("pivot"))
    )
    pivot_sets = sets.select(
        col("node").alias("pivot"), col("shingles").alias("pivot_shingles")
    )
    pivot_pairs = pivots.join(sets, "node").join(pivot_sets, "pivot")

    def size(shingles: Column | str) -> Column:
        return F.size(shingles).cast("long")

    overlap = size(array_intersect("shingles", "pivot_shingles"))
    is_match = resemblance.links(overlap, size("shingles"), size("pivot_shingles"))
    label = when(is_match, col("pivot")).otherwise(col("node"))
    added = array_except("shingles", "pivot_shingles").alias("added")
    n_shingles = size("shingles").alias("n_shingles")
    return pivot_pairs.select(
        "node", label.alias("label"), n_shingles, "shingles", "pivot", added
    )


def _shingle_frequencies(labelled: DataFrame) -> DataFrame:
    """Build shingle-to-frequency maps for each pivot's full set (`whole`) and for each node's `added` shingles.

    Shingles shared with a pivot are thus looked up once, not once per member. Those with only one label are excluded.
    """
    entries = labelled.select("label", explode("shingles").alias("bucket"))
    shingle_stats = entries.groupBy("bucket").agg(
        count("*").alias("frequency"),
        (F.min("label") < F.max("label")).alias("crosses_labels"),
    )
    pivots = labelled.join(
        labelled.select(col("pivot").alias("node")).distinct(), "node", "left_semi"
    )
    lookup_sets = pivots.select("node", lit(True).alias("whole"), "shingles")
    lookup_sets = lookup_sets.union(labelled.select("node", lit(False), "added"))
    lookup_keys = lookup_sets.select(
        "node", "whole", explode("shingles").alias("bucket")
    )
    grouped = lookup(
        lookup_keys, shingle_stats.filter("crosses_labels"), ["bucket"]
    ).groupBy("node", "whole")
    return grouped.agg(
        map_from_entries(collect_list(struct("bucket", "frequency"))).alias(
            "frequencies"
        )
    )


def _prefix_filter_buckets(
    labelled: DataFrame, frequencies: DataFrame, resemblance: Resemblance
) -> DataFrame:
    """Emit a `bucket` for each shingle that could be the rarest one its set shares with a match of another label.

    The overlap is then limited to that shingle and the more frequent ones, which also bounds the other set's size.
    """
    added_freqs = (
        frequencies.filter(~col("whole")).drop("whole").toDF("node", "of_added")
    )
    pivot_freqs = frequencies.filter("whole").drop("whole").toDF("pivot", "of_pivot")
    sets = (
        labelled.drop("added")
        .join(added_freqs, "node", "left")
        .join(pivot_freqs, "pivot", "left")
    )
    size = col("n_shingles")
    percent = resemblance.percent

    def sort_key(shingle: Column, set_entry: Column, frequency: Column) -> Column:
        key = struct((-frequency).alias("rarity"), shingle.alias("bucket"))
        return when(set_entry.isNotNull() & frequency.isNotNull(), key)

    def max_match_size(max_overlap: Column) -> Column:
        return floor((100 + percent) * max_overlap.cast("long") / percent) - size

    empty_map = create_map().cast("map<long, long>")
    frequency_map = map_concat(
        coalesce("of_pivot", empty_map), coalesce("of_added", empty_map)
    )
    ranks = map_values(
        map_zip_with(map_from_arrays("shingles", "shingles"), frequency_map, sort_key)
    )
    ranked = sets.select(
        "node",
        "label",
        size,
        pushdown_barrier(sort_array(array_compact(ranks))).alias("ranks"),
    )
    min_overlap = ceil(percent * size / 100).cast("int")
    prefix = posexplode(F.slice("ranks", min_overlap, size.cast("int"))).alias(
        "place", "rank"
    )
    return (
        ranked.withColumn("partner_limit", max_match_size(F.size("ranks")))
        .select("*", prefix)
        .select(
            "node",
            "label",
            size,
            "rank.bucket",
            max_match_size(min_overlap + col("place")).alias("largest_partner"),
            "partner_limit",
        )
    )


def _tiles_across_labels(members: DataFrame) -> DataFrame:
    """Partition each neighbourhood into blocks and create a tile for each block pair that can hold different labels.

    Members with the most frequent label form the core. They get separate blocks, which are not paired with each
    other, and are included only if they are small enough to match some non-core ("loose") member.
    """
    by_label = members.groupBy("leader", "label").agg(
        count("*").alias("n"), F.max("partner_limit").alias("limit")
    )
    core_labels = by_label.groupBy("leader").agg(
        F.max(struct("n", "label"))["label"].alias("core_label")
    )
    in_core = col("label") == col("core_label")
    n_core = col("core_blocks")
    n_non_core = col("loose_blocks")
    non_core_labels = materialize(
        lookup(by_label, core_labels, ["leader"]).filter(~in_core)
    )
    size_limits = materialize(
        non_core_labels.groupBy("leader", "core_label").agg(
            F.max("limit").alias("size_limit")
        )
    )
    within_limit = col("n_shingles") <= col("size_limit")
    candidates = materialize(
        members.join(size_limits, "leader").filter(~in_core | within_limit)
    )

    def count_blocks(condition: Column) -> Column:
        load = F.sum(when(condition, block_fraction()).otherwise(0))
        return ceil(
            greatest(least(load, lit(_FEW_BLOCKS)), load / _BLOCK_GROWTH, lit(1))
        )

    block_counts = candidates.groupBy("leader").agg(
        count_blocks(in_core).alias("core_blocks"),
        count_blocks(~in_core).alias("loose_blocks"),
    )
    block = when(in_core, n_non_core + pmod(xxhash64("node"), n_core)).otherwise(
        pmod(xxhash64("node"), n_non_core)
    )
    paired_blocks = sequence(
        lit(0), when(in_core, n_non_core).otherwise(n_non_core + n_core) - 1
    )
    replicated = candidates.join(materialize(block_counts), "leader").select(
        "leader",
        "node",
        block.alias("block"),
        explode(array_remove(paired_blocks, block)).alias("partner"),
    )
    tile = array("leader", least("block", "partner"), greatest("block", "partner"))
    return replicated.select(tile.alias("tile"), "node")
