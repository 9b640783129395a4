"""Approximate similarity search that finds one match per vector without an all-pairs comparison."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bool_or,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    isnan,
    lit,
    map_values,
    map_zip_with,
    min_by,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from quotemill.functions.numbers import array_sum
from quotemill.functions.planning import pushdown_barrier
from quotemill.operators.hyperplanes import (
    hash_vectors,
    max_sketch_distance,
    sketch_distance,
)
from quotemill.operators.joins import lookup, salted_join
from quotemill.sources.scratch import materialize

# Maximum bucket size for generating all pairs up front. Affects performance only, not results.
MAX_PAIRED = 48


def find_cosine_peers(vectors: DataFrame, threshold: float) -> DataFrame:
    """Find one `peer` with cosine `similarity` >= `threshold` for each row (`id`, `vector` map<int, double>).

    Similarities are exact; only recall is probabilistic. The LSH buckets are selective enough that large ones hold
    mostly near-duplicates, which are matched with a single comparison against a bucket representative. Unmatched
    vectors are then compared with the candidate at the smallest sketch distance, and finally with all candidates.
    """
    norm = sqrt(array_sum(transform(map_values("vector"), lambda value: value * value)))
    vectors = materialize(
        vectors.withColumn("norm", pushdown_barrier(norm)).filter(col("norm") > 0)
    )
    small_buckets, large_buckets = _find_shared_buckets(vectors, threshold)
    small_pairs = _plausible(_generate_bucket_pairs(small_buckets), threshold).groupBy(
        "id", "peer", "distance"
    )
    small_pairs = materialize(small_pairs.agg(bool_or("leads").alias("leads")))

    representative_pairs = _plausible(
        _pair_with_representative(large_buckets), threshold
    ).select("id", "peer", "distance")
    matched = materialize(
        _confirmed(
            _select_nearest_peer(
                representative_pairs.union(small_pairs.filter("leads").drop("leads"))
            ),
            vectors,
            threshold,
        )
    )

    unmatched = large_buckets.join(matched.select("id"), "id", "left_anti")
    large_pairs = salted_join(
        unmatched, large_buckets.toDF("peer", "peer_sketch", "bucket"), "bucket"
    )
    small_pairs = small_pairs.drop("leads").join(
        matched.select("id"), "id", "left_anti"
    )
    candidates = materialize(
        _plausible(large_pairs, threshold)
        .select(small_pairs.columns)
        .union(small_pairs)
        .distinct()
    )
    matched = matched.unionByName(
        materialize(_confirmed(_select_nearest_peer(candidates), vectors, threshold))
    )

    fallback_matches = _confirmed(
        candidates.join(matched.select("id"), "id", "left_anti"), vectors, threshold
    )
    best_matches = fallback_matches.groupBy("id").agg(
        F.max(struct("similarity", "peer")).alias("closest")
    )
    return matched.unionByName(best_matches.select("id", "closest.*"))


def _find_shared_buckets(
    vectors: DataFrame, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Return the members (`id`, `sketch`, `bucket`) of small and of large buckets, excluding singleton buckets.

    Each vector hashes to many buckets, so sizes are counted without the sketches and each sketch is stored once.
    """
    hashed = materialize(hash_vectors(vectors, threshold))
    entries = hashed.select(
        xxhash64("id").alias("tag"), explode("buckets").alias("bucket")
    )
    bucket_sizes = entries.groupBy("bucket").count().filter(col("count") > 1)
    is_large = col("count") > MAX_PAIRED
    shared = (
        lookup(entries, bucket_sizes, ["bucket"])
        .repartition("tag")
        .groupBy("tag")
        .agg(
            collect_list(when(~is_large, col("bucket"))).alias("few"),
            collect_list(when(is_large, col("bucket"))).alias("crowds"),
        )
    )
    # Intersect with each vector's own buckets to guard against hash collisions on `tag`.
    bucket_cols = {name: array_intersect(name, "buckets") for name in ("few", "crowds")}
    members = materialize(
        hashed.join(shared, xxhash64("id") == col("tag"))
        .withColumns(bucket_cols)
        .drop("buckets")
    )
    return tuple(
        members.select("id", "sketch", explode(name).alias("bucket"))
        for name in bucket_cols
    )


def _generate_bucket_pairs(members: DataFrame) -> DataFrame:
    """Generate all pairs within each small bucket in one shuffle. `leads` is true if `peer` is the representative."""
    grouped = members.repartition("bucket").groupBy("bucket")
    buckets = grouped.agg(
        collect_list(_peer_struct()).alias("mates"),
        min_by("id", _representative_hash()).alias("leader"),
    )
    exploded = buckets.select("*", inline("mates").alias("id", "sketch"))
    pairs = exploded.select("id", "sketch", "leader", inline("mates"))
    return pairs.withColumn("leads", col("peer") == col("leader"))


def _pair_with_representative(members: DataFrame) -> DataFrame:
    """Pair each member with its bucket's hash-selected representative as `peer`."""
    representatives = members.groupBy("bucket").agg(
        min_by(_peer_struct(), _representative_hash()).alias("leader")
    )
    return lookup(members, representatives, ["bucket"]).select(
        "id", "sketch", "leader.*"
    )


def _peer_struct() -> Column:
    return struct(col("id").alias("peer"), col("sketch").alias("peer_sketch"))


def _representative_hash() -> Column:
    return xxhash64("id", "bucket")


def _select_nearest_peer(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("id").agg(
        F.min(struct("distance", "peer"))["peer"].alias("peer")
    )


def _plausible(pairs: DataFrame, threshold: float) -> DataFrame:
    """Prefilter candidate pairs by sketch distance and drop self-pairs."""
    return (
        pairs.filter(col("id") != col("peer"))
        .withColumn("distance", sketch_distance("sketch", "peer_sketch"))
        .filter(
            col("distance") <= max_sketch_distance("sketch", "peer_sketch", threshold)
        )
    )


def _confirmed(pairs: DataFrame, vectors: DataFrame, threshold: float) -> DataFrame:
    """Return the pairs (`id`, `peer`) whose exact cosine `similarity` is at least `threshold`."""
    products = map_zip_with(
        "vector", "peer_vector", lambda _, x, y: coalesce(x * y, lit(0.0))
    )
    cosine = array_sum(map_values(products)) / col("norm") / col("peer_norm")
    return (
        salted_join(
            materialize(pairs), vectors.toDF("peer", "peer_vector", "peer_norm"), "peer"
        )
        .join(vectors, "id")
        .select("id", "peer", pushdown_barrier(cosine).alias("similarity"))
        .filter((col("similarity") >= threshold) & ~isnan("similarity"))
    )
