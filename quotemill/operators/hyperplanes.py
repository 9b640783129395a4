"""Random-hyperplane locality-sensitive hashing (LSH) of sparse vectors (Charikar, 2002).

The smaller the angle between two vectors, the more likely they are to fall on the same side of a random hyperplane.
Each band combines the sign bits of a few hyperplanes into a bucket ID, and each vector gets one bucket per band.

Vectors that share a dominant direction, such as coins with a common market factor, have small angles even when
unrelated. A sample is used to estimate how many hyperplanes each band needs to separate them. The sketch used to
prune candidate pairs is centred on the sample mean, which removes the shared direction.
"""

import math
from collections.abc import Callable
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    acos,
    arrow_udf,
    bit_count,
    broadcast,
    coalesce,
    col,
    greatest,
    least,
    lit,
    map_keys,
    map_values,
    struct,
    try_divide,
    xxhash64,
)

# Probability that two vectors exactly at the threshold share no bucket. It is much lower for more similar pairs.
TARGET_FALSE_NEGATIVE_RATE = 0.005
SKETCH_WORDS = 16
N_PLANES = 64 * SKETCH_WORDS
MIN_BUCKET_BITS = 8
FALSE_POSITIVES_PER_BUCKET = 2
# The sample affects compute cost, but not recall.
VECTOR_SAMPLE_SIZE = 400
# Densify this many dimensions at a time, so that one high-dimensional vector does not inflate its whole batch.
DIMENSIONS_PER_CHUNK = 128


def hash_vectors(vectors: DataFrame, threshold: float) -> DataFrame:
    """Compute a `sketch` and LSH `buckets` for each row of (`id`, `vector` map<int, double>, `norm`).

    The number of bands is chosen to meet TARGET_FALSE_NEGATIVE_RATE.
    """
    project = _make_projector()
    input_cols = (map_keys("vector"), map_values("vector"), "norm")

    def to_list_array(matrix: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(
            np.arange(0, matrix.size + 1, matrix.shape[1], np.int32), matrix.ravel()
        )

    @arrow_udf("array<double>")
    def project_udf(keys: pa.Array, values: pa.Array, norms: pa.Array) -> pa.Array:
        return to_list_array(project(keys, values, norms))

    # Sample the IDs first. With projection and limit in one plan, every task would project and send a full sample.
    sample_ids = broadcast(
        vectors.select("id").orderBy(xxhash64("id")).limit(VECTOR_SAMPLE_SIZE)
    )
    sample_df = vectors.join(sample_ids, "id", "left_semi").select(
        project_udf(*input_cols), xxhash64("id").alias("draw")
    )
    sample = (
        sample_df.toArrow()
        .sort_by("draw")
        .column(0)
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, N_PLANES)
    )
    centroid = sample.sum(axis=0) / max(len(sample), 1)
    n_bits = _estimate_bucket_bits(sample, vectors.count(), threshold)
    n_bands = math.ceil(
        -math.log(TARGET_FALSE_NEGATIVE_RATE)
        / (1 - _separation_probability(threshold)) ** n_bits
    )
    rng = np.random.default_rng(0)
    band_planes = rng.integers(N_PLANES, size=(n_bits, n_bands))
    weights = rng.integers(1 << 63, size=n_bits)

    @arrow_udf("sides array<bigint>, radius double, buckets array<bigint>")
    def hash_udf(keys: pa.Array, values: pa.Array, norms: pa.Array) -> pa.Array:
        projections = project(keys, values, norms)
        sign_bits = projections > 0
        buckets = np.tile(np.arange(n_bands, dtype=np.int64), (len(keys), 1))
        for plane_indices, weight in zip(band_planes, weights, strict=True):
            buckets ^= sign_bits[:, plane_indices] * weight
        centred_sign_bits = np.packbits(projections > centroid, axis=1).view(np.int64)
        radii = pa.array(
            np.linalg.norm(projections - centroid, axis=1) / math.sqrt(N_PLANES)
        )
        fields = [to_list_array(centred_sign_bits), radii, to_list_array(buckets)]
        return pa.StructArray.from_arrays(fields, ["sides", "radius", "buckets"])

    hashed_df = vectors.select("id", hash_udf(*input_cols).alias("hashed"))
    return hashed_df.select(
        "id", struct("hashed.sides", "hashed.radius").alias("sketch"), "hashed.buckets"
    )


def sketch_distance(left: str, right: str) -> Column:
    """Return the Hamming distance between the mean-centred sign bits of two sketches."""
    xor_words = (
        col(left)["sides"][i].bitwiseXOR(col(right)["sides"][i])
        for i in range(SKETCH_WORDS)
    )
    return reduce(add, map(bit_count, xor_words))


def max_sketch_distance(left: str, right: str, threshold: float) -> Column:
    """Return the expected Hamming distance at `threshold` for the sketches' radii, plus three standard deviations."""
    a = col(left)["radius"]
    b = col(right)["radius"]
    # Unit vectors at the threshold are sqrt(2 - 2 * threshold) apart. Allow a few percent for projection distortion.
    squared_distance = 1.08 * (2 - 2 * threshold)
    cosine = coalesce(
        try_divide(a * a + b * b - squared_distance, 2 * a * b), lit(-1.0)
    )
    separation_prob = acos(greatest(least(cosine, lit(1.0)), lit(-1.0))) / math.pi
    return N_PLANES * separation_prob + 3 * math.sqrt(N_PLANES / 4)


def _make_projector() -> Callable[[pa.Array, pa.Array, pa.Array], np.ndarray]:
    """Build a function that scales a batch of vectors to unit length and computes their random projections.

    It is a closure so that it is serialized with the job and shipped to the executors.
    """

    def project(keys: pa.Array, values: pa.Array, norms: pa.Array) -> np.ndarray:
        row_indices = keys.value_parent_indices().to_numpy()
        normalized_values = np.nan_to_num(
            values.flatten().to_numpy() / norms.to_numpy()[row_indices]
        )
        chunk_ids, col_indices = np.divmod(
            keys.flatten().to_numpy().astype(np.uint32), DIMENSIONS_PER_CHUNK
        )
        projections = np.zeros((len(keys), N_PLANES))
        for chunk_id in np.unique(chunk_ids):
            in_chunk = chunk_ids == chunk_id
            batch_rows, dense_rows = np.unique(
                row_indices[in_chunk], return_inverse=True
            )
            dense = np.zeros((len(batch_rows), DIMENSIONS_PER_CHUNK))
            dense[dense_rows, col_indices[in_chunk]] = normalized_values[in_chunk]
            # Seed by chunk ID so that every batch uses the same hyperplanes, whichever dimensions it contains.
            projections[batch_rows] += dense @ np.random.default_rng(
                chunk_id
            ).standard_normal((DIMENSIONS_PER_CHUNK, N_PLANES))
        return projections

    return project


def _estimate_bucket_bits(sample: np.ndarray, n_vectors: int, threshold: float) -> int:
    """Estimate the bits per band needed to keep a vector's false positives within FALSE_POSITIVES_PER_BUCKET."""
    signs = np.where(sample > 0, 1.0, -1.0)
    collision_probs = (1 + signs @ signs.T / N_PLANES) / 2
    false_positive_probs = collision_probs[
        collision_probs < 1 - _separation_probability(threshold)
    ]
    n_bits = MIN_BUCKET_BITS
    while (
        n_vectors * (false_positive_probs**n_bits).sum()
        > FALSE_POSITIVES_PER_BUCKET * collision_probs.size
    ):
        n_bits += 1
    return n_bits


def _separation_probability(cosine: float) -> float:
    return math.acos(cosine) / math.pi
