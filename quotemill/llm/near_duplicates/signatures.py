"""Shingle sets, min-max hash signatures and LSH band keys."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from quotemill.llm.arrays import (
    to_list_array,
    filtered_bounds,
    run_starts,
    mix64,
    window_hashes,
)
from quotemill.llm.batches import Columns
from quotemill.llm.words import TokenizedTexts

SKETCH_SCHEMA = "n_shingles long, fingerprint binary, bands array<long>"
SET_SCHEMA = "shingles array<long>"


@dataclass(frozen=True)
class Resemblance:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts match if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least `percent`.
    Texts with similarity s share no band with probability about (1 - s ** band_rows) ** bands. With the defaults,
    this false negative rate is 5 in a million at the threshold, and 5 in a hundred million at 80 percent.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 32
    band_rows: int = 4

    def __post_init__(self):
        if (
            min(self.shingle_words, self.band_rows, self.bands, self.percent) < 1
            or self.percent > 100
        ):
            raise ValueError(f"{self} needs positive sizes and at most 100 percent")
        if self.bands % 2:
            raise ValueError("bands come in pairs, one of minima and one of maxima")

    def links(self, overlap, size, other_size):
        """Check whether sets with these sizes and `overlap` meet the Jaccard threshold. Accepts arrays or Columns."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def sketch(self, texts: pa.Array) -> Columns:
        """Return the size, 128-bit fingerprint and band keys of each text's shingle set. An empty set has no bands."""
        shingles, bounds = shingle_sets(texts, self.shingle_words)
        non_empty = np.diff(bounds) > 0
        signatures = min_max_signatures(
            shingles, bounds[:-1][non_empty], self.bands * self.band_rows // 2
        )
        keys = np.broadcast_to(
            np.arange(self.bands, dtype=np.uint64), (len(signatures), self.bands)
        )
        for row in range(self.band_rows):
            keys = mix64(keys) ^ signatures[:, row :: self.band_rows]
        return {
            "n_shingles": np.diff(bounds),
            "fingerprint": [
                xxhash.xxh3_128_digest(shingles[start:end])
                for start, end in pairwise(bounds)
            ],
            "bands": to_list_array(
                keys.ravel(), self.bands * np.concatenate([[0], np.cumsum(non_empty)])
            ),
        }

    def whole_sets(self, texts: pa.Array) -> Columns:
        return {"shingles": to_list_array(*shingle_sets(texts, self.shingle_words))}


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text, and their bounds.

    A non-empty text with fewer than `width` words produces a single shingle.
    """
    words = TokenizedTexts.lower_cased(texts)
    positions = np.arange(len(words.ids)) + (width - 1) * words.owners
    padded = np.zeros(len(words.ids) + (width - 1) * len(texts), np.uint64)
    padded[positions] = words.hashes
    is_shingle_start = (words.remaining >= width) | (words.positions == 0)
    shingles = window_hashes(padded, range(width))[positions[is_shingle_start]]
    bounds = filtered_bounds(words.bounds, is_shingle_start)
    for start, end in pairwise(bounds.tolist()):
        shingles[start:end].sort()
    is_distinct = run_starts(shingles) | run_starts(words.owners[is_shingle_start])
    return shingles[is_distinct], filtered_bounds(bounds, is_distinct)


def min_max_signatures(
    shingles: np.ndarray, starts: np.ndarray, n_permutations: int
) -> np.ndarray:
    """Return the signature of each non-empty set: its minima under all permutations, followed by its maxima.

    Two sets agree on a minimum or maximum with probability equal to their Jaccard similarity, so each permutation
    yields two values. This ordering puts the two in different bands, so the rows of a band stay independent.
    """
    signatures = np.empty((2, n_permutations, len(starts)), np.uint64)
    permuted = np.empty_like(shingles)
    for index, odd_factor in enumerate(mix64(np.arange(n_permutations)) | 1):
        np.multiply(shingles, odd_factor, out=permuted)
        signatures[0, index] = np.minimum.reduceat(permuted, starts)
        signatures[1, index] = np.maximum.reduceat(permuted, starts)
    return signatures.reshape(2 * n_permutations, len(starts)).T
