"""Hilbert curve sort keys for texts, computed from a random projection of their word counts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from quotemill.llm.arrays import row_sums
from quotemill.llm.words import TokenizedTexts


@dataclass(frozen=True)
class Curve:
    """A Hilbert curve over a grid of `dimensions` axes with 2 ** `bits` cells each."""

    dimensions: int = 8
    bits: int = 5

    def __post_init__(self):
        if not (1 <= self.dimensions <= 8 and 1 <= self.key_bits <= 44):
            raise ValueError(
                "a curve has 1 to 8 dimensions, and at most 44 bits in all"
            )

    @property
    def key_bits(self) -> int:
        return self.dimensions * self.bits

    def keys(self, texts: pa.Array) -> np.ndarray:
        """Return the Hilbert key of each text. Keys are computed independently, so no fitting pass is needed.

        The bytes of a word's hash form its projection vector. The sum over a text is L2-normalized, so that distance
        reflects cosine similarity, then quantized roughly uniformly into cells. Texts without words map to the centre.
        """
        words = TokenizedTexts.lower_cased(texts)
        vectors = words.hashes.astype("<u8").view(np.int8).reshape(-1, 8)
        sums = [
            row_sums(vectors[:, axis], words.bounds, np.int64) + words.counts / 2
            for axis in range(self.dimensions)
        ]
        normalized = (
            np.array(sums)
            * np.sqrt(self.dimensions)
            / np.maximum(np.linalg.norm(sums, axis=0), 1e-9)
        )
        cells = ((1 + np.tanh(0.8 * normalized)) * 2 ** (self.bits - 1)).astype(
            np.int64
        )
        return hilbert_keys(cells, self.bits)


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each column of `cells`, which has one row per axis (Skilling, 2004)."""
    axes = cells.copy()
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            should_reflect = (axis >> level & 1).astype(bool)
            swap_mask = np.where(should_reflect, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(should_reflect, low_mask, swap_mask)
            axis ^= swap_mask

    keys = np.zeros(cells.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            # Interleave the bits and decode the Gray code.
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys
