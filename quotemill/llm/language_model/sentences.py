"""Tokenization for the language model: a start marker, the ASCII-lowercased words, and an end marker."""

import numpy as np
import pyarrow as pa

from quotemill.llm.arrays import bounds_from_lengths, string_hashes, window_hashes
from quotemill.llm.words import TokenizedTexts

SLICE_BYTES = 3 << 20

# Indices into an n-gram's row of counts. ADJUSTED is the continuation count (distinct preceding tokens), or the raw
# count for n-grams of the highest order or at the start of a text. With the n-gram as context, TOTAL sums its
# successors' adjusted counts and FOLLOWERS holds how many of them are 1, 2 and 3+. The highest order stores one count.
ADJUSTED = 0
TOTAL = 1
FOLLOWERS = slice(2, 5)
RAW = -1
CONTEXT_WIDTH = 6

# Words never contain spaces, so they cannot be mistaken for these markers.
_START, _END = string_hashes(pa.array([" start", " end"]))


class Sentences:
    """Flattened token hashes for a batch of texts. `depths` is each token's index in its text (start marker = 0)."""

    def __init__(self, texts: pa.Array):
        words = TokenizedTexts.lower_cased(texts)
        self.bounds = bounds_from_lengths(words.counts + 2)
        self._tokens = np.full(self.bounds[-1], _END)
        self._tokens[self.bounds[:-1]] = _START
        self._tokens[np.arange(len(words.ids)) + 2 * words.owners + 1] = words.hashes
        self.depths = np.arange(len(self._tokens)) - np.repeat(
            self.bounds[:-1], words.counts + 2
        )

    def grams(self, order: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each token. Only valid where `has_gram` is true."""
        return window_hashes(self._tokens, range(1 - order, 1))

    def has_gram(self, order: int) -> np.ndarray:
        return self.depths >= order - 1
