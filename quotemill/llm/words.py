"""Word tokenization of batches of texts into flat arrays. Words are delimited by ASCII whitespace."""

import string
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quotemill.llm.arrays import filtered_bounds, row_sums, string_hashes

_PUNCTUATION = string.punctuation + "‘’‚“”„«»‹›¡¿…–—"


@dataclass
class TokenizedTexts:
    """A batch of tokenized texts. Text `i` consists of the words `vocabulary[ids[bounds[i]:bounds[i + 1]]]`."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Tokenize `texts`, preserving case and punctuation."""
        return cls.from_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def lower_cased(cls, texts: pa.Array) -> Self:
        """Tokenize with ASCII lowercasing, for use with `hashes`. For speed, duplicate words get different ids."""
        token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        non_empty = pc.binary_length(token_lists.values).to_numpy() > 0
        return cls(
            token_lists.values,
            np.flatnonzero(non_empty),
            filtered_bounds(token_lists.offsets.to_numpy(), non_empty),
        )

    @classmethod
    def normalised(cls, texts: pa.Array) -> Self:
        """Tokenize, lowercase and strip surrounding punctuation. Punctuation-only tokens are dropped."""
        raw = cls.of(texts)
        cleaned = pc.utf8_trim(
            pc.utf8_lower(raw.vocabulary), _PUNCTUATION
        ).dictionary_encode()
        return cls(
            cleaned.dictionary, cleaned.indices.to_numpy()[raw.ids], raw.bounds
        )._without_empty()

    @classmethod
    def from_lists(cls, token_lists: pa.ListArray) -> Self:
        """Build an instance from the direct output of a string split, dropping empty tokens."""
        encoded = token_lists.values.dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            token_lists.offsets.to_numpy(),
        )._without_empty()

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def positions(self) -> np.ndarray:
        """The zero-based position of each word within its text."""
        return np.arange(len(self.ids)) - np.repeat(self.bounds[:-1], self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.ids))

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, deterministic across tasks."""
        return string_hashes(self.vocabulary).take(self.ids)

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Return the sum for each text, given one integer or boolean per word."""
        return row_sums(word_values, self.bounds, np.int64)

    def total_by_entry(self, entry_values: pa.Array) -> np.ndarray:
        """Return the sum for each text, given one integer or boolean per vocabulary entry."""
        return self.total(entry_values.to_numpy(zero_copy_only=False)[self.ids])

    def _without_empty(self) -> Self:
        non_empty = self.ids != pc.index(self.vocabulary, "").as_py()
        return type(self)(
            self.vocabulary,
            self.ids[non_empty],
            filtered_bounds(self.bounds, non_empty),
        )
