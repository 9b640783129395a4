"""Encode full texts as token IDs."""

import re
from functools import cached_property

import numpy as np
import tiktoken

from quotemill.llm.vocabulary import PIECE_PATTERN, Vocabulary

# Whitespace runs much longer than this overflow the stack in tiktoken's regex engine.
_LONG_RUN = 100_000
_LONG_WHITE_SPACE = re.compile(rf"(?<!\s)\s{{{_LONG_RUN}}}")


class Encoder:
    """Produces the same token IDs as the vocabulary's tokenizer, without adding special tokens.

    Uses tiktoken when token IDs follow merge order, as it gives identical output about four times as fast.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary

    def encode(self, text: str) -> np.ndarray:
        if self._by_rank is None or (
            len(text) >= _LONG_RUN and _LONG_WHITE_SPACE.search(text)
        ):
            return np.array(
                self._vocabulary.tokenizer.encode(text, add_special_tokens=False).ids,
                np.uint32,
            )
        return self._by_rank.encode_to_numpy(text, allowed_special="all")

    @cached_property
    def _by_rank(self) -> tiktoken.Encoding | None:
        vocabulary = self._vocabulary
        if [merged for _, _, merged in vocabulary.merges] != list(
            range(256, len(vocabulary.ids))
        ):
            return None
        return tiktoken.Encoding(
            "byte-level",
            pat_str=PIECE_PATTERN,
            mergeable_ranks=vocabulary.ids,
            special_tokens=vocabulary.special_ids,
        )
