"""Count byte-pair encoding (BPE) tokens using a heap and a linked list, without materializing the token list."""

import re
import unicodedata
from collections.abc import Callable
from functools import cached_property, lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length, zeroifnull

from quotemill.llm.batches import Columns, map_texts
from quotemill.llm.documents import sanitize_text
from quotemill.llm.vocabulary import PIECE_PATTERN, Vocabulary

# Limits the memory used by each task's cache of per-piece token counts. Does not affect results.
MAX_CACHED_PIECES = 600_000

# Very long texts are counted in chunks. A space before a letter always starts a new piece, so splitting there is safe.
_PART = re.compile(r".{1,100000}.*?(?= [A-Za-z]|\Z)", re.DOTALL)

# Each heap entry is a packed integer: merge rank in the high bits, position of the left symbol in the low bits.
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` for each row, in a single pass without a shuffle.

    Counts match the `tokenizers` library with no added special tokens, truncation or padding; a special token in the
    text counts as one token. Null or empty text has 0 bytes and 0 tokens, and duplicate rows are counted separately.
    Texts are never truncated, extra columns are ignored, and empty input returns no rows.
    """
    counter = TokenCounter(Vocabulary(docs.sparkSession, tokenizer_path))
    n_bytes = zeroifnull(octet_length("text")).cast("long").alias("n_bytes")
    return map_texts(
        docs.select("doc_id", n_bytes, sanitize_text()),
        counter.measure,
        "n_tokens long",
    )


class TokenCounter:
    """Pre-tokenizes texts into pieces and sums their token counts."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary

    def measure(self, texts: pa.Array) -> Columns:
        return {"n_tokens": [self.count(text) for text in texts.to_pylist()]}

    def count(self, text: str) -> int:
        segments = self._special_strings.split(text)
        chunks = (chunk for segment in segments for chunk in _PART.findall(segment))
        return len(segments) - 1 + sum(map(self._count_ordinary, chunks))

    def _count_ordinary(self, text: str) -> int:
        try:
            return sum(map(self._cached_count, self._cut(text)))
        except _RecentUnicodeCharacter:
            pieces = self._vocabulary.tokenizer.pre_tokenizer.pre_tokenize_str(text)
            return sum(
                self._merger.count_bytes(text[start:end].encode())
                for _, (start, end) in pieces
            )

    @cached_property
    def _merger(self) -> "_Merger":
        return _Merger(self._vocabulary)

    @cached_property
    def _cached_count(self) -> Callable[[str], int]:
        return lru_cache(MAX_CACHED_PIECES)(self._merger.count)

    @cached_property
    def _cut(self) -> Callable[[str], list[str]]:
        return regex.compile(PIECE_PATTERN).findall

    @cached_property
    def _special_strings(self) -> re.Pattern:
        longest_first = sorted(self._vocabulary.special_ids, key=len, reverse=True)
        return re.compile("|".join(map(re.escape, longest_first)) or "(?!)")


class _RecentUnicodeCharacter(Exception):
    """Triggers a fallback to the tokenizer's pre-tokenizer, as regex engines disagree on newer Unicode characters."""


class _Merger:
    """Counts the BPE tokens in a single piece."""

    def __init__(self, vocabulary: Vocabulary):
        self._byte_symbols = [vocabulary.ids[bytes([byte])] for byte in range(256)]
        # Sentinel for piece boundaries and for symbols consumed by a merge. It appears in no merge rule.
        self._nothing = vocabulary.size
        self._merges = vocabulary.merges
        self._ranks: list[dict[int, int]] = [{} for _ in range(vocabulary.size + 1)]
        for rank, (left, right, _) in enumerate(self._merges):
            self._ranks[left][right] = rank << _POSITION_BITS

    def count(self, piece: str) -> int:
        if not piece.isprintable() and "Cn" in map(unicodedata.category, piece):
            raise _RecentUnicodeCharacter
        return self.count_bytes(piece.encode())

    def count_bytes(self, piece: bytes) -> int:
        """Count tokens as bytes minus merges, in O(n log n). Merges apply lowest rank first, leftmost on ties."""
        ranks = self._ranks
        merges = self._merges
        sentinel = self._nothing
        size = len(piece)
        symbols = [*map(self._byte_symbols.__getitem__, piece), sentinel]
        prev_links = list(range(-1, size))
        next_links = list(range(1, size + 2))
        heap = [
            rank | pos
            for pos in range(size - 1)
            if (rank := ranks[symbols[pos]].get(symbols[pos + 1])) is not None
        ]
        heapify(heap)
        n_merges = 0
        while heap:
            entry = heappop(heap)
            left, right, merged = merges[entry >> _POSITION_BITS]
            pos = entry & _POSITION_MASK
            right_pos = next_links[pos]
            if symbols[pos] != left or symbols[right_pos] != right:
                continue
            n_merges += 1
            symbols[pos], symbols[right_pos] = merged, sentinel
            prev_pos = prev_links[pos]
            next_pos = next_links[right_pos]
            next_links[pos], prev_links[next_pos] = next_pos, pos
            if (rank := ranks[symbols[prev_pos]].get(merged)) is not None:
                heappush(heap, rank | prev_pos)
            if (rank := ranks[merged].get(symbols[next_pos])) is not None:
                heappush(heap, rank | pos)
        return size - n_merges
