"""A byte-level BPE vocabulary, read from a `tokenizers` JSON file."""

import json
import os
from functools import cached_property
from pathlib import Path

from pyspark.sql import SparkSession
from tokenizers import Tokenizer

DEFAULT_FILE = "byte_bpe_50k.json"

# The regex that the byte-level pre-tokenizer uses to split text into pieces. Tokens never cross a piece boundary.
PIECE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The file encodes printable bytes as themselves, and maps the rest to code points starting at U+0100.
_PRINTABLE = [
    byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
]
_UNPRINTABLE = sorted(set(range(256)) - set(_PRINTABLE))
_TO_LATIN_1 = {256 + index: byte for index, byte in enumerate(_UNPRINTABLE)}


class Vocabulary:
    """A BPE vocabulary that is read once and broadcast, so executors do not need access to the file.

    Lookup tables are built lazily in the process that uses them. `path` defaults to `$TOKENIZER_DIR/byte_bpe_50k.json`.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        source = file.read_text(encoding="utf-8")
        if not _is_plain_byte_level(json.loads(source)):
            raise ValueError(f"{file} is not a plain byte-level BPE tokenizer")
        self._source = spark.sparkContext.broadcast(source)

    def __getstate__(self) -> dict:
        return {"_source": self._source}

    @cached_property
    def ids(self) -> dict[bytes, int]:
        """Mapping from token bytes to id, excluding special tokens."""
        entries = self._definition["model"]["vocab"].items()
        return {
            _token_bytes(token): token_id
            for token, token_id in entries
            if token not in self.special_ids
        }

    @cached_property
    def special_ids(self) -> dict[str, int]:
        """Mapping from special token to id. These strings are always encoded as a single token."""
        return {
            token["content"]: token["id"] for token in self._definition["added_tokens"]
        }

    @cached_property
    def size(self) -> int:
        return 1 + max(
            *self._definition["model"]["vocab"].values(), *self.special_ids.values()
        )

    @cached_property
    def merges(self) -> list[tuple[int, int, int]]:
        """The (left, right, merged) token ids of each merge rule, in rank order."""
        model = self._definition["model"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        return [
            (model["vocab"][left], model["vocab"][right], model["vocab"][left + right])
            for left, right in pairs
        ]

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The tokenizer defined by the file, with truncation and padding disabled."""
        tokenizer = Tokenizer.from_str(self._source.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _definition(self) -> dict:
        return json.loads(self._source.value)


def _token_bytes(token: str) -> bytes:
    return token.translate(_TO_LATIN_1).encode("latin-1")


def _is_plain_byte_level(definition: dict) -> bool:
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    return (
        model.get("type", "BPE") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (
            pre_tokenizer.get("add_prefix_space")
            or definition.get("normalizer")
            or any(map(model.get, unsupported_options))
        )
        and not any(
            token.get(flag)
            for token in definition["added_tokens"]
            for flag in unsupported_flags
        )
    )
