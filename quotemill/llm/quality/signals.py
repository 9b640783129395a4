"""Text metrics, the fixed base rule, and the quality signals used by calibrated rules."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import ceil, col, greatest, lit

from quotemill.llm.arrays import (
    distinct_pairs,
    flat_bytes,
    row_sums,
    run_starts,
    mix64,
    window_hashes,
)
from quotemill.llm.batches import Columns
from quotemill.llm.words import TokenizedTexts

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
SHORT_WORD, LONG_WORD = 3, 30

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_punctuation",
    "n_digits",
    "n_upper_words",
    "n_stutters",
    "n_short_words",
    "n_long_words",
)
COUNTS_SCHEMA = ", ".join(f"{name} long" for name in COUNTS)


def base_failed() -> Column:
    """Flag documents that are too short or too repetitive, regardless of labels."""
    n_words = col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


def quality_signals() -> dict[str, Column]:
    """Return each signal as an integer percentage, rounded up. Higher is worse; texts without words score 0."""

    def to_percent(numerator: Column, denominator: str) -> Column:
        return ceil(100 * numerator / greatest(denominator, lit(1))).cast("int")

    return {
        "symbols": to_percent(col("n_symbols"), "word_chars"),
        "punctuation": to_percent(col("n_punctuation"), "word_chars"),
        "digits": to_percent(col("n_digits"), "word_chars"),
        "upper_case": to_percent(col("n_upper_words"), "n_words"),
        "stutter": to_percent(col("n_stutters"), "n_words"),
        "repeated_words": to_percent(col("n_repeat_words"), "n_words"),
        "repeated_lines": to_percent(col("n_dup_lines"), "n_lines"),
        "no_short_words": to_percent(col("n_words") - col("n_short_words"), "n_words"),
        "long_words": to_percent(col("n_long_words"), "n_words"),
    }


def measure(texts: pa.Array) -> Columns:
    """Compute the `COUNTS` metrics per text. Words are not normalised, and characters are Unicode code points.

    Only non-blank lines are counted, and a line is a duplicate if it equals an earlier one. `n_repeat_words` counts
    words covered by an n-gram that occurs more than once in the text; `n_stutters` counts consecutive duplicate words.
    """
    words = TokenizedTexts.of(texts)
    lengths = pc.utf8_length(words.vocabulary)
    n_lines, n_distinct_lines = _line_counts(texts)
    return {
        "n_words": words.counts,
        "word_chars": words.total_by_entry(lengths),
        "n_symbols": _character_counts(words, SYMBOLS),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": words.total(_in_repeated_window(words)),
        "n_lines": n_lines,
        "n_punctuation": _character_counts(words, string.punctuation),
        "n_digits": _character_counts(words, string.digits),
        "n_upper_words": words.total_by_entry(
            pc.and_(pc.utf8_is_upper(words.vocabulary), pc.greater(lengths, 1))
        ),
        "n_stutters": words.total(~run_starts(words.ids) & (words.positions > 0)),
        "n_short_words": words.total_by_entry(pc.less_equal(lengths, SHORT_WORD)),
        "n_long_words": words.total_by_entry(pc.greater_equal(lengths, LONG_WORD)),
    }


def _character_counts(words: TokenizedTexts, ascii_characters: str) -> np.ndarray:
    vocab_bytes, bounds = flat_bytes(words.vocabulary)
    byte_mask = np.isin(np.arange(256), list(ascii_characters.encode()))
    return words.total(row_sums(byte_mask[vocab_bytes], bounds, np.int64)[words.ids])


def _line_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lines = TokenizedTexts.from_lists(pc.split_pattern(texts, "\n"))
    has_word = pc.invert(pc.ascii_is_space(lines.vocabulary))
    doc_indices, line_ids = distinct_pairs(lines.owners, lines.ids)
    n_distinct = np.bincount(
        doc_indices[has_word.to_numpy(zero_copy_only=False)[line_ids]],
        minlength=len(texts),
    )
    return lines.total_by_entry(has_word), n_distinct


def _in_repeated_window(words: TokenizedTexts) -> np.ndarray:
    starts = np.flatnonzero(words.remaining >= REPEAT_WINDOW)
    ngram_hashes = window_hashes(
        mix64(words.owners << 32 | words.ids), range(REPEAT_WINDOW)
    )[starts]
    _, inverse, counts = np.unique(
        ngram_hashes, return_inverse=True, return_counts=True
    )
    is_repeated = np.zeros(len(words.ids), bool)
    is_repeated[starts[counts[inverse] > 1, None] + np.arange(REPEAT_WINDOW)] = True
    return is_repeated
