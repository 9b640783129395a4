"""Lexicon entries (cues), and mining of the cues associated with toxic documents.

A cue is either a stem, which is a word prefix, or a whole word followed by a space.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, log, when

from quotemill.llm.batches import Columns, map_batches, slice_batches
from quotemill.llm.words import TokenizedTexts

STEM_LENGTHS = range(3, 9)
MIN_DOCUMENTS = 2
MIN_PRECISION = 0.5
# Abuse is bursty and chance matches are not, so each document is weighted by its hit count for a cue, up to this cap.
MAX_HITS = 3
# Critical value at p = 0.0001 of the chi-squared distribution, the null distribution of a likelihood ratio statistic.
MIN_G_STATISTIC = 15.1


def whole_word_cues(words: str) -> tuple[str, ...]:
    """Convert the space-separated `words` to whole-word cues."""
    return tuple(f"{word} " for word in words.split())


def first_cue_indices(vocabulary: pa.Array, cues: Sequence[str]) -> np.ndarray:
    """Return the index of the first matching cue for each word, or `len(cues)` if none matches."""
    cue_array = pa.array(cues, vocabulary.type)
    return np.minimum.reduce(
        [
            pc.index_in(variant, cue_array).fill_null(len(cues)).to_numpy()
            for variant in _cue_variants(vocabulary)
        ]
    )


def mine_lexicon(examples: DataFrame) -> list[tuple[str, float]]:
    """Return (cue, precision) for each significant cue in `examples` (text, target, weight), most significant first.

    The target is a label or a probability. Spark counts every cue across all examples. The toxic examples containing a
    cue must outweigh a single text and all its duplicates, because any word can be repeated within one text.
    """
    n_examples, n_toxic = examples.agg(
        F.sum("weight"), F.sum(col("weight") * col("target"))
    ).first()
    if not n_toxic or n_toxic >= n_examples:
        return []
    partial_counts = map_batches(
        examples, _count_cues, "cue string, n double, toxic double, documents double"
    )
    totals = partial_counts.groupBy("cue").agg(
        *(F.round(F.sum(name), 6).alias(name) for name in partial_counts.columns[1:])
    )
    precision = col("toxic") / col("n")
    g_statistic = _likelihood_ratio(col("toxic"), col("n"), n_toxic / n_examples)
    significant = totals.filter(
        (precision >= max(MIN_PRECISION, n_toxic / n_examples))
        & (g_statistic >= MIN_G_STATISTIC)
    )
    recurring = significant.filter(ceil("documents") >= MIN_DOCUMENTS)
    ranked = recurring.orderBy(
        F.round(g_statistic, 6).desc(), F.length("cue").desc(), "cue"
    )
    return [tuple(row) for row in ranked.select("cue", precision).collect()]


def _cue_variants(vocabulary: pa.Array) -> Iterator[pa.Array]:
    """Yield the whole-word cues, then the stems of each length, with nulls for words that are too short."""
    yield pc.utf8_replace_slice(vocabulary, 1 << 31, 1 << 31, " ")
    lengths = pc.utf8_length(vocabulary)
    for length in STEM_LENGTHS:
        yield pc.if_else(
            pc.greater_equal(lengths, length),
            pc.utf8_slice_codeunits(vocabulary, 0, length),
            None,
        )


def _count_cues(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in slice_batches(batches, 8 << 20):
        words = TokenizedTexts.normalised(batch["text"])
        targets = batch["target"].to_numpy()
        weights = batch["weight"].to_numpy()
        for variant in _cue_variants(words.vocabulary):
            cues = variant.dictionary_encode()
            cue_ids = cues.indices.fill_null(-1).to_numpy()[words.ids]
            pairs, hits = np.unique(
                (words.owners << 32 | cue_ids)[cue_ids >= 0], return_counts=True
            )
            text_ids = pairs >> 32
            cue_ids = pairs & 0xFFFFFFFF
            hits = np.minimum(hits, MAX_HITS) * weights[text_ids]
            n = np.bincount(cue_ids, hits, len(cues.dictionary))
            n_toxic = np.bincount(
                cue_ids, hits * targets[text_ids], len(cues.dictionary)
            )
            n_documents = np.bincount(
                cue_ids, (weights * (targets > 0.5))[text_ids], len(cues.dictionary)
            )
            sums = {
                "n": n[n > 0],
                "toxic": n_toxic[n > 0],
                "documents": n_documents[n > 0],
            }
            yield {"cue": cues.dictionary.filter(n > 0), **sums}


def _likelihood_ratio(n_toxic: Column, n_hits: Column, base_rate: float) -> Column:
    """Compute the G statistic for `n_toxic` toxic hits out of `n_hits`, against the base rate."""

    def term(observed: Column, rate: float) -> Column:
        return when(observed > 0, observed * log(observed / (n_hits * rate))).otherwise(
            0.0
        )

    return 2 * (term(n_toxic, base_rate) + term(n_hits - n_toxic, 1 - base_rate))
