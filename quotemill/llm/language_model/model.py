"""Language model persistence and document scoring."""

import json
from dataclasses import asdict, dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from quotemill.llm.arrays import row_sums
from quotemill.llm.batches import Columns, map_texts
from quotemill.llm.documents import sanitize_text
from quotemill.llm.files import distribute_folder
from quotemill.llm.language_model.hash_tables import HashTable
from quotemill.llm.language_model.sentences import (
    ADJUSTED,
    FOLLOWERS,
    RAW,
    SLICE_BYTES,
    TOTAL,
    Sentences,
)
from quotemill.sources.paths import HadoopPath

# Used when an order's counts of counts are too sparse or irregular to give valid discount estimates.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_MANIFEST = "model.json"
_SCORE_SCHEMA = (
    "n_tokens long, n_known long, unigram_log10 double, log10_probability double"
)


@dataclass
class NgramOrder:
    """The n-grams of one order. `counts_of_counts` is the histogram of adjusted counts 1, 2, 3, 4 and 5+."""

    table: HashTable
    n_tokens: int
    adjusted_total: int
    counts_of_counts: list[int]

    @property
    def discounts(self) -> np.ndarray:
        """The Kneser-Ney discounts for adjusted counts of 0, 1, 2 and 3+."""
        n = [None, *self.counts_of_counts]
        if all(n[1:5]):
            scale = n[1] / (n[1] + 2 * n[2])
            estimates = [
                count - (count + 1) * scale * n[count + 1] / n[count]
                for count in (1, 2, 3)
            ]
            if min(estimates) > 0:
                return np.array([0, *estimates])
        return np.array([0, *FALLBACK_DISCOUNTS])


@dataclass
class LanguageModel:
    """A lightweight handle to the n-gram tables, ordered from unigrams up. The counts remain on disk."""

    orders: list[NgramOrder]

    @property
    def n_tokens(self) -> int:
        """The number of training tokens, including end markers."""
        return self.orders[0].n_tokens

    def save(self, folder: HadoopPath) -> None:
        (folder / _MANIFEST).create(
            json.dumps([asdict(order) for order in self.orders])
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the model from the folder `path`, even if it was moved there after training."""
        folder, orders = HadoopPath(spark, path), []
        for entry in json.loads((folder / _MANIFEST).read_text()):
            uri = (folder / entry["table"]["uri"].rpartition("/")[2]).uri
            distribute_folder(spark, uri)
            orders.append(
                NgramOrder(
                    **entry | {"table": HashTable(**entry["table"] | {"uri": uri})}
                )
            )
        return cls(orders)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score every row in a single pass without a shuffle.

    Returns `doc_id`, `n_tokens` (words plus one end marker), `n_known` (in-vocabulary tokens), `unigram_log10` (a
    baseline with add-one smoothing), `log10_probability` and `perplexity`. A null or empty text is scored as just an
    end marker. Out-of-vocabulary words get the unknown token's probability, so all scores are finite. Texts are never
    truncated, and duplicate rows get identical scores. Other columns are ignored, and empty input returns no rows.
    """
    texts = docs.select("doc_id", sanitize_text())
    scored = map_texts(texts, partial(_score, model.orders), _SCORE_SCHEMA, SLICE_BYTES)
    return scored.withColumn(
        "perplexity", F.pow(10.0, -col("log10_probability") / col("n_tokens"))
    )


def _score(orders: list[NgramOrder], texts: pa.Array) -> Columns:
    sentences, unigrams = Sentences(texts), orders[0]
    vocab_size = sum(unigrams.counts_of_counts)

    counts = unigrams.table.look_up(sentences.grams(1))
    raw_counts = counts[:, RAW].copy()
    n1, n2, *n3_plus = unigrams.counts_of_counts
    empty_context = np.array([[0, unigrams.adjusted_total, n1, n2, sum(n3_plus)]])
    probability = _interpolate(
        unigrams, counts[:, ADJUSTED], empty_context, 1 / (vocab_size + 1)
    )
    for length, order in enumerate(orders[1:], start=2):
        contexts = counts[:-1]
        counts = order.table.look_up(sentences.grams(length))
        higher_order_prob = _interpolate(
            order, counts[1:, ADJUSTED], contexts, probability[1:]
        )
        np.copyto(
            probability[1:], higher_order_prob, where=sentences.has_gram(length)[1:]
        )

    def sum_per_text(per_token: np.ndarray) -> np.ndarray:
        return row_sums(np.where(sentences.depths > 0, per_token, 0), sentences.bounds)

    return {
        "n_tokens": np.diff(sentences.bounds) - 1,
        "n_known": sum_per_text(raw_counts > 0),
        "unigram_log10": sum_per_text(
            np.log10((raw_counts + 1) / (unigrams.n_tokens + vocab_size + 1))
        ),
        "log10_probability": sum_per_text(np.log10(probability)),
    }


def _interpolate(
    order: NgramOrder,
    adjusted: np.ndarray,
    contexts: np.ndarray,
    backoff_prob: np.ndarray | float,
) -> np.ndarray:
    """Interpolate each n-gram's discounted conditional probability with the lower-order estimate `backoff_prob`."""
    discounts = order.discounts
    total = contexts[:, TOTAL]
    discounted = adjusted - discounts.take(adjusted.astype(np.intp), mode="clip")
    backoff_mass = contexts[:, FOLLOWERS] @ discounts[1:]
    is_unseen = total == 0
    return (discounted + (backoff_mass + is_unseen) * backoff_prob) / (
        total + is_unseen
    )
