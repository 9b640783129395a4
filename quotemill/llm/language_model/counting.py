"""N-gram counting, with one pass over the corpus per order, from the highest order down.

Kneser-Ney needs continuation counts. Computing them as distinct counts would shuffle all n-grams around a frequent
word to one task. Instead, each occurrence of an n-gram contributes 1/c, where c is the count of the enclosing
(n+1)-gram from the previous pass. Every statistic is then a sum by hash, so map-side aggregation avoids hot keys.
"""

from collections.abc import Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from quotemill.llm.batches import Columns, map_batches, slice_batches
from quotemill.llm.documents import sanitize_text
from quotemill.llm.files import distribute_folder, require_empty_folder
from quotemill.llm.language_model.hash_tables import BLOCK_SCHEMA, HashTable
from quotemill.llm.language_model.model import LanguageModel, NgramOrder
from quotemill.llm.language_model.sentences import (
    ADJUSTED,
    CONTEXT_WIDTH,
    FOLLOWERS,
    RAW,
    SLICE_BYTES,
    TOTAL,
    Sentences,
)
from quotemill.session import get_shuffle_partitions, shuffle_cleanup
from quotemill.sources.paths import HadoopPath

TEXT_BYTES_PER_SHARD = 12 << 20

_SUMMARY_SCHEMA = (
    "shard int, n_tokens long, adjusted_total long, counts_of_counts array<long>"
)


def train_language_model(docs: DataFrame, path: str, order: int = 3) -> LanguageModel:
    """Count all n-grams in `docs` up to `order` and save the model to `path`, which must be a new or empty folder.

    A null or empty text contributes only its end marker, and duplicate rows are each counted. With no documents,
    the vocabulary contains only the unknown token, which has probability 1.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    spark = docs.sparkSession
    texts = docs.select(sanitize_text())
    folder = require_empty_folder(HadoopPath(spark, path))
    n_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_shards = max(
        min(get_shuffle_partitions(spark), n_bytes >> 17),
        n_bytes // TEXT_BYTES_PER_SHARD,
        1,
    )

    orders: list[NgramOrder] = []
    for length in range(order, 0, -1):
        uri = folder.new_folder(f"order-{length}").uri
        table = HashTable(
            uri, (n_shards - 1).bit_length(), CONTEXT_WIDTH if orders else 1
        )
        orders.insert(
            0, _count_ngrams(texts, length, table, orders[0].table if orders else None)
        )
        distribute_folder(spark, uri)
    model = LanguageModel(orders)
    model.save(folder)
    return model


def _count_ngrams(
    texts: DataFrame, length: int, table: HashTable, longer: HashTable | None
) -> NgramOrder:
    """Write the counts of n-grams of `length` to `table`, collecting only one summary row per shard to the driver."""
    n_shards = 1 << table.shard_bits
    blocks = map_batches(
        texts, partial(_partial_counts, length, table, longer), BLOCK_SCHEMA
    )
    by_shard = blocks.repartitionById(n_shards, "shard")
    with shuffle_cleanup(texts.sparkSession):
        summaries = map_batches(
            by_shard, partial(_write_shard, table), _SUMMARY_SCHEMA
        ).collect()
    return NgramOrder(
        replace(
            table,
            empty_shards=tuple(
                sorted(set(range(n_shards)) - {row.shard for row in summaries})
            ),
        ),
        n_tokens=sum(row.n_tokens for row in summaries),
        adjusted_total=sum(row.adjusted_total for row in summaries),
        counts_of_counts=[
            sum(row.counts_of_counts[index] for row in summaries) for index in range(5)
        ],
    )


def _partial_counts(
    length: int,
    table: HashTable,
    longer: HashTable | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    for batch in slice_batches(batches, SLICE_BYTES):
        sentences = Sentences(batch["text"])
        counts = (
            _count_contributions(sentences, length, longer)
            if longer
            else (sentences.depths > 0)[None, :]
        )
        has_ngram = sentences.has_gram(length)
        yield table.blocks(
            sentences.grams(length)[has_ngram], counts.compress(has_ngram, axis=1).T
        )


def _count_contributions(
    sentences: Sentences, length: int, longer: HashTable
) -> np.ndarray:
    """Return the contribution to each count from the n-gram occurrence ending at each token."""
    has_extension = sentences.has_gram(length + 1)
    extension_counts = longer.look_up(sentences.grams(length + 1))
    weights = has_extension / np.maximum(extension_counts[:, RAW], 1)
    # This n-gram is the context of the (n+1)-gram ending at the next token, whose weight is 0 at a text boundary.
    next_weights = np.roll(weights, -1)
    next_adjusted = np.roll(extension_counts[:, ADJUSTED], -1)

    counts = np.empty((CONTEXT_WIDTH, len(weights)))
    counts[RAW] = sentences.depths > 0
    counts[ADJUSTED] = np.where(has_extension, weights, counts[RAW])
    counts[TOTAL] = next_weights * next_adjusted
    counts[FOLLOWERS] = next_weights * (
        np.minimum(next_adjusted, 3) == np.arange(1, 4)[:, None]
    )
    return counts


def _write_shard(
    table: HashTable, blocks: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for shard, counts in table.write_shard(blocks):
        yield {
            "shard": [shard],
            "n_tokens": [counts[:, RAW].sum()],
            "adjusted_total": [counts[:, ADJUSTED].sum()],
            "counts_of_counts": [
                np.bincount(np.minimum(counts[:, ADJUSTED], 5), minlength=6)[1:]
            ],
        }
