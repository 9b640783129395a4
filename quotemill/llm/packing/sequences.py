"""Concatenate documents in curve order and split the resulting token stream into sequences.

Documents are range-partitioned along the curve, with roughly equal token counts per partition. Cumulative totals give
each partition's offset in the stream, so tasks split their partitions independently, only the final sequence needs
padding, and the output does not depend on the partitioning.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from quotemill.llm.arrays import to_binary_array, bounds_from_lengths, flat_bytes
from quotemill.llm.batches import Columns, map_batches, map_texts, slice_batches
from quotemill.llm.documents import deterministic_uniform, sanitize_text
from quotemill.llm.packing.curve import Curve
from quotemill.llm.packing.encoding import Encoder
from quotemill.llm.tables import materialize_to_parquet
from quotemill.llm.vocabulary import Vocabulary
from quotemill.session import get_shuffle_partitions
from quotemill.sources.scratch import create_scratch_dir

SEQUENCE_LENGTH = 1024
TOKENS_PER_RANGE = 32 << 20
_SAMPLES_PER_RANGE = 40

_ID = np.dtype("<u4")
_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    sequence_length: int = SEQUENCE_LENGTH,
    end_id: int = 0,
    curve: Curve = Curve(),
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it into non-overlapping pieces at sequence boundaries.

    Each output row has `doc_id`, `start` (within the document), `length`, `doc_tokens`, `sequence_id`, `offset` (within
    the sequence) and `ids` as little-endian uint32 values. Null or empty text yields only `end_id`, and duplicate rows
    are packed separately. Documents in the same curve cell are ordered by hash, which spreads heavily duplicated texts
    across partitions to avoid skew. Long documents span as many sequences as needed. Extra columns are ignored, and
    empty input returns no rows.
    """
    if sequence_length < 1:
        raise ValueError("a sequence needs room for a token")
    spark = docs.sparkSession
    vocabulary = Vocabulary(spark, tokenizer_path)
    stored_type = np.min_scalar_type(max(vocabulary.size - 1, end_id))
    tiebreaker_bits = 63 - curve.key_bits
    tiebreaker = shiftrightunsigned(xxhash64("doc_id", "text"), 64 - tiebreaker_bits)
    texts = docs.select(
        col("doc_id").cast("long"), tiebreaker.alias("tie"), sanitize_text()
    )
    tokenize_batch = partial(_tokenize, Encoder(vocabulary), end_id, stored_type, curve)
    tokenized = map_texts(
        texts, tokenize_batch, "cell long, doc_tokens long, ids binary"
    )
    sort_key = (shiftleft("cell", tiebreaker_bits) + col("tie")).alias("place")
    rows = materialize_to_parquet(
        tokenized.select(sort_key, "doc_id", "doc_tokens", "ids"),
        create_scratch_dir(spark, "packing") / "tokens",
    )

    partition_id, n_partitions = _range_partitioning(rows)
    bucketed = rows.withColumn("range", partition_id)
    token_totals = np.zeros(n_partitions, np.int64)
    for index, total in bucketed.groupBy("range").agg(F.sum("doc_tokens")).collect():
        token_totals[index] = total
    range_starts = spark.sparkContext.broadcast(bounds_from_lengths(token_totals))

    sorted_docs = bucketed.repartitionById(n_partitions, "range").sortWithinPartitions(
        "place", "doc_id", "ids"
    )
    return map_batches(
        sorted_docs,
        partial(_cut, range_starts, sequence_length, stored_type),
        _PIECE_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return one row per `sequence_id` with `n_tokens`, the start `offsets` of its pieces, and padded `ids`.

    A sequence whose length is a power of two is not padded.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    concatenated = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded_length = (
        when(bit_count("n_tokens") == 1, col("n_tokens"))
        .otherwise(sequence_length)
        .cast("int")
    )
    ids = rpad(
        concatenated, padded_length * _ID.itemsize, lit(np.array(pad_id, _ID).tobytes())
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        ids.alias("ids"),
    )


def _tokenize(
    encoder: Encoder, end_id: int, stored_type: np.dtype, curve: Curve, texts: pa.Array
) -> Columns:
    encoded = [encoder.encode(text) for text in texts.to_pylist()]
    lengths = np.array([len(ids) for ids in encoded])
    ids = np.insert(
        np.concatenate(encoded).astype(stored_type), np.cumsum(lengths), end_id
    )
    return {
        "cell": curve.keys(texts),
        "doc_tokens": lengths + 1,
        "ids": to_binary_array(ids, bounds_from_lengths(lengths + 1)),
    }


def _range_partitioning(rows: DataFrame) -> tuple[Column, int]:
    """Return an expression mapping the sort key `place` to its range partition ID, and the partition count.

    As in a standard range sort, boundaries come from a small sample of keys per partition. Sampling is weighted by
    token count and affects only load balancing.
    """
    spark = rows.sparkSession
    n_tokens = rows.agg(F.sum("doc_tokens")).first()[0] or 1
    target_partitions = max(get_shuffle_partitions(spark), n_tokens // TOKENS_PER_RANGE)
    sampled = rows.filter(
        deterministic_uniform("place")
        < col("doc_tokens") * (_SAMPLES_PER_RANGE * target_partitions / n_tokens)
    )
    sampled_keys = np.sort(
        sampled.select("place").distinct().toArrow()["place"].to_numpy()
    )
    boundaries = spark.sparkContext.broadcast(
        sampled_keys[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE].copy()
    )

    @arrow_udf("int")
    def get_partition_id(sort_keys: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(boundaries.value, sort_keys.to_numpy(), "right"), pa.int32()
        )

    return get_partition_id("place"), len(boundaries.value) + 1


def _cut(
    range_starts: Broadcast,
    sequence_length: int,
    stored_type: np.dtype,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    """Split one sorted partition into pieces at document and sequence boundaries."""
    stream_offset = None
    for batch in slice_batches(batches, column="ids"):
        if stream_offset is None:
            stream_offset = int(range_starts.value[batch["range"][0].as_py()])
        bounds = bounds_from_lengths(batch["doc_tokens"].to_numpy())
        split_points = np.union1d(
            bounds,
            np.arange(-stream_offset % sequence_length, bounds[-1], sequence_length),
        )
        doc_indices = np.searchsorted(bounds, split_points[:-1], "right") - 1
        sequence_ids, offsets = np.divmod(
            stream_offset + split_points[:-1], sequence_length
        )
        yield {
            "doc_id": batch["doc_id"].take(doc_indices),
            "start": split_points[:-1] - bounds[doc_indices],
            "length": np.diff(split_points),
            "doc_tokens": batch["doc_tokens"].take(doc_indices),
            "sequence_id": sequence_ids,
            "offset": offsets,
            "ids": to_binary_array(
                flat_bytes(batch["ids"])[0].view(stored_type).astype(_ID), split_points
            ),
        }
        stream_offset += int(bounds[-1])
