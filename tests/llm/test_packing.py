from collections import defaultdict
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from quotemill.llm.packing import assemble_sequences, pack_documents, sequences
from quotemill.llm.packing.curve import hilbert_keys
from tests.llm.corpus import (
    collect_sorted_by_id,
    documents,
    generate_words,
    make_edge_case_texts,
    prose,
)
from tests.llm.test_token_counts import TOKENIZER_EDGE_CASES


def decoded(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (8, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions))).T
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(cells.shape[1]))
    assert (np.abs(np.diff(cells[:, np.argsort(keys)])).sum(axis=0) == 1).all()


def test_chunks_cover_documents_and_sequences_without_gaps_or_overlaps(
    spark, token_ids
):
    texts = [
        *make_edge_case_texts(),
        *TOKENIZER_EDGE_CASES,
        " " * 150_000 + "x",
        *(prose(seed, seed) for seed in range(300)),
    ]
    chunks = pack_documents(documents(spark, texts), sequence_length=128).collect()

    tokens_by_doc = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert (
            chunk.start == len(tokens_by_doc[chunk.doc_id])
            and chunk.length == len(decoded(chunk.ids)) > 0
        )
        tokens_by_doc[chunk.doc_id] += decoded(chunk.ids)
    assert tokens_by_doc == {
        doc_id: [*token_ids(text), 0] for doc_id, text in enumerate(texts)
    }
    assert all(chunk.doc_tokens == len(tokens_by_doc[chunk.doc_id]) for chunk in chunks)

    position = 0
    for chunk in sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset)):
        assert (chunk.sequence_id, chunk.offset) == divmod(
            position, 128
        ) and chunk.offset + chunk.length <= 128
        position += chunk.length


def test_range_partitioning_avoids_skew_from_duplicates_without_changing_output(
    spark, monkeypatch
):
    docs_df = documents(
        spark, [prose(seed if seed % 2 else 0, 30) for seed in range(3000)]
    )
    expected = sorted(pack_documents(docs_df.coalesce(1)).collect())
    monkeypatch.setattr(sequences, "TOKENS_PER_RANGE", 20_000)
    packed_df = pack_documents(docs_df)
    assert sorted(packed_df.collect()) == expected
    partition_sizes = [
        row[1] for row in packed_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 6


def test_packing_clusters_documents_by_topic(spark):
    texts = [
        " ".join(f"{word}{seed % 5}" for word in generate_words(seed, 150))
        for seed in range(400)
    ]
    first_chunks = (
        pack_documents(documents(spark, texts))
        .filter("start = 0")
        .orderBy("sequence_id", "offset")
        .collect()
    )
    random_baseline = 1 / 5
    assert (
        np.mean([a.doc_id % 5 == b.doc_id % 5 for a, b in pairwise(first_chunks)])
        > 3.5 * random_baseline
    )


@pytest.mark.parametrize(("n_words", "padding"), [(9, []), (10, [7] * 5)])
def test_pads_last_sequence_unless_length_is_power_of_two(
    spark, token_ids, n_words, padding
):
    text = " the" * n_words
    packed_df = pack_documents(documents(spark, [text]), sequence_length=8)
    first, last = map(
        decoded, collect_sorted_by_id(assemble_sequences(packed_df, 8, pad_id=7), "ids")
    )
    assert (len(first), first + last) == (8, [*token_ids(text), 0, *padding])
