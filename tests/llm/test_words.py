import numpy as np
import pyarrow as pa

from quotemill.llm.arrays import string_hashes
from quotemill.llm.batches import slice_batches
from quotemill.llm.words import TokenizedTexts
from tests.llm.corpus import make_edge_case_texts, words_of


def test_tokenization_matches_reference_across_batch_slices():
    texts = [text or "" for text in make_edge_case_texts()]
    actual = []
    for batch in slice_batches([pa.record_batch({"text": texts})], slice_bytes=50):
        tokens = TokenizedTexts.lower_cased(batch["text"])
        actual += [
            tokens.vocabulary.take(ids).to_pylist()
            for ids in np.split(tokens.ids, tokens.bounds[1:-1])
        ]
    assert actual == list(map(words_of, texts))


def test_hashes_distinguish_single_byte_and_length_differences():
    strings = {"\x00" * length for length in range(40)}
    strings |= {
        "a" * prefix_len + char + "a" * suffix_len
        for prefix_len in range(20)
        for suffix_len in range(20)
        for char in "abé\x00"
    }
    column = pa.array(sorted(strings))
    hashes = string_hashes(column)
    assert len(set(hashes)) == len(strings)
    assert hashes[::7].tolist() == string_hashes(column[::7]).tolist()
