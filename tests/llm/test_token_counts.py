import os
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.llm.token_counts import TokenCounter, count_tokens
from quotemill.llm.vocabulary import Vocabulary
from tests.llm.corpus import collect_sorted_by_id, documents, make_edge_case_texts

TOKENIZER_EDGE_CASES = [
    "<|endoftext|>",
    "a <|endoftext|><|endoftext|> b<|endoftext|",
    "it's they'll I'M 'd 1234567 3.14",
    "spaces   \n\n\t  and　wide\u0085ones  ",
    "aaaaaaaaaaaaaaaaa ================ \U0001f469‍\U0001f4bb",
    "recent a࢏'s letters b꟎'s ͸",
]


@pytest.fixture(scope="module")
def counter(spark):
    return TokenCounter(Vocabulary(spark))


def test_counts_match_reference_tokenizer(spark, token_ids):
    texts = make_edge_case_texts() + TOKENIZER_EDGE_CASES
    expected = [(len((text or "").encode()), len(token_ids(text))) for text in texts]
    assert (
        collect_sorted_by_id(
            count_tokens(documents(spark, texts)), "n_bytes", "n_tokens"
        )
        == expected
    )


@settings(max_examples=400)
@given(text=st.text(max_size=60) | st.text("ab '\n1.ts", max_size=60))
def test_count_matches_reference_tokenizer_for_arbitrary_text(counter, token_ids, text):
    assert counter.count(text) == len(token_ids(text))


def test_bpe_merges_very_long_word_in_reasonable_time(counter, token_ids):
    text = "thereafter" * 40_000
    assert counter.count(text) == len(token_ids(text))


def test_invalid_utf8_bytes_count_as_replacement_characters(spark, token_ids):
    # The text intentionally contains invalid UTF-8.
    docs_df = spark.sql("SELECT 1L AS doc_id, cast(X'61FF62' AS string) AS text")
    assert collect_sorted_by_id(count_tokens(docs_df), "n_bytes", "n_tokens") == [
        (3, len(token_ids("a�b")))
    ]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(spark, str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
