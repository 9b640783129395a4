from collections import Counter, defaultdict
from math import log10

import numpy as np
import pyarrow as pa
import pytest

from quotemill.llm import files
from quotemill.llm.language_model import (
    LanguageModel,
    counting,
    score_documents,
    train_language_model,
)
from quotemill.llm.language_model.hash_tables import HashTable
from quotemill.llm.language_model.model import FALLBACK_DISCOUNTS
from tests.llm.corpus import (
    collect_sorted_by_id,
    documents,
    make_edge_case_texts,
    prose,
    words_of,
)

START, END = " start", " end"


class ReferenceKneserNeyModel:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        raw_counts = Counter(
            ngram[start:]
            for text in texts
            for ngram in self.grams(text)
            for start in range(len(ngram))
        )
        continuation_counts = Counter(ngram[1:] for ngram in raw_counts)
        self.followers = defaultdict(dict)
        counts_of_counts = defaultdict(Counter)
        for ngram, count in raw_counts.items():
            adjusted_count = (
                count
                if len(ngram) == order or ngram[0] == START
                else continuation_counts[ngram]
            )
            self.followers[ngram[:-1]][ngram[-1]] = adjusted_count
            counts_of_counts[len(ngram)][adjusted_count] += 1
        self.discounts = {
            length: self.estimate(n) for length, n in counts_of_counts.items()
        }

    @staticmethod
    def estimate(n: Counter) -> list[float]:
        if not all(n[count] for count in (1, 2, 3, 4)):
            return [0, *FALLBACK_DISCOUNTS]
        y = n[1] / (n[1] + 2 * n[2])
        discounts = [
            1 - 2 * y * n[2] / n[1],
            2 - 3 * y * n[3] / n[2],
            3 - 4 * y * n[4] / n[3],
        ]
        return [0, *(discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS)]

    def grams(self, text: str | None) -> list[tuple[str, ...]]:
        tokens = (START, *words_of(text), END)
        return [
            tokens[max(end - self.order, 0) : end] for end in range(2, len(tokens) + 1)
        ]

    def probability(self, ngram: tuple[str, ...]) -> float:
        lower_order_prob = (
            self.probability(ngram[1:])
            if len(ngram) > 1
            else 1 / (len(self.followers[()]) + 1)
        )
        if not (next_word_counts := self.followers.get(ngram[:-1])):
            return lower_order_prob
        discounts = self.discounts[len(ngram)]
        count = next_word_counts.get(ngram[-1], 0)
        discount_mass = sum(
            discounts[min(word_count, 3)] for word_count in next_word_counts.values()
        )
        return (
            count - discounts[min(count, 3)] + discount_mass * lower_order_prob
        ) / sum(next_word_counts.values())

    def score(self, text: str | None) -> float:
        return sum(log10(self.probability(ngram)) for ngram in self.grams(text))


TRAINING_TEXTS = [
    *make_edge_case_texts()[:-1],
    *(prose(seed, 80, vocabulary=300) for seed in range(40)),
    prose(0, 80, vocabulary=300),
]
HELD_OUT_TEXTS = ["never seen", prose("held out", 200, vocabulary=400)]


@pytest.mark.parametrize(
    ("order", "bytes_per_shard"), [(1, 1 << 30), (2, 1 << 30), (3, 4000), (4, 1 << 30)]
)
def test_scores_match_reference_model(
    spark, tmp_path, monkeypatch, order, bytes_per_shard
):
    monkeypatch.setattr(counting, "TEXT_BYTES_PER_SHARD", bytes_per_shard)
    model = train_language_model(documents(spark, TRAINING_TEXTS), str(tmp_path), order)
    scores = collect_sorted_by_id(
        score_documents(documents(spark, TRAINING_TEXTS + HELD_OUT_TEXTS), model),
        "log10_probability",
    )
    assert scores == pytest.approx(
        list(
            map(
                ReferenceKneserNeyModel(TRAINING_TEXTS, order).score,
                TRAINING_TEXTS + HELD_OUT_TEXTS,
            )
        ),
        rel=1e-9,
    )


def test_reference_probabilities_sum_to_one_with_estimated_discounts():
    model = ReferenceKneserNeyModel(TRAINING_TEXTS, 3)
    assert model.discounts[2][1:] != list(FALLBACK_DISCOUNTS)
    for context in [(START,), ("de", "de"), ("never", "de"), ("never", "seen")]:
        words = [*model.followers[()], "unknown"]
        assert sum(
            model.probability((*context, word)) for word in words
        ) == pytest.approx(1)


def test_relocated_model_gives_same_scores_when_copied_to_executors(
    spark, tmp_path, monkeypatch
):
    docs_df = documents(spark, HELD_OUT_TEXTS)
    trained_model = train_language_model(
        documents(spark, TRAINING_TEXTS), str(tmp_path / "first place")
    )
    expected = collect_sorted_by_id(
        score_documents(docs_df, trained_model), "perplexity"
    )
    (tmp_path / "first place").rename(tmp_path / "second")
    monkeypatch.setattr(files, "_MOUNTED", "nothing:")
    loaded_model = LanguageModel.load(spark, str(tmp_path / "second"))
    assert (
        collect_sorted_by_id(score_documents(docs_df, loaded_model), "perplexity")
        == expected
    )


def test_model_trained_on_empty_corpus_treats_all_tokens_as_unknown(spark, tmp_path):
    model = train_language_model(documents(spark, []), str(tmp_path))
    scores_df = score_documents(documents(spark, ["a b", None]), model)
    assert collect_sorted_by_id(
        scores_df, "n_tokens", "n_known", "unigram_log10", "log10_probability"
    ) == [(3, 0, 0, 0), (1, 0, 0, 0)]
    with pytest.raises(FileExistsError):
        train_language_model(documents(spark, []), str(tmp_path))


def test_hash_table_distinguishes_keys_with_same_high_bits(tmp_path):
    table = HashTable(f"file:{tmp_path}", shard_bits=0, width=1)
    stored_keys = (
        np.array([0x7_0001, 0x7_0005, 0x7_0005, 0x7_0009, 0x9_0002], np.uint64) << 16
    )
    list(
        table.write_shard([pa.record_batch(table.blocks(stored_keys, np.ones((5, 1))))])
    )
    lookup_keys = (
        np.array(
            [0x7_0009, 0x7_0005, 0x7_0004, 0x7_000A, 0x9_0002, 0x9_0003, 0xA_0000, 0],
            np.uint64,
        )
        << 16
    )
    assert table.look_up(lookup_keys).ravel().tolist() == [1, 2, 0, 0, 1, 0, 0, 0]
