"""Tests for toxicity classification. All abusive texts in this file are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from quotemill.llm.linear import SparseMatrix, fit_logistic, sigmoid
from quotemill.llm.toxicity import score_toxicity, train_toxicity_model
from quotemill.llm.toxicity.cues import first_cue_indices
from quotemill.llm.toxicity.label_model import fit_label_model
from quotemill.llm.toxicity.voters import LabellingFunctions
from tests.llm.corpus import (
    collect_sorted_by_id,
    documents,
    generate_words,
    prose,
    table,
)


def corpus(insults: list[str]) -> tuple[list[str], list[int]]:
    rng = random.Random(5)
    texts = []
    labels = [int(seed % 8 == 0) for seed in range(1200)]
    for seed, is_toxic in enumerate(labels):
        words = generate_words(seed, rng.randint(20, 200)) + rng.choices(
            insults, k=is_toxic * rng.randint(2, 6)
        )
        texts.append(" ".join(rng.sample(words, len(words))))
    return texts, labels


def test_label_model_recovers_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(6)
    is_toxic = rng.random(60_000) < 0.2
    vote_rates = np.where(
        is_toxic[:, None], [0.9, 0.7, 0.8, 0.6, 0.5], [0.02, 0.05, 0.01, 0.03, 0.1]
    )
    votes = rng.random(vote_rates.shape) < vote_rates
    votes = np.column_stack(
        [votes, votes[:, 4] ^ (rng.random(len(is_toxic)) < 0.03)]
    ).astype(int)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)

    model = fit_label_model(patterns, counts, np.full(len(counts), np.nan))
    assert model.toxic_share == pytest.approx(0.2, abs=0.01)
    assert model.accuracies == pytest.approx(
        [is_toxic[lf_votes == 1].mean() for lf_votes in votes.T], abs=0.02
    )
    assert model.correlations[4, 5] > 0.8 and abs(model.correlations[0, 1]) < 0.05
    assert model.parents[5] == 4 or model.parents[4] == 5
    correlated_pair_votes = np.array([[0, 0, 0, 0, 1, 1]])
    empirical_posterior = is_toxic[(votes == correlated_pair_votes).all(axis=1)].mean()
    assert model.posterior(correlated_pair_votes)[0] == pytest.approx(
        empirical_posterior, abs=0.02
    )


def test_learns_new_stems_from_partial_labels_and_detects_them_in_held_out_texts(spark):
    texts, labels = corpus(
        [
            stem + suffix
            for stem in ("zorgl", "Quux")
            for suffix in ("a", "en", "ish!", "ung", "ö")
        ]
    )
    docs_df = documents(spark, texts)
    model = train_toxicity_model(
        docs_df,
        table(
            spark, "labels", [(doc_id, None, labels[doc_id]) for doc_id in range(300)]
        ),
    )
    assert [
        int(score >= 0.7)
        for score in collect_sorted_by_id(score_toxicity(docs_df, model), "score")
    ][300:] == labels[300:]

    unseen_texts = [
        f"{prose('a')} zorglest quuxing",
        f"{prose('b', 20_000)}{' zorgla' * 9}",
        prose("c", 20_000),
        None,
        "",
    ]
    scores = collect_sorted_by_id(
        score_toxicity(documents(spark, unseen_texts), model), "score"
    )
    assert [score >= 0.7 for score in scores] == [True, True, False, False, False]


def test_stem_selection_is_robust_to_duplicated_long_toxic_texts(spark):
    texts, labels = corpus(["zorgla", "zorglen", "quuxa", "quuxen"])
    long_texts = [
        " ".join(f"{letter}{position:04}word" for position in range(1000)) + " zorgla"
        for letter in "abcde"
    ]
    duplicates = [
        text + f" edit{index}" * (index % 2)
        for text in long_texts
        for index in range(200)
    ]
    known_labels = [
        *enumerate(labels[:300]),
        *((len(texts) + index, 1) for index in range(len(duplicates))),
    ]
    labels_df = table(
        spark, "labels", [(doc_id, None, is_toxic) for doc_id, is_toxic in known_labels]
    )
    model = train_toxicity_model(documents(spark, texts + duplicates), labels_df)

    scores = collect_sorted_by_id(
        score_toxicity(documents(spark, texts[300:]), model), "score"
    )
    assert [int(score >= 0.7) for score in scores] == labels[300:]
    assert set(first_cue_indices(pa.array(long_texts[0].split()[:-1]), model.cues)) == {
        len(model.cues)
    }


def test_learns_all_insults_despite_cooccurring_stronger_terms(spark):
    insults = [f"{index:03}x" for index in range(300)]
    toxic_texts = [
        f"{prose(seed)} zorgla quuxa {' '.join(insults[seed % 100 :: 100])}"
        for seed in range(600)
    ]
    clean_texts = [prose(seed) for seed in range(600, 4000)]
    labels_df = table(
        spark,
        "labels",
        [(doc_id, None, int(doc_id < len(toxic_texts))) for doc_id in range(4000)],
    )
    model = train_toxicity_model(documents(spark, toxic_texts + clean_texts), labels_df)
    assert model.voters.vote(pa.array(insults)).all()

    unseen_texts = [
        f"{prose(-start)} {' '.join(insults[start : start + 5])}"
        for start in range(0, 300, 5)
    ]
    *scores, clean_score = collect_sorted_by_id(
        score_toxicity(documents(spark, [*unseen_texts, prose("clean")]), model),
        "score",
    )
    assert min(scores) >= 0.7 > clean_score


def test_classifier_generalizes_beyond_labelling_functions_without_labels(spark):
    texts, labels = corpus(
        ["idiot", "you moron", "stupid", "vermin", "shut up", "crap", "blorf", "blorf"]
    )
    model = train_toxicity_model(documents(spark, texts), table(spark, "labels", []))
    novel_text = f"{prose('novel')} blorf blorf"
    *scores, novel_score = collect_sorted_by_id(
        score_toxicity(documents(spark, [*texts, novel_text]), model), "score"
    )
    assert np.mean((np.array(scores) >= 0.7) == labels) > 0.98
    assert model.voters.vote(pa.array([novel_text])).tolist() == [0]
    assert novel_score > 0.7


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("You are such an IDIOT.", {"insults", "personal_attack"}),
        ("Shut up or I will hurt you", {"dismissal", "threat"}),
        ("GO AWAY NOW! sh*t", {"shouting", "masked_profanity"}),
        ("The idiom of Scunthorpe is foolproof.", set()),
    ],
)
def test_labelling_functions_match_only_their_own_patterns(text, expected):
    labelling_functions = LabellingFunctions()
    (vote_mask,) = labelling_functions.vote(pa.array([text]))
    assert {
        name
        for bit, name in enumerate(labelling_functions.names)
        if vote_mask >> bit & 1
    } == expected


def test_logistic_fit_recovers_coefficients_from_soft_targets():
    features = np.random.default_rng(7).normal(size=(500, 3))
    true_weights = np.array([2.0, -1.0, 0.0])
    fitted_weights = fit_logistic(
        features,
        sigmoid(features @ true_weights),
        np.ones(500),
        np.zeros(3),
        precision=1e-9,
    )
    assert fitted_weights == pytest.approx(true_weights, abs=1e-5)


def test_sparse_fit_matches_dense_fit():
    rng = np.random.default_rng(8)
    dense = rng.normal(size=(300, 80)) * (rng.random((300, 80)) < 0.05)
    sparse = SparseMatrix(*np.nonzero(dense), dense[dense != 0], dense.shape)
    fit_args = (rng.random(300), rng.random(300), np.zeros(80), 0.05)
    assert fit_logistic(sparse, *fit_args) == pytest.approx(
        fit_logistic(dense, *fit_args), abs=1e-8
    )
