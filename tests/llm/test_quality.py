from math import comb

import pytest

from quotemill.llm.quality import (
    Calibration,
    calibrate,
    drop_low_quality,
    quality_verdicts,
)
from quotemill.llm.quality.binomial import upper_bound
from quotemill.llm.quality.calibration import RejectionBound, Rule
from tests.llm.corpus import collect_sorted_by_id, documents, prose, table

EMPTY_CALIBRATION = Calibration("lang", (), {None: RejectionBound(0, 0, 0, 0.0)})


@pytest.mark.parametrize(
    ("events", "trials"), [(0, 1), (0, 59), (3, 40), (39, 40), (120, 1000)]
)
def test_binomial_tail_at_upper_bound_equals_significance_level(events, trials):
    rate = upper_bound(events, trials, 0.02)
    tail_prob = sum(
        comb(trials, count) * rate**count * (1 - rate) ** (trials - count)
        for count in range(events + 1)
    )
    assert tail_prob == pytest.approx(0.02, rel=1e-8)


def test_upper_bound_is_one_without_evidence_and_tight_for_large_samples():
    assert upper_bound(0, 0, 0.05) == upper_bound(5, 5, 0.05) == 1
    assert upper_bound(10**7, 10**9, 0.025) == pytest.approx(
        0.01 + 1.96 * (0.0099 / 10**9) ** 0.5, rel=1e-6
    )


def test_quality_counts_match_worked_example(spark):
    texts = [
        "a b c d e a b c d e f\n \nx|é😀\n \nx|é😀\nx|é😀 ",
        "A b c d e a b c d e",
        "z " * 6,
        None,
    ]
    quality_df = quality_verdicts(documents(spark, texts), EMPTY_CALIBRATION)
    assert collect_sorted_by_id(
        quality_df,
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "kept",
    ) == [
        (14, 23, 3, 1, 10, False),
        (10, 10, 0, 0, 0, True),
        (6, 6, 0, 0, 6, False),
        (0, 0, 0, 0, 0, False),
    ]


def test_values_exactly_at_threshold_pass(spark):
    def make_unique_words(count: int) -> str:
        return " ".join(f"w{index}" for index in range(count))

    calibration = Calibration(
        "lang", (Rule("symbols", 10),), {None: RejectionBound(1, 99, 0, 0.03)}
    )
    repeats = "a b c d e a b c d e "
    texts = [
        repeats + make_unique_words(40),
        repeats + make_unique_words(39),
        "# a b c d e f g h i",
        "# * b c d e f g h i",
    ]
    assert collect_sorted_by_id(
        quality_verdicts(documents(spark, texts), calibration),
        "base_failed",
        "failed_rule",
        "kept",
    ) == [
        (False, None, True),
        (True, None, False),
        (False, None, True),
        (False, "symbols", False),
    ]


@pytest.fixture(scope="module")
def corpus(spark):
    """Return documents and labels where low-quality text is symbol-heavy or uppercase.

    In the 'caps' stratum, one in seven good documents is also uppercase.
    """
    docs, labels = [], []
    for stratum, size in [("en", 1500), ("caps", 250), ("tiny", 20), (None, 200)]:
        for index in range(size):
            text, bucket = prose(len(docs), 40), index % 10
            if bucket in (0, 1):
                text = text.replace(" ", "### ")
            elif bucket == 2 or (stratum == "caps" and bucket == 3):
                text = text.upper()
            labels.append((len(docs), int(bucket > 2)))
            docs.append((len(docs), text, stratum))
    return table(spark, "documents", docs), table(spark, "labels", labels)


def test_each_stratum_enables_only_rules_within_false_rejection_bound(corpus):
    docs_df, labels_df = corpus
    calibration = calibrate(docs_df, labels_df)
    assert [rule.signal for rule in calibration.rules][1:] == ["upper_case"]
    assert {
        stratum: bound.n_rules for stratum, bound in calibration.certificates.items()
    } == {"en": 2, "caps": 1, None: 2}
    for rejection_bound in calibration.certificates.values():
        assert rejection_bound.bound == pytest.approx(
            upper_bound(rejection_bound.n_rejected, rejection_bound.n_good, 0.1 / 3)
        )
        assert rejection_bound.bound <= 0.05

    retained_counts = (
        drop_low_quality(docs_df, calibration)
        .join(labels_df, "doc_id")
        .groupBy("lang", "quality")
        .count()
        .collect()
    )
    assert set(retained_counts) == {
        ("en", 1, 1050),
        ("caps", 1, 175),
        ("caps", 0, 25),
        ("tiny", 1, 14),
        (None, 1, 140),
    }


def test_enables_no_rules_with_too_few_labels(corpus):
    docs_df, labels_df = corpus
    calibration = calibrate(docs_df, labels_df.filter("doc_id < 40"))
    assert calibration.rules
    assert [bound.n_rules for bound in calibration.certificates.values()] == [0]
