"""Calibrate thresholds with Learn then Test (Angelopoulos, Bates, Candès, Jordan and Lei, 2021).

One split of the labelled documents is used to propose candidate rules, most useful first. On the holdout split, each
stratum accepts rules in that order while the exact binomial bound on their combined false rejection rate stays within
the limit. Fixed-sequence testing (stopping at the first failure) corrects for multiple tests within a stratum, and
Bonferroni corrects across strata. All labelled documents are aggregated in Spark; only histograms reach the driver.
"""

from collections import defaultdict
from dataclasses import dataclass
from math import ceil, log, log1p

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    desc,
    get,
    lit,
    try_element_at,
    when,
)

from quotemill.llm.batches import map_texts
from quotemill.llm.documents import deterministic_uniform, sanitize_text, with_labels
from quotemill.llm.quality.binomial import upper_bound
from quotemill.llm.quality.signals import (
    COUNTS_SCHEMA,
    base_failed,
    measure,
    quality_signals,
)
from quotemill.sources.scratch import materialize

_PERCENTAGES = 101


@dataclass(frozen=True)
class RiskLimit:
    """Limits the false rejection rate of every stratum to `false_rejection`, with the given `confidence`.

    The rate is measured over good documents that pass the base rule, and assumes the labelled ones are a random sample.
    A rule is proposed only if it rejects more than `price` bad documents per good one. Strata with too few labels for
    their own bound, strata outside the `max_strata` largest, and the null stratum are pooled together.
    """

    false_rejection: float = 0.05
    confidence: float = 0.9
    proposal_share: float = 1 / 3
    price: float = 3.0
    max_strata: int = 1000

    def __post_init__(self):
        if not (
            0 < self.false_rejection < 1
            and 0.5 < self.confidence < 1
            and 0 < self.proposal_share < 1
        ):
            raise ValueError(
                f"{self} needs shares between 0 and 1, and a confidence above one half"
            )


@dataclass(frozen=True)
class Rule:
    """Rejects a document whose `signal` is above `percent`."""

    signal: str
    percent: int


@dataclass(frozen=True)
class RejectionBound:
    """Upper confidence `bound` on the false rejection rate of the first `n_rules` rules.

    These rules rejected `n_rejected` of the `n_good` good holdout documents.
    """

    n_rules: int
    n_good: int
    n_rejected: int
    bound: float


@dataclass(frozen=True)
class Calibration:
    """Ordered rules and how many apply to each `stratum_column` value. The None key holds the pooled strata."""

    stratum_column: str
    rules: tuple[Rule, ...]
    certificates: dict[str | None, RejectionBound]

    def failed_rule(self, stratum: Column) -> Column:
        """Return the signal of the stratum's first failing rule, or null if all pass. Requires the count columns."""
        rule_counts = [
            (name, cert.n_rules)
            for name, cert in self.certificates.items()
            if name is not None
        ]
        rule_count_map = create_map(
            *(lit(item) for pair in rule_counts for item in pair)
        ).cast("map<string, int>")
        n_rules = coalesce(
            try_element_at(rule_count_map, stratum),
            lit(self.certificates[None].n_rules),
        )
        signal_names = array(*(lit(rule.signal) for rule in self.rules)).cast(
            "array<string>"
        )
        return get(F.slice(signal_names, 1, n_rules), _count_rules_passed(self.rules))


def calibrate(
    docs: DataFrame,
    labels: DataFrame,
    stratum_column: str = "lang",
    limit: RiskLimit = RiskLimit(),
) -> Calibration:
    """Calibrate thresholds on the documents marked good (1) or bad (0) in `labels` (doc_id, quality).

    Duplicate texts are assigned to the same split. With too few labels, no rule is accepted and only the base
    rule applies.
    """
    texts = docs.select(
        "doc_id", docs[stratum_column].cast("string").alias("stratum"), sanitize_text()
    )
    labelled = with_labels(texts, labels, "quality").withColumn(
        "proposes", deterministic_uniform("text") < limit.proposal_share
    )
    metrics = materialize(
        map_texts(labelled, measure, COUNTS_SCHEMA).filter(~base_failed())
    )
    rules = _propose_rules(metrics.filter("proposes"), limit.price)
    holdout = metrics.filter(~col("proposes") & (col("label") == 1))
    return Calibration(
        stratum_column, rules, _compute_rejection_bounds(holdout, rules, limit)
    )


def _count_rules_passed(rules: tuple[Rule, ...]) -> Column:
    """Count the rules a document passes before its first failure."""
    signals = quality_signals()
    failed_indices = (
        when(signals[rule.signal] > rule.percent, index)
        for index, rule in enumerate(rules)
    )
    return coalesce(*failed_indices, lit(len(rules)))


def _propose_rules(metrics: DataFrame, penalty: float) -> tuple[Rule, ...]:
    """Greedily add the highest-gain rule on documents passing the earlier rules, using each signal at most once."""
    rules, unused_signals = (), quality_signals()
    while unused_signals:
        remaining = metrics.filter(_count_rules_passed(rules) == len(rules))
        values = remaining.select(
            "label", *(value.alias(name) for name, value in unused_signals.items())
        )
        histograms = {name: np.zeros((2, _PERCENTAGES)) for name in unused_signals}
        bin_counts = (
            values.unpivot("label", None, "signal", "percent")
            .groupBy("signal", "label", "percent")
            .count()
        )
        for signal, label, percent, count in bin_counts.collect():
            histograms[signal][label, percent] = count
        (gain, _, percent), signal = max(
            (_best_cutoff(*counts, penalty), name)
            for name, counts in histograms.items()
        )
        if gain <= 0:
            break
        rules += (Rule(signal, percent),)
        del unused_signals[signal]
    return rules


def _best_cutoff(
    bad_counts: np.ndarray, good_counts: np.ndarray, penalty: float
) -> tuple[float, int, int]:
    """Return the maximum gain, the number of thresholds tied for it, and the middle one (for the widest margin)."""
    bin_gains = bad_counts - penalty * good_counts
    gains = bin_gains.sum() - np.cumsum(bin_gains)
    best_thresholds = np.flatnonzero(gains == gains.max())
    return (
        float(gains.max()),
        len(best_thresholds),
        int(best_thresholds[len(best_thresholds) // 2]),
    )


def _compute_rejection_bounds(
    good_docs: DataFrame, rules: tuple[Rule, ...], limit: RiskLimit
) -> dict[str | None, RejectionBound]:
    strata = _large_strata(good_docs, limit)
    stratum_key = when(col("stratum").isin(strata), col("stratum"))
    histograms = defaultdict(lambda: [0] * (len(rules) + 1))
    for stratum, n_passed, count in (
        good_docs.groupBy(stratum_key, _count_rules_passed(rules).alias("n_passed"))
        .count()
        .collect()
    ):
        histograms[stratum][n_passed] = count

    alpha = (1 - limit.confidence) / max(len(histograms), 1)
    certificates = {}
    for stratum in [*strata, None]:
        n_good = sum(histograms[stratum])
        certificates[stratum] = RejectionBound(0, n_good, 0, 0.0)
        for n_rules in range(1, len(rules) + 1):
            n_rejected = sum(histograms[stratum][:n_rules])
            if (
                bound := upper_bound(n_rejected, n_good, alpha)
            ) > limit.false_rejection:
                break
            certificates[stratum] = RejectionBound(n_rules, n_good, n_rejected, bound)
    return certificates


def _large_strata(good_docs: DataFrame, limit: RiskLimit) -> list[str]:
    """Return the strata large enough to pass a test individually. Selecting on size alone avoids biasing the tests."""
    sizes = good_docs.filter(col("stratum").isNotNull()).groupBy("stratum").count()
    strata = []
    for stratum, n_good in (
        sizes.orderBy(desc("count"), "stratum").limit(limit.max_strata).collect()
    ):
        alpha = (1 - limit.confidence) / (len(strata) + 2)
        if n_good < ceil(log(alpha) / log1p(-limit.false_rejection)):
            break
        strata.append(stratum)
    return strata
