"""A logistic regression model that classifies blocks as content or boilerplate, weakly supervised by page markup."""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.batches import Columns, map_batches, slice_batches
from quotemill.llm.documents import deterministic_uniform, sanitize_text
from quotemill.llm.html.blocks import Page
from quotemill.llm.html.features import PRIOR_WEIGHTS, extract_block_features
from quotemill.llm.html.markup import BOILERPLATE, CONTENT, NEUTRAL
from quotemill.llm.linear import bit_matrix, fit_logistic

# Log-odds offset for each markup label. The learned term is clipped so that it cannot override a <nav>.
MARKUP_LOG_ODDS = {CONTENT: 2.5, NEUTRAL: 0.0, BOILERPLATE: -14.0}
MAX_LEARNED_LOG_ODDS = 6.0
# Cap on the effective sample size, in blocks. Pages from one site share a template, so they are not independent.
_EFFECTIVE_BLOCKS = 50


@dataclass(frozen=True)
class BlockClassifier:
    """A linear classifier with one weight per feature. Defaults to the unfitted prior weights."""

    weights: tuple[float, ...] = tuple(PRIOR_WEIGHTS.values())

    def log_odds(self, markup_label: int, features: int) -> float:
        learned = sum(
            weight for bit, weight in enumerate(self.weights) if features >> bit & 1
        )
        return MARKUP_LOG_ODDS[markup_label] + max(
            -MAX_LEARNED_LOG_ODDS, min(learned, MAX_LEARNED_LOG_ODDS)
        )


def fit_block_classifier(pages: DataFrame, sample_pages: int = 5000) -> BlockClassifier:
    """Fit a classifier on a hash-based sample of about `sample_pages` rows of `pages` (page_id, html).

    Blocks inside content markup such as <article> are positive examples unless they are mostly links. Blocks inside
    boilerplate markup such as <nav> are negative examples. Spark aggregates the examples by features and label, so the
    collected table is bounded in size. If there are no examples, the prior weights are used.
    """
    sample = pages.filter(
        deterministic_uniform("page_id", "html") < sample_pages / max(pages.count(), 1)
    )
    examples = map_batches(
        sample.select(sanitize_text("html")),
        _count_examples,
        "features long, label long, n long",
    )
    example_counts = examples.groupBy("features", "label").agg(F.sum("n")).collect()
    features, labels, counts = (
        np.array(sorted(example_counts), np.int64).reshape(-1, 3).T
    )
    weights = counts * min(1.0, _EFFECTIVE_BLOCKS / max(counts.sum(), 1))
    prior = np.array(BlockClassifier().weights)
    return BlockClassifier(
        tuple(
            fit_logistic(
                bit_matrix(features, len(prior)), labels, weights, prior
            ).tolist()
        )
    )


def _count_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    counts = Counter()
    for page in (
        Page(html)
        for batch in slice_batches(batches)
        for html in batch["text"].to_pylist()
    ):
        for block, (markup_label, features) in zip(
            page.blocks, extract_block_features(page), strict=True
        ):
            if markup_label == BOILERPLATE or (
                markup_label == CONTENT and block.link_share <= 0.5
            ):
                counts[features, int(markup_label == CONTENT)] += 1
    yield {
        "features": [key[0] for key in counts],
        "label": [key[1] for key in counts],
        "n": list(counts.values()),
    }
