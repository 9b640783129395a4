"""Jointly label all blocks of a page with a minimum cut.

A block's terminal capacity is its classifier log odds, which is the cost of flipping its label. Consecutive blocks and
similar siblings are connected by edges that penalize differing labels. As a result, a short line inside the article is
kept, while a long line inside the footer is dropped.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from quotemill.llm.batches import Columns, map_texts
from quotemill.llm.documents import sanitize_text
from quotemill.llm.html.blocks import Page
from quotemill.llm.html.classifier import BlockClassifier
from quotemill.llm.html.features import extract_block_features
from quotemill.llm.html.min_cut import source_side

# Capacities are log odds scaled by 100. Adjacent blocks in the same or sibling elements get the full adjacency cost.
_UNIT = 100
ADJACENCY_COST = 120
SIBLING_COST = 50


def extract_main_text(
    pages: DataFrame, classifier: BlockClassifier = BlockClassifier()
) -> DataFrame:
    """Return `page_id`, `url`, `text` and `n_chars` for each row of `pages` (page_id, url, html), without a shuffle.

    `text` holds the content blocks in page order, one per line, with character references decoded and whitespace
    collapsed. It is empty if the html is null or the page has no content. Duplicate rows are preserved. Ties between
    the two labels resolve to boilerplate. Pages are never truncated, other columns are ignored, and empty input
    produces no rows.
    """

    def extract(documents: pa.Array) -> Columns:
        return {"text": [main_text(html, classifier) for html in documents.to_pylist()]}

    extracted = map_texts(
        pages.select("page_id", "url", sanitize_text("html")), extract, "text string"
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))


def main_text(html: str, classifier: BlockClassifier = BlockClassifier()) -> str:
    page = Page(html)
    terminal_capacities = [
        round(_UNIT * classifier.log_odds(*inputs))
        for inputs in extract_block_features(page)
    ]
    is_content = source_side(terminal_capacities, _smoothness_edges(page))
    return "\n".join(
        block.text for block, keep in zip(page.blocks, is_content, strict=True) if keep
    )


def _smoothness_edges(page: Page) -> Iterator[tuple[int, int, int]]:
    """Yield edges linking each block to the previous block and to its previous sibling with the same tag and label.

    The capacity between consecutive blocks decays with their tree distance.
    """
    last_index_by_key = {}
    for index, block in enumerate(page.blocks):
        if index:
            yield index - 1, index, ADJACENCY_COST >> max(block.distance - 2, 0)
        sibling_key = (block.element.parent, block.element.tag, block.element.marked)
        if sibling_key in last_index_by_key:
            yield last_index_by_key[sibling_key], index, SIBLING_COST
        last_index_by_key[sibling_key] = index
