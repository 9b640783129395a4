"""Classifier features for a block, derived from its surrounding markup, its text and its position."""

from collections.abc import Iterator

from quotemill.llm.html.blocks import Block, Page
from quotemill.llm.html.markup import (
    HEADING_TAGS,
    ITEM_TAGS,
    NEUTRAL,
    NOTICE,
    PAGE_TAGS,
    PROSE_TAGS,
)
from quotemill.llm.html.outline import Outline, build_outline

# Each feature's prior contribution to the log odds of content. Fitting starts from these weights.
PRIOR_WEIGHTS = {
    "always": -3.0,
    "over_20_chars": 0.5,
    "over_80_chars": 0.8,
    "over_250_chars": 0.8,
    "ends_sentence": 0.5,
    "half_links": -2.5,
    "all_links": -3.5,
    "prose_tag": 0.8,
    "heading_tag": 0.5,
    "item_tag": -0.3,
    "notice": -4.0,
    "title": 3.0,
    "in_article": 3.5,
    "unmarked_beside_article": -2.0,
}

_SENTENCE_ENDS = tuple('.!?:…"”。！？')


def extract_block_features(page: Page) -> Iterator[tuple[int, int]]:
    """Yield the markup label and feature bitmask of each block, with bits in the order of `PRIOR_WEIGHTS`."""
    outline = build_outline(page)
    for index, (block, markup_label) in enumerate(
        zip(page.blocks, outline.marks, strict=True)
    ):
        is_notice = _is_notice(block, index in outline.inside)
        features = (
            *_text_features(block),
            is_notice,
            *_position_features(index, outline),
        )
        yield markup_label, sum(present << bit for bit, present in enumerate(features))


def _text_features(block: Block) -> tuple[bool, ...]:
    text, tag = block.text, block.element.tag
    return (
        True,
        len(text) > 20,
        len(text) > 80,
        len(text) > 250,
        text.endswith(_SENTENCE_ENDS),
        block.link_share > 0.5,
        block.link_share > 0.8,
        tag in PROSE_TAGS,
        tag in HEADING_TAGS,
        tag in ITEM_TAGS,
    )


def _is_notice(block: Block, in_article: bool) -> bool:
    """Return whether the block is a short copyright, cookie or newsletter notice.

    Article paragraphs may quote a licence, so they count only if they are at the top level of the page.
    """
    is_quoted = (
        in_article
        and block.element.tag in PROSE_TAGS
        and block.element.parent.tag not in PAGE_TAGS
    )
    return (
        not is_quoted
        and len(block.text) <= 250
        and bool(NOTICE.search(block.text.lower()))
    )


def _position_features(index: int, outline: Outline) -> tuple[bool, ...]:
    is_title = index == outline.title
    in_article = index in outline.inside
    return (
        is_title,
        in_article,
        outline.anchored
        and outline.marks[index] == NEUTRAL
        and not (in_article or is_title),
    )
