"""Estimate the location of a page's article from its markup, title and text density.

The estimate is not final. It only provides block features, which the classifier weights and the minimum cut smooths.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import takewhile

from quotemill.llm.html.blocks import Element, Page
from quotemill.llm.html.markup import (
    ADVERT_LABEL,
    ASIDE_HEADING,
    BOILERPLATE,
    CONTENT,
    FLOW_TAGS,
    HEADING_TAGS,
    MARGIN_TAGS,
    NEUTRAL,
    PAGE_TAGS,
    PROSE_TAGS,
)

# Score multipliers for text associated with a title or landmark, and for text that the markup labels as content.
_LANDMARK_WEIGHT, _CONTENT_WEIGHT = 4, 10
_MAX_BYLINE_CHARS, _MAX_TAGLINE_CHARS = 60, 200


@dataclass(frozen=True)
class Outline:
    """The markup label of each block, the indices of the blocks `inside` the article, and the index of its `title`.

    `anchored` is true if the estimate is bounded by an <article> or the title, rather than by text density alone.
    """

    marks: list[int]
    inside: set[int]
    title: int | None
    anchored: bool


def build_outline(page: Page) -> Outline:
    labels = _propagate_marks(page)
    for index in _find_asides_by_text(page):
        labels[index] = BOILERPLATE
    headings = [
        i
        for i, block in enumerate(page.blocks)
        if block.element.tag == "h1" and labels[i] != BOILERPLATE
    ]
    densest = _densest_element(page, labels, headings)
    title = min(headings, key=lambda index: abs(index - densest.first), default=None)
    heading = None if title is None else page.blocks[title].element

    if article := _enclosing_article(page, labels, heading) or _enclosing_article(
        page, labels, densest
    ):
        inside = _without_nested_articles(page, article)
        is_detached = (
            heading
            and labels[title] != CONTENT
            and title not in inside
            and heading.parent is not article.parent
        )
        if is_detached and page.blocks[article.first].element.tag in HEADING_TAGS:
            title = None
    else:
        # If several similar elements each have an <h1>, those are section headings rather than the article title.
        h1_counts = Counter(
            page.blocks[index].element.parent.kind for index in headings
        )
        is_title = heading is not None and h1_counts[heading.parent.kind] == 1
        inside = {
            i
            for section in _find_content_sections(
                page, densest, heading if is_title else None
            )
            for i in section.span
        }
    inside.update(_find_continuation_blocks(page, labels, article or densest))

    # Containers such as <main> often include sidebars and comments, so content labels apply only to the article span.
    article_span = range(min(inside, default=0), max(inside, default=-1) + 1)
    labels = [
        label if index in article_span or index == title else min(label, NEUTRAL)
        for index, label in enumerate(labels)
    ]
    return Outline(
        labels, inside, title, anchored=article is not None or title in inside
    )


def _propagate_marks(page: Page) -> list[int]:
    """Propagate markup labels down the tree and return one per block.

    Boilerplate applies to all descendants, except when set on a wrapper. The title in an article header stays content.
    """
    wrappers = _find_wrappers(page)
    labels = {None: NEUTRAL}
    headers = set()
    for element in page.elements:
        parent_label = labels[element.parent]
        own_label = (
            max(element.marked, NEUTRAL) if element in wrappers else element.marked
        )
        labels[element] = (
            parent_label
            if parent_label == BOILERPLATE or own_label == NEUTRAL
            else own_label
        )
        in_content = parent_label == CONTENT or (
            element.parent in wrappers and element.parent.tag == "article"
        )
        if element.parent in headers or (
            in_content and own_label == BOILERPLATE and element.tag in ("header", "div")
        ):
            headers.add(element)
    block_elements = (block.element for block in page.blocks)
    return [
        CONTENT if element.tag == "h1" and element in headers else labels[element]
        for element in block_elements
    ]


def _find_wrappers(page: Page) -> set[Element]:
    """Return the article's enclosing elements, which may be mislabelled as boilerplate (e.g. a page-wide <form>).

    Each boilerplate element starts a region, and the rest of the page forms another. The article is assumed to be in
    the region with the most text, weighted by the landmark types it contains: <h1>, <main> and the only <article>.
    """
    root = page.elements[0]
    has_single_article = sum(element.tag == "article" for element in page.elements) == 1
    regions = {None: root}
    landmarks = defaultdict(set)
    text_lengths = Counter()
    for element in page.elements:
        region = regions[element] = (
            element if element.marked == BOILERPLATE else regions[element.parent]
        )
        if element.tag == "h1":
            landmarks[regions[region.parent] if region.tag == "header" else region].add(
                "h1"
            )
        elif element.tag == "main" or (element.tag == "article" and has_single_article):
            landmarks[region].add(element.tag)
    for block in page.blocks:
        text_lengths[regions[block.element]] += block.prose

    def score_region(region: Element) -> float:
        is_peripheral = region.tag in MARGIN_TAGS and len(landmarks[region]) < 2
        is_logo = (
            landmarks[region] == {"h1"}
            and region.tag != "article"
            and text_lengths[region] <= _MAX_TAGLINE_CHARS
        )
        if region is not root and (is_peripheral or is_logo):
            return 0
        return text_lengths[region] * _LANDMARK_WEIGHT ** (
            len(landmarks[region]) + (region is root)
        )

    return set(max([root, *landmarks], key=score_region).lineage())


def _find_asides_by_text(page: Page) -> Iterator[int]:
    """Yield the block indices of ad labels and of sections under boilerplate headings such as "3 comments"."""
    heading_tag, aside_end = "", 0
    for index, block in enumerate(page.blocks):
        tag = block.element.tag
        if tag in HEADING_TAGS and (index >= aside_end or tag <= heading_tag):
            starts_aside = tag != "h1" and ASIDE_HEADING.fullmatch(block.text)
            heading_tag = tag
            aside_end = block.element.parent.end if starts_aside else 0
        if index < aside_end or (tag == "div" and ADVERT_LABEL.fullmatch(block.text)):
            yield index


def _densest_element(page: Page, labels: list[int], headings: list[int]) -> Element:
    """Return the element with the most non-link text in itself or its children. Grandchildren get half weight.

    Text labelled as content is boosted, as are elements that start at an <h1> or right after its byline, so that a
    short article outranks a long unlabelled comment thread. A list or quotation resolves to its parent.
    """
    scores = Counter({page.elements[0]: 0.0})
    for block, label in zip(page.blocks, labels, strict=True):
        if label != BOILERPLATE:
            element, block_score = block.element, block.prose * (
                _CONTENT_WEIGHT if label == CONTENT else 1
            )
            if (
                element.parent
                and (element.tag in PROSE_TAGS or len(element.span) == 1)
                and element.tag != "article"
            ):
                element = element.parent
            scores[element] += block_score
            scores[element.parent or element] += block_score / 2
    start_indices = set()
    for index in headings:
        bylines = takewhile(
            lambda block: len(block.text) < _MAX_BYLINE_CHARS,
            page.blocks[index + 1 : index + 3],
        )
        start_indices.update(range(index, index + 2 + len(list(bylines))))
    boosted = {
        element: _LANDMARK_WEIGHT * score
        for element, score in scores.items()
        if element.first in start_indices
    }
    densest = max(
        scores,
        key=lambda element: (boosted.get(element, scores[element]), element.depth),
    )
    return (
        densest.parent
        if densest.tag in FLOW_TAGS and densest.parent.tag not in PAGE_TAGS
        else densest
    )


def _enclosing_article(
    page: Page, labels: list[int], inner: Element | None
) -> Element | None:
    """Return the nearest <article> enclosing `inner`, if it has text other than headings and boilerplate."""
    article = inner and next(
        (element for element in inner.lineage() if element.tag == "article"), None
    )
    if article is None:
        return None
    tags = {
        page.blocks[index].element.tag
        for index in article.span
        if labels[index] != BOILERPLATE
    }
    return article if tags - HEADING_TAGS else None


def _without_nested_articles(page: Page, article: Element) -> set[int]:
    """Return the block indices of `article`, excluding nested articles, which are assumed to be comments or teasers.

    Nested articles are kept if `article` has no paragraph of its own.
    """
    indices = set(article.span)
    nested_end = article.first
    for element in page.elements:
        if (
            element.tag == "article"
            and element.depth > article.depth
            and nested_end <= element.first < article.end
        ):
            indices.difference_update(element.span)
            nested_end = element.end
    return (
        indices
        if any(page.blocks[index].element.tag in PROSE_TAGS for index in indices)
        else set(article.span)
    )


def _find_content_sections(
    page: Page, densest: Element, heading: Element | None
) -> list[Element]:
    """Expand `densest`, which may be one of many sections, to structurally similar sections and sibling body text.

    The search covers the ancestor that has the title as a child, falling back to an ancestor labelled as content, then
    to the parent. Without such evidence for the container, classless <div>s are too common to count as similar.
    """
    ancestors = list(densest.lineage())
    header = heading and (
        heading.parent if heading.parent.tag in ("header", "hgroup") else heading
    )
    candidates = [
        element for element in ancestors if header and element is header.parent
    ]
    candidates += [element for element in ancestors if element.marked == CONTENT]
    container = candidates[0] if candidates else densest.parent or densest
    if container is densest:
        return [densest]

    path = ancestors[: ancestors.index(container)]
    trusted = (bool(candidates) and container.tag not in PAGE_TAGS) or path[
        -1
    ].tag in FLOW_TAGS | {"section"}
    matches = (
        _paragraphs_with_matching_path(page, densest)
        if trusted or any(element.classes for element in path)
        else set()
    )

    def is_content_section(child: Element) -> bool:
        return (
            child in (header, path[-1])
            or (trusted and child.tag in FLOW_TAGS)
            or not matches.isdisjoint(child.span)
        )

    children = [
        element
        for element in page.elements
        if element.parent is container and is_content_section(element)
    ]
    return (
        children
        if trusted
        else [densest if child is path[-1] else child for child in children]
    )


def _find_continuation_blocks(
    page: Page, labels: list[int], section: Element
) -> Iterator[int]:
    """Yield the block indices of same-kind siblings of `section` that have a content paragraph, excluding teasers."""
    if not (section.classes or section.tag in ("article", "section")):
        return
    for sibling in page.elements:
        if (
            sibling is not section
            and sibling.parent is section.parent
            and sibling.kind == section.kind
        ):
            blocks = [
                page.blocks[index] for index in sibling.span if labels[index] == CONTENT
            ]
            has_paragraph = any(
                block.element.tag in PROSE_TAGS and block.element.parent is sibling
                for block in blocks
            )
            if (
                has_paragraph
                and max(blocks[0].link_share, blocks[-1].link_share) <= 0.5
            ):
                yield from sibling.span


def _paragraphs_with_matching_path(page: Page, densest: Element) -> set[int]:
    """Return the indices of paragraphs with low link density and the same tag/class path as those in `densest`."""
    path_ids, element_path_ids = {}, {None: None}
    for element in page.elements:
        element_path_ids[element] = path_ids.setdefault(
            (element_path_ids[element.parent], element.kind), len(path_ids)
        )
    block_paths = {
        index: (element_path_ids[block.element.parent], block.element.tag)
        for index, block in enumerate(page.blocks)
        if block.link_share <= 0.5 and block.element.tag not in HEADING_TAGS
    }
    target_paths = {
        (element_path_ids[densest], "p"),
        *map(block_paths.get, densest.span),
    }
    return {index for index, path in block_paths.items() if path in target_paths}
