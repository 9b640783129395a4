"""Parse a page into text blocks, each with its position in the element tree. Malformed HTML is tolerated."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

from quotemill.llm.html.markup import (
    BLOCK_TAGS,
    BOILERPLATE,
    HEADING_TAGS,
    INLINE_TAGS,
    INVISIBLE_TAGS,
    ITEM_TAGS,
    NEUTRAL,
    TOKEN,
    VOID_TAGS,
    decode_references,
    parse_opening_tag,
)

_TEXT_TAGS = HEADING_TAGS | ITEM_TAGS | {"p", "pre"}
_LINK_WITHIN_PAGE = re.compile(r"""href\s*=\s*["']?#""", re.IGNORECASE)


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element containing the blocks from index `first` to `end` (exclusive)."""

    tag: str
    parent: Self | None
    marked: int
    depth: int
    first: int
    end: int = 0
    classes: str = ""

    @property
    def span(self) -> range:
        return range(self.first, self.end)

    @property
    def kind(self) -> tuple[str, str]:
        """The (tag, classes) key used to match structurally similar elements. Classes are ignored for <section>."""
        return self.tag, "" if self.tag == "section" else self.classes

    def lineage(self) -> Iterator[Self]:
        """Yield this element, then its ancestors up to the root."""
        element = self
        while element:
            yield element
            element = element.parent


@dataclass(slots=True)
class Block:
    """A run of text between block-level tags. `distance` is the tree distance from the previous block."""

    text: str
    link_share: float
    element: Element
    distance: int

    @property
    def prose(self) -> float:
        """The number of characters outside links."""
        return len(self.text) * (1 - self.link_share)


class Page:
    """A parsed page, with its `blocks` in reading order and its `elements` in pre-order (parents first)."""

    def __init__(self, html: str):
        self.elements = [Element("", None, NEUTRAL, 0, 0)]
        self.blocks: list[Block] = []
        # Stack of open tags, as (tag, innermost block-level element, whether text is hidden).
        self._open = [("", self.elements[0], False)]
        self._open_counts = Counter()
        self._texts, self._link_texts = [], []
        self._shallowest = 0

        position = 0
        for token in TOKEN.finditer(html):
            self._add_text(html[position : token.start()])
            position = token.end()
            if token["closing"]:
                self._end_tag(token["tag"].lower())
            elif token["tag"]:
                self._start_tag(token["tag"].lower(), token["attributes"])
        self._add_text(html[position:])
        while self._open:
            self._pop()

    def _add_text(self, text: str) -> None:
        if text and not self._open[-1][2]:
            self._texts.append(decode_references(text))
            if self._open_counts["a"]:
                self._link_texts.append(self._texts[-1])

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in VOID_TAGS or (attributes.endswith("/") and tag in INVISIBLE_TAGS):
            if tag in ("br", "hr") and not self._open[-1][2]:
                self._finish_block()
            return
        label, hidden, classes = parse_opening_tag(tag, attributes)
        if tag == "a":
            self._end_tag("a")
            is_permalink = self._open[-1][
                1
            ].tag in HEADING_TAGS and _LINK_WITHIN_PAGE.search(attributes)
            if not hidden and (is_permalink or "href" not in attributes.lower()):
                return

        # Inline boilerplate and unknown tags are treated as inline within text elements, and as blocks elsewhere.
        can_be_block = label == BOILERPLATE or not (
            tag in INLINE_TAGS or tag in INVISIBLE_TAGS
        )
        is_block = tag in BLOCK_TAGS or (
            can_be_block and self._open[-1][1].tag not in _TEXT_TAGS
        )
        while (
            is_block
            and not self._open[-1][2]
            and _is_implicitly_closed(self._open[-1][1].tag, tag)
        ):
            self._end_tag(self._open[-1][1].tag)
        _, element, inside_hidden = self._open[-1]
        if is_block and not inside_hidden:
            self._finish_block()
            element = Element(
                tag,
                element,
                label,
                element.depth + 1,
                len(self.blocks),
                classes=classes,
            )
            self.elements.append(element)
        self._open.append((tag, element, hidden or inside_hidden))
        self._open_counts[tag] += 1

    def _end_tag(self, tag: str) -> None:
        if self._open_counts[tag]:
            while self._pop() != tag:
                pass
        elif tag in ("p", "br"):
            self._finish_block()

    def _pop(self) -> str:
        tag, element, _ = self._open[-1]
        if len(self._open) == 1 or element is not self._open[-2][1]:
            self._finish_block()
            element.end = len(self.blocks)
            self._shallowest = min(self._shallowest, element.depth - 1)
        self._open.pop()
        self._open_counts[tag] -= 1
        return tag

    def _finish_block(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            element = self._open[-1][1]
            link_text = " ".join("".join(self._link_texts).split())
            previous_depth = self.blocks[-1].element.depth if self.blocks else 0
            distance = previous_depth + element.depth - 2 * self._shallowest
            self.blocks.append(
                Block(text, len(link_text) / len(text), element, distance)
            )
            self._shallowest = element.depth
        self._texts, self._link_texts = [], []


def _is_implicitly_closed(current_tag: str, opening_tag: str) -> bool:
    """Return whether the block-level `opening_tag` implicitly closes `current_tag`, whose end tag may be optional."""
    if current_tag in ITEM_TAGS:
        return opening_tag in ITEM_TAGS or opening_tag == "tr"
    return current_tag == "p" or current_tag == opening_tag == "tr"
