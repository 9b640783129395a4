"""HTML tokenization and heuristics for labelling elements as content or boilerplate by their tags and attributes."""

import re
from html import unescape
from typing import NamedTuple

CONTENT, NEUTRAL, BOILERPLATE = 1, 0, -1

# Tags grouped by HTML layout behaviour.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label link mark meta nobr picture "
    "q rp rt ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object select svg template video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = frozenset("blockquote p pre".split())
ITEM_TAGS = frozenset("dd dt li td th".split())
FLOW_TAGS = HEADING_TAGS | PROSE_TAGS | frozenset("dl figure ol table ul".split())
PAGE_TAGS = frozenset(("", "html", "body"))
MARGIN_TAGS = frozenset("aside dialog footer header menu nav".split())
BLOCK_TAGS = (FLOW_TAGS | ITEM_TAGS | MARGIN_TAGS).union(
    "address article body caption center details div fieldset figcaption form hgroup html legend main section summary "
    "tbody tfoot thead tr".split()
)

# Tags, ARIA roles and class/id keywords that conventionally indicate main content or boilerplate.
_CONTENT_TAGS = frozenset("article main".split())
_BOILERPLATE_TAGS = MARGIN_TAGS | {"form"}
_CONTENT_WORDS = frozenset("article content entry main post story".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion footer gdpr "
    "header login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "recommended related replies reply respond search share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar topbar widget".split()
)
# Names such as "sitefooter" or "commentlist" combine a keyword with a location prefix or a container suffix.
_COMPOUND_NAME = re.compile(
    r"(?:bottom|global|left|main|page|reader|right|site|sub|top|user)?"
    rf"({'|'.join(sorted(_CONTENT_WORDS | _BOILERPLATE_WORDS))})"
    r"(?:area|bar|block|body|box|container|form|links|list|section|slot|unit|wrap|wrapper)?"
)
# Class names such as "has-sidebar" or "tag-cookies" describe the layout or the topic, not the element.
_DESCRIPTIVE_NAME = re.compile(r"(?<!\S)(?:has|no|with|without|tag|category)[-_]\S*")

# Common English boilerplate phrases: comment and related-content headings, ad labels, and notices.
ASIDE_HEADING = re.compile(
    r"(?:(?:\d+ |reader |user )?comments|\d+ (?:comment|responses?|reply|replies)|leave a (?:comment|reply)"
    r"|(?:related|recommended|more|popular) (?:articles|posts|stories)|you (?:may|might) also like)(?: ?\(\d+\))?:?",
    re.IGNORECASE,
)
ADVERT_LABEL = re.compile(
    r"advert(?:isement)?|sponsored(?: content| links?)?", re.IGNORECASE
)
NOTICE = re.compile(
    r"^©|© ?\d{4}|copyright ©|all rights reserved|we use cookies|site uses cookies|to our newsletter"
)

# Matches a comment, raw text element, tag or declaration. Unclosed tokens run to the end, keeping the scan linear.
TOKEN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<(?P<raw>script|style|title|textarea)(?=[\s/>]).*?(?:</(?P=raw)(?=[\s/>])[^>]*>?|\Z)"
    r"""|<(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?"""
    r"|<[!?/][^>]*>?",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_GENERATED_NAME = re.compile(r"(?<![A-Za-z0-9])[A-Za-z]*+[0-9]++[A-Za-z][A-Za-z0-9]*")
_NOT_DISPLAYED = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


class OpeningTag(NamedTuple):
    """A parsed opening tag: its markup label, whether the element is hidden, and its class attribute."""

    marked: int
    hidden: bool
    classes: str = ""


def parse_opening_tag(tag: str, attribute_text: str) -> OpeningTag:
    label = (
        BOILERPLATE
        if tag in _BOILERPLATE_TAGS
        else CONTENT if tag in _CONTENT_TAGS else NEUTRAL
    )
    if not attribute_text or tag in ("html", "body"):
        return OpeningTag(label, tag in INVISIBLE_TAGS)

    attributes = {
        name.lower(): "".join(values)
        for name, *values in _ATTRIBUTE.findall(attribute_text)
    }
    names = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    parts = _NAME_WORD.findall(
        _GENERATED_NAME.sub("", _DESCRIPTIVE_NAME.sub("", names))
    )
    keywords = {
        match[1] for part in parts if (match := _COMPOUND_NAME.fullmatch(part.lower()))
    }
    if keywords & _BOILERPLATE_WORDS and tag not in HEADING_TAGS:
        label = BOILERPLATE
    elif keywords & _CONTENT_WORDS and label == NEUTRAL:
        label = CONTENT
    hidden = "hidden" in attributes or bool(
        _NOT_DISPLAYED.search(attributes.get("style", ""))
    )
    hidden = hidden or attributes.get("aria-hidden") == "true" or tag in INVISIBLE_TAGS
    return OpeningTag(label, hidden, attributes.get("class", ""))


def decode_references(text: str) -> str:
    return unescape(_OVERLONG_REFERENCE.sub("�", text)) if "&" in text else text
