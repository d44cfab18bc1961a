"""Parse a web page into lines of text, dropping those that its markup identifies as boilerplate."""

from __future__ import annotations

import re
from collections import Counter
from enum import IntEnum
from typing import NamedTuple

from wordcast.llm.html_scan import scan_html

# HTML tags, grouped by their role in text extraction.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = set(
    "button canvas iframe noscript object script select style svg template textarea title".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | set(
    "blockquote caption dd dt figcaption li p pre td th".split()
)
_GROUPING_TAGS = set(
    "address article body br center details div dl fieldset figure hr main ol section summary table tr ul".split()
)
_BLOCK_TAGS = _BOILERPLATE_TAGS | _PROSE_TAGS | _GROUPING_TAGS
# Maps each start tag to the open elements it implicitly closes.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or role attribute that identify boilerplate or article content.
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies share sidebar social sponsor sponsored subscribe".split()
)
_ARTICLE_KEYWORDS = set("article content entry main post story".split())
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Article markers, most reliable first.
_ARTICLE_MARKERS = ("article", "main", "named")


class LineRole(IntEnum):
    """The role of a line, as inferred from the page's markup."""

    UNKNOWN = 0
    PROSE = 1  # a paragraph, heading or list item in a marked article
    OUTLYING = (
        2  # outside the inferred article container, on a page without article markers
    )


class Page(NamedTuple):
    lines: list[str]
    roles: list[LineRole]
    heading: str  # the title and headlines, concatenated


def parse_page(html: str) -> Page:
    """Return a page's text blocks in document order, with character references decoded and whitespace collapsed."""
    parser = _Parser()
    scan_html(html, parser)
    parser.end_block()
    _drop_boilerplate(parser.elements)
    blocks = [block for block in parser.blocks if not block.element.dropped]
    marker = next(
        (marker for marker in _ARTICLE_MARKERS if _contains_article(blocks, marker)),
        None,
    )
    lacks_headline = not any(
        block.is_headline and marker in block.element.marks for block in blocks
    )
    content_blocks = [
        block
        for block in blocks
        if (marker in block.element.marks if marker else not block.is_link)
        or (block.is_headline and lacks_headline)
    ]
    non_article_elements = (
        set() if marker else _find_non_article_elements(parser.elements, content_blocks)
    )

    def get_role(block: _Block) -> LineRole:
        if (
            marker in block.element.marks
            and block.element.tag in _PROSE_TAGS
            and not block.is_link
        ):
            return LineRole.PROSE
        return (
            LineRole.OUTLYING
            if block.element in non_article_elements
            else LineRole.UNKNOWN
        )

    heading = "".join(
        [*parser.title, *(block.text for block in content_blocks if block.is_headline)]
    )
    return Page(
        [block.text for block in content_blocks],
        list(map(get_role, content_blocks)),
        heading,
    )


class _Element:
    def __init__(self, tag: str, attributes: dict[str, str], parent: _Element | None):
        self.tag = tag
        self.parent = parent
        self.look = (tag, attributes.get("class"))
        self.block = self if tag in _BLOCK_TAGS or not parent else parent.block
        # On these elements, classes and ids describe page layout, heading text or code syntax, not the element's role.
        skip_attrs = tag in ("html", "body") or self.block.tag in (
            *_HEADING_TAGS,
            "pre",
        )
        attr_text = " ".join(
            attributes.get(name, "")
            for name in ("class", "id", "role", "itemprop")
            if not skip_attrs
        )
        words = {word.lower() for word in _NAME_WORD.findall(attr_text)}
        self.in_link = (tag == "a" and "href" in attributes) or bool(
            parent and parent.in_link
        )
        self.is_furniture = tag in _BOILERPLATE_TAGS or bool(
            words & _BOILERPLATE_KEYWORDS
        )
        self.is_header = tag == "header" or "header" in words
        self.unseen = (
            tag in _NON_CONTENT_TAGS
            or "hidden" in attributes
            or bool(parent and parent.unseen)
            or bool(_INVISIBLE_STYLE.search(attributes.get("style", "")))
        )
        self.in_furniture_span = tag not in _BLOCK_TAGS and (
            self.is_furniture or bool(parent and parent.in_furniture_span)
        )
        self.marks = {
            tag,
            attributes.get("role"),
            "named" if words & _ARTICLE_KEYWORDS else None,
        } & set(_ARTICLE_MARKERS)
        self.has_headline, self.has_main, self.has_article = (
            tag == "h1",
            "main" in self.marks,
            False,
        )
        self.size, self.dropped = 0, False


class _Block(NamedTuple):
    text: str
    element: _Element
    is_link: bool

    @property
    def is_headline(self) -> bool:
        return self.element.tag == "h1"


class _Parser:
    """A lenient, browser-like parser: an end tag closes all open descendants, and unmatched end tags are ignored."""

    def __init__(self) -> None:
        self.elements = [_Element("html", {}, None)]
        self.blocks = []
        self.title = []
        self._here = self.elements[0]
        self._open = Counter()
        self._texts, self._unlinked = [], False

    def start_tag(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in _BLOCK_TAGS and (not self._here.unseen or self._here.block.unseen):
            self.end_block()
            while tag not in _VOID_TAGS and self._here.block.tag in {
                "p",
                *_IMPLICITLY_CLOSED_BY.get(tag, ()),
            }:
                self.end_tag(self._here.block.tag)
        if tag not in _VOID_TAGS:
            self._here = _Element(tag, attributes, self._here)
            self._open[tag] += 1
            self.elements.append(self._here)

    def end_tag(self, tag: str) -> None:
        closed_tag = None
        while self._open[tag] and closed_tag != tag:
            closed_tag = self._here.tag
            if closed_tag in _BLOCK_TAGS and not self._here.unseen:
                self.end_block()
            self._open[closed_tag] -= 1
            self._here = self._here.parent

    def text(self, text: str) -> None:
        if self._here.tag == "title":
            self.title.append(text)
        elif not self._here.unseen and not self._here.in_furniture_span:
            self._texts.append(text)
            self._unlinked = self._unlinked or (
                not self._here.in_link and any(map(str.isalnum, text))
            )

    def end_block(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            self.blocks.append(_Block(text, self._here.block, not self._unlinked))
            self._here.block.size += len(text)
        self._texts, self._unlinked = [], False


def _drop_boilerplate(elements: list[_Element]) -> None:
    """Mark boilerplate elements, and articles other than the one with the headline, as dropped.

    The main article's header is kept, as are page wrappers whose tag or attributes only look like boilerplate.
    """
    for element in reversed(elements[1:]):
        element.parent.size += element.size
        element.parent.has_headline |= element.has_headline
        element.parent.has_main |= element.has_main
        element.has_article |= element.has_headline and "article" in element.marks
        element.parent.has_article |= element.has_article
    for element in elements[1:]:
        is_page_wrapper = (
            element.has_main
            or (element.has_article and element.tag not in _BOILERPLATE_TAGS)
            or (element.has_headline and 2 * element.size > elements[0].size)
        )
        is_article_header = (
            element.is_header
            and element.has_headline
            and bool(element.parent.marks - {"named"})
        )
        is_teaser = (
            elements[0].has_article
            and "article" in element.marks - element.parent.marks
        )
        is_boilerplate = element.is_furniture or is_teaser
        element.dropped = element.parent.dropped or (
            is_boilerplate and not is_page_wrapper and not is_article_header
        )
        element.marks |= element.parent.marks


def _find_non_article_elements(
    elements: list[_Element], blocks: list[_Block]
) -> set[_Element]:
    """Return the elements outside the inferred article container and its siblings with the same tag and class.

    The container is the smallest element that holds both a headline and the longest run of blocks.
    """
    text_length_by_parent: Counter[_Element | None] = Counter()
    for block in blocks:
        if not block.is_headline:
            text_length_by_parent[block.element.parent] += len(block.text)
    container = max(text_length_by_parent, key=text_length_by_parent.get, default=None)
    while container and not container.has_headline:
        container = container.parent
    if not container:
        return set()
    article_elements = set()
    for element in elements:
        if element.parent in article_elements or (
            element.parent is container.parent and element.look == container.look
        ):
            article_elements.add(element)
    return set(elements) - article_elements


def _contains_article(blocks: list[_Block], marker: str) -> bool:
    """Return whether blocks with `marker` hold most of the non-link text or, for a tag or role marker, a headline."""
    marked = [block for block in blocks if marker in block.element.marks]
    marked_size, total_size = (
        sum(len(block.text) for block in group if not block.is_link)
        for group in (marked, blocks)
    )
    return 2 * marked_size > total_size or (
        marker != "named" and any(block.is_headline for block in marked)
    )
