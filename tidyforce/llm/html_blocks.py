"""Parse HTML into text blocks, each linked to its node in the element tree."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Elements that delimit text blocks.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu "
    "nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements whose content is not rendered as prose.
SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noframes noscript object script select style svg template "
    "textarea title video".split()
)
# Heading ids are anchors generated from the heading text, so they carry no layout information.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that have no end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Elements with optional end tags, mapped to the start tags that implicitly close them.
IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Layout markers: tag names, ARIA roles and class or id tokens that identify page sections.
ARTICLE_MARKERS = frozenset("article entry main post story".split())
BOILERPLATE_MARKERS = frozenset(
    "ad ads advert advertisement advertising alert aside banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog disclaimer "
    "discussion foot footer form gdpr login masthead menu modal nav navbar navigation newsletter "
    "notice pager pagination popup promo recommended related replies reply search share sharing "
    "side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
HEADER_MARKERS = frozenset({"header"})

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Class names that describe an element's state or an article's topic rather than a layout role.
_STATE_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|no|with|without)[-_]\S*")
_TOPIC_CLASS_PATTERN = re.compile(r"(?<!\S)(?:category|tag|topic)[-_]\S*")
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#[0-9]{99,};?")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, repr=False)
class Element:
    """A block element. ``characters``, ``has_title`` and ``has_main`` include its descendants."""

    tag: str
    parent: Element | None = None
    depth: int = 0
    in_article: bool = False
    in_furniture: bool = False
    characters: int = 0
    has_title: bool = False
    has_main: bool = False


@dataclass
class Block:
    """Text between two block boundaries, with whitespace collapsed."""

    text: str
    link_share: float
    element: Element

    @property
    def is_marked_content(self) -> bool:
        """Whether layout markers place the block inside an article and outside any boilerplate."""
        return self.element.in_article and not self.element.in_furniture


def parse_blocks(html: str) -> list[Block]:
    """Return a page's non-empty blocks in order, tolerating unclosed and unmatched tags."""
    parser = _BlockParser()
    parser.feed(_OVERSIZED_CHARREF_PATTERN.sub("\ufffd", html))
    parser.close()
    parser.end_block()
    root, *elements = parser.elements
    for element in reversed(elements):
        element.parent.characters += element.characters
        element.parent.has_title |= element.has_title
        element.parent.has_main |= element.has_main
    for element in elements:
        # A form or "with-sidebar" container that holds the title and most of the text is a layout
        # wrapper, not boilerplate.
        has_most_text = 2 * element.characters > root.characters
        is_wrapper = element.has_main or (element.has_title and has_most_text)
        if is_wrapper and element.tag in ("form", "div", "section", "article", "main"):
            element.in_furniture = False
        element.in_furniture |= element.parent.in_furniture
    return parser.blocks


def tree_distance(left: Element, right: Element) -> int:
    """Return the number of edges on the path between two elements of the same page."""
    distance = 0
    while left is not right:
        left, right = (
            (left.parent, right) if left.depth >= right.depth else (left, right.parent)
        )
        distance += 1
    return distance


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.current = Element("")
        self.elements = [self.current]
        self.blocks: list[Block] = []
        self.open_tags: Counter[str] = Counter()
        self.pieces: list[str] = []
        self.in_link, self.link_characters = False, 0
        # Root tag of the subtree being skipped, and its open tag counts (including the root).
        self.unread_tag = ""
        self.unread_tags: Counter[str] = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.unread_tags:
            self.unread_tags[tag] += 1
        elif tag in BLOCK_TAGS:
            self.end_block()
            while tag in IMPLICITLY_CLOSED_BY.get(self.current.tag, ()):
                self._leave()
            if tag not in VOID_TAGS:
                self._enter(tag, dict(attrs))
        elif tag == "br":
            self.pieces.append(" ")
        elif tag in SKIPPED_TAGS or (
            attrs and tag not in VOID_TAGS and _is_hidden(dict(attrs))
        ):
            self.unread_tag, self.unread_tags = tag, Counter([tag])
        elif tag == "a":
            self.in_link = any(name == "href" for name, _ in attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.unread_tags.get(tag):
            self.unread_tags[tag] -= 1
            if not self.unread_tags[self.unread_tag]:
                self.unread_tags.clear()
        elif tag == "a":
            self.in_link = False
        elif self.open_tags[tag]:
            self.end_block()
            self.in_link = False
            self.unread_tags.clear()
            while self._leave() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self.unread_tags:
            self.pieces.append(data)
            if self.in_link:
                self.link_characters += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do, where the base class would raise."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if self.pieces and (text := " ".join("".join(self.pieces).split())):
            self.blocks.append(
                Block(text, min(self.link_characters / len(text), 1), self.current)
            )
            self.current.characters += len(text)
        self.pieces, self.link_characters = [], 0

    def _enter(self, tag: str, attrs: dict[str, str | None]) -> None:
        markers = _extract_layout_markers(tag, attrs)
        parent = self.current
        # A header inside an article contains its title; any other header is page boilerplate.
        is_boilerplate = bool(markers & BOILERPLATE_MARKERS) or (
            bool(attrs) and _is_hidden(attrs)
        )
        is_boilerplate |= bool(markers & HEADER_MARKERS) and not parent.in_article
        in_article = parent.in_article or bool(markers & ARTICLE_MARKERS)
        self.current = Element(
            tag, parent, parent.depth + 1, in_article, is_boilerplate
        )
        self.current.has_title = tag == "h1"
        self.current.has_main = "main" in (tag, attrs.get("role"))
        self.elements.append(self.current)
        self.open_tags[tag] += 1

    def _leave(self) -> str:
        tag, self.current = self.current.tag, self.current.parent
        self.open_tags[tag] -= 1
        return tag


def _extract_layout_markers(tag: str, attrs: dict[str, str | None]) -> set[str]:
    """Return the tag name and the attribute tokens that describe the element's layout role."""
    if not attrs or tag in ("html", "body"):
        return {tag}

    def to_markers(text: str) -> set[str]:
        return {tag, *map(str.lower, _NAME_WORD_PATTERN.findall(text))}

    attr_names = ("class", "role", "itemprop") + (
        () if tag in HEADING_TAGS else ("id",)
    )
    text = _STATE_CLASS_PATTERN.sub(
        "", " ".join(attrs.get(name) or "" for name in attr_names)
    )
    markers = to_markers(text)
    return (
        to_markers(_TOPIC_CLASS_PATTERN.sub("", text))
        if markers & ARTICLE_MARKERS
        else markers
    )


def _is_hidden(attrs: dict[str, str | None]) -> bool:
    return "hidden" in attrs or bool(
        _HIDDEN_STYLE_PATTERN.search(attrs.get("style") or "")
    )
