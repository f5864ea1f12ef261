"""Parse possibly malformed HTML into text blocks annotated with markup metadata."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate

# HTML tags grouped by how they affect text extraction.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | frozenset(
    "blockquote caption dd dl dt hgroup li ol p pre section table tbody td tfoot th thead tr ul".split()
)
_BLOCK_TAGS = _PROSE_TAGS | frozenset(
    "address article aside body center details dialog div fieldset figcaption figure footer form header hr html "
    "main menu nav summary".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, ARIA roles, and class or ID keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "copyright foot footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo related "
    "replies reply share sidebar social sponsor sponsored subscribe topbar".split()
)
# Modifier classes such as "has-sidebar" or "tag-social" describe the content, not the element's role.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_LETTERS_PATTERN = re.compile(r"[a-z]+")
# Python cannot parse integers with thousands of digits. Eight significant digits already exceed the Unicode range.
_LONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False, repr=False)
class Element:
    """An HTML element and its inherited state. ``slot`` hashes its tag and class path, stable across a site's pages."""

    tag: str = ""
    parent: Element | None = None
    slot: int = 0
    # Index of the first block of the enclosing article.
    article: int | None = None
    in_main: bool = False
    in_link: bool = False
    unseen: bool = False
    # Nearest ancestors (including this element) marked as a header and as boilerplate, respectively.
    header: Element | None = None
    furniture: Element | None = None
    # Whether all block elements between the article and this element are prose tags without classes.
    plain: bool = False
    # Nearest block-level ancestor, or None if this element is itself block-level.
    outer_block: Element | None = None
    # Half-open range [first, stop) of block indices in this element.
    first: int = 0
    stop: float = math.inf

    @property
    def block(self) -> Element:
        return self.outer_block or self


@dataclass(slots=True, eq=False)
class Block:
    """Text between two block boundaries, with whitespace collapsed."""

    number: int
    text: str
    element: Element
    mostly_links: bool
    is_furniture: bool = False


def parse_blocks(html: str) -> list[Block]:
    """Return the visible text blocks in document order, with character references decoded."""
    parser = _BlockParser()
    parser.feed(_LONG_CHARREF_PATTERN.sub(r"&#\1", html))
    parser.close()
    _mark_boilerplate(parser.blocks)
    return parser.blocks


def _mark_boilerplate(blocks: list[Block]) -> None:
    """Flag boilerplate blocks based on markup. Headings in a header within an article or main element are kept."""
    text_offsets = [0, *accumulate(len(block.text) for block in blocks)]
    h1_counts = [0, *accumulate(block.element.tag == "h1" for block in blocks)]

    def is_boilerplate(container: Element | None) -> bool:
        """Check a flagged element, exempting page wrappers (e.g. a form) that contain an h1 and most of the text."""
        if container is None or container.tag not in ("div", "form", "article"):
            return container is not None
        start = container.first
        stop = min(container.stop, len(blocks))
        return (
            h1_counts[start] == h1_counts[stop]
            or 2 * (text_offsets[stop] - text_offsets[start]) <= text_offsets[-1]
        )

    for block in blocks:
        element = block.element
        is_heading = element.tag in _HEADING_TAGS and (
            element.article is not None or element.in_main
        )
        block.is_furniture = (
            is_boilerplate(element.furniture)
            or is_boilerplate(element.header)
            and not is_heading
        )


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._current = Element()
        self._open: Counter[str] = Counter()
        self._text: list[str] = []
        self._linked = 0

    def handle_starttag(
        self, tag: str, attributes: list[tuple[str, str | None]]
    ) -> None:
        # Fallback content, such as <noscript>, does not close the enclosing paragraph.
        if (
            tag in _BLOCK_TAGS or tag == "br"
        ) and self._current.unseen == self._current.block.unseen:
            self._end_block()
            while tag != "br" and (
                (open_tag := self._current.block.tag) == "p"
                or open_tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self.handle_endtag(open_tag)
        if tag not in _VOID_TAGS:
            self._current = _create_child_element(
                self._current, tag, dict(attributes), len(self.blocks)
            )
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        remaining = self._open[tag] - 1
        while 0 <= remaining < self._open[tag]:
            element = self._current
            if element.tag in _BLOCK_TAGS and not element.unseen:
                self._end_block()
            element.stop = len(self.blocks)
            self._open[element.tag] -= 1
            self._current = element.parent

    def handle_data(self, data: str) -> None:
        element = self._current
        if not element.unseen and element.furniture is element.block.furniture:
            self._text.append(data)
            self._linked += len(data.strip()) * element.in_link

    def parse_marked_section(self, position: int, report: int = 1) -> int:
        """Parse ``<![...`` as a comment, as browsers do. Older versions of ``HTMLParser`` raise instead."""
        return self.parse_bogus_comment(position, report)

    def updatepos(self, start: int, stop: int) -> int:
        """Skip the base class's line and column tracking, which is unused."""
        return stop

    def close(self) -> None:
        super().close()
        self._end_block()

    def _end_block(self) -> None:
        if self._text:
            if text := " ".join("".join(self._text).split()):
                self.blocks.append(
                    Block(
                        len(self.blocks),
                        text,
                        self._current.block,
                        2 * self._linked > len(text),
                    )
                )
            self._text, self._linked = [], 0


def _create_child_element(
    parent: Element, tag: str, attributes: dict[str, str | None], first: int
) -> Element:
    classes = []
    keywords = frozenset()
    role = None
    is_hidden = False
    if attributes and tag not in ("html", "body"):
        classes = _LETTERS_PATTERN.findall(
            _MODIFIER_CLASS_PATTERN.sub("", (attributes.get("class") or "").lower())
        )
        # Ignore heading IDs, which are anchors generated from the heading text.
        element_id = "" if tag in _HEADING_TAGS else attributes.get("id") or ""
        keywords = frozenset(classes + _LETTERS_PATTERN.findall(element_id.lower()))
        role = attributes.get("role")
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
    is_main = tag == "main" or role == "main"
    is_block = tag in _BLOCK_TAGS
    opens_article = tag == "article" and parent.article is None
    element = Element(
        tag=tag,
        parent=parent,
        slot=(
            zlib.crc32(" ".join([tag, *classes]).encode(), parent.slot)
            if is_block
            else parent.slot
        ),
        article=first if opens_article else parent.article,
        in_main=parent.in_main or is_main,
        in_link=tag == "a" or parent.in_link and not is_block,
        unseen=parent.unseen or is_hidden or tag in _IGNORED_TAGS,
        header=None if is_main or opens_article else parent.header,
        furniture=None if is_main else parent.furniture,
        plain=opens_article
        or parent.plain
        and (not is_block or tag in _PROSE_TAGS and not classes),
        outer_block=None if is_block else parent.block,
        first=first,
    )
    if tag == "header" or "header" in keywords:
        element.header = element
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or not keywords.isdisjoint(_BOILERPLATE_KEYWORDS)
    )
    # Treat a nested article as a user comment.
    if is_boilerplate and not is_main or tag == "article" and not opens_article:
        element.furniture = element
    return element
