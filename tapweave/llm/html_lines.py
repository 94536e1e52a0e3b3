"""Extract the visible text of an HTML page as lines, each linked to its containing element."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

from xxhash import xxh3_64_intdigest

# HTML tags grouped by how they affect text extraction.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q "
    "rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
HIDDEN_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
# Maps a start tag to the open elements it implicitly closes, where HTML makes the end tag optional.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Lists, tables and quotes, whose text is attributed to the enclosing element.
GROUPING_TAGS = frozenset(
    "blockquote dd dl figure li ol table tbody tfoot thead tr ul".split()
)
# Tags, and keywords in class, id and role attributes, that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
ADVERT_WORDS = frozenset(
    "ad ads advert advertisement adverts promo sponsor sponsored".split()
)
BOILERPLATE_WORDS = ADVERT_WORDS.union(
    "banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies copyright footer header masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup related replies reply share sidebar social subscribe widget".split()
)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element spanning the lines from `first` (inclusive) to `end` (exclusive).

    `slot` is a hash of the tags and classes on its path from the root, so it is stable across pages
    that share a template. `holder` is the nearest ancestor whose tag is not in `GROUPING_TAGS`.
    """

    tag: str
    parent: Element | None
    holder: Element | None
    first: int
    end: int = 0
    slot: int = 0
    has_class: bool = False
    is_furniture: bool = False
    is_hidden: bool = False


@dataclass(slots=True)
class Line:
    """A text block and its containing `element`. `weight` is its non-link character count."""

    text: str
    element: Element
    weight: int


@dataclass(slots=True)
class Page:
    """A parsed page: its lines, its block elements in document order, and its title."""

    lines: list[Line]
    elements: list[Element]
    title: str = ""


def parse_page(html: str) -> Page:
    """Parse HTML, tolerating malformed markup and collapsing whitespace within each line."""
    parser = _LineParser()
    # Browsers treat `<![` as the start of a comment, while Python's parser may reject it.
    parser.feed(html.replace("<![", "<! ["))
    parser.close()
    return parser.page


class _LineParser(HTMLParser):
    """Splits text into lines using a stack of open block elements and hidden inline elements."""

    def __init__(self) -> None:
        super().__init__()
        self._open = [Element("", None, None, 0)]
        self._open_tags = Counter()
        self._parts = []
        self._weight = 0
        self._in_link = False
        self._title_parts = []
        self.page = Page([], self._open.copy())

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = {name: value or "" for name, value in attrs}
        identifiers = " ".join(
            attributes.get(name, "") for name in ("class", "id", "role")
        )
        words = re.findall(
            "[a-z]+", re.sub("(?<=[a-z])(?=[A-Z])", " ", identifiers).lower()
        )
        is_boilerplate = tag in BOILERPLATE_TAGS or not BOILERPLATE_WORDS.isdisjoint(
            words
        )
        is_hidden = (
            tag in HIDDEN_TAGS
            or "hidden" in attributes
            or "display:none" in attributes.get("style", "").replace(" ", "")
            or (tag in INLINE_TAGS and not ADVERT_WORDS.isdisjoint(words))
        )
        self._in_link |= tag == "a"
        if tag not in INLINE_TAGS and tag not in HIDDEN_TAGS:
            self._start_block(tag)
        if tag in VOID_TAGS or (
            tag in INLINE_TAGS and not is_hidden and not self._is_hiding()
        ):
            return
        parent = self._open[-1]
        path_segment = tag + "." + re.sub(r"\d+", "", attributes.get("class", ""))
        element = Element(
            tag,
            parent,
            parent.holder if parent.tag in GROUPING_TAGS else parent,
            len(self.page.lines),
            slot=xxh3_64_intdigest(path_segment.encode(), parent.slot),
            has_class="class" in attributes,
            is_furniture=is_boilerplate,
            is_hidden=is_hidden or parent.is_hidden,
        )
        self._open.append(element)
        self._open_tags[tag] += 1
        if not element.is_hidden:
            self.page.elements.append(element)

    def handle_endtag(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if tag not in INLINE_TAGS:
            self._end_line()
        if self._open_tags[tag]:
            while self._close_innermost() != tag:
                continue

    def handle_data(self, data: str) -> None:
        if not self._is_hiding():
            self._parts.append(data)
            self._weight += 0 if self._in_link else len(data.strip())
        elif self._open[-1].tag == "title" and not self._open_tags["svg"]:
            self._title_parts.append(data)

    def close(self) -> None:
        super().close()
        while self._open:
            self._close_innermost()
        self.page.title = " ".join("".join(self._title_parts).split())

    def _is_hiding(self) -> bool:
        return self._open[-1].is_hidden

    def _start_block(self, tag: str) -> None:
        self._end_line()
        while tag != "br" and self._open[-1].tag in (
            "p",
            *IMPLIED_END_TAGS.get(tag, ()),
        ):
            self._close_innermost()

    def _close_innermost(self) -> str:
        self._end_line()
        element = self._open.pop()
        element.end = len(self.page.lines)
        self._open_tags[element.tag] -= 1
        return element.tag

    def _end_line(self) -> None:
        if self._parts and not self._is_hiding():
            if text := " ".join("".join(self._parts).split()):
                self.page.lines.append(Line(text, self._open[-1], self._weight))
            self._parts, self._weight = [], 0
