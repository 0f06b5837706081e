"""A lenient element tree builder on top of the standard library's HTML tokenizer."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# HTML tag categories: text blocks, containers of other blocks, void elements, and elements whose content is not
# rendered as page text.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address caption dd dt figcaption hr legend li p pre summary th".split()
)
CONTAINER_TAGS = frozenset(
    """article aside blockquote body center details dialog div dl fieldset figure footer form header hgroup main menu
    nav ol section table tbody td tfoot thead tr ul""".split()
)
BLOCK_TAGS = TEXT_BLOCK_TAGS | CONTAINER_TAGS
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)

# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "a": {"a"},
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_DOCUMENT_TAGS = frozenset(("html", "head", "body"))
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True, eq=False)
class Element:
    """An HTML tree node. ``marks`` concatenates its class, id and role; the counts cover its whole subtree."""

    tag: str
    parent: Element | None = field(default=None, repr=False)
    marks: str = ""
    hidden: bool = False
    content: list[Element | str] = field(default_factory=list, repr=False)
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    density: float = 0.0
    density_sum: float = 0.0


def parse_page(html: str) -> list[Element]:
    """Return the visible elements in document order, body first. Handles malformed HTML and any nesting depth."""
    builder = _TreeBuilder()
    # Browsers treat marked sections as comments, whereas some versions of the tokenizer raise on unknown ones.
    builder.feed(html.replace("<![", "<!-["))
    builder.close()
    return builder.elements


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.elements = [Element("body")]
        self._open = [self.elements[0]]
        self._open_blocks = [self.elements[0]]
        self._open_counts: Counter[str] = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _DOCUMENT_TAGS:
            return
        if tag in BLOCK_TAGS:
            self._end("p")
            while self._open_blocks[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._end(self._open_blocks[-1].tag)
        elif tag in _IMPLIED_END_TAGS:
            self._end(tag)
        parent = self._open[-1]
        element = Element(tag, parent, hidden=parent.hidden or tag in NON_CONTENT_TAGS)
        for name, value in attrs:
            if name in ("class", "id", "role") and not self._open_counts["pre"]:
                element.marks += f" {value or ''}"
            elif name == "hidden" or (
                name == "style" and _HIDDEN_STYLE_PATTERN.search(value or "")
            ):
                element.hidden = True
        if not element.hidden:
            parent.content.append(element)
            self.elements.append(element)
        if tag not in VOID_TAGS:
            self._open.append(element)
            self._open_counts[tag] += 1
            if tag in BLOCK_TAGS:
                self._open_blocks.append(element)

    def handle_endtag(self, tag: str) -> None:
        innermost = self._open_blocks[-1].tag
        self._end(
            innermost if tag in HEADING_TAGS and innermost in HEADING_TAGS else tag
        )

    def handle_data(self, data: str) -> None:
        self._open[-1].content.append(data)

    def _end(self, tag: str) -> None:
        """Close the innermost open ``tag``, if any, along with its open descendants."""
        initial_count = self._open_counts.get(tag)
        while initial_count and self._open_counts[tag] == initial_count:
            closed_tag = self._open.pop().tag
            self._open_counts[closed_tag] -= 1
            if closed_tag in BLOCK_TAGS:
                self._open_blocks.pop()
