"""Parse HTML, including malformed markup, into elements and text blocks."""

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags grouped by their role in text extraction.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | {
    "address",
    "caption",
    "dd",
    "dt",
    "figcaption",
    "li",
    "p",
    "pre",
    "summary",
}
_BLOCK_TAGS = PARAGRAPH_TAGS | frozenset(
    """article aside blockquote body center details dialog div dl fieldset figure footer form header
    hgroup hr html main menu nav ol section table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    """audio button canvas datalist iframe noscript object script select style svg template textarea
    title video""".split()
)

# Maps a start tag to (tags it implicitly closes, scope boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
    "a": (("a",), tuple(sorted(_BLOCK_TAGS))),
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# These references are far outside the Unicode range and can exceed Python's int parsing limit.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")


@dataclass(slots=True)
class Element:
    """An HTML element. ``parent`` is the index of an earlier element; index 0 is the root."""

    tag: str
    attributes: dict[str, str | None]
    parent: int
    block: int
    unseen: bool = False


@dataclass(slots=True)
class Block:
    """Text between two block boundaries. ``element`` indexes the enclosing block-level element."""

    element: int
    text: str
    link_length: int


def parse_page(html: str) -> tuple[list[Element], list[Block]]:
    """Return the page's elements and visible text blocks, both in document order."""
    builder = _TreeBuilder()
    builder.feed(_OVERLONG_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html))
    builder.close()
    builder.end_block()
    return builder.elements, builder.blocks


class _TreeBuilder(HTMLParser):
    """HTML parser that indexes open elements by tag to avoid quadratic scans and recursion."""

    def __init__(self):
        super().__init__()
        self.elements = [Element("", {}, parent=0, block=0)]
        self.blocks = []
        self._open = [0]
        self._open_by_tag = defaultdict(list)
        self._texts = []
        self._link_length = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._line_break()
        if tag in _BLOCK_TAGS and not self.elements[self._open[-1]].unseen:
            self._close(self._innermost(["p"]))
            self.end_block()
        if tag in _IMPLIED_END_TAGS:
            item_index, scope_index = map(self._innermost, _IMPLIED_END_TAGS[tag])
            self._close(item_index if item_index > scope_index else 0)
        if tag not in _VOID_TAGS:
            self._push(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        index = self._innermost(HEADING_TAGS if tag in HEADING_TAGS else [tag])
        # An inline end tag, such as a misnested </b>, does not close blocks opened inside it.
        wraps_open_block = index < self.elements[self._open[-1]].block
        if (
            tag in _BLOCK_TAGS
            or tag == "a"
            or self.elements[index].unseen
            or not wraps_open_block
        ):
            self._close(index)

    def handle_data(self, data: str) -> None:
        if not self.elements[self._open[-1]].unseen:
            self._texts.append(data)
            self._after_break = self._after_break and data.isspace()
            if "href" in self.elements[self._innermost(["a"])].attributes:
                self._link_length += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the inherited method raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        """Flush the buffered text into a new block, unless it is blank."""
        if text := " ".join("".join(self._texts).split()):
            element_index = self.elements[self._open[-1]].block
            self.blocks.append(
                Block(element_index, text, min(self._link_length, len(text)))
            )
        self._texts, self._link_length, self._after_break = [], 0, False

    def _line_break(self) -> None:
        """Treat a single ``<br>`` as whitespace and two in a row as a paragraph break."""
        if self._after_break:
            self.end_block()
        self._texts.append(" ")
        self._after_break = True

    def _innermost(self, tags) -> int:
        return max(
            [indices[-1] for tag in tags if (indices := self._open_by_tag[tag])] or [0]
        )

    def _push(self, tag: str, attributes: dict[str, str | None]) -> None:
        index = len(self.elements)
        parent = self.elements[self._open[-1]]
        is_hidden = parent.unseen or tag in _INVISIBLE_TAGS or "hidden" in attributes
        is_hidden = is_hidden or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
        block_index = index if tag in _BLOCK_TAGS and not is_hidden else parent.block
        self.elements.append(
            Element(tag, attributes, self._open[-1], block_index, is_hidden)
        )
        self._open.append(index)
        self._open_by_tag[tag].append(index)

    def _close(self, index: int) -> None:
        """Close an open element and its descendants. The root is never closed."""
        while index and self._open[-1] >= index:
            element = self.elements[self._open[-1]]
            if element.block == self._open[-1]:
                self.end_block()
            self._open_by_tag[element.tag].pop()
            self._open.pop()
