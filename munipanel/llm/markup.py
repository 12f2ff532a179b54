"""Parse possibly malformed HTML into blocks of visible text in a single linear-time pass."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

# Inline elements, which do not start a new text block.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
# Non-inline void elements, which have no end tag.
VOID_TAGS = frozenset(
    "area base col embed hr input link meta param source track".split()
)
# Open elements that each start tag implicitly closes. Any block start tag closes a paragraph.
IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dd": ("p", "dd", "dt"),
    "dt": ("p", "dd", "dt"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}

_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_HIDDEN_TAGS_PATTERN = "script|style|title|noscript|template|textarea|select|iframe|svg"
_TAG_PATTERN = re.compile(
    rf"""<(?:
        ({_HIDDEN_TAGS_PATTERN})(?![^\s/>]){_ATTRIBUTE_LIST_PATTERN}(?<!/)>(.*?)(?:</\1\s*>|\Z)
        | (/?)([a-z][^\s/>]*+)({_ATTRIBUTE_LIST_PATTERN})(?:>|\Z)
        | !--(?:-?>|.*?(?:-->|\Z))
        | [!?][^>]*+(?:>|\Z)
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,}")


@dataclass(slots=True)
class Block:
    """Text between block tags, with the preceding block tags and its inline tag and word counts."""

    text: str
    tags_before: list[str]
    n_inline_tags: int
    n_words: int
    n_link_words: int

    @property
    def is_link(self) -> bool:
        """Whether the block consists entirely of link text."""
        return self.n_link_words == self.n_words


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element spanning the blocks `first:end`."""

    name: str
    attributes: str
    parent: "Element | None" = field(repr=False)
    first: int
    end: int = 0


@dataclass
class Page:
    """A parsed page: its title, text blocks, block-level elements in document order, and anchor attributes."""

    title: str = ""
    blocks: list[Block] = field(default_factory=list)
    elements: list[Element] = field(default_factory=list)
    anchors: list[str] = field(default_factory=list)


def parse_page(html: str) -> Page:
    """Parse any string as HTML, skipping scripts, styles and comments and closing open elements at end of input.

    Character references are decoded and whitespace within a block is collapsed. A single `<br>` becomes a space;
    a second consecutive one ends the block.
    """
    parser = _PageParser()
    leading_text, *parts = _TAG_PATTERN.split(html)
    parser.add_text(leading_text)
    for hidden_tag, content, closing, name, attributes, text in zip(*[iter(parts)] * 6):
        if name:
            name = name.lower()
            (parser.inline_tag if name in INLINE_TAGS else parser.block_tag)(
                name, closing, attributes
            )
        elif hidden_tag and hidden_tag.lower() == "title" and not parser.page.title:
            parser.page.title = " ".join(decode(content).split())
        if text:
            parser.add_text(text)
    return parser.finish()


def parse_attributes(attributes: str) -> dict[str, str]:
    """Return a tag's attribute values keyed by lowercase name, keeping the first value of a duplicate attribute."""
    return {
        name.lower(): decode(double_quoted or single_quoted or unquoted)
        for name, double_quoted, single_quoted, unquoted in reversed(
            _ATTRIBUTE_PATTERN.findall(attributes)
        )
    }


def decode(text: str) -> str:
    """Decode character references as browsers do. Out-of-range numeric references of any length become U+FFFD."""
    return (
        unescape(_OVERLONG_CHARREF_PATTERN.sub("&#65533", text))
        if "&" in text
        else text
    )


class _PageParser:
    def __init__(self):
        self.page = Page()
        self._open: list[Element] = []
        self._n_open = Counter()
        self._texts: list[str] = []
        self._tags: list[str] = []
        self._n_inline_tags = self._n_link_words = 0
        self._in_link = self._after_break = False

    def add_text(self, text: str) -> None:
        self._texts.append(decode(text))
        if self._in_link:
            self._n_link_words += len(text.split())
        if self._after_break:
            self._after_break = text.isspace()

    def inline_tag(self, name: str, closing: str, attributes: str) -> None:
        self._n_inline_tags += 1
        if name == "a":
            self._in_link = not closing and "href" in attributes.lower()
            if self._in_link:
                self.page.anchors.append(attributes)
        elif name == "br":
            if self._after_break:
                self._end_block()
            self._texts.append(" ")
            self._after_break = True

    def block_tag(self, name: str, closing: str, attributes: str) -> None:
        if self._texts:
            self._end_block()
        self._tags.append(name)
        if closing:
            self._in_link = False
            while self._n_open[name] and self._close() != name:
                pass
        elif name not in VOID_TAGS:
            while self._open and self._open[-1].name in IMPLIED_END_TAGS.get(
                name, ("p",)
            ):
                self._close()
            element = Element(
                name,
                attributes,
                self._open[-1] if self._open else None,
                len(self.page.blocks),
            )
            self.page.elements.append(element)
            self._open.append(element)
            self._n_open[name] += 1

    def finish(self) -> Page:
        self._end_block()
        while self._open:
            self._close()
        return self.page

    def _close(self) -> str:
        element = self._open.pop()
        element.end = len(self.page.blocks)
        self._n_open[element.name] -= 1
        return element.name

    def _end_block(self) -> None:
        words = "".join(self._texts).split()
        if words:
            n_link_words = min(self._n_link_words, len(words))
            self.page.blocks.append(
                Block(
                    " ".join(words),
                    self._tags,
                    self._n_inline_tags,
                    len(words),
                    n_link_words,
                )
            )
            self._tags = []
        self._texts = []
        self._n_inline_tags = self._n_link_words = 0
