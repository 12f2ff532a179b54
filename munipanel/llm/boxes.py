"""Detect boilerplate by heading text or page structure when no tag or class name identifies it."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate

from munipanel.llm.markup import Block, Element, Page

# Headings above comments, adverts and teasers, in English, German, French and Spanish.
BOILERPLATE_TITLES = frozenset(
    (
        "comments, reader comments, leave a comment, leave a reply, advertisement, related articles, related posts, "
        "kommentare, leserkommentare, anzeige, ähnliche artikel, "
        "commentaires, laisser un commentaire, publicité, articles similaires, "
        "comentarios, deja un comentario, publicidad, artículos relacionados"
    ).split(", ")
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset("div li section".split())
MAX_LABEL_WORDS = 8
NOTICE_BLOCKS, NOTICE_WORDS = 3, 60
MIN_MENU_LINKS = 3

_LETTERS_PATTERN = re.compile(r"[^\W\d_]+")
_DIGITS_PATTERN = re.compile(r"[0-9]+")


def find_unmarked_boilerplate(page: Page, named: Sequence[bool]) -> Iterator[range]:
    """Yield ranges of boilerplate blocks that the `named` flags missed.

    Structure is a weak signal, so it is only used on pages with a headline and a lead (the first prose after it).
    """
    non_empty = [element for element in page.elements if element.first < element.end]
    headings = [
        element
        for element in non_empty
        if element.name in HEADING_TAGS and not named[element.first]
    ]
    yield from _find_titled_sections(page, headings)
    if not headings:
        return
    # If there are several h1 headings, use the last: the earlier ones hold the site name.
    headline = min(
        headings,
        key=lambda heading: (
            heading.name,
            -heading.first if heading.name == "h1" else 0,
        ),
    )
    after_headline = range(headline.end, len(page.blocks))
    lead_idx = next(
        (
            idx
            for idx in after_headline
            if not named[idx] and not _is_label(page.blocks[idx])
        ),
        None,
    )
    if lead_idx is not None:
        yield from _PageContainers(
            page, named, non_empty, headline, lead_idx
        ).furniture()


def _find_titled_sections(page: Page, headings: list[Element]) -> Iterator[range]:
    """Yield the block ranges of sections with a boilerplate title.

    A section ends with its heading's parent element, or at the next heading of the same or higher rank.
    """
    next_start_by_tag = dict.fromkeys(HEADING_TAGS, len(page.blocks))
    for heading in reversed(headings):
        title = page.blocks[heading.first]
        is_title = heading.name != "h1" and title.n_words <= MAX_LABEL_WORDS
        if (
            is_title
            and " ".join(_LETTERS_PATTERN.findall(title.text.lower()))
            in BOILERPLATE_TITLES
        ):
            ends = [
                start for tag, start in next_start_by_tag.items() if tag <= heading.name
            ]
            yield range(
                heading.first,
                min(*ends, heading.parent.end) if heading.parent else min(ends),
            )
        next_start_by_tag[heading.name] = heading.first


class _PageContainers:
    """Classifies a page's containers. The main content is the smallest element with both the headline and the lead."""

    def __init__(
        self,
        page: Page,
        named: Sequence[bool],
        non_empty: list[Element],
        headline: Element,
        lead_idx: int,
    ):
        self._blocks = page.blocks
        self._filled = non_empty
        self._core = (headline.first, lead_idx)
        main_content = headline
        while main_content and main_content.end <= lead_idx:
            main_content = main_content.parent
        self._story = (
            range(main_content.first, main_content.end)
            if main_content
            else range(len(page.blocks))
        )
        self._headings = {
            element.first for element in non_empty if element.name in HEADING_TAGS
        }
        self._children = {(element.parent, element.name) for element in page.elements}
        stats = [
            (not flag, block.n_words * (not flag), block.is_link)
            for block, flag in zip(page.blocks, named)
        ]
        self._totals = [list(accumulate(counts, initial=0)) for counts in zip(*stats)]

    def furniture(self) -> Iterator[range]:
        """Yield the block ranges of notices, and of similar sibling containers that are all posts."""
        sibling_groups = defaultdict(list)
        for element in self._filled:
            if element.name in CONTAINER_TAGS:
                sibling_groups[
                    element.parent,
                    element.name,
                    _DIGITS_PATTERN.sub("", element.attributes),
                ].append(element)
        for siblings in sibling_groups.values():
            others = [
                node
                for node in siblings
                if not any(node.first <= idx < node.end for idx in self._core)
            ]
            are_posts = len(others) > 1 and all(
                self._is_post(node, len(others) < len(siblings)) for node in others
            )
            attribute_counts = Counter(node.attributes for node in siblings)
            for node in others:
                if are_posts or self._is_notice(
                    node, attribute_counts[node.attributes] == 1
                ):
                    yield range(node.first, node.end)

    def _is_post(self, node: Element, resembles_main: bool) -> bool:
        """Check whether a container outside the main content looks like a teaser or comment.

        It must start with a linked title or, unless it resembles the main content's container, an author name.
        """
        header = self._blocks[node.first]
        has_header = header.is_link or (
            _is_label(header)
            and node.first not in self._headings
            and not resembles_main
        )
        return has_header and node.end - node.first > 1 and self._is_apart(node)

    def _is_notice(self, node: Element, is_unique: bool) -> bool:
        """Check for short text with a form or, outside the main content, with a button, menu or copyright line."""
        n_blocks, n_words, n_links = (
            totals[node.end] - totals[node.first] for totals in self._totals
        )
        if (
            n_blocks > NOTICE_BLOCKS
            or n_words > NOTICE_WORDS
            or self._has(node, "article", "pre")
        ):
            return False
        if not self._is_apart(node):
            return is_unique and self._has(node, "form")
        has_copyright = self._blocks[node.end - 1].text.startswith(("©", "Copyright ©"))
        return (
            has_copyright
            or n_links >= MIN_MENU_LINKS
            or self._has(node, "form", "button")
        )

    def _is_apart(self, node: Element) -> bool:
        return node.end <= self._story.start or self._story.stop <= node.first

    def _has(self, node: Element, *child_tags: str) -> bool:
        return any((node, tag) in self._children for tag in child_tags)


def _is_label(block: Block) -> bool:
    return block.n_words <= MAX_LABEL_WORDS and not block.text.endswith((".", "?", "!"))
