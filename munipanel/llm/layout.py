"""Page layout analysis: detect boilerplate blocks and locate the article from the HTML markup."""

import re
from functools import lru_cache
from itertools import accumulate

from munipanel.llm.boxes import find_unmarked_boilerplate
from munipanel.llm.markup import Element, Page, parse_attributes

# Tags, ARIA roles and keywords in class names and ids that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside button dialog footer form menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner bar breadcrumb breadcrumbs comment comments consent "
    "cookie cookies copyright disqus foot footer gdpr masthead menu modal nav navbar navigation newsletter notice "
    "pager pagination popup promo recommended related replies reply share sharing side sidebar signup social "
    "sponsor sponsored subscribe toolbar topbar trending widget".split()
)
# Keywords in tag names, roles, class names and ids that indicate an article or its container.
ARTICLE_WORDS = frozenset("article content entry main post story".split())
# Keywords indicating that a class name describes a state (e.g. "has-sidebar") rather than the element itself.
STATE_WORDS = frozenset("by category has no tag with without".split())

FURNITURE = "furniture"
HEADER = "header"
HIDDEN = "hidden"
ARTICLE = "article"

_NAME_PARTS_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Layout:
    """Classification of a page's blocks. `furniture` flags boilerplate, which is never part of the main text.

    `article` is the range of blocks that the markup declares to be the article, or None if it declares none.
    `teasers` flags the blocks of every `<article>` that starts with a link, typically a preview of another page.
    """

    def __init__(self, page: Page):
        self._blocks = page.blocks
        non_empty = [
            element for element in page.elements if element.first < element.end
        ]
        self._marked = [
            (element, role)
            for element in non_empty
            if (role := _classify_element(element.name, element.attributes))
        ]
        self._headlines = {
            element.first for element in non_empty if element.name == "h1"
        }
        self._mains = {element.first for element in non_empty if element.name == "main"}
        self._articles = [element for element in non_empty if element.name == "article"]
        self.furniture = self._find_furniture()
        covered_end = 0
        for span in sorted(
            find_unmarked_boilerplate(page, self.furniture), key=lambda span: span.start
        ):
            for index in range(max(span.start, covered_end), span.stop):
                self.furniture[index] = True
            covered_end = max(covered_end, span.stop)
        self.article = self._find_article()
        self.teasers = self._find_teasers()

    def _find_furniture(self) -> list[bool]:
        """Flag blocks in boilerplate elements, and link-only blocks other than an isolated paragraph or heading.

        A header inside an article counts as content. An element is treated as a wrapper, regardless of its name, if it
        contains the headline or `<main>` and most of the words. So are ancestors of the longest `<article>` with either.
        """
        word_totals = _totals(block.n_words for block in self._blocks)
        landmark_totals = _totals(
            index in self._headlines or index in self._mains
            for index in range(len(self._blocks))
        )
        landmark_articles = [
            element
            for element in self._articles
            if _sum_within_element(landmark_totals, element)
        ]
        wrapper = max(
            landmark_articles,
            key=lambda element: _sum_within_element(word_totals, element),
            default=None,
        )
        wrappers = set()
        while wrapper:
            wrappers.add(wrapper)
            wrapper = wrapper.parent
        link_flags = [False, *(block.is_link for block in self._blocks), False]
        boilerplate = [
            is_link
            and (prev_is_link or next_is_link or block.tags_before[-1:] == ["div"])
            for block, prev_is_link, is_link, next_is_link in zip(
                self._blocks, link_flags, link_flags[1:], link_flags[2:]
            )
        ]
        covered_end = article_end = 0
        for element, role in self._marked:
            if element.first < covered_end:
                continue
            if role == ARTICLE:
                article_end = max(article_end, element.end)
                continue
            is_wrapper = (
                _sum_within_element(landmark_totals, element)
                and 2 * _sum_within_element(word_totals, element) > word_totals[-1]
            )
            is_wrapper = is_wrapper or (
                element in wrappers and element.name not in BOILERPLATE_TAGS
            )
            if role == HIDDEN or not (
                is_wrapper or (role == HEADER and element.first < article_end)
            ):
                boilerplate[element.first : element.end] = [True] * (
                    element.end - element.first
                )
                covered_end = element.end
        return boilerplate

    def _find_article(self) -> range | None:
        """Return the block range of the best article candidate, preferring the innermost one with most of the prose.

        Being an `<article>` and containing the headline each lower the fraction of the page's prose a candidate needs.
        """
        visible = [not is_boilerplate for is_boilerplate in self.furniture]
        prose_totals = _totals(
            (block.n_words - block.n_link_words) * is_visible
            for block, is_visible in zip(self._blocks, visible)
        )
        headline_totals = _totals(
            is_visible and index in self._headlines
            for index, is_visible in enumerate(visible)
        )
        candidates = []
        for element, role in self._marked:
            score = (element.name == "article") + (
                _sum_within_element(headline_totals, element) > 0
            )
            n_words = _sum_within_element(prose_totals, element)
            if role == ARTICLE and n_words > (0.5, 0.2, 0)[score] * prose_totals[-1]:
                candidates.append((score, n_words, element))
        if not candidates:
            return None
        best_score, max_words, best = max(
            candidates, key=lambda candidate: candidate[:2]
        )
        for score, n_words, element in candidates:
            is_nested = best.first <= element.first and element.end <= best.end
            if is_nested and score == best_score and 2 * n_words > max_words:
                best = element
        # A link-only headline above the article is the site name, so exclude it.
        prev_index = best.first - 1
        follows_headline = (
            prev_index >= 0
            and headline_totals[best.first] > headline_totals[prev_index]
            and not self._blocks[prev_index].is_link
        )
        return range(
            best.first
            - (follows_headline and not _sum_within_element(headline_totals, best)),
            best.end,
        )

    def _find_teasers(self) -> list[bool]:
        teasers = [False] * len(self._blocks)
        covered_end = 0
        for element in self._articles:
            if element.first >= covered_end and self._blocks[element.first].is_link:
                teasers[element.first : element.end] = [True] * (
                    element.end - element.first
                )
                covered_end = element.end
        return teasers


@lru_cache(maxsize=1 << 12)
def _classify_element(name: str, attributes: str) -> str | None:
    if name in ("html", "body"):
        return None
    values = parse_attributes(attributes)
    if (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    ):
        return HIDDEN
    words = {name, values.get("role", "")}
    for label in " ".join(
        values.get(key, "") for key in ("class", "id", "itemprop")
    ).split():
        parts = {part.lower() for part in _NAME_PARTS_PATTERN.findall(label)}
        if not parts & STATE_WORDS:
            words |= parts
    if (
        name in BOILERPLATE_TAGS
        or values.get("role") in BOILERPLATE_ROLES
        or words & BOILERPLATE_WORDS
    ):
        return FURNITURE
    if "header" in words and name != "h1":
        return HEADER
    return (
        ARTICLE
        if words & ARTICLE_WORDS and name in ("article", "main", "section", "div", "td")
        else None
    )


def _totals(values) -> list[int]:
    return list(accumulate(values, initial=0))


def _sum_within_element(prefix_sums: list[int], element: Element) -> int:
    return prefix_sums[element.end] - prefix_sums[element.first]
