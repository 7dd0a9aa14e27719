"""Detect the boilerplate and main content regions of a page."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Sequence

from starforge.llm.html_blocks import Block, Element, Page

# The main content must hold at least this fraction of the non-link text in the title's container, or in the page.
MAIN_CONTENT_RATIO = 0.75
# A title's container is its innermost ancestor with at least this fraction of the page's non-link text.
TITLED_CONTENT_RATIO = 0.2
# Maximum non-link text length of a masthead, which can also contain a title.
MASTHEAD_CHARS = 400

_HEADING_TAGS = ("h2", "h3", "h4", "h5", "h6")
# These tags hold a single passage, so they are never the main content container, regardless of length.
_PASSAGE_TAGS = (
    "blockquote",
    "dl",
    "li",
    "ol",
    "p",
    "pre",
    "table",
    "tbody",
    "tr",
    "ul",
)
# Headings that start a boilerplate section, such as comments or related posts.
_BOILERPLATE_HEADING_PATTERN = re.compile(
    r"(?:\d+ |reader |user )?(?:comments|replies|responses)(?: \(\d+\))?|leave a (?:comment|reply)"
    r"|(?:more|popular|recent|related) (?:articles|posts|stories)|most read|you m(?:ay|ight) also like"
)

ElementTotals = dict[Element | None, float]


def is_title(block: Block) -> bool:
    return block.owner.tag == "h1"


class Layout:
    """A page's `blocks` and the elements in its `boilerplate`, marked `article` and main content (`story`).

    The main content is the marked article if there is one, otherwise the element where non-link text is densest.
    """

    def __init__(self, html: str) -> None:
        page = Page(html)
        self.blocks = page.blocks
        self._elements = page.elements
        self._root = page.elements[0]
        self.boilerplate = self._within(self._boilerplate_roots())
        candidates = [
            block for block in self.blocks if block.owner not in self.boilerplate
        ]
        lengths = self._totals(candidates, _non_link_text_length)
        title_counts = self._totals(candidates, is_title)
        self.article = self._within(self._article_roots(lengths, title_counts))
        self.story = self.article or self._within(
            [self._densest(candidates, lengths, title_counts)]
        )

    def _boilerplate_roots(self) -> list[Element]:
        """Return boilerplate elements and sections, excluding page wrappers and the header with the main title."""
        candidates = [
            element for element in self._elements if element.marked_boilerplate
        ]
        candidates += [
            block.owner.parent
            for block in self.blocks
            if _starts_boilerplate_section(block)
        ]
        lengths = self._totals(self.blocks, _non_link_text_length)
        title_counts = self._totals(self.blocks, is_title)
        main_counts = self._roll_up(
            Counter(element for element in self._elements if element.marked_main)
        )
        content_elements = self._within(
            el for el in self._elements if el.marked_article or el.marked_main
        )

        def contains_main_content(element: Element) -> bool:
            is_large = lengths[element] > max(
                TITLED_CONTENT_RATIO * lengths[self._root], MASTHEAD_CHARS
            )
            is_masthead = element not in content_elements and (
                element.tag == "header" or not is_large
            )
            return bool(
                main_counts[element] or title_counts[element] and not is_masthead
            )

        return [element for element in candidates if not contains_main_content(element)]

    def _article_roots(
        self, lengths: ElementTotals, title_counts: ElementTotals
    ) -> list[Element]:
        """Return the main articles, excluding teasers and replies, which lack the title or are relatively short."""
        articles = [
            element
            for element in self._elements
            if element.marked_article and lengths[element]
        ]
        titled_articles = [article for article in articles if title_counts[article]]
        if len(titled_articles) == 1:
            return titled_articles
        min_length = max(
            lengths[self._root] / 10, *(lengths[article] / 2 for article in articles), 0
        )
        return [article for article in articles if lengths[article] >= min_length]

    def _densest(
        self,
        blocks: Sequence[Block],
        lengths: ElementTotals,
        title_counts: ElementTotals,
    ) -> Element:
        """Find the content root by narrowing to the main element, the title's container, then most of its text."""
        block_counts = self._totals(blocks, lambda _: 1)
        containers = [
            el
            for el in self._elements
            if block_counts[el] > 1 and el.tag not in _PASSAGE_TAGS
        ]

        def narrow(
            scope: Element, min_ratio: float, candidates: Iterable[Element]
        ) -> Element:
            subtree = self._within([scope])
            eligible = (
                el
                for el in candidates
                if el in subtree and lengths[el] >= min_ratio * lengths[scope]
            )
            return max(eligible, key=lambda element: element.depth, default=scope)

        main = next(
            (el for el in self._elements if el.marked_main and lengths[el]), self._root
        )
        section = narrow(
            main, TITLED_CONTENT_RATIO, (el for el in containers if title_counts[el])
        )
        # A lead paragraph next to the title starts the main content, regardless of which subsection is longest.
        has_lead = title_counts[section] and any(
            block.owner.tag == "p" and block.owner.parent is section for block in blocks
        )
        return (
            section
            if has_lead and section.tag not in ("", "body")
            else narrow(section, MAIN_CONTENT_RATIO, containers)
        )

    def _totals(
        self, blocks: Sequence[Block], value_fn: Callable[[Block], float]
    ) -> ElementTotals:
        direct_totals = defaultdict(float)
        for block in blocks:
            direct_totals[block.owner] += value_fn(block)
        return self._roll_up(direct_totals)

    def _roll_up(self, totals: ElementTotals) -> ElementTotals:
        """Add the values of all descendants to each element's total, in place."""
        for element in reversed(self._elements):
            if element in totals:
                totals[element.parent] += totals[element]
        return totals

    def _within(self, roots: Iterable[Element]) -> set[Element]:
        subtree_elements = set(roots)
        for element in self._elements:
            if element.parent in subtree_elements:
                subtree_elements.add(element)
        return subtree_elements


def _non_link_text_length(block: Block) -> float:
    return len(block.text) * (1 - block.link_share)


def _starts_boilerplate_section(block: Block) -> bool:
    """Return whether the block is a boilerplate heading and the first block in its parent."""
    is_first = block.shared_depth < block.owner.depth - 1
    return (
        is_first
        and block.owner.tag in _HEADING_TAGS
        and bool(_BOILERPLATE_HEADING_PATTERN.fullmatch(block.text.lower()))
    )
