"""Locate the main content of an HTML page using its markup, headline and text distribution."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable

from matchmill.llm.html_blocks import Block, Element, Page

# Tags and class/id/role tokens that identify boilerplate and article content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_NAMES = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising alert banner breadcrumb breadcrumbs byline comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog discussion disclaimer foot footer gdpr "
    "header login masthead menu meta modal nav navbar navigation newsletter notice pager pagination popup promo "
    "recommended related replies reply respond responses search share sharing side sidebar signup social sponsor "
    "sponsored subscribe tags toolbar topbar widget".split()
)
_ARTICLE_TAGS = frozenset({"article", "main"})
_ARTICLE_NAMES = frozenset("article content entry main post story".split())

# Score multiplier for text directly after the headline, since comments can be far longer than the article.
_AFTER_HEADLINE = 20
_PARAGRAPH_LENGTH = 80


def _non_link_text_length(block: Block) -> float:
    return len(block.text) * (1 - block.link_share)


def _collect_ancestors(elements: Iterable[Element]) -> set[Element]:
    ancestors: set[Element] = set()
    for element in elements:
        while element and element not in ancestors:
            ancestors.add(element)
            element = element.parent
    return ancestors


def strip_semantic_hints(page: Page) -> None:
    """Turn the page into what it would be on a site without semantic tags or telling class names."""
    for element in page.elements:
        element.names = frozenset()
        if element.tag in _BOILERPLATE_TAGS or element.tag in _ARTICLE_TAGS:
            element.tag = "div"


class Regions:
    """A page's regions, each a set of elements including their descendants, and its ``headline``, if any.

    Attributes:
        surrounding: elements marked up as boilerplate, such as menus, footers, adverts and comments.
        article: elements marked up as the article.
        body: elements that contain the main paragraphs, with or without semantic markup.
    """

    def __init__(self, page: Page):
        self._elements = page.elements
        self._root = page.elements[0]
        boilerplate_roots = self._marks(page.blocks)
        self.surrounding = self._below(boilerplate_roots)
        candidates = [
            block for block in page.blocks if block.element not in self.surrounding
        ]
        self.article = self._below(self._articles(candidates))
        self.headline = self._headline(page.blocks, boilerplate_roots)
        article_blocks = [
            block for block in candidates if block.element in self.article
        ]
        self.body = self._below(self._bodies(article_blocks or candidates))

    def _below(self, roots: set[Element]) -> set[Element]:
        descendants = set(roots)
        for element in self._elements:
            if element.parent in descendants:
                descendants.add(element)
        return descendants

    def _totals(self, values: Iterable[tuple[Element, float]]) -> Counter:
        """Sum the values over each element's subtree, including the element itself."""
        totals = Counter()
        for element, value in values:
            totals[element] += value
        for element in reversed(self._elements[1:]):
            totals[element.parent] += totals[element]
        return totals

    def _marks(self, blocks: list[Block]) -> set[Element]:
        """Return the elements marked up as boilerplate.

        An ``h1`` or ``main`` element, or an ancestor of one, is exempt regardless of its names if it has an
        article tag or contains most of the page's non-link text.
        """
        text_lengths = self._totals(
            (block.element, _non_link_text_length(block)) for block in blocks
        )
        wrappers = {
            element
            for element in _collect_ancestors(
                element for element in self._elements if element.tag in ("h1", "main")
            )
            if element.tag in _ARTICLE_TAGS
            or 2 * text_lengths[element] > text_lengths[self._root]
        }
        return {
            element
            for element in self._elements
            if element.tag in _BOILERPLATE_TAGS or element.names & _BOILERPLATE_NAMES
            if element.tag != "body" and element not in wrappers
        }

    def _articles(self, blocks: list[Block]) -> set[Element]:
        """Return the elements with the most specific article markup, skipping teasers (short and without an ``h1``)."""
        text_lengths = self._totals(
            (block.element, _non_link_text_length(block)) for block in blocks
        )
        h1_ancestors = _collect_ancestors(
            block.element for block in blocks if block.element.tag == "h1"
        )
        candidates = [
            element
            for element in text_lengths
            if element in h1_ancestors
            or 5 * text_lengths[element] > text_lengths[self._root]
        ]
        return (
            {
                element
                for element in candidates
                if element.tag == "article" and element in h1_ancestors
            }
            or {element for element in candidates if element.tag == "article"}
            or {element for element in candidates if element.tag == "main"}
            or {element for element in candidates if element.names & _ARTICLE_NAMES}
        )

    def _headline(
        self, blocks: list[Block], boilerplate_roots: set[Element]
    ) -> Element | None:
        """Return the first ``h1`` outside boilerplate, not counting the article's own header as boilerplate.

        Headings inside the article take priority, then headings that are not entirely link text.
        """
        article_headers = {
            root
            for root in boilerplate_roots & self.article
            if root.tag == "header" or "header" in root.names
        }
        excluded = self._below(boilerplate_roots - article_headers)
        headings = (
            block
            for block in blocks
            if block.element.tag == "h1" and block.element not in excluded
        )
        best = min(
            headings,
            key=lambda block: (
                block.element not in self.article,
                not _non_link_text_length(block),
            ),
            default=None,
        )
        return best and best.element

    def _containers(self, blocks: list[Block]) -> dict[Element | None, Element]:
        """Map each element to its nearest ancestor-or-self that contains multiple blocks."""
        block_counts = self._totals((block.element, 1) for block in blocks)
        containers = {None: self._root}
        for element in self._elements:
            containers[element] = (
                element if block_counts[element] > 1 else containers[element.parent]
            )
        return containers

    def _bodies(self, blocks: list[Block]) -> set[Element]:
        """Return the highest-scoring container and any sibling sections that continue its text.

        Containers are scored by the non-link text length of their own blocks, boosted directly after the headline.
        """
        if not blocks:
            return set()
        containers = self._containers(blocks)
        text_lengths = Counter()
        for block in blocks:
            text_lengths[containers[block.element]] += _non_link_text_length(block)

        headline_container, lead_container = None, None
        for block in blocks:
            container = containers[block.element]
            if headline_container and (
                _non_link_text_length(block) >= _PARAGRAPH_LENGTH
                or (container is headline_container and block.element.tag == "p")
            ):
                lead_container = container
                break
            if block.element is self.headline:
                headline_container = container
        best = max(
            text_lengths,
            key=lambda element: text_lengths[element]
            * (
                _AFTER_HEADLINE
                if element in (headline_container, lead_container)
                else 1
            ),
        )

        subtree_lengths = self._totals(text_lengths.items())
        return {best} | {
            other
            for other in text_lengths
            if other.parent is best.parent
            and other.tag == best.tag
            and 2 * text_lengths[other] > subtree_lengths[other]
            if best.parent is headline_container
            or (other.names == best.names and (other.names or other.tag == "section"))
        }
