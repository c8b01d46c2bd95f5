"""Classify HTML elements as content or boilerplate using their tags, names and headings."""

import re
from collections import Counter
from collections.abc import Iterable

from rehabtally.llm.html_blocks import HEADINGS, Block, Element, Page

_SIDE_TAGS = frozenset("aside dialog footer header menu nav search".split())
_BOILERPLATE_TAGS = _SIDE_TAGS | {"form"}
# Keywords that sites commonly use to name page sections.
_BOILERPLATE_NAMES = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert aside banner bottombar
    breadcrumb breadcrumbs byline comment commentlist comments complementary consent contentinfo
    cookie cookies copyright dialog discussion disqus feedback foot footer gdpr header login
    masthead menu modal nav navbar navigation newsletter notice notification overlay pager
    pagination popup promo rail recommended related replies reply respond responses search share
    sharing side sidebar signup social sponsor sponsored subscribe tags teaser toolbar topbar
    trending widget""".split()
)
_CONTENT_TAGS = frozenset({"article", "main"})
_CONTENT_NAMES = frozenset("article content entry main post story".split())
# Matches the full heading of a comment section or a list of related pages.
_BOILERPLATE_HEADING = re.compile(
    r"(\d+ )?(readers? |user )?(comments?|comentarios|commentaires|kommentare)( \(\d+\))?:?"
    r"|\d+ (replies|responses)|(add|leave|post) a (comment|reply)"
    r"|(more|popular|related) (articles|posts|stories)|you (may|might) also like",
    re.IGNORECASE,
)
# Extra characters allowed per word when comparing a heading with the anchor generated from it.
_ANCHOR_SLACK = 4


def mark_elements(page: Page) -> dict[Element, int]:
    """Label each element 1 for content, -1 for boilerplate, or 0 if the markup is inconclusive.

    Elements inherit their parent's label, and a boilerplate label overrides any nested content.
    """
    outline = _Outline(page)
    labels = {page.elements[0]: 0}
    for element in page.elements[1:]:
        label = labels[element.parent]
        if label >= 0 and element.tag not in ("html", "body"):
            label = int(label or outline.is_content(element))
            if outline.is_boilerplate(element, in_content=bool(label)):
                label = -1
        labels[element] = label
    return labels


class _Outline:
    """Structural index of a page's headlines, text and articles.

    ``stories`` holds the articles that have their own headline and paragraph. ``frames`` holds the
    containers of the main text, which are never boilerplate regardless of their names.
    """

    def __init__(self, page: Page) -> None:
        root, *elements = page.elements
        self.sizes: Counter[Element] = Counter()
        self.openings: dict[Element, Block] = {}
        for block in page.blocks:
            self.sizes[element := block.element] += len(block.text)
            while element and element not in self.openings:
                self.openings[element], element = block, element.parent
        for element in reversed(elements):
            self.sizes[element.parent] += self.sizes[element]
        self.articles: dict[Element, Element | None] = {root: None}
        for e in elements:
            self.articles[e] = e if e.tag == "article" else self.articles[e.parent]

        headlines = [e for e in elements if e.tag == "h1"]
        paragraphs = (
            block.element for block in page.blocks if block.element.tag == "p"
        )
        with_headline = {self.articles[headline] for headline in headlines} - {None}
        self.stories = with_headline.intersection(map(self.articles.get, paragraphs))
        self.story_size = max((self.sizes[story] for story in self.stories), default=0)
        self.around_stories = (
            _with_ancestors(story.parent for story in self.stories) - self.stories
        )
        self.titled = _with_ancestors(headlines or self._first_heading(page))
        titled_articles = _with_ancestors(e for e in self.titled if e.tag == "article")
        self.frames = (
            _with_ancestors(e for e in elements if e.tag == "main")
            | {e for e in self.titled if 2 * self.sizes[e] > self.sizes[root]}
            | {e for e in titled_articles if headlines and e.tag not in _SIDE_TAGS}
        )

    def is_content(self, element: Element) -> bool:
        """Return whether the element has a content tag or name and does not just wrap a story."""
        has_content_hint = element.tag in _CONTENT_TAGS or bool(
            element.names & _CONTENT_NAMES
        )
        return has_content_hint and element not in self.around_stories

    def is_boilerplate(self, element: Element, in_content: bool) -> bool:
        if element in self.frames:
            return False
        heading = self._heading(element)
        if element not in self.titled and (
            _BOILERPLATE_HEADING.fullmatch(heading)
            or self._is_comment_or_teaser(element)
        ):
            return True
        hints = element.names & _BOILERPLATE_NAMES | _BOILERPLATE_TAGS & {element.tag}
        if not hints or not in_content:
            return bool(hints)
        is_article_header = hints == {"header"} and element in self.titled
        return not is_article_header and not _is_anchor(element, heading)

    def _is_comment_or_teaser(self, element: Element) -> bool:
        """Return whether this is an article nested in a story, or a shorter one outside it."""
        if element.tag != "article":
            return False
        if self.articles[element.parent] in self.stories:
            return not element.names & _CONTENT_NAMES
        return self.sizes[element] < self.story_size

    def _heading(self, element: Element) -> str:
        """Return the element's leading heading, or an empty string if it has none."""
        first_block = self.openings.get(element)
        return (
            first_block.text
            if first_block and first_block.element.tag in HEADINGS
            else ""
        )

    def _first_heading(self, page: Page) -> list[Element]:
        """Find a fallback for a missing h1: the heading of a content element with most text."""
        for element in page.elements:
            has_most_text = 2 * self.sizes[element] > self.sizes[page.elements[0]]
            is_content_only = (
                self.is_content(element) and not element.names & _BOILERPLATE_NAMES
            )
            if has_most_text and is_content_only and self._heading(element):
                return [self.openings[element].element]
        return []


def _is_anchor(element: Element, heading: str) -> bool:
    """Return whether the element's name is a heading slug, like "social-history", not a role."""
    if element.tag != "section" and element.tag not in HEADINGS:
        return False
    if len(heading) > sum(len(name) + _ANCHOR_SLACK for name in element.names):
        return False
    words = set(re.findall("[a-z]+", heading.lower()))
    return words == element.names and not words <= _BOILERPLATE_NAMES


def _with_ancestors(elements: Iterable[Element]) -> set[Element]:
    visited: set[Element] = set()
    for element in elements:
        while element and element not in visited:
            visited.add(element)
            element = element.parent
    return visited
