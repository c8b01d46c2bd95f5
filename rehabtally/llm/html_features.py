"""Features for classifying a page's text blocks as article content or boilerplate."""

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

from rehabtally.llm.html_blocks import HEADINGS, Block, Element, Page
from rehabtally.llm.html_marks import mark_elements

# Prior weight of each feature before training, in log odds.
PRIOR_WEIGHTS = {
    "constant": -3.5,
    "log_words": 0.5,
    "link_share": -6.0,
    "ends_sentence": 0.5,
    "is_paragraph": 0.5,
    "is_headline": 3.0,
    "repeats_title": 3.0,
    "in_text_container": 3.5,
    "is_notice": -2.0,
}

_TEXT_TAGS = HEADINGS | frozenset("blockquote dd dt figcaption li p pre".split())
_NOTICE = re.compile(
    r"©|rights reserved|cookies|privacy policy|advertisement|sponsored|subscribe"
)
_MAX_NOTICE_CHARACTERS = 300
_SENTENCE_ENDS = '.!?…。"”'
_OUTER_CONTAINER_WEIGHT = 0.6
_MAX_TREE_DISTANCE = 8


class Evidence(NamedTuple):
    """A block's features and its markup label: content (1), boilerplate (-1) or unmarked (0)."""

    features: list[float]
    mark: int


def extract_block_evidence(page: Page) -> list[Evidence]:
    element_marks = mark_elements(page)
    block_marks = [_block_mark(block, element_marks) for block in page.blocks]
    container = _find_main_container(page, block_marks)
    return [
        Evidence(_features(block, page.title, block.element in container), mark)
        for block, mark in zip(page.blocks, block_marks)
    ]


def build_block_edges(page: Page) -> Iterator[tuple[int, int, float]]:
    """Yield edges between blocks that are likely to share a label, with weights of at most 1.

    The weight between consecutive blocks decreases with their tree distance. Siblings with the same
    tag and names are connected even when not adjacent, e.g. paragraphs separated by an ad.
    """
    last_sibling_index: dict[tuple, int] = {}
    for index, (_, element, _) in enumerate(page.blocks):
        if index:
            distance = _tree_distance(page.blocks[index - 1].element, element)
            yield index - 1, index, 4 / max(2, distance) ** 2
        sibling_key = element.parent, element.tag, element.names
        if last_sibling_index.get(sibling_key, index) < index - 1:
            yield last_sibling_index[sibling_key], index, 0.5
        last_sibling_index[sibling_key] = index


def _features(block: Block, title: str, in_container: bool) -> list[float]:
    text, tag = block.text, block.element.tag
    return [
        1.0,
        math.log(text.count(" ") + 1),
        1
        - _count_non_link_characters(block) / sum(n_chars for _, n_chars in block.runs),
        text[-1] in _SENTENCE_ENDS,
        tag == "p",
        tag == "h1",
        2 * len(text) > len(title) and text in title,
        in_container,
        len(text) <= _MAX_NOTICE_CHARACTERS and bool(_NOTICE.search(text.lower())),
    ]


def _block_mark(block: Block, element_marks: dict[Element, int]) -> int:
    return max(element_marks[element] for element, _ in block.runs)


def _find_main_container(page: Page, block_marks: list[int]) -> set[Element]:
    """Return the main content container and all its descendants.

    The container is the element whose paragraphs have the most non-link text, or its enclosing
    ``<article>`` if there is one.
    """
    scores: Counter[Element] = Counter()
    best_mark = max([0, *block_marks])
    for block, mark in zip(page.blocks, block_marks):
        if mark == best_mark:
            container = (
                block.element.parent
                if block.element.tag in _TEXT_TAGS
                else block.element
            )
            n_chars = _count_non_link_characters(block)
            scores[container] += n_chars
            if container.parent:
                scores[container.parent] += _OUTER_CONTAINER_WEIGHT * n_chars
    subtree = {
        _enclosing_article(element) or element for element, _ in scores.most_common(1)
    }
    for element in page.elements:
        if element.parent in subtree:
            subtree.add(element)
    return subtree


def _enclosing_article(element: Element | None) -> Element | None:
    while element and element.tag != "article":
        element = element.parent
    return element


def _count_non_link_characters(block: Block) -> int:
    return sum(n_chars for element, n_chars in block.runs if not element.is_link)


def _tree_distance(a: Element, b: Element) -> int:
    distance = 0
    while a is not b and distance < _MAX_TREE_DISTANCE:
        a, b = (a.parent, b) if a.depth >= b.depth else (a, b.parent)
        distance += 1
    return distance
