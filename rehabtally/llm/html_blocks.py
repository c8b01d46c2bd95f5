"""Parse an HTML page into blocks of visible text, each linked to its node in the element tree.

Parsing follows browser error recovery where it matters: unclosed tags and truncated pages are
accepted, and unmatched end tags are ignored. Time and memory are linear in page size, regardless
of nesting depth.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

_BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre search
    section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Raw text elements: everything up to the end tag is treated as text rather than markup.
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"""|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# CSS classes that describe an element's topic or surrounding layout rather than its role.
_DESCRIPTIVE_CLASS = re.compile(
    r"(?<!\S)(?:category|has|no|tag|topic|with|without)[-_]\S*"
)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(eq=False)
class Element:
    """An HTML element. ``names`` holds lowercase tokens from its class, id, role and itemprop."""

    tag: str
    parent: "Element | None" = field(default=None, repr=False)
    names: frozenset[str] = frozenset()
    is_hidden: bool = False
    is_link: bool = False
    depth: int = 0


class Block(NamedTuple):
    """Text between two block boundaries, with the element and character count of each text run."""

    text: str
    element: Element
    runs: list[tuple[Element, int]]


class Page:
    """A parsed page: its title, plus its elements and text blocks in document order."""

    def __init__(self, html: str) -> None:
        self.title = ""
        self.elements = [Element("")]
        self.blocks: list[Block] = []
        self._open, self._open_blocks = self.elements[:], self.elements[:]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._runs: list[tuple[Element, int]] = []
        self._after_line_break = False
        position = 1 if html.startswith("\ufeff") else 0
        while markup := _MARKUP.search(html, position):
            self._add_text(html[position : markup.start()])
            position = markup.end()
            closing, tag, attributes = markup.groups("")
            tag = tag.lower()
            if closing:
                self._end(tag)
            elif tag in _RAW_TEXT_ENDS:
                end = _RAW_TEXT_ENDS[tag].search(html, position).start()
                if tag == "title" and not self.title:
                    self.title = " ".join(_decode_entities(html[position:end]).split())
                position = end
            elif tag:
                self._start(tag, attributes)
        self._add_text(html[position:])
        self._end_block()

    def _add_text(self, raw_text: str) -> None:
        if raw_text and not self._open[-1].is_hidden:
            self._pieces.append(_decode_entities(raw_text))
            if n_chars := len(self._pieces[-1].strip()):
                self._runs.append((self._open[-1], n_chars))
                self._after_line_break = False

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            if self._after_line_break:
                self._end_block()
            self._pieces.append(" ")
            self._after_line_break = True
        elif tag in _BLOCK_TAGS:
            self._end_block()
            while (
                open_tag := self._open_blocks[-1].tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._end(open_tag)
        if tag in _VOID_TAGS or (
            tag not in _BLOCK_TAGS and tag != "a" and attributes[-1:] == "/"
        ):
            return
        parent = self._open[-1]
        names, is_hidden = (
            _read_attributes(attributes) if attributes else (frozenset(), False)
        )
        is_hidden = is_hidden or parent.is_hidden or tag in _IGNORED_TAGS
        is_link = parent.is_link or (tag == "a" and "href" in attributes.lower())
        element = Element(tag, parent, names, is_hidden, is_link, parent.depth + 1)
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1
        if tag in _BLOCK_TAGS:
            self._open_blocks.append(element)

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        while self._open_tags[tag]:
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            if element is self._open_blocks[-1]:
                self._end_block()
                self._open_blocks.pop()
            if element.tag == tag:
                break

    def _end_block(self) -> None:
        if self._runs:
            text = " ".join("".join(self._pieces).split())
            self.blocks.append(Block(text, self._open_blocks[-1], self._runs))
            self._runs = []
        self._pieces.clear()


def _read_attributes(attributes: str) -> tuple[frozenset[str], bool]:
    """Return an element's name tokens and whether it is hidden."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    name_text = " ".join(
        values.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    is_hidden = "hidden" in values or bool(
        _HIDDEN_STYLE.search(values.get("style", ""))
    )
    tokens = _NAME_PART.findall(_DESCRIPTIVE_CLASS.sub("", name_text))
    return frozenset(map(str.lower, tokens)), is_hidden


def _decode_entities(text: str) -> str:
    """Decode HTML entities, truncating long decimal references to avoid Python's int digit limit."""
    if "&" not in text:
        return text
    return unescape(
        re.sub(r"(?<=&#)0*([0-9]{1,8})[0-9]*", r"\1", text) if "&#" in text else text
    )
