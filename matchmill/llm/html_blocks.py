"""Parse HTML, even if malformed, into text blocks that reference their position in the element tree."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

# Matches comments, raw text elements, declarations and tags. Any of them may be truncated at the end of the input.
_MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
    |(script|style|title|textarea|noscript|iframe|xmp)(?=[\s/>])(?:[^>]*/>|.*?(?:</\1\s*>|\Z))
    |[!?][^>]*+>?
    |(/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)>?)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_NAMING_ATTRIBUTE = re.compile(
    r"""\b(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_QUOTED = re.compile(r""""[^"]*"|'[^']*'""")
_HIDDEN_PATTERN = re.compile(
    r"""display\s*:\s*none|visibility\s*:\s*hidden|aria-hidden\s*=\s*["']?true""",
    re.IGNORECASE,
)

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead "
    "tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Maps a start tag to the open elements it implicitly closes. Any block tag also closes a paragraph or heading.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}


@dataclass(eq=False)
class Element:
    """A block-level element. ``names`` holds the tokens from its class, id, role and itemprop attributes."""

    tag: str
    parent: Element | None = None
    depth: int = 0
    names: frozenset[str] = frozenset()
    hidden: bool = False


@dataclass
class Block:
    """The text between two block-level tags, with its link density (the fraction of the text inside links)."""

    text: str
    link_share: float
    element: Element


class Page:
    """A parsed HTML page with its visible ``blocks`` and its ``elements``, both in document order."""

    def __init__(self, source: str):
        self.blocks: list[Block] = []
        self.elements = [Element("")]
        self._current = self.elements[0]
        self._open = Counter()
        self._parts: list[str] = []
        self._linked = 0
        self._in_link = False
        self._after_break = False

        tokens = _MARKUP.split(source)
        self._add_text(tokens[0].lstrip("\N{BYTE ORDER MARK}"))
        for closing, tag, attributes, text in zip(
            tokens[2::5], tokens[3::5], tokens[4::5], tokens[5::5]
        ):
            if closing:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._add_text(text)
        self._end_block()

    def _add_text(self, text: str) -> None:
        if not self._current.hidden:
            self._parts.append(
                html.unescape(re.sub(r"&#\d{100,}", "&#0", text))
                if "&" in text
                else text
            )
            self._linked += self._in_link * len(self._parts[-1])
            self._after_break = self._after_break and text.isspace()

    def _end_block(self) -> None:
        text = " ".join("".join(self._parts).split())
        if text:
            self.blocks.append(
                Block(text, min(self._linked / len(text), 1.0), self._current)
            )
        self._parts, self._linked = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag == "br":
            if self._after_break:
                self._end_block()
            self._add_text(" ")
            self._after_break = True
        elif tag in _BLOCK_TAGS:
            if not self._current.hidden:
                self._end_block()
            while (
                (open_tag := self._current.tag) == "p"
                or open_tag in HEADINGS
                or open_tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._leave()
            if tag not in _VOID_TAGS:
                self._enter(tag, attributes)
        elif tag in _NON_TEXT_TAGS and not attributes.endswith("/"):
            self._enter(tag, "hidden")

    def _end(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif self._open[tag]:
            while self._current.tag != tag:
                self._leave()
            self._leave()

    def _enter(self, tag: str, attributes: str) -> None:
        element = Element(
            tag, self._current, self._current.depth + 1, hidden=self._current.hidden
        )
        if attributes:
            values = " ".join(_NAMING_ATTRIBUTE.findall(attributes))
            element.names = frozenset(
                part.lower() for part in _NAME_PART.findall(values)
            )
            flags = _QUOTED.sub("", attributes).lower().replace("=", "= ").split()
            element.hidden |= (
                "hidden" in flags
                or "hidden=" in flags
                or bool(_HIDDEN_PATTERN.search(attributes))
            )
        self.elements.append(element)
        self._open[tag] += 1
        self._current = element

    def _leave(self) -> None:
        if not self._current.hidden:
            self._end_block()
            self._in_link = False
        self._open[self._current.tag] -= 1
        self._current = self._current.parent
