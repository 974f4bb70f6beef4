"""A lenient HTML parser that produces an element tree and its text blocks."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from dataclasses import dataclass

# Tag categories, following the HTML standard.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr
    ul""".split()
)
# Start tag -> (open tags it implicitly closes, scope boundaries that prevent this when nested more deeply).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("menu", "ol", "ul")),
    "tr": (("tr",), ("table",)),
    "a": (("a",), ()),
    **dict.fromkeys(("dd", "dt"), (("dd", "dt"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table", "tr"))),
}

# Matches a comment, tag or declaration. Each may be unterminated at end of input, so matching never backtracks.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(/?)([a-zA-Z][^\s/>]*) ((?:[^>=]+ | =\s*"[^"]*"? | =\s*'[^']*'? | =)*) >?
      | <[!?/][^>]*>?""",
    re.DOTALL | re.VERBOSE,
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_OVERLONG_CHAR_REF = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(eq=False)
class Element:
    """An HTML element with its raw attribute string. ``parent`` is an index into ``Page.elements``."""

    tag: str
    attributes: str
    parent: int


@dataclass
class Page:
    """A parsed page. Elements are in document order, so the root is first and parents precede their children.

    A block is the text between block element boundaries or line breaks, stored as a list of
    ``(containing element index, text)`` runs.
    """

    elements: list[Element]
    blocks: list[list[tuple[int, str]]]


def is_block(element: Element) -> bool:
    """Return whether the element is block-level."""
    return element.tag in _BLOCK_TAGS


def parse_page(markup: str) -> Page:
    """Parse any string in linear time, dropping scripts, styles and comments and decoding character references."""
    builder, pos = _PageBuilder(), 0
    while match := _MARKUP.search(markup, pos):
        builder.add_text(markup[pos : match.start()])
        pos = match.end()
        if match[2]:
            tag = match[2].lower()
            if match[1]:
                builder.close(tag)
            elif tag in _RAW_TEXT_TAGS and not match[3].endswith("/"):
                pos = _RAW_TEXT_END[tag].search(markup, pos).start()
            else:
                builder.open(tag, match[3])
    builder.add_text(markup[pos:])
    return builder.page


class _PageBuilder:
    def __init__(self) -> None:
        self.page = Page([Element("body", "", 0)], [])
        self._open = [0]
        self._depths: dict[str, list[int]] = defaultdict(lambda: [0])
        self._block_depths = [0]
        self._in_block = False

    def add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(_OVERLONG_CHAR_REF.sub(r"&#\1", text))
        if self._in_block:
            self.page.blocks[-1].append((self._open[-1], text))
        elif text and not text.isspace():
            self.page.blocks.append([(self._open[-1], text)])
            self._in_block = True

    def open(self, tag: str, attributes: str) -> None:
        if tag in _IMPLIED_END_TAGS:
            close_depth, scope_depth = (
                max((self._depths[t][-1] for t in tags), default=0)
                for tags in _IMPLIED_END_TAGS[tag]
            )
            if close_depth > scope_depth:
                self._close_from(close_depth)
        if tag in _BLOCK_TAGS:
            self._close_from(self._depths["p"][-1])
        self._in_block &= tag not in _BLOCK_TAGS and tag != "br"
        is_self_closing = (
            attributes.endswith("/") and tag not in _BLOCK_TAGS and tag != "a"
        )
        if (
            tag not in _VOID_TAGS
            and tag not in ("html", "head", "body")
            and not is_self_closing
        ):
            self._depths[tag].append(len(self._open))
            if tag in _BLOCK_TAGS:
                self._block_depths.append(len(self._open))
            self.page.elements.append(Element(tag, attributes, self._open[-1]))
            self._open.append(len(self.page.elements) - 1)

    def close(self, tag: str) -> None:
        """Handle an end tag, ignoring unmatched tags and inline tags that would close an open block element."""
        self._in_block &= tag not in ("p", "br")
        if tag in _BLOCK_TAGS or self._depths[tag][-1] > self._block_depths[-1]:
            self._close_from(self._depths[tag][-1])

    def _close_from(self, depth: int) -> None:
        while 0 < depth < len(self._open):
            tag = self.page.elements[self._open.pop()].tag
            self._depths[tag].pop()
            if tag in _BLOCK_TAGS:
                self._block_depths.pop()
                self._in_block = False
