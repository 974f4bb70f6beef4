"""Extract the main article text from a web page by scoring its DOM tree.

Elements marked up as navigation, advertising or other boilerplate are dropped first. Each remaining text block is
scored by its length and comma count, and the score is propagated to its ancestors with weights that decay with
distance. Each container's score is then discounted by its link density. The top-scoring container is kept along
with any siblings that appear to continue the article, excluding the link lists inside them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column

from matchup_analytics.llm.arrays import map_texts
from matchup_analytics.llm.html_tree import (
    HEADING_TAGS,
    Element,
    Page,
    is_block,
    parse_page,
)

# Tags and class, id or role keywords that indicate boilerplate, followed by keywords that indicate an article.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas datalist dialog footer menu nav object select svg template video".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsense advert advertisement advertising adverts alert alertdialog aside banner breadcrumb breadcrumbs
    comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog disclaimer disqus
    foot footer gdpr legal login masthead menu menubar modal nav navbar navigation newsletter notice overlay pager
    pagination popup promo recommended related replies reply respond search share sharing side sidebar signup social
    sponsor sponsored subscribe toolbar topbar widget""".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
_MAIN_WORDS = _ARTICLE_WORDS | {"content", "main"}
# Class names with these words describe the state or subject of an element, as in has-sidebar or tag-cookies.
_QUALIFIERS = frozenset("and category has no tag with without".split())
# Tags that structure body text. Their scores are credited to the enclosing container.
_TEXT_TAGS = HEADING_TAGS | frozenset(
    "blockquote dd dl dt figcaption figure hgroup li ol p pre ul".split()
)
_TABLE_TAGS = frozenset("caption table tbody td tfoot th thead tr".split())

_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 4, 1 / 8)
_ARTICLE_FACTOR, _ARTICLE_POINTS = 3, 3
_TITLE_FACTOR = 2
# Minimum fraction of the top score for a sibling, and stricter thresholds for one with a different tag or class.
_SIBLING_SCORE_RATIO = 0.25
_STRANGER_SHARE, _STRANGER_POINTS = 0.5, 10
_MAX_LINK_DENSITY = 0.5
_MENU_LINKS, _MENU_LINK_DENSITY = 3, 0.75

_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|(\S*)))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_COMMENTS_HEADING = re.compile(
    r"[\W\d]*(reader |user )?(comments?|replies|responses)[\W\d]*", re.IGNORECASE
)
_COMMA = re.compile("[,،、，]")


def extract_main_text(markup: Column | str = "html") -> Column:
    """Extract the article from each full page, one block per line in document order, with whitespace collapsed.

    Null, empty and boilerplate-only pages yield an empty string. Malformed markup is parsed on a best-effort basis,
    and score ties go to the first container.
    """
    return map_texts(
        lambda pages: pa.array(map(extract_article, pages.to_pylist()), pa.string()),
        "string",
        markup,
    )


@dataclass(eq=False)
class _Node:
    """An element and its scoring state. ``container`` is the nearest candidate container enclosing its text."""

    tag: str
    parent: _Node | None
    names: frozenset[str] = frozenset()
    classes: str = ""
    has_title: bool = False
    dropped: bool = False
    in_link: bool = False
    in_code: bool = False
    in_article: bool = False
    container: _Node | None = None
    chars: int = 0
    link_chars: int = 0
    links: int = 0
    points: float = 0.0
    kept: bool = False

    @property
    def marks_article(self) -> bool:
        return self.tag in _MAIN_WORDS or not self.names.isdisjoint(_MAIN_WORDS)

    @property
    def link_density(self) -> float:
        return self.link_chars / max(self.chars, 1)

    @property
    def is_menu(self) -> bool:
        return self.links >= _MENU_LINKS and self.link_density > _MENU_LINK_DENSITY

    @property
    def score(self) -> float:
        if self.marks_article and self.points:
            return (_ARTICLE_FACTOR * self.points + _ARTICLE_POINTS) * (
                1 - self.link_density
            )
        return (
            (_TITLE_FACTOR if self.has_title else 1)
            * self.points
            * (1 - self.link_density)
        )


def extract_article(markup: str) -> str:
    """Extract the article text from a single page. See ``extract_main_text``."""
    page = parse_page(markup)
    nodes = _remove_boilerplate(page)
    _score_nodes(nodes, page)
    top_node = max(nodes, key=lambda node: node.score)
    if (top_score := top_node.score) == 0:
        return ""
    top_node = _expand_to_wrapper(top_node)
    for node in nodes:
        is_continuation = node.parent is top_node.parent and _is_article_continuation(
            top_node, top_score, node
        )
        is_nested_content = (
            node.parent is not None and node.parent.kept and not node.is_menu
        )
        node.kept = not node.dropped and (
            node is top_node or is_continuation or is_nested_content
        )
    lines = (
        " ".join("".join(text for idx, text in block if nodes[idx].kept).split())
        for block in page.blocks
    )
    return "\n".join(filter(None, lines))


def _remove_boilerplate(page: Page) -> list[_Node]:
    """Build the nodes and mark boilerplate as dropped, keeping suspected boilerplate that wraps the main content."""
    wrappers = _find_main_content_wrappers(page.elements)
    comment_sections = _find_comment_sections(page)
    nodes = [_Node("body", None)]
    nodes[0].container = nodes[0]
    for idx, element in enumerate(page.elements[1:], start=1):
        tag, parent = element.tag, nodes[element.parent]
        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(element.attributes)
        }
        names = (
            frozenset()
            if parent.in_code or parent.dropped
            else _extract_name_words(tag, attributes)
        )
        node = _Node(
            tag,
            parent,
            names,
            attributes.get("class", ""),
            links=tag == "a" and "href" in attributes,
        )
        node.in_link, node.in_code = (
            parent.in_link or node.links > 0,
            parent.in_code or tag in ("code", "pre"),
        )
        node.in_article = (
            parent.in_article
            or tag in _MAIN_WORDS
            or not names.isdisjoint(_ARTICLE_WORDS)
        )
        is_page_header = (
            (tag == "header" or "header" in names)
            and not node.in_article
            and tag not in HEADING_TAGS
        )
        likely_boilerplate = (
            tag == "form"
            or is_page_header
            or idx in comment_sections
            or not names.isdisjoint(_BOILERPLATE_WORDS)
        )
        always_drop = (
            parent.dropped or tag in _BOILERPLATE_TAGS or _is_hidden(attributes)
        )
        node.dropped = always_drop or (likely_boilerplate and idx not in wrappers)
        node.container = (
            node if is_block(element) and tag not in _TEXT_TAGS else parent.container
        )
        node.container.has_title |= tag == "h1" and not node.dropped
        nodes.append(node)
    return nodes


def _find_main_content_wrappers(elements: list[Element]) -> set[int]:
    """Return the indices of elements that wrap the main content.

    A wrapper contains the last ``main``, or most paragraphs and the last ``h1``, or is a form containing the last
    ``nav`` or ``article``.
    """
    paragraph_counts = [element.tag == "p" for element in elements]
    for idx in range(len(elements) - 1, 0, -1):
        paragraph_counts[elements[idx].parent] += paragraph_counts[idx]
    last_idx_by_tag = {element.tag: idx for idx, element in enumerate(elements)}

    def iter_self_and_ancestors(tag: str) -> Iterator[int]:
        idx = last_idx_by_tag.get(tag, 0)
        while idx:
            yield idx
            idx = elements[idx].parent

    return {
        *iter_self_and_ancestors("main"),
        *(
            idx
            for idx in iter_self_and_ancestors("h1")
            if paragraph_counts[idx] > max(1, paragraph_counts[0] / 2)
        ),
        *(
            idx
            for tag in ("nav", "article")
            for idx in iter_self_and_ancestors(tag)
            if elements[idx].tag == "form"
        ),
    }


def _find_comment_sections(page: Page) -> set[int]:
    """Return the indices of elements that begin with a heading such as "12 Comments"."""
    headings = (
        block[0]
        for block in page.blocks
        if page.elements[block[0][0]].tag in ("h2", "h3", "h4")
    )
    return {
        idx - 1
        for idx, text in headings
        if page.elements[idx].parent == idx - 1 and _COMMENTS_HEADING.fullmatch(text)
    }


def _extract_name_words(tag: str, attributes: dict[str, str]) -> frozenset[str]:
    """Extract keywords from an element's class, id and role. Heading ids are skipped as they only repeat the text."""
    attr_names = ("class", "role") if tag in HEADING_TAGS else ("class", "id", "role")
    tokens = (
        token
        for attr_name in attr_names
        for token in attributes.get(attr_name, "").split()
    )
    word_sets = (
        {word.lower() for word in _NAME_WORD.findall(token)} for token in tokens
    )
    return frozenset().union(*filter(_QUALIFIERS.isdisjoint, word_sets))


def _is_hidden(attributes: dict[str, str]) -> bool:
    has_hidden_style = _HIDDEN_STYLE.search(attributes.get("style", "")) is not None
    return (
        has_hidden_style
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    )


def _score_nodes(nodes: list[_Node], page: Page) -> None:
    for block in page.blocks:
        text_runs = [
            (nodes[idx], text.strip()) for idx, text in block if not nodes[idx].dropped
        ]
        for node, text in text_runs:
            node.chars += len(text)
            node.link_chars += len(text) * node.in_link
        if text := "".join(text for _, text in text_runs):
            block_score = (
                min(len(text) / 25, 1)
                + min(len(text) / 100, 10)
                + len(_COMMA.findall(text))
            )
            _propagate_score(text_runs[0][0].container, block_score)
    for node in reversed(nodes[1:]):
        node.parent.chars += node.chars
        node.parent.link_chars += node.link_chars
        node.parent.links += node.links


def _propagate_score(container: _Node | None, block_score: float) -> None:
    """A table cell can win, as it does in pages that are laid out by a table, but rows and tables cannot."""
    for weight in _ANCESTOR_WEIGHTS:
        while container and container.tag in _TABLE_TAGS and container.tag != "td":
            container = container.parent.container
        if container:
            container.points += weight * block_score
            container = container.parent and container.parent.container


def _expand_to_wrapper(node: _Node) -> _Node:
    """Expand a container to the ``article`` element it mostly fills, or else to a wrapper with no other text."""
    ancestor = node
    while (
        ancestor.tag != "article"
        and ancestor.parent
        and ancestor.parent.chars < 2 * node.chars
    ):
        ancestor = ancestor.parent
    if ancestor.tag == "article":
        return ancestor
    while node.tag != "main" and node.parent and node.parent.chars == node.chars:
        node = node.parent
    return node


def _is_article_continuation(top_node: _Node, top_score: float, sibling: _Node) -> bool:
    """Return whether a sibling of the top-scoring container continues the article.

    A semantic container such as ``article`` or ``main`` is treated as complete, so only an ``h1`` or a sibling with
    the same tag can extend it.
    """
    if sibling.link_density >= _MAX_LINK_DENSITY and sibling.tag not in HEADING_TAGS:
        return False
    if top_node.tag in _MAIN_WORDS and sibling.tag != top_node.tag:
        return sibling.tag == "h1"
    if sibling.tag in _TEXT_TAGS or sibling.tag in ("header", "table"):
        return True
    if (sibling.tag, sibling.classes) != (top_node.tag, top_node.classes):
        return sibling.score >= max(_STRANGER_SHARE * top_score, _STRANGER_POINTS)
    return (
        top_node.tag == "section"
        or bool(top_node.classes)
        or sibling.score >= _SIBLING_SCORE_RATIO * top_score
    )
