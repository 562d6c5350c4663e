"""Extract the main article from a page's lines, using its markup and text distribution."""

from __future__ import annotations

from collections.abc import Iterable
from operator import attrgetter

from tidemark.llm.dom import PROSE_TAGS, Node, Page

# A line's block node, its text, and the number of characters inside links.
Line = tuple[Node, str, int]

# If no markup identifies the article, fall back to a container with at least this fraction of the text.
_ARTICLE_TEXT_RATIO = 2 / 3
# A main-content element is treated as a teaser if it lacks the title and has less than this fraction.
_TEASER_TEXT_RATIO = 1 / 10

_CONTAINER_TAGS = ("article", "div", "form", "main", "section")


def select_article_lines(page: Page, lines: list[Line]) -> list[Line]:
    """Return the `lines` under the article's root node, excluding navigation menus."""
    lines = _drop_boilerplate(lines)
    char_counts = _sum_subtrees(
        (node, len(text) - link_chars) for node, text, link_chars in lines
    )
    link_char_counts = _sum_subtrees(
        (node, link_chars) for node, _, link_chars in lines if link_chars
    )
    title_counts = _sum_subtrees((node, 1) for node, _, _ in lines if node.tag == "h1")
    root = _find_article_root(char_counts, title_counts) or page.root
    article_nodes = {root}
    menu_nodes = set()
    prose_nodes = set()
    paragraph_parents = {node.parent for node in char_counts if node.tag == "p"} - {
        page.root
    }
    for node in _sort_by_depth(char_counts):
        if node.parent in article_nodes:
            article_nodes.add(node)
        # Treat any container with high link density as a menu, unless it is part of the article's prose.
        is_among_paragraphs = (
            node.tag in PROSE_TAGS and node.parent in paragraph_parents
        )
        if node.parent in prose_nodes or node.tag == "article" or is_among_paragraphs:
            prose_nodes.add(node)
        is_link_dense = (
            node.children
            and node not in prose_nodes
            and link_char_counts.get(node, 0) > 2 * char_counts[node]
        )
        if node is not root and (node.parent in menu_nodes or is_link_dense):
            menu_nodes.add(node)

    def is_article_content(node: Node) -> bool:
        return node not in menu_nodes and (
            node in article_nodes or node.tag == "h1" and root not in title_counts
        )

    return [line for line in lines if is_article_content(line[0])]


def _sum_subtrees(node_values: Iterable[tuple[Node, int]]) -> dict[Node, int]:
    """Return the subtree sum for each given node and all of its ancestors."""
    totals = {}
    for node, value in node_values:
        ancestor = node
        while ancestor and ancestor not in totals:
            totals[ancestor], ancestor = 0, ancestor.parent
        totals[node] += value
    for node in reversed(_sort_by_depth(totals)):
        if node.parent:
            totals[node.parent] += totals[node]
    return totals


def _sort_by_depth(nodes: Iterable[Node]) -> list[Node]:
    return sorted(nodes, key=attrgetter("depth"))


def _drop_boilerplate(lines: list[Line]) -> list[Line]:
    """Drop lines under boilerplate elements, unless the element contains the title and most of the text.

    Such an element is really a page wrapper, for example a form or a container named after its sidebar.
    """
    char_counts = _sum_subtrees((node, len(text)) for node, text, _ in lines)
    title_counts = _sum_subtrees((node, 1) for node, _, _ in lines if node.tag == "h1")
    half_total = sum(len(text) for _, text, _ in lines) / 2
    wrappers = {
        node
        for node in title_counts
        if node.tag in _CONTAINER_TAGS and char_counts[node] > half_total
    }
    boilerplate_nodes = set()
    for node in _sort_by_depth(char_counts):
        if node.parent in boilerplate_nodes or node.side and node not in wrappers:
            boilerplate_nodes.add(node)
    return [line for line in lines if line[0] not in boilerplate_nodes]


def _find_article_root(
    char_counts: dict[Node, int], title_counts: dict[Node, int]
) -> Node | None:
    """Return the best main-content element, falling back to the deepest container with most of the text.

    An `article` is preferred over a larger `main` if it has at least half as much text, or all the titles.
    """
    total_chars = max(char_counts.values(), default=0)
    total_titles = max(title_counts.values(), default=None)
    main_nodes = [node for node in char_counts if node.is_main]
    best = max(main_nodes, key=char_counts.get, default=None)
    article = max(
        (node for node in main_nodes if node.tag == "article"),
        key=char_counts.get,
        default=best,
    )
    if best and (
        2 * char_counts[article] >= char_counts[best]
        or title_counts.get(article, 0) == total_titles
    ):
        best = article
    if best and (
        char_counts[best] >= _TEASER_TEXT_RATIO * total_chars
        or title_counts.get(best, 0) == total_titles
    ):
        return best
    containers = [
        node
        for node in char_counts
        if node.children
        and node.label not in PROSE_TAGS
        and char_counts[node] >= _ARTICLE_TEXT_RATIO * total_chars
    ]
    return max(containers, key=attrgetter("depth"), default=None)
