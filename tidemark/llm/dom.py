"""Task-local HTML parsing: convert a page into a tree of block elements and their lines of text."""

from __future__ import annotations

import html
import re
from collections import Counter
from itertools import groupby
from operator import attrgetter

from tidemark.llm.tree_matching import Shape

# Elements that start a new line. All others are inline and add no node to the tree.
BLOCK_TAGS = frozenset(
    "address article aside blockquote button caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre "
    "section select summary table tbody td tfoot th thead tr ul".split()
)
# Body text blocks. Any number of consecutive ones can share a single template slot.
PROSE_TAGS = frozenset("blockquote dl h2 h3 h4 h5 h6 ol p pre table ul".split())
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags, ARIA roles and class/id tokens that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside button dialog footer form menu nav select".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split()
)
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies footer masthead menu nav navbar navigation newsletter notice popup promo related "
    "replies share sidebar social sponsor sponsored subscribe".split()
)
# Layout tokens allowed alongside a boilerplate token, as in "comment-list". Any other token, as in
# "related-work", means the name describes a topic instead.
LAYOUT_NAMES = frozenset(
    "and area articles bar block body bottom box button buttons col column container content desktop form "
    "global header icons inline inner item items js label left link links list main media mobile modal "
    "news outer page panel post posts primary reader right secondary section side signup site slot space "
    "sticky stories text thread tools top unit user widget wrap wrapper".split()
)
# Non-block elements that have no content, or whose class and id describe the whole page.
UNCLASSIFIED_TAGS = frozenset(
    "area base body col embed head html img input link meta source track wbr".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (?P<raw>script|style|title|textarea|noscript|template|iframe|svg)(?=[\s/>])
             (?:[^<>]*/>|.*?(?:</(?P=raw)\s*>|\Z))
           | (?P<end>/?)(?P<tag>[a-z][^\s/>]*+)
             (?P<attributes>(?:[^>=]++|=\s*"[^"]*+"|=\s*'[^']*+'|=)*+)(?:>|\Z)
           | [!?/][^>]*+(?:>|\Z) )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_RELEVANT_ATTRIBUTE_PATTERN = re.compile(
    "class|hidden|id|itemprop|role|style", re.IGNORECASE
)

_LIST_LENGTH = 4
_PROSE_SHAPE = Shape("prose")


class Node:
    """An HTML element. `side` is true if its markup identifies it as boilerplate or hidden.

    `in_main` is true if it or an ancestor is marked as main content. `runs` groups its children into
    runs of repeated structure, and its `shape` has one child per run.
    """

    __slots__ = (
        "children",
        "depth",
        "in_main",
        "is_main",
        "label",
        "parent",
        "runs",
        "shape",
        "side",
        "slot",
        "tag",
    )

    def __init__(self, tag: str, attributes: str, parent: Node | None):
        self.tag = self.label = tag
        self.parent = parent
        self.children = []
        self.runs = []
        self.slot = None
        self.depth = parent.depth + 1 if parent else 0
        self.is_main = tag in ("article", "main")
        self.side = tag in BOILERPLATE_TAGS or tag == "header" and not parent.in_main
        if _RELEVANT_ATTRIBUTE_PATTERN.search(attributes):
            self._read(
                {
                    name.lower(): "".join(value)
                    for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
                }
            )
        self.in_main = self.is_main or bool(parent and parent.in_main)

    def _read(self, attributes: dict[str, str]) -> None:
        name_tokens = [
            _NAME_PART_PATTERN.findall(name)
            for name in f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
        ]
        self.label = "-".join([self.tag, *(name_tokens[0] if name_tokens else ())])
        self.is_main |= (
            attributes.get("role") == "main"
            or attributes.get("itemprop") == "articleBody"
        )
        keyword_sets = (
            {token.lower() for token in tokens} - LAYOUT_NAMES for tokens in name_tokens
        )
        self.side |= (
            any(keywords and keywords <= BOILERPLATE_NAMES for keywords in keyword_sets)
            or attributes.get("role") in BOILERPLATE_ROLES
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
        )


class Page:
    """A parsed page: block `nodes` starting at `root`, and `lines` as (node, text, link character count)."""

    def __init__(self, source: str | None):
        self.root = Node("body", "", None)
        self.nodes = [self.root]
        self.lines: list[tuple[Node, str, int]] = []
        self._open = [self.root]
        self._pieces = []
        self._linked = 0
        self._in_link = False
        self._open_tags = Counter()
        # The inline element whose text is currently being skipped, and the nesting depth of its tag.
        self._muted, self._muted_depth = None, 0
        source, position = source or "", 0
        for match in _MARKUP_PATTERN.finditer(source):
            if match.start() > position:
                self._add_text(source[position : match.start()])
            position = match.end()
            if match["tag"]:
                self._add_tag(
                    match["tag"].lower(), bool(match["end"]), match["attributes"]
                )
        self._add_text(source[position:])
        self._end_line()
        for node in reversed(self.nodes):
            node.shape = (
                _PROSE_SHAPE if node.label in PROSE_TAGS else _compute_shape(node)
            )

    def _add_text(self, text: str) -> None:
        if self._muted:
            return
        self._pieces.append(html.unescape(text))
        if self._in_link:
            self._linked += len(self._pieces[-1].strip())

    def _add_tag(self, tag: str, is_end_tag: bool, attributes: str) -> None:
        if tag in ("br", "hr"):
            self._end_line()
        elif tag in BLOCK_TAGS:
            self._end_line()
            self._close(tag) if is_end_tag else self._start(tag, attributes)
        else:
            if tag == "a":
                self._in_link = not is_end_tag and "href" in attributes.lower()
            self._add_inline(tag, is_end_tag, attributes)

    def _add_inline(self, tag: str, is_end_tag: bool, attributes: str) -> None:
        if self._muted:
            self._muted_depth += (tag == self._muted.tag) * (-1 if is_end_tag else 1)
            self._muted = self._muted if self._muted_depth else None
        # Inside <pre>, a class such as "comment" is only used for syntax highlighting.
        elif attributes and not (
            is_end_tag
            or tag in UNCLASSIFIED_TAGS
            or attributes.endswith("/")
            or self._open_tags["pre"]
        ):
            if (node := Node(tag, attributes, self._open[-1])).side:
                self._muted, self._muted_depth = node, 1

    def _start(self, tag: str, attributes: str) -> None:
        while self._open[-1].tag == "p" or self._open[-1].tag in IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._pop()
        node = Node(tag, attributes, self._open[-1])
        node.parent.children.append(node)
        self.nodes.append(node)
        self._open.append(node)
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        while self._open_tags[tag]:
            if self._pop() == tag:
                return

    def _pop(self) -> str:
        node = self._open.pop()
        self._open_tags[node.tag] -= 1
        if self._muted and self._muted.parent is node:
            self._muted = None
        return node.tag

    def _end_line(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.lines.append((self._open[-1], text, self._linked))
            self._pieces, self._linked = [], 0


def _compute_shape(node: Node) -> Shape:
    """Group the node's children into `runs` and return its shape. Child shapes must already be computed."""
    for _, group in groupby(node.children, attrgetter("shape.key")):
        siblings = list(group)
        is_list = siblings[0].label in PROSE_TAGS or len(siblings) >= _LIST_LENGTH
        node.runs += [siblings] if is_list else [[sibling] for sibling in siblings]
    return Shape(node.label, [run[0].shape for run in node.runs])
