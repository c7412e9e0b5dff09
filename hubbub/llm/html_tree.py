"""A lenient HTML parser that keeps what text extraction needs: elements, a few attributes and visible text."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

# Tag names grouped by their role in HTML.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset(
    "article aside body center details dialog div footer form header main nav section td".split()
)
BLOCK_TAGS = (
    HEADING_TAGS
    | CONTAINER_TAGS
    | frozenset(
        "address blockquote caption dd dl dt fieldset figcaption figure hgroup hr legend li menu ol p pre summary "
        "table tbody tfoot th thead tr ul".split()
    )
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = (
    "iframe noembed noframes noscript script style template textarea title".split()
)
_IMPLIED_TAGS = frozenset("body head html".split())
# Start tag -> (tags it implicitly closes, boundary tags that stop the search for an element to close).
_AUTO_CLOSE_RULES = {
    "li": ({"li"}, {"menu", "ol", "ul"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, BLOCK_TAGS),
}

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<closing>/?)(?P<tag>[A-Za-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in _INVISIBLE_TAGS
}
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


@dataclass(eq=False, slots=True)
class Node:
    """An HTML element, or a text node if ``tag`` is empty."""

    tag: str
    parent: Node | None = field(default=None, repr=False)
    attributes: dict[str, str] = field(default_factory=dict)
    text: str = ""
    children: list[Node] = field(default_factory=list, repr=False)

    def ancestry(self) -> Iterator[Node]:
        """Yield this node, then its ancestors up to the root."""
        node = self
        while node:
            yield node
            node = node.parent


def parse_html(markup: str) -> list[Node]:
    """Parse HTML into nodes in document order, starting with the body. Scripts, styles and comments are skipped."""
    nodes = [Node("body")]
    open_nodes = nodes.copy()
    open_tag_counts = Counter()

    def append_node(node: Node) -> None:
        node.parent.children.append(node)
        nodes.append(node)

    def close_element(
        tags: set[str] | frozenset[str], boundary_tags: set[str] | frozenset[str]
    ) -> None:
        if not any(open_tag_counts[tag] for tag in tags):
            return
        for depth in range(len(open_nodes) - 1, 0, -1):
            if open_nodes[depth].tag in tags:
                while len(open_nodes) > depth:
                    open_tag_counts[open_nodes.pop().tag] -= 1
                return
            if open_nodes[depth].tag in boundary_tags:
                return

    for text, match in _tokenize_html(markup):
        if text:
            append_node(
                Node(
                    "",
                    open_nodes[-1],
                    text=(
                        html.unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
                        if "&" in text
                        else text
                    ),
                )
            )
        if (
            not match
            or not match["tag"]
            or (tag := match["tag"].lower()) in _IMPLIED_TAGS
        ):
            continue
        if match["closing"] and tag != "br":
            if tag == "p" and not open_tag_counts[tag]:
                append_node(Node(tag, open_nodes[-1]))
            close_element(HEADING_TAGS if tag in HEADING_TAGS else {tag}, {"table"})
            continue
        if tag in BLOCK_TAGS:
            close_element({"p"}, CONTAINER_TAGS)
        if tag in _AUTO_CLOSE_RULES:
            close_element(*_AUTO_CLOSE_RULES[tag])
        attributes = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE_PATTERN.findall(match["attributes"])
        }
        append_node(Node(tag, open_nodes[-1], attributes))
        if tag not in _VOID_TAGS and not (
            tag in ("svg", "math") and match["attributes"].endswith("/")
        ):
            open_nodes.append(nodes[-1])
            open_tag_counts[tag] += 1
    return nodes


def _tokenize_html(markup: str) -> Iterator[tuple[str, re.Match | None]]:
    """Yield each text run with the markup match that follows it, or None for invisible elements and end of input."""
    position = 0
    while match := _MARKUP_PATTERN.search(markup, position):
        end_pattern = (
            None
            if match["closing"]
            else _END_TAG_PATTERNS.get((match["tag"] or "").lower())
        )
        yield markup[position : match.start()], None if end_pattern else match
        position = (
            end_pattern.search(markup, match.end()).end()
            if end_pattern
            else match.end()
        )
    yield markup[position:], None
