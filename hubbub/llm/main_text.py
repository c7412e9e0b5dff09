"""Main text extraction from web pages using composite text density (Sun, Song and Liao, SIGIR 2011).

Prose has many characters per tag and few links. Each node gets a density score on that basis, and the container with
the highest sum of child densities is the top candidate. The minimum density on its path to the body is the threshold
for including other nodes. Elements marked up as menus, adverts or comments are counted as link text.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from hubbub.llm.html_tree import (
    BLOCK_TAGS,
    CONTAINER_TAGS,
    HEADING_TAGS,
    Node,
    parse_html,
)

# Tags, roles and class/id keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies copyright foot footer gdpr masthead menu modal nav navbar navigation newsletter notice pager pagination "
    "popup promo related replies reply respond share sharing side sidebar signup social sponsor sponsored subscribe "
    "toolbar topbar widget".split()
)
_NAME_PART_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Class names and ids that describe a wrapper's contents or category, such as "has-sidebar" and "tag-social".
_DESCRIPTIVE_NAME_PATTERN = re.compile(
    r"(?<!\S)(?:category|has|no|tag|with|without)[-_]\S*"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# An element that reaches this link count and link density and contains no prose is treated as a menu or advert.
_LINK_LIST_MIN_LINKS = {"div": 1, "section": 1, "ol": 2, "td": 2, "ul": 2}
_LINK_DENSITY_THRESHOLD = 0.8
# Boost content under the page title so that a short article outscores a longer comment thread.
_TITLE_FACTOR = 3
# Weight <article> content above other paragraphs, and well above loose text such as adverts.
_ARTICLE_FACTOR = 2
_LOOSE_TEXT_FACTOR = 0.25
# Containers elsewhere on the page must reach this fraction of the top candidate's density sum.
_CANDIDATE_SCORE_RATIO = 0.5


@dataclass(slots=True)
class NodeStats:
    """Statistics for a node's subtree. ``aside`` marks boilerplate that is excluded from the output."""

    chars: int = 0
    tags: int = 0
    link_chars: int = 0
    link_tags: int = 0
    has_title: bool = False
    has_main: bool = False
    has_prose: bool = False
    aside: bool = False
    density: float = 0.0
    density_sum: float = 0.0


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with ``text`` from `extract_article_text`. Overwrites any ``text``; other columns are kept."""

    @arrow_udf("string")
    def extract_text_udf(markup: pa.Array) -> pa.Array:
        return pa.array(
            (extract_article_text(page.as_py()) for page in markup), pa.string()
        )

    return pages.withColumn("text", extract_text_udf("html")).drop("html")


def extract_article_text(markup: str | None) -> str:
    """Return a page's article text (empty if none), collapsing whitespace and block boundaries to single spaces."""
    nodes = parse_html(markup or "")
    stats = measure(nodes)
    content_nodes = _select_content_nodes(nodes[0], stats)
    parts, stack = [], [(nodes[0], False)]
    while stack:
        node, in_content = stack.pop()
        if node is None or node.tag in BLOCK_TAGS or node.tag == "br":
            parts.append(" ")
        if node is None or stats[node].aside:
            continue
        in_content = in_content or node in content_nodes
        if in_content:
            parts.append(node.text)
        if node.tag in BLOCK_TAGS:
            stack.append((None, False))
        stack.extend((child, in_content) for child in reversed(node.children))
    return " ".join("".join(parts).split())


def measure(nodes: list[Node]) -> dict[Node, NodeStats]:
    """Aggregate counts bottom-up, then compute each node's composite density and the sum of its child densities."""
    stats = {node: NodeStats(chars=len(" ".join(node.text.split()))) for node in nodes}
    enclosing_tags = {nodes[0]: ""}
    for node in nodes[1:]:
        enclosing_tags[node] = (
            node.parent.tag
            if node.parent.tag in ("article", "main")
            else enclosing_tags[node.parent]
        )
    page_chars = sum(node_stats.chars for node_stats in stats.values())

    for node in reversed(nodes[1:]):
        node_stats, parent_stats = stats[node], stats[node.parent]
        node_stats.has_title |= node.tag == "h1"
        node_stats.has_main |= _is_main(node)
        wraps_page = node_stats.has_main or (
            node_stats.has_title
            and 2 * (node_stats.chars - node_stats.link_chars) > page_chars
        )
        node_stats.aside = (
            bool(node.tag)
            and not wraps_page
            and _is_marked_boilerplate(node, enclosing_tags[node])
        )
        if node_stats.aside or (node.tag == "a" and "href" in node.attributes):
            node_stats.link_chars, node_stats.link_tags = (
                node_stats.chars,
                node_stats.link_tags + 1,
            )
        has_low_link_density = (
            node_stats.link_chars < _LINK_DENSITY_THRESHOLD * node_stats.chars
        )
        node_stats.has_prose |= has_low_link_density and (
            node.tag == "p" or node.tag in CONTAINER_TAGS
        )
        if node_stats.link_tags >= _LINK_LIST_MIN_LINKS.get(node.tag, math.inf):
            node_stats.aside |= not (
                has_low_link_density or node_stats.has_prose or node_stats.has_title
            )
        parent_stats.chars += node_stats.chars
        parent_stats.tags += node_stats.tags + bool(node.tag)
        parent_stats.link_chars += node_stats.link_chars
        parent_stats.link_tags += node_stats.link_tags
        parent_stats.has_title |= node_stats.has_title and not node_stats.aside
        parent_stats.has_prose |= node_stats.has_prose and not node_stats.aside
        parent_stats.has_main |= node_stats.has_main

    for node, node_stats in stats.items():
        node_stats.density = _composite_density(node_stats, stats[nodes[0]])
        if node.parent:
            stats[node.parent].density_sum += node_stats.density
    return stats


def _composite_density(stats: NodeStats, body_stats: NodeStats) -> float:
    """Compute characters per tag, weighted by the node's inverse link density relative to the whole body."""
    if stats.chars == stats.link_chars:
        return 0.0
    n_tags = max(stats.tags, 1)
    expected_links = stats.chars * (
        stats.link_chars / (stats.chars - stats.link_chars)
        + max(body_stats.link_chars, 1) / body_stats.chars
    )
    inverse_link_density = (
        stats.chars / max(stats.link_chars, 1) * n_tags / max(stats.link_tags, 1)
    )
    return (
        stats.chars
        / n_tags
        * math.log(1 + inverse_link_density, math.log(expected_links + math.e))
    )


def _is_main(node: Node) -> bool:
    return node.tag == "main" or node.attributes.get("role") == "main"


def _is_marked_boilerplate(node: Node, enclosing_tag: str) -> bool:
    """Check if a node is marked up as boilerplate. ``enclosing_tag`` is its nearest article or main ancestor, if any.

    Inside those elements a header is treated as the title, and an article nested in an article as a comment.
    """
    if (
        node.tag in _BOILERPLATE_TAGS
        or node.tag == enclosing_tag == "article"
        or (node.tag == "header" and not enclosing_tag)
    ):
        return True
    if not (attrs := node.attributes):
        return False
    names = _DESCRIPTIVE_NAME_PATTERN.sub(
        "", f"{attrs.get('class', '')} {attrs.get('id', '')}"
    )
    named_by_content = node.tag in HEADING_TAGS or node.parent.tag in ("code", "pre")
    words = (
        set()
        if named_by_content
        else {word.lower() for word in _NAME_PART_PATTERN.findall(names)}
    )
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    )
    is_page_header = (
        "header" in words
        and not enclosing_tag
        and not words & {"article", "entry", "post"}
    )
    return bool(
        is_hidden
        or is_page_header
        or words & _BOILERPLATE_WORDS
        or attrs.get("role") in _BOILERPLATE_ROLES
    )


def _select_content_nodes(body: Node, stats: dict[Node, NodeStats]) -> set[Node]:
    """Select the nodes that contain the article text."""

    def get_boosted_density(node: Node) -> float:
        return stats[node].density * (_ARTICLE_FACTOR if node.tag == "article" else 1)

    def iter_subtree(root: Node, threshold: float = 0.0) -> Iterator[Node]:
        stack = [root]
        while stack:
            yield (node := stack.pop())
            dense_children = (
                child
                for child in reversed(node.children)
                if get_boosted_density(child) >= threshold
            )
            stack.extend(
                child
                for child in dense_children
                if child.tag and not stats[child].aside
            )

    def get_weight(node: Node) -> float:
        if node in article_nodes:
            return _ARTICLE_FACTOR
        is_loose_text = article_nodes and not any(
            child.tag in (*HEADING_TAGS, "p", "br") for child in node.children
        )
        return _LOOSE_TEXT_FACTOR if is_loose_text else 1

    def find_top_candidate(candidates: Iterable[Node]) -> Node | None:
        text_containers = (
            node
            for node in candidates
            if node.tag in CONTAINER_TAGS and stats[node].density_sum > 0
        )
        return max(
            text_containers,
            key=lambda node: get_weight(node) * _weighted_density_sum(node, stats),
            default=None,
        )

    visible_nodes = list(iter_subtree(body))
    titled_articles = [
        node
        for node in visible_nodes
        if node.tag == "article" and stats[node].has_title
    ]
    article_nodes = {
        node for article in titled_articles for node in iter_subtree(article)
    }
    search_roots = titled_articles + (list(filter(_is_main, visible_nodes)) or [body])
    top_candidate = find_top_candidate(
        node for root in search_roots for node in iter_subtree(root)
    ) or find_top_candidate(visible_nodes)
    if top_candidate is None:
        return set()
    if _is_paragraph(top_candidate, stats):
        top_candidate = top_candidate.parent
    top_score = _weighted_density_sum(top_candidate, stats)
    # Expand to the outermost enclosing article to include its title, lead and captions.
    top_candidate = [
        top_candidate,
        *(node for node in top_candidate.ancestry() if node.tag == "article"),
    ][-1]

    path = list(top_candidate.ancestry())
    threshold = min(stats[node].density for node in path)
    content_nodes = {top_candidate}
    for node in iter_subtree(next(filter(_is_main, path), body), threshold):
        if node.tag in CONTAINER_TAGS and node not in path:
            is_continuation = node.parent is top_candidate.parent and _style_key(
                node
            ) == _style_key(top_candidate) != ("div", None)
            has_high_score = (
                _weighted_density_sum(node, stats) >= _CANDIDATE_SCORE_RATIO * top_score
            )
            is_teaser = (
                node in article_nodes
                and top_candidate in article_nodes
                and not has_high_score
            )
            if (is_continuation and not is_teaser) or (
                has_high_score and not stats[top_candidate].has_title
            ):
                content_nodes.add(node)
        elif node.parent is top_candidate.parent is not body and node not in path:
            content_nodes.add(node)
    return content_nodes | {
        node
        for node in (top_candidate.parent or top_candidate).children
        if node.tag == "h1"
    }


def _is_paragraph(node: Node, stats: dict[Node, NodeStats]) -> bool:
    """Check if a div acts as a paragraph: no block children, and a heading or <p> sibling or no boilerplate sibling."""
    if (
        node.tag != "div"
        or node.parent.tag == "body"
        or any(child.tag in BLOCK_TAGS for child in node.children)
    ):
        return False
    siblings = node.parent.children
    return any(sibling.tag in (*HEADING_TAGS, "p") for sibling in siblings) or not any(
        stats[sibling].aside for sibling in siblings
    )


def _weighted_density_sum(node: Node, stats: dict[Node, NodeStats]) -> float:
    """Sum a node's child densities, giving containers half weight so that a wrapper does not outscore its contents."""
    container_density = sum(
        stats[child].density for child in node.children if child.tag in CONTAINER_TAGS
    )
    has_title = any(child.tag == "h1" for child in node.children)
    return (stats[node].density_sum - container_density) * (
        _TITLE_FACTOR if has_title else 1
    ) + container_density / 2


def _style_key(node: Node) -> tuple[str, str | None]:
    return node.tag, node.attributes.get("class")
