"""Extract the main text of web pages by composite text density.

Content tends to have long text and few tags, while navigation has short text and many links. Each
node gets a density score that separates the two, and the node with the highest sum of child
densities is taken to contain the article (Sun, Song and Liao, "DOM Based Content Extraction via
Text Density", 2011). The minimum density on the path from that node to the body is the per-page
threshold, used to include additional article sections and to remove link lists inside the article.

Text marked up as boilerplate (menus, adverts, comments, etc.) is counted as link text, so its
density is zero.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, length

from playledger.functions.columns import ColumnOrName
from playledger.llm.columns import sanitize_utf8
from playledger.llm.html_tree import HEADINGS, Node, parse

# Tag names, ARIA roles and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb"
    " breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies"
    " copyright dialog discussion disqus footer gdpr header masthead menu modal nav navbar"
    " navigation newsletter notice pager pagination popup promo recommended related replies reply"
    " respond responses share sharing sidebar signup social sponsor sponsored subscribe toolbar"
    " topbar widget".split()
)
_DESCRIPTIVE_CLASS = re.compile(r"\b(?:has|with|without|no|tag|category)[-_]\S+")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_PROSE_TAGS = HEADINGS | set("blockquote dd dl figure li ol p pre tbody ul".split())

# Density sum multipliers for nodes inside `<article>` or `<main>`, and for a headline's parent.
_DECLARED_BONUS, _HEADLINE_BONUS = 4, 2
# An element's text must exceed this multiple of the headline length to count as an article.
_MIN_ARTICLE_TO_HEADLINE_RATIO = 3
# Minimum text length of an additional article section, as a fraction of its sibling's.
_PART_SHARE = 0.25
# A block below the density threshold is dropped if its non-link text is under this fraction.
_PLAIN_SHARE = 0.3


@dataclass
class NodeStats:
    """Counts for a node's subtree and the densities derived from them."""

    text: str = ""
    chars: int = 0
    link_chars: int = 0
    furniture_chars: int = 0
    tags: int = 0
    links: int = 0
    declared: bool = False
    density: float = 0.0
    density_sum: float = 0.0

    @property
    def plain(self) -> int:
        return self.chars - self.link_chars - self.furniture_chars


def extract_main_text(pages: DataFrame, html: ColumnOrName = "html") -> DataFrame:
    """Add `text`, the `main_text` of the full page, and its length `n_chars` to every row.

    Null, empty and boilerplate-only pages yield an empty string, and identical pages yield the
    same text. Invalid UTF-8 bytes are decoded as U+FFFD. Pages are processed independently, so no
    shuffle is needed.
    """

    @arrow_udf("string")
    def main_text_udf(html_batch: pa.Array) -> pa.Array:
        return pa.array((main_text(item.as_py()) for item in html_batch), pa.string())

    extracted = pages.withColumn("text", main_text_udf(sanitize_utf8(html)))
    return extracted.withColumn("n_chars", length("text").cast("long"))


def main_text(html: str) -> str:
    """Return the article text in document order, with entities decoded and whitespace collapsed.

    Ties between subtrees are broken by document order. Arbitrarily deep nesting is supported.
    """
    nodes = parse(html)
    node_stats = compute_node_stats(nodes)

    def score_node(node: Node) -> float:
        bonus = _DECLARED_BONUS if node_stats[node].declared else 1
        if any(child.tag == "h1" for child in node.children):
            bonus *= _HEADLINE_BONUS
        return bonus * node_stats[node].density_sum

    path = list(
        _iter_ancestors(
            max(_select_headline_subtree(nodes, node_stats), key=score_node)
        )
    )
    threshold = min(node_stats[node].density for node in path)
    parts = set(_collect_article_parts(path, node_stats, threshold))
    content_nodes = set()
    blocks = []
    for node, stats in node_stats.items():
        is_part = node in parts and (stats.plain or node.tag == "h1")
        is_content = is_part or (
            node.parent in content_nodes and not _is_low_density(node, stats, threshold)
        )
        if is_content and stats.furniture_chars < stats.chars:
            content_nodes.add(node)
            blocks.append(stats.text)
    return " ".join(filter(None, blocks))


def compute_node_stats(nodes: list[Node]) -> dict[Node, NodeStats]:
    """Compute subtree counts and densities for every node of a parsed page."""
    node_stats = {
        node: NodeStats(" ".join("".join(node.parts).split())) for node in nodes
    }
    for node in nodes[1:]:
        node_stats[node].declared = node_stats[
            node.parent
        ].declared or _has_content_marker(node)
    boilerplate = _find_boilerplate_nodes(nodes, node_stats)

    for node in reversed(nodes):
        stats = node_stats[node]
        stats.chars += len(stats.text)
        stats.link_chars += min(node.link_chars, len(stats.text))
        stats.links += node.links
        stats.tags += node.links
        if node in boilerplate:
            stats.furniture_chars, stats.link_chars, stats.links = (
                stats.chars,
                0,
                stats.tags,
            )
        if node.parent:
            parent_stats = node_stats[node.parent]
            parent_stats.chars += stats.chars
            parent_stats.link_chars += stats.link_chars
            parent_stats.furniture_chars += stats.furniture_chars
            parent_stats.links += stats.links
            parent_stats.tags += stats.tags + bool(node.tag)

    body_stats = node_stats[nodes[0]]
    page_link_share = 1 - body_stats.plain / max(body_stats.chars, 1)
    for node, stats in node_stats.items():
        stats.density = composite_density(
            stats.chars, stats.plain, stats.tags, stats.links, page_link_share
        )
        if node.parent:
            node_stats[node.parent].density_sum += stats.density
    return node_stats


def composite_density(
    chars: int, plain_chars: int, tags: int, links: int, page_link_share: float
) -> float:
    """Return characters per tag, weighted up when links are rare, or 0 if all text is link text."""
    if not plain_chars:
        return 0.0
    link_chars = max(chars - plain_chars, 1)
    tags = max(tags, 1)
    links = max(links, 1)
    base = log(chars / plain_chars * link_chars + page_link_share * chars + e)
    return chars / tags * log((chars + 1) / link_chars * tags / links, base)


def _select_headline_subtree(
    nodes: list[Node], node_stats: dict[Node, NodeStats]
) -> list[Node]:
    """Return the `<article>` or `<main>` subtree with the headline and body text, or all nodes."""
    headlines = (
        n
        for n, stats in node_stats.items()
        if n.tag == "h1" and stats.furniture_chars < stats.chars
    )
    headline = next((node for node in headlines if node_stats[node].declared), None)
    for container in filter(_has_content_marker, _iter_ancestors(headline)):
        if (
            node_stats[container].plain
            > _MIN_ARTICLE_TO_HEADLINE_RATIO * node_stats[headline].chars
        ):
            subtree = {container: None}
            for node in nodes:
                if node.parent in subtree:
                    subtree[node] = None
            return list(subtree)
    return nodes


def _is_low_density(node: Node, stats: NodeStats, threshold: float) -> bool:
    """Check if an article node is a link list or a low-density `<div>` directly under the body."""
    if stats.density > threshold or (node.tag or node.parent.tag) == "h1":
        return False
    if node.tag == "div" and node.parent.parent is None:
        return stats.density <= threshold / 2
    return stats.plain < _PLAIN_SHARE * (stats.plain + stats.link_chars)


def _collect_article_parts(
    path: list[Node], node_stats: dict[Node, NodeStats], threshold: float
) -> list[Node]:
    """Return the first node of `path` plus the ancestors and siblings that complete the article."""
    for idx, node in enumerate(path):
        if node.tag == "article":
            return path[: idx + 1]
    idx = next(
        idx for idx, node in enumerate(path) if node.tag and node.tag not in _PROSE_TAGS
    )
    parts, container = path[: idx + 1], path[idx]
    for node in path[idx:-1]:
        is_thin_wrapper = (
            node_stats[node].plain * (1 - _PART_SHARE) <= node_stats[container].plain
        )
        for sibling in node.parent.children if is_thin_wrapper else ():
            stats = node_stats[sibling]
            has_same_markup = (sibling.tag, sibling.attributes) == (
                node.tag,
                node.attributes,
            )
            has_enough_text = stats.plain >= _PART_SHARE * node_stats[node].plain
            is_continuation = (
                has_same_markup
                and has_enough_text
                and stats.density >= threshold * _PART_SHARE
            )
            is_prose = (
                sibling.tag in _PROSE_TAGS or sibling.tag == node.tag == "section"
            )
            is_sibling_prose = (
                is_prose and node is container and node.parent.parent is not None
            )
            if sibling is not node and (
                is_continuation or is_sibling_prose or sibling.tag == "h1"
            ):
                parts.append(sibling)
    return parts


def _find_boilerplate_nodes(
    nodes: list[Node], node_stats: dict[Node, NodeStats]
) -> set[Node]:
    """Return the nodes marked up as boilerplate, including their descendants.

    There are two exceptions: an article or headline wrapper that contains most of the page's text,
    regardless of its name, and the headline in an article's own header.
    """
    subtree_chars = dict.fromkeys(nodes, 0)
    headline_wrappers = set()
    for node in reversed(nodes[1:]):
        subtree_chars[node] += len(node_stats[node].text)
        subtree_chars[node.parent] += subtree_chars[node]
        if node.tag in ("h1", "main") or node in headline_wrappers:
            headline_wrappers |= {node, node.parent}

    boilerplate, article_headers = set(), set()
    for node in nodes[1:]:
        if node.parent in boilerplate:
            boilerplate.add(node)
        elif node.tag != "h1" and (
            node.parent in article_headers or _has_boilerplate_name(node)
        ):
            if node not in headline_wrappers and node.tag != "article":
                boilerplate.add(node)
            elif 2 * subtree_chars[node] <= subtree_chars[nodes[0]] or node.tag in (
                "header",
                "nav",
            ):
                (article_headers if node_stats[node].declared else boilerplate).add(
                    node
                )
    return boilerplate


def _has_boilerplate_name(node: Node) -> bool:
    if node.tag in _BOILERPLATE_TAGS or not node.attributes:
        return node.tag in _BOILERPLATE_TAGS
    attr_values = " ".join(
        node.attributes.get(name, "") for name in ("class", "id", "role")
    )
    words = _NAME_WORD.findall(_DESCRIPTIVE_CLASS.sub("", attr_values))
    return not _BOILERPLATE_WORDS.isdisjoint(map(str.lower, words))


def _has_content_marker(node: Node) -> bool:
    markers = (node.tag, node.attributes.get("role"), node.attributes.get("itemprop"))
    return not {"article", "main", "articleBody"}.isdisjoint(markers)


def _iter_ancestors(node: Node | None) -> Iterator[Node]:
    while node:
        yield node
        node = node.parent
