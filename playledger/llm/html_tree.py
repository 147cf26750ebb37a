"""Parse real-world HTML into a tree of block elements and text runs."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Standard HTML element names, grouped by how they affect text extraction.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture q ruby s"
    " samp small span strike strong sub sup time tt u var".split()
)
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
_IMPLIED_TAGS = frozenset({"html", "head", "body"})
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title"
    " video".split()
)
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class Node:
    """A block element, or a text run between blocks if `tag` is empty.

    Inline elements are merged into their text run; `links` and `link_chars` count its hyperlinks.
    """

    tag: str
    parent: Node | None
    attributes: dict[str, str] = field(default_factory=dict)
    children: list[Node] = field(default_factory=list)
    parts: list[str] = field(default_factory=list)
    links: int = 0
    link_chars: int = 0
    visible: bool = True


def parse(html: str) -> list[Node]:
    """Return visible nodes in document order, body first. Malformed HTML is repaired or skipped."""
    builder = _TreeBuilder()
    builder.feed(html.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}"))
    builder.close()
    return builder.nodes


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.nodes = [Node("body", None)]
        self._block = self.nodes[0]
        self._open = Counter()
        self._run = None
        self._link_within = None

    def handle_starttag(self, tag, attrs):
        if tag in _IMPLIED_TAGS or tag in _VOID_TAGS:
            return
        if tag in ("br", "hr"):
            return self.handle_data(" ")
        attributes = {name: value or "" for name, value in attrs}
        hidden = tag in _NON_CONTENT_TAGS or _is_hidden(attributes)
        if tag in _INLINE_TAGS and not hidden and not self._open[tag]:
            if tag == "a":
                self._link_within = self._block if "href" in attributes else None
            return

        while self._ends_before(tag):
            self._leave_block()
        self._block = Node(
            tag, self._block, attributes, visible=self._block.visible and not hidden
        )
        self._open[tag] += 1
        if self._block.visible:
            self._attach(self._block)
            self._run = None

    def handle_endtag(self, tag):
        if tag in HEADINGS and self._block.tag in HEADINGS:
            tag = self._block.tag
        if self._open[tag]:
            while self._leave_block() != tag:
                pass
        elif tag == "a":
            self._link_within = None
        elif tag == "p":
            self.handle_data(" ")

    def handle_data(self, data):
        if not self._block.visible or (self._run is None and not data.strip()):
            return
        if self._run is None:
            self._run = self._attach(Node("", self._block))
        self._run.parts.append(data)
        if self._link_within and data.strip():
            self._run.links += 1
            self._run.link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, start, report=1):
        """Parse `<![...]>` as a comment, as browsers do. Some Python versions raise on it."""
        return self.parse_bogus_comment(start, report)

    def _ends_before(self, tag: str) -> bool:
        if self._block.tag == "p":
            return tag not in _INLINE_TAGS and tag not in _NON_CONTENT_TAGS
        return tag in _IMPLICITLY_CLOSED_BY.get(self._block.tag, ())

    def _attach(self, node: Node) -> Node:
        node.parent.children.append(node)
        self.nodes.append(node)
        return node

    def _leave_block(self) -> str:
        closed_block, self._block = self._block, self._block.parent
        self._open[closed_block.tag] -= 1
        if closed_block.visible:
            self._run = None
        if closed_block is self._link_within:
            self._link_within = None
        return closed_block.tag


def _is_hidden(attributes: dict[str, str]) -> bool:
    return bool(attributes) and (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
    )
