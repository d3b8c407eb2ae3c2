"""Parse HTML into an element tree, tolerating malformed markup."""

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser

TEXT_TAG = "#text"
# HTML element categories: void (no end tag), inline, and skipped (no readable content).
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = frozenset(
    "#text a abbr acronym b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark nobr q"
    " rp rt ruby s samp script small span strike strong style sub sup svg time tt u var wbr".split()
)
SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")
# Start tag -> (tags it implicitly closes, scope tags that prevent this if they were opened more recently).
_IMPLIED_END_TAGS = {
    "a": (("a",), ()),
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr",), ("table",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
}
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass
class Node:
    """An element or text node. Its descendants follow it in the node list, up to index ``end`` (exclusive)."""

    tag: str
    parent: int
    end: int
    text: str = ""
    names: frozenset[str] = frozenset()
    hidden: bool = False


def parse(html: str) -> list[Node]:
    """Parse a page into a list of nodes in document order, rooted at the body.

    The list is flat so that deeply nested markup can be traversed without recursion. An element's ``names`` are the
    lowercased tokens of its class, id and role attributes.
    """
    builder = _TreeBuilder()
    builder.feed(html.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}"))
    builder.close()
    builder.end_from(0)
    return builder.nodes


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.nodes = [Node("body", 0, 1)]
        self._open = [0]
        self._open_blocks = [0]
        self._open_by_tag = defaultdict(list, body=[0])

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in _IMPLIED_END_TAGS:
            self._end_latest(*_IMPLIED_END_TAGS[tag])
        if tag not in INLINE_TAGS and tag not in VOID_TAGS and tag not in SKIPPED_TAGS:
            self._end_latest(("p",), SKIPPED_TAGS)
        idx = len(self.nodes)
        node = Node(tag, self._open[-1], idx + 1)
        for name, value in attrs:
            if name in ("class", "id", "role"):
                node.names |= {
                    token.lower() for token in _NAME_PART_PATTERN.findall(value or "")
                }
            elif name == "hidden" or (
                name == "style" and _HIDDEN_STYLE_PATTERN.search(value or "")
            ):
                node.hidden = True
        self.nodes.append(node)
        if tag not in VOID_TAGS:
            self._open.append(idx)
            self._open_by_tag[tag].append(idx)
            if tag not in INLINE_TAGS:
                self._open_blocks.append(idx)

    def handle_endtag(self, tag: str) -> None:
        idx = self._latest(HEADING_TAGS if tag in HEADING_TAGS else (tag,))
        # A misnested formatting end tag must not close the enclosing block.
        is_misnested = (
            tag in INLINE_TAGS
            and tag not in SKIPPED_TAGS
            and tag != "a"
            and idx < self._open_blocks[-1]
        )
        if idx and not is_misnested:
            self.end_from(idx)

    def handle_data(self, data: str) -> None:
        self.nodes.append(Node(TEXT_TAG, self._open[-1], len(self.nodes) + 1, data))

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![`` as a comment, as HTML requires. Some versions of the base class raise on most such input."""
        return self.parse_bogus_comment(start, report)

    def end_from(self, idx: int) -> None:
        """Close an open element and all of its open descendants."""
        while self._open and self._open[-1] >= idx:
            node = self.nodes[self._open.pop()]
            node.end = len(self.nodes)
            self._open_by_tag[node.tag].pop()
            if node.tag not in INLINE_TAGS:
                self._open_blocks.pop()

    def _end_latest(self, tags, scope_tags) -> None:
        idx = self._latest(tags)
        if idx and idx > self._latest(scope_tags):
            self.end_from(idx)

    def _latest(self, tags) -> int:
        """Return the index of the innermost open element matching any of ``tags``, or 0 if there is none."""
        return max(
            [indices[-1] for tag in tags if (indices := self._open_by_tag.get(tag))],
            default=0,
        )
