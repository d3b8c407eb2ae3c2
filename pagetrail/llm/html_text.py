"""Extract the main text of web pages using composite text density (Sun, Song and Liao, SIGIR 2011)."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, length

from pagetrail.llm.html_tree import (
    HEADING_TAGS,
    INLINE_TAGS,
    TEXT_TAG,
    SKIPPED_TAGS,
    Node,
    parse,
)
from pagetrail.operators.layout import repartition_small_input

# Tags and class, id or role tokens that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies"
    " footer header masthead menu modal nav navbar navigation newsletter notice pagination popup promo related share"
    " sharing sidebar social sponsor sponsored subscribe widget".split()
)
COMMENT_NAMES = frozenset("comment comments discussion replies reply".split())
# Elements that occur within body text and are never the container of a whole article.
TEXT_CONTENT_TAGS = INLINE_TAGS | {
    *HEADING_TAGS,
    *"blockquote br dd dl dt li ol p pre table tbody thead tr ul".split(),
}

# Lower bound on page link density, which keeps the logarithm base in the density formula above 1.
MIN_LINK_DENSITY = 0.05
# An element with multiple links and at least this link density is treated as a menu.
MENU_LINK_DENSITY = 0.8
# Additional article sections must reach this fraction of the maximum density sum.
MIN_PART_SHARE = 0.4


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the article ``text`` and its length ``n_chars`` from rows of ``page_id``, ``url`` and ``html``.

    See :func:`html_to_main_text`. Null, empty and text-free pages produce an empty string. Null ids and URLs pass
    through. Each input row produces one output row, including duplicates. Other columns are ignored.
    """

    @arrow_udf("string")
    def extract_text(htmls: pa.Array) -> pa.Array:
        pages_as_bytes = htmls.cast(pa.large_binary()).fill_null(b"")
        return pa.array(
            [
                html_to_main_text(html.as_py().decode(errors="replace"))
                for html in pages_as_bytes
            ],
            pa.string(),
        )

    df = repartition_small_input(pages.select("page_id", "url", "html"))
    texts = df.select("page_id", "url", extract_text("html").alias("text"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def html_to_main_text(html: str) -> str:
    """Return a page's article text, one line per block, with HTML entities decoded and whitespace collapsed.

    Elements marked as boilerplate, comments or hidden are removed. Each remaining node is scored by its density
    (characters per tag, adjusted for links) and the sum of its children's densities. The subtree with the highest
    sum is the article. The minimum density on its path from the body is the threshold for additional sections.
    """
    page = _ParsedPage(parse(html))
    return "\n".join(line for root in page.content_roots() for line in page.lines(root))


@dataclass
class SubtreeCounts:
    """Character and element counts for a node's subtree."""

    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    links: int = 0
    landmarks: int = 0

    def density(self, page_link_density: float) -> float:
        """Compute the composite text density."""
        if not self.chars:
            return 0.0
        tags = max(self.tags, 1)
        non_link_chars = max(self.chars - self.link_chars, 1)
        base = math.log(
            self.chars / non_link_chars * self.link_chars
            + page_link_density * self.chars
            + math.e
        )
        return (
            self.chars
            / tags
            * math.log(
                self.chars / max(self.link_chars, 1) * tags / max(self.links, 1), base
            )
        )


class _ParsedPage:
    def __init__(self, nodes: list[Node]):
        self.nodes = nodes
        self.dropped = [node.hidden or node.tag in SKIPPED_TAGS for node in nodes]
        self.article = [0] * len(nodes)
        self.in_link = [False] * len(nodes)
        for idx, node in enumerate(nodes):
            self.article[idx] = (
                idx if node.tag == "article" else self.article[node.parent]
            )
            self.in_link[idx] = node.tag == "a" or self.in_link[node.parent]
        counts = self._counts()
        self.link_share = max(
            counts[0].link_chars / max(counts[0].chars, 1), MIN_LINK_DENSITY
        )
        for idx, subtree in counts.items():
            self.dropped[idx] = idx > 0 and self._is_furniture(idx, subtree, counts[0])

    def content_roots(self) -> list[int]:
        """Return the root indices of the subtrees that make up the article, in document order."""
        nodes = self.nodes
        density = {
            idx: subtree.density(self.link_share)
            for idx, subtree in self._counts().items()
        }
        sums, best = self._density_sums(density)
        path = [best[0]]
        while path[-1]:
            path.append(nodes[path[-1]].parent)
        threshold = min(density[idx] for idx in path)
        in_article = bool(self.article[best[0]])
        dense_nodes, roots = {0}, set()
        for idx in density:
            if nodes[idx].parent in dense_nodes and density[idx] >= threshold:
                dense_nodes.add(idx)
                candidate = best.get(idx, best[0])
                if (
                    sums[candidate] >= MIN_PART_SHARE * sums[best[0]]
                    and bool(self.article[candidate]) == in_article
                ):
                    roots.add(self.article[candidate] or candidate)
        titles = [
            idx
            for idx in density
            if nodes[idx].tag == "h1" and idx < nodes[min(roots)].end
        ]
        outermost_roots = []
        for root in sorted({*roots, *titles[-1:]}):
            if not outermost_roots or root >= nodes[outermost_roots[-1]].end:
                outermost_roots.append(root)
        return outermost_roots

    def lines(self, root: int) -> list[str]:
        """Return the non-empty text blocks in a subtree."""
        blocks = [[]]
        block_by_node = {self.nodes[root].parent: root}
        current_block = root
        for idx in self._kept(root):
            node = self.nodes[idx]
            block_by_node[idx] = (
                block_by_node[node.parent] if node.tag in INLINE_TAGS else idx
            )
            if block_by_node[idx] != current_block:
                current_block = block_by_node[idx]
                blocks.append([])
            blocks[-1].append(node.text)
        return [line for block in blocks if (line := " ".join("".join(block).split()))]

    def _kept(self, root: int = 0) -> Iterator[int]:
        idx = root
        while idx < self.nodes[root].end:
            if self.dropped[idx]:
                idx = self.nodes[idx].end
            else:
                yield idx
                idx += 1

    def _counts(self) -> dict[int, SubtreeCounts]:
        counts = {idx: SubtreeCounts() for idx in self._kept()}
        for idx in list(counts)[:0:-1]:
            node, subtree = self.nodes[idx], counts[idx]
            if node.tag == TEXT_TAG:
                subtree.chars = len(node.text.strip())
                subtree.link_chars = subtree.chars * self.in_link[idx]
            parent_counts = counts[node.parent]
            parent_counts.chars += subtree.chars
            parent_counts.link_chars += subtree.link_chars
            parent_counts.tags += subtree.tags + (node.tag != TEXT_TAG)
            parent_counts.links += subtree.links + (node.tag == "a")
            parent_counts.landmarks += subtree.landmarks + (
                node.tag in ("article", "h1", "main")
            )
        return counts

    def _density_sums(
        self, density: dict[int, float]
    ) -> tuple[dict[int, float], dict[int, int]]:
        """Return each node's sum of child densities and the container with the highest sum in its subtree."""
        sums, best = dict.fromkeys(density, 0.0), {}
        for idx in reversed(density):
            node = self.nodes[idx]
            if node.tag not in TEXT_CONTENT_TAGS and sums[idx] > sums.get(
                best.get(idx), -1.0
            ):
                best[idx] = idx
            if idx:
                sums[node.parent] += density[idx]
                if idx in best and sums[best[idx]] >= sums.get(
                    best.get(node.parent), -1.0
                ):
                    best[node.parent] = best[idx]
        return sums, best

    def _is_furniture(
        self, idx: int, subtree: SubtreeCounts, page: SubtreeCounts
    ) -> bool:
        node = self.nodes[idx]
        if node.tag in ("article", "main"):
            return bool(node.names & COMMENT_NAMES) and not subtree.landmarks
        if (
            subtree.links > 1
            and subtree.link_chars >= MENU_LINK_DENSITY * subtree.chars
        ):
            if node.tag != "p" and node.tag not in INLINE_TAGS:
                return True
        if node.tag not in BOILERPLATE_TAGS and not node.names:
            return False
        markers = (node.names & BOILERPLATE_NAMES) | ({node.tag} & BOILERPLATE_TAGS)
        if markers == {"header"} and self.article[idx] and subtree.landmarks:
            return False
        # Article wrappers are often named after boilerplate they also contain, e.g. "content-with-sidebar".
        wraps_article = (
            subtree.landmarks
            and 2 * subtree.chars > page.chars
            and node.tag in ("div", "form", "section")
        )
        return bool(node.names & COMMENT_NAMES) or (bool(markers) and not wraps_article)
