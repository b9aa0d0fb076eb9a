"""HTML as a tree of block elements with their text, and features of each."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np

#: Elements that stay inside a line of text and get no node of their own.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter output picture "
    "progress q rp rt ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
#: Elements that aren't text but may stand in the middle of a line.
WITHIN_LINE = frozenset("audio button canvas iframe math noscript object script select style svg template textarea video".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never text of the page; of the first ones it
#: isn't markup either.
RAW = frozenset("script style textarea title xmp".split())
HIDDEN = RAW | frozenset(
    "applet audio button canvas datalist head iframe math nav noframes noscript object select svg template video".split()
)
#: Open elements that the start of another one ends, up to the given parents.
ENDED_BY = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "body": ({"head"}, set()),
}
#: Words in element names, ids, classes and roles that speak for main text.
MAIN_WORDS = frozenset("article main content contents post entry story body text blog news prose".split())
#: And those that speak for something around it.
AROUND_WORDS = frozenset(
    "ad ads advert advertisement adverts aside banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "copyright disqus footer form gdpr header login masthead menu modal nav navbar navigation newsletter notice "
    "pager pagination popup popular promo promoted recommended related replies reply respond search share sharing "
    "sidebar signup social sponsor sponsored subscribe tags toolbar topbar trending widget".split()
)

TAG = re.compile(
    r"<(?:!--.*?(?:--!?>|\Z)|[!?][^>]*(?:>|\Z)|(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>)", re.S
)
NAMES = re.compile(r"""(?:^|\s)(?:id|class|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
MARKED_MAIN = re.compile(r'data-main="([01])"')
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Node:
    """A block element; ``pieces`` are (block number, text, inside a link)."""

    tag: str
    parent: int
    depth: int
    attributes: str
    pieces: list[tuple[int, str, bool]] = field(default_factory=list)
    tags: int = 1
    inputs: int = 0


def parse_page(page: str) -> list[Node]:
    """Nodes in page order, the document itself first.  Missing end tags are
    supplied as browsers do for the common cases; others are ignored."""
    nodes = [Node("#document", -1, 0, "")]
    stack, links, block, at = [0], 0, 0, 0
    # Open elements of each name, so that an end tag without one costs nothing.
    opened = Counter()

    within = 0

    def close(k: int) -> None:
        nonlocal within
        closed = [nodes[i].tag for i in stack[k:]]
        opened.subtract(closed)
        within -= sum(name in WITHIN_LINE for name in closed)
        del stack[k:]

    def text(end: int) -> None:
        if end > at and not page[at:end].isspace():
            nodes[stack[-1]].pieces.append((block, html.unescape(page[at:end]), links > 0))
        elif end > at and nodes[stack[-1]].pieces:
            nodes[stack[-1]].pieces.append((block, " ", False))

    # Without this end, each "<" after the last ">" would be tried to the end.
    position, end_of_tags = 0, page.rfind(">") + 1
    while found := TAG.search(page, position, end_of_tags):
        text(found.start())
        at = position = found.end()
        tag = found[2] and found[2].lower()
        if not tag:
            continue
        if tag in INLINE:
            nodes[stack[-1]].tags += 1
            if tag == "a":
                links = 0 if found[1] else 1
            elif tag == "br":
                nodes[stack[-1]].pieces.append((block, " ", False))
            continue
        block += tag not in WITHIN_LINE and not within
        if found[1]:
            for k in range(len(stack) - 1, 0, -1) if opened[tag] > 0 else ():
                if nodes[stack[k]].tag == tag:
                    close(k)
                    links = 0
                    break
            continue
        if tag in VOID:
            nodes[stack[-1]].inputs += tag == "input"
            continue
        if nodes[stack[-1]].tag == "p" and tag not in WITHIN_LINE:
            close(len(stack) - 1)
        ended, parents = ENDED_BY.get(tag, ((), ()))
        for k in range(len(stack) - 1, 0, -1) if any(opened[name] > 0 for name in ended) else ():
            name = nodes[stack[k]].tag
            if name in ended:
                close(k)
            if name in ended or name in parents:
                break
        nodes.append(Node(tag, stack[-1], len(stack), found[3]))
        if tag in RAW:
            end = re.compile(rf"</{tag}(?=[\s/>])", re.I).search(page, position)
            at = position = end.start() if end else len(page)
        stack.append(len(nodes) - 1)
        opened[tag] += 1
        within += tag in WITHIN_LINE
    text(len(page))
    return nodes


FEATURES = (
    "depth", "text", "own_text", "link_share", "text_per_tag", "blocks", "block_length", "stops", "page_share",
    "place", "siblings", "sibling_place", "parent_share", "main_words", "around_words", "main_above", "around_above",
    "heading", "list", "paragraph", "form", "inputs",
)


def node_features(nodes: list[Node]) -> np.ndarray:
    """A row of ``FEATURES`` for each node: size and density of its subtree,
    its place among its siblings, and what its attributes say."""
    n = len(nodes)
    sums = np.zeros((n, 6))  # text, linked text, stops, blocks, tags, inputs
    own, start, names = np.zeros(n), np.zeros(n), np.zeros((n, 2))
    children, place = np.zeros(n), np.zeros(n)
    seen = 0
    for i, node in enumerate(nodes):
        start[i] = seen
        length = linked = stops = 0
        last, blocks = -1, 0
        for block, text, link in node.pieces:
            length += len(text)
            linked += len(text) * link
            stops += text.count(".") + text.count(",")
            blocks += block != last
            last = block
        own[i] = length
        seen += length
        sums[i] = length, linked, stops, blocks, node.tags, node.inputs
        words = {node.tag}
        if "=" in node.attributes:
            said = " ".join(a or b or c for a, b, c in NAMES.findall(node.attributes))
            words.update(w.lower() for w in WORDS.findall(said))
        names[i] = len(words & MAIN_WORDS), len(words & AROUND_WORDS)
        if node.parent >= 0:
            place[i] = children[node.parent]
            children[node.parent] += 1
    for i in range(n - 1, 0, -1):
        sums[nodes[i].parent] += sums[i]
    above = np.zeros((n, 2))
    parents = np.array([max(node.parent, 0) for node in nodes])
    for i in range(1, n):
        above[i] = above[parents[i]] + names[parents[i]]
    text, linked, stops, blocks, tags, inputs = sums.T
    siblings = children[parents]
    tag = [node.tag for node in nodes]
    some = np.maximum(text, 1)
    return np.stack(
        [
            np.array([node.depth for node in nodes]), np.log1p(text), np.log1p(own), linked / some, text / tags, blocks,
            np.log1p(text / np.maximum(blocks, 1)), stops / some, text / max(seen, 1), start / max(seen, 1), siblings,
            place / np.maximum(siblings, 1), text / some[parents], names[:, 0], names[:, 1], above[:, 0], above[:, 1],
            np.array([t in ("h1", "h2", "h3", "h4", "h5", "h6") for t in tag]),
            np.array([t in ("ul", "ol", "li", "dl") for t in tag]), np.array([t == "p" for t in tag]),
            np.array([t == "form" for t in tag]), inputs,
        ],
        axis=1,
    ).astype(np.float64)


def chosen_text(nodes: list[Node], log_odds: np.ndarray) -> str:
    """Text of the nodes that are kept, blocks joined by line breaks.

    Nodes are kept or dropped so that the log odds of the kept ones add up to
    the most, under the rule that whatever lies in a dropped element is
    dropped too."""
    worth = np.where([node.tag in HIDDEN for node in nodes], -np.inf, log_odds)
    best = worth.copy()
    for i in range(len(nodes) - 1, 0, -1):
        if best[i] > 0:
            best[nodes[i].parent] += best[i]
    kept = [True] * len(nodes)
    blocks: dict[int, list[str]] = {}
    for i, node in enumerate(nodes):
        kept[i] = i == 0 or (kept[node.parent] and best[i] > 0)
        if kept[i]:
            for block, text, _ in node.pieces:
                blocks.setdefault(block, []).append(text)
    lines = (" ".join("".join(blocks[b]).split()) for b in sorted(blocks))
    return "\n".join(line for line in lines if line)
