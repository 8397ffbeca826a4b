"""A small, forgiving HTML reader: the block elements of a page and the pieces of text in them."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field

# Elements whose content is never text of the page.
UNSEEN = frozenset("script style template noscript title svg math iframe object canvas audio video head".split())
RAW = frozenset("script style template noscript title svg math iframe object canvas audio video textarea".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "html body address article aside blockquote button caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr label legend li main menu nav ol option p pre section select "
    "summary table tbody td textarea tfoot th thead tr ul".split())
# An opening tag ends an open element of its own group, up to the nearest element that can hold one.
GROUPS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "option": ("option",), "td": ("td", "th"),
          "th": ("td", "th"), "tr": ("tr", "td", "th"), "tbody": ("thead", "tbody", "tr", "td", "th")}
CELLS = ("td", "th", "table")
TABLE_PARTS = frozenset("table tr tbody thead tfoot".split())
HOLDERS = frozenset("ul ol menu dl select table html body".split())

# A tag or quote that nothing closes reaches to the end of the page, as in browsers.
TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))*+)(?:>|\Z)"
    r"|<[!?/][^>]*+(?:>|\Z)", re.S)
NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.I)
TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Node:
    """A block element, or an inline one that has a class, id or role."""

    tag: str
    parent: int
    depth: int
    attributes: str


@dataclass
class Page:
    """``pieces`` are (block, node, whether in a link, text) in page order."""

    nodes: list[Node] = field(default_factory=lambda: [Node("html", -1, 0, "")])
    pieces: list[tuple[int, int, bool, str]] = field(default_factory=list)


def names(attributes: str) -> tuple[str, ...]:
    """Lower-case words of an element's class, id and role."""
    return tuple(w.lower() for value in NAMES.findall(attributes) for w in TOKEN.findall(value)) if "=" in attributes else ()


def read(text: str) -> Page:
    """Read a page. Takes one pass; anything that isn't a tag is text."""
    page = Page()
    stack = [("html", 0)]  # open elements with the node that each belongs to
    places = defaultdict(list, html=[0])  # where each tag stands in the stack; closing one needs no search
    open_blocks = [0]
    block, links, unseen, at, size = 0, 0, 0, 0, len(text)

    def close(index: int) -> None:
        nonlocal block, links, unseen
        for tag, _ in stack[index:]:
            links -= tag == "a"
            unseen -= tag in UNSEEN
            if tag in BLOCKS:
                block += 1
                open_blocks.pop()
            places[tag].pop()
        del stack[index:]

    def innermost(tags: Iterable[str]) -> int:
        return max((places[tag][-1] for tag in tags if places[tag]), default=-1)

    while at < size:
        found = TAG.search(text, at) if (start := text.find("<", at)) >= 0 else None
        end = found.start() if found else size
        if end > at and not unseen:
            page.pieces.append((block, stack[-1][1], links > 0, html.unescape(text[at:end])))
        if not found:
            break
        at = found.end()
        if found[2] is None:
            continue
        tag = found[2].lower()
        if found[1]:
            index = innermost((tag,))
            if index > 0 and (tag in TABLE_PARTS or index >= innermost(CELLS)):
                close(index)
            continue
        if tag in ("html", "body"):
            continue
        if tag in BLOCKS:
            block += 1
            if tag in GROUPS:
                ended = (*GROUPS[tag], "p")
                while (index := innermost(ended)) > innermost(HOLDERS):
                    close(index)
            elif stack[open_blocks[-1]][0] == "p":
                close(open_blocks[-1])
        if tag in VOID:
            if tag == "br" and not unseen:
                page.pieces.append((block, stack[-1][1], False, " "))
            continue
        node = stack[-1][1]
        if tag in BLOCKS or NAMES.search(found[3]):
            page.nodes.append(Node(tag, node, page.nodes[node].depth + 1, found[3]))
            node = len(page.nodes) - 1
        places[tag].append(len(stack))
        if tag in BLOCKS:
            open_blocks.append(len(stack))
        stack.append((tag, node))
        links += tag == "a"
        unseen += tag in UNSEEN
        if tag in RAW:
            stop = re.compile(f"</{re.escape(tag)}(?=[\\s/>])", re.I).search(text, at)
            if tag == "textarea" and not unseen:
                page.pieces.append((block, node, False, html.unescape(text[at : stop.start() if stop else size])))
            at = stop.start() if stop else size
    return page
