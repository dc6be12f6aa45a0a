"""A small tree of a web page's blocks, tolerant of unclosed and misplaced tags."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

#: Elements that never hold article text.
IGNORED = frozenset(
    "script style noscript template title nav footer aside form button select textarea iframe svg canvas object dialog menu".split()
)

#: Words in a class, id or role that mark menus, adverts, notices and reader comments.
MARKED = frozenset(
    """ad ads advert adverts advertisement banner sponsored promo menu nav navbar navigation breadcrumb breadcrumbs sidebar
    cookie cookies consent notice popup modal overlay newsletter subscribe comment comments disqus replies
    share sharing social related recommended footer masthead complementary contentinfo""".split()
)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

INLINE = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span
    strike strong sub sup time tt u var""".split()
)

#: Elements whose open neighbour of the same group ends when they start.
SAME_GROUP = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

_RAW = frozenset("script style textarea title noscript iframe".split())
_TOKEN = re.compile(r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*(?:>|\Z)|(/?)([a-zA-Z][^\s/>]*)(?:((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|\Z)|[^>]*+(?:>|\Z)))", re.DOTALL)
_ATTRIBUTE = re.compile(r"([^\s=\"'/>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")

#: Elements nested more deeply than this are part of the one that holds them.
DEPTH = 150


@dataclass(eq=False, slots=True)
class Node:
    """An element with its children, or a block of text (label `#`)."""

    label: str
    children: list[Node] = field(default_factory=list)
    text: str = ""
    size: int = 1


def _is_marked(attributes: str) -> bool:
    for found in _ATTRIBUTE.finditer(attributes):
        name, value = found[1].lower(), (found[2] or found[3] or found[4] or "").lower()
        if name == "hidden" or name in ("class", "id", "role") and not MARKED.isdisjoint(re.split(r"[^a-z0-9]+", value)):
            return True
    return False


def _measured(node: Node) -> Node:
    """Set the number of nodes of each subtree."""
    node.size = 1 + sum(_measured(child).size for child in node.children)
    return node


def parse(html: str) -> Node:
    """The page's tree without ignored elements; white space in a text block becomes single spaces."""
    root = Node("page")
    stack: list[tuple[str, Node, bool]] = [("", root, False)]
    is_open: Counter[str] = Counter()
    pieces: list[str] = []
    at = 0

    def end_block() -> None:
        if pieces:
            text = " ".join(unescape("".join(pieces)).split())
            pieces.clear()
            if text:
                # Text belongs to the innermost element that is not left out.
                next(node for _, node, skip in reversed(stack) if not skip).children.append(Node("#", text=text))

    def close(names: set[str], barrier: frozenset[str]) -> None:
        if not any(is_open[name] for name in names):
            return
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth][0] in names:
                if not stack[depth][2]:
                    end_block()
                is_open.subtract(name for name, _, _ in stack[depth:])
                del stack[depth:]
                return
            if stack[depth][0] in barrier:
                return

    while found := _TOKEN.search(html, at):
        start, end = found.span()
        if start > at and not stack[-1][2]:
            pieces.append(html[at:start])
        at = end
        closing, name, attributes = found[1], (found[2] or "").lower(), found[3] or ""
        if not name:
            continue
        if closing:
            close({name}, frozenset())
            continue
        if name in _RAW:
            past = re.compile(rf"</{name}\s*>", re.IGNORECASE).search(html, at)
            at = past.end() if past else len(html)
            continue
        if name in VOID:
            if name == "hr":
                end_block()
            elif not stack[-1][2]:
                pieces.append(" ")
            continue
        skipped = stack[-1][2]
        if name in INLINE:
            # Part of the text around it, unless it is to be left out.
            if skipped or _is_marked(attributes):
                stack.append((name, stack[-1][1], True))
                is_open[name] += 1
            continue
        if not skipped:
            end_block()
        close({"p"}, INLINE | {"td", "th", "li", "div", "article", "section", "main", "body"})
        if name in SAME_GROUP:
            close(SAME_GROUP[name], INLINE | {"ul", "ol", "dl", "table", "select"})
        skipped = stack[-1][2]
        deep = len(stack) > DEPTH
        node = stack[-1][1] if deep else Node(name)
        skip = skipped or name in IGNORED or (name not in ("html", "body", "article", "main") and _is_marked(attributes))
        skip = skip or (name == "header" and not any(n in ("article", "main") for n, _, _ in stack))
        if not skip and not deep:
            stack[-1][1].children.append(node)
        stack.append((name, node, skip))
        is_open[name] += 1
    if not stack[-1][2]:
        pieces.append(html[at:])
        end_block()
    return _measured(root)
