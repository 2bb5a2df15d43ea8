"""A small, forgiving reader of HTML: the tree of a page and its text blocks."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

RAW = "script|style|noscript|template|textarea|svg|iframe|object|select|title"
TAG = re.compile(
    rf"<!--.*?(?:-->|$)|<(?P<raw>{RAW})\b[^>]*>.*?(?:</(?P=raw)\s*>|$)|<(?P<end>/)?(?P<name>[a-zA-Z][\w:-]*)"
    r"""(?P<attributes>(?:[^<>"']|"[^"]*"|'[^']*')*)/?>|<[!?/][^>]*>""", re.DOTALL | re.IGNORECASE)
ROLE = re.compile(r"""\b(class|id|role|aria-label|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
# Attributes that may differ on every page.
OWN_NAMES = {"id", "aria-label"}
NUMBER = re.compile(r"\d+")
# Elements without content, and those that only mark text inside a block.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("""a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q rp rt ruby s samp small span strike
strong sub sup time tt u var br wbr img label acronym""".split())
# What an opening tag ends if it is still open, and where that search stops.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
STOPS = {"li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"table", "tr"}, "th": {"table", "tr"}}


@dataclass(slots=True)
class Node:
    """An element: its label (tag and roles), children, and the numbers of its text blocks.

    ``kind`` is the label without numbers and without names that may be those
    of a single page.
    """

    tag: str
    label: str
    parent: Node | None = None
    kind: str = ""
    children: list[Node] = field(default_factory=list)
    blocks: list[int] = field(default_factory=list)


def parse(html: str) -> tuple[Node, list[str]]:
    """The page's root and its text blocks in page order; every block belongs to one node.

    A block is the text between two tags that are not inline, with references
    decoded, white space runs as one space, and trimmed. Unclosed and
    misplaced tags are tolerated, as browsers do.
    """
    root = here = Node("#", "#")
    blocks: list[str] = []
    parts: list[str] = []

    def flush() -> None:
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            if text:
                here.blocks.append(len(blocks))
                blocks.append(text)
            parts.clear()

    at = 0
    for m in TAG.finditer(html):
        if m.start() > at:
            parts.append(html[at:m.start()])
        at = m.end()
        name = m["name"]
        if not name:
            continue
        tag = name.lower()
        if tag in INLINE:
            if tag == "br":
                parts.append(" ")
            continue
        flush()
        if m["end"]:
            node = here
            while node.parent and node.tag != tag:
                node = node.parent
            if node.parent:
                here = node.parent
            continue
        if here.tag == "p":  # a paragraph holds no other block
            here = here.parent
        if tag in CLOSES:
            node = here
            while node.parent and node.tag not in STOPS.get(tag, ()) and node.tag not in CLOSES[tag]:
                node = node.parent
            if node.tag in CLOSES[tag]:
                here = node.parent
        roles = [(k.lower(), (a or b or c).lower()) for k, a, b, c in ROLE.findall(m["attributes"])] if m["attributes"] else []
        node = Node(tag, " ".join([tag, *(v for _, v in roles)]).strip(), here, tag)
        if roles:
            node.kind = NUMBER.sub("", " ".join([tag, *(v for k, v in roles if k not in OWN_NAMES)]))
        here.children.append(node)
        if tag not in VOID:
            here = node
    parts.append(html[at:])
    flush()
    return root, blocks
