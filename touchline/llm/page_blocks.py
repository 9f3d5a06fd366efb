"""Cut HTML into blocks of text, each with the path of elements around it."""

from __future__ import annotations

import html
import re
from functools import lru_cache
from typing import NamedTuple

#: A comment, a tag with its name and attributes, or a tag that the end of the page cuts off.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+)>|<[!?/a-zA-Z][^>]*(?:>|\Z)""", re.DOTALL
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
WORDS = re.compile(r"[a-z]+")
#: Elements that stay inside a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub "
    "sup time tt u var wbr".split()
)
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is not markup and not text of the page.
RAW = frozenset("script style textarea title iframe".split())
#: Elements whose content is markup, but not text of the page.
HIDDEN = frozenset("noscript template svg object select".split())


#: Elements that a sibling of the same name ends.
OPEN_ENDED = frozenset("p li td th tr dt dd option".split())


class Block(NamedTuple):
    text: str
    path: tuple[str, ...]
    linked: float  # share of the characters inside links


@lru_cache(maxsize=10_000)
def _names(name: str, attributes: str) -> tuple[str, ...]:
    """The element's name, and the words of its class, id and role."""
    marks = (next(filter(None, m), "") for m in NAMES.findall(attributes)) if attributes else ()
    return (name, *(f".{word}" for mark in marks for word in WORDS.findall(re.sub("([a-z])([A-Z])", r"\1 \2", mark).lower())))


def page_blocks(page: str) -> list[Block]:
    """Blocks in page order, with character references decoded and white space as single spaces."""
    blocks: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = [("", ())]  # open elements, each with the path down to it
    pieces: list[str] = []
    linked, in_link, at = 0, False, 0
    hidden = 0  # how many elements are open around the outermost hidden one
    last_ends: dict[str, int] = {}  # where the last end tag of a hidden element starts

    def close() -> None:
        nonlocal linked
        if pieces and (text := " ".join(html.unescape("".join(pieces)).split())):
            blocks.append(Block(text, stack[-1][1], min(1.0, linked / len(text))))
        pieces.clear()
        linked = 0

    found = MARKUP.finditer(page)
    while m := next(found, None):
        ends, name, attributes = m.groups()
        name = name and name.lower()
        if m.start() > at and not hidden:
            piece = page[at : m.start()]
            pieces.append(piece)
            linked += len(piece) if in_link else 0
        at = m.end()
        if not name:
            continue
        if name in INLINE:
            if name == "a":
                in_link = not ends
            elif name == "br":
                pieces.append(" ")
            continue
        close()
        if ends:
            opened = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), None)
            if opened:
                del stack[opened:]
                hidden = hidden if len(stack) > hidden else 0
        elif attributes.endswith("/") or name in VOID:
            continue
        elif name in RAW:
            # All up to the end tag is hidden, even what looks like markup.
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>?", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
            found = MARKUP.finditer(page, at)
        else:
            if name in HIDDEN:
                if name not in last_ends:
                    last_ends[name] = max((e.start() for e in re.finditer(rf"</{name}\b", page, re.IGNORECASE)), default=-1)
                if last_ends[name] < at:
                    continue  # never closed, so it hides nothing
                hidden = hidden or len(stack)
            if stack[-1][0] == name and name in OPEN_ENDED:
                stack.pop()
            stack.append((name, stack[-1][1] + _names(name, attributes)))
    if not hidden:
        pieces.append(page[at:])
    close()
    return blocks
