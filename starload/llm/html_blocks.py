"""Cutting a web page into its leaf blocks of text, with what surrounds each."""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"'<]|\"[^\"<]*\"|'[^'<]*')*+)>"
    r"|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|[^<]+|<",
    re.S,
)
_NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_WORD = re.compile(r"[a-z]{2,}")
_CAMEL = re.compile(r"(?<=[a-z])(?=[A-Z])")

#: Elements whose content is never text of the page.
_SILENT = frozenset("script style template noscript title textarea select svg iframe object annotation annotation-xml".split())
#: Elements within a line of text: they neither begin nor end a block.
_INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup td th time tt u var wbr input button "
    "math menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mroot mrow ms mspace msqrt mstyle msub msubsup "
    "msup mtable mtd mtext mtr munder munderover semantics".split()
)
_SPACED = frozenset("br td th img input button mtd".split())
_VOID = frozenset("area base col embed hr link meta param source track".split())
#: Deeper elements stand beside each other, as in browsers, so that deep nesting takes no more time than flat pages.
_DEEPEST = 512


@dataclass
class Block:
    text: str
    #: Tag names of the elements around the block and words of their class, id and role.
    around: frozenset[str]
    tag: str
    #: Share of the characters that are link text.
    linked: float


def leaf_blocks(html: str | None) -> list[Block]:
    """The page's blocks of visible text in order.

    Character references are decoded and white space becomes single spaces. Unclosed, crossed and cut-off tags are
    put up with; null and empty pages have no blocks.
    """
    out: list[Block] = []
    stack: list[tuple[str, frozenset[str]]] = [("", frozenset())]
    parts: list[str] = []
    links = linked = at = 0
    html = html or ""
    last = html.rfind(">")

    def end_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            out.append(Block(text, stack[-1][1], stack[-1][0], min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    while at <= last and (found := _TOKEN.match(html, at)):
        at = found.end()
        tag = found[2] or found[5]
        if tag is None:
            piece = found[0]
            if not piece.startswith(("<!", "<?")):
                parts.append(piece)
                linked += len(piece) if links else 0
            continue
        tag, closing, rest = tag.lower(), bool(found[1] or found[4]), found[3] or found[6] or ""
        if tag in _SILENT:
            # A slash ends only elements of drawings; scripts and the like go on to their closing tag.
            if not closing and not (tag == "svg" and rest.endswith("/")):
                close = re.compile(rf"</{tag}(?![^\s/>])", re.I).search(html, at)
                at = html.find(">", close.end()) + 1 if close else 0
                at = at or len(html)
        elif tag in _INLINE:
            if tag == "a":
                links = 0 if closing else 1
            elif tag in _SPACED:
                parts.append(" ")
        else:
            end_block()
            if closing:
                for depth in range(len(stack) - 1, 0, -1):
                    if stack[depth][0] == tag:
                        del stack[depth:]
                        break
            elif tag not in _VOID:
                if stack[-1][0] == "p" or (tag == stack[-1][0] and tag in ("li", "tr", "dt", "dd")):
                    stack.pop()
                elif len(stack) > _DEEPEST:
                    stack.pop()
                stack.append((tag, stack[-1][1] | {f"<{tag}>"} | _names(rest)))
    # No tag is complete after the last ">".
    parts.append(html[at:].partition("<!--")[0])
    linked += len(parts[-1]) if links else 0
    end_block()
    return out


def _names(attributes: str) -> set[str]:
    out: set[str] = set()
    if "=" in attributes:
        for values in _NAMES.findall(attributes):
            out.update(w.removesuffix("s") for w in _WORD.findall(_CAMEL.sub(" ", "".join(values)).lower()))
    return out
