"""Cut an HTML page into text blocks, each with the tags that it stands in."""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[/!?a-zA-Z][^>]*(?:>|\Z)""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
WORD = re.compile(r"[a-z]+")
#: Elements whose content is not text of the page.
SKIPPED = {"script", "style", "template", "noscript", "svg", "iframe", "object", "canvas", "annotation", "annotation-xml"}
#: Elements without content.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that stand inside a block and do not end it.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label",
          "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
          "br", "img", "wbr", "acronym", "nobr", "picture", "source",
          "math", "semantics", "annotation", "annotation-xml", "maction", "menclose", "merror", "mfrac", "mi", "mmultiscripts", "mn", "mo",
          "mover", "mpadded", "mphantom", "mprescripts", "mroot", "mrow", "ms", "mspace", "msqrt", "mstyle", "msub", "msubsup", "msup",
          "mtable", "mtd", "mtext", "mtr", "munder", "munderover"}
#: An opening tag of the first closes an open element of the second.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
          "option": {"option"}, "body": {"head"}}
#: Elements past which an opening tag does not close others.
SCOPES = {"ul", "ol", "dl", "table", "div", "section", "article", "aside", "nav", "main", "form", "body", "html", "select"}


class Block(NamedTuple):
    """``path``: the names of the elements around the text, with the words of their class, id and role."""

    path: tuple[str, ...]
    text: str


def _close(stack: list[tuple[str, tuple[str, ...]]], names: set[str], scopes: set[str]) -> None:
    for k in range(len(stack) - 1, -1, -1):
        if stack[k][0] in names:
            del stack[k:]
            return
        if stack[k][0] in scopes:
            return


def html_blocks(html: str) -> list[Block]:
    """The page's text blocks in order; character references decoded, each run of white space one space.

    Elements that are not closed end where a browser would end them, roughly.
    """
    blocks: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    path: tuple[str, ...] = ()

    def flush() -> None:
        nonlocal parts
        if text := " ".join("".join(parts).split()):
            blocks.append(Block(path, text))
        parts = []

    def add(raw: str) -> None:
        nonlocal path
        if raw and not raw.isspace():
            if not any(p.strip() for p in parts):
                path = tuple(word for _, words in stack for word in words)
        if raw:
            parts.append(unescape(raw) if "&" in raw else raw)

    at = 0
    while found := TAG.search(html, at):
        add(html[at:found.start()])
        at = found.end()
        if not (name := (found[2] or "").lower()):
            continue
        if name not in INLINE:
            flush()
        elif name == "br":
            parts.append(" ")
        if found[1]:
            _close(stack, {name}, set() if name not in INLINE else SCOPES)
            continue
        if name in SKIPPED:
            if not found[3].endswith("/"):
                end = re.compile(rf"</{name}\b[^>]*>", re.I).search(html, at)
                at = end.end() if end else len(html)
            continue
        if name not in INLINE:
            _close(stack, CLOSES.get(name, set()) | {"p"}, SCOPES)
        if name not in VOID:
            words = [w for m in NAMES.finditer(found[3]) for w in WORD.findall((m[1] or m[2] or m[3] or "").lower())]
            stack.append((name, (f"<{name}>", *words)))
    add(html[at:])
    flush()
    return blocks
