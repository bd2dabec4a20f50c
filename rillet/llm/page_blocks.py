"""Split a web page into its text blocks, with what surrounds each of them."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Elements whose content is never text of the page.
HIDDEN = {
    "script", "style", "noscript", "template", "title", "svg", "iframe", "object",
    "annotation", "annotation-xml", "select", "textarea", "button", "canvas", "audio", "video",
}
# Elements inside a line of text; all others begin a new block.
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em",
    "font", "i", "img", "ins", "kbd", "label", "mark", "q", "ruby", "rt", "rp", "s", "samp",
    "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
    # Formulas stand in a line of text, too.
    "math", "semantics", "mrow", "mi", "mn", "mo", "ms", "mtext", "mspace", "mstyle", "mfrac",
    "msqrt", "mroot", "msub", "msup", "msubsup", "munder", "mover", "munderover",
}
VOID = {
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source",
    "track", "wbr",
}
# An open element of these kinds ends where another of its kind begins.
CLOSED_BY_NEXT = {
    "p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"},
    "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"},
}
_NAME = re.compile(r"[a-z]+")


@dataclass
class Block:
    """Text of one block, the elements around it, and how much of it is links."""

    text: str
    tags: frozenset[str]
    names: frozenset[str]
    link_share: float
    marked: bool = False


@dataclass
class _Element:
    """An open element. All but ``tag`` sums it up with the elements around it."""

    tag: str
    tags: frozenset[str] = frozenset()
    names: frozenset[str] = frozenset()
    hidden: bool = False
    marked: bool = False
    linked: bool = False


class _Reader(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open = [_Element("")]
        self.count: Counter[str] = Counter()
        self.text: list[str] = []
        self.linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        if tag not in INLINE:
            self.end_block()
            if self.open[-1].tag in CLOSED_BY_NEXT.get(tag, ()):
                self.close_from(len(self.open) - 1)
        if tag in VOID:
            return
        given = dict(attrs)
        outer = self.open[-1]
        tags, names, marked = outer.tags, outer.names, outer.marked
        if tag not in INLINE:
            words = " ".join(given.get(k) or "" for k in ("id", "class", "role", "aria-label"))
            own = set(_NAME.findall(words.lower()))
            # Deep pages share these sets where an element adds nothing to them.
            tags = tags if tag in tags else tags | {tag}
            names = names if own <= names else names | own
            marked = marked or "data-main" in given
        hidden = tag in HIDDEN or "hidden" in given or given.get("aria-hidden") == "true"
        style = (given.get("style") or "").replace(" ", "").lower()
        hidden = outer.hidden or hidden or "display:none" in style
        self.open.append(_Element(tag, tags, names, hidden, marked, outer.linked or tag == "a"))
        self.count[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        if not self.count[tag]:
            return
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].tag == tag:
                self.close_from(k)
                return
            if tag in INLINE and self.open[k].tag not in INLINE:
                return

    def close_from(self, k: int) -> None:
        self.count.subtract(e.tag for e in self.open[k:])
        del self.open[k:]

    def handle_data(self, data: str) -> None:
        if self.open[-1].hidden:
            return
        self.text.append(data)
        if self.open[-1].linked:
            self.linked += len(data)

    def end_block(self) -> None:
        raw = "".join(self.text)
        text = " ".join(raw.split())
        if text:
            around = self.open[-1]
            self.blocks.append(
                Block(text, around.tags, around.names, self.linked / len(raw), around.marked)
            )
        self.text, self.linked = [], 0


def page_blocks(html: str | None) -> list[Block]:
    """The blocks of a page in order; references are decoded, white space is single.

    Unclosed and stray tags are tolerated. A null or empty page has no blocks.
    """
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    reader.end_block()
    return reader.blocks
