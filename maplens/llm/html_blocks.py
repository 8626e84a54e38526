"""Text blocks of a web page with the elements around them."""

from __future__ import annotations

import html
import re
from typing import NamedTuple


class Block(NamedTuple):
    path: tuple[str, ...]  # names, classes and ids of the elements around it, outermost first
    text: str  # white space reduced to single blanks
    linked: float  # share of the text inside links


_TAG = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*>|</?([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|</?([a-zA-Z][^\s/>]*)([^>]*)>""",
    re.DOTALL,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_WORDS = re.compile(r"[a-z]+")
# Elements whose content is never text of the page.
_RAW = {"script", "style", "title", "textarea", "template", "noscript", "iframe", "svg", "noembed", "noframes", "object", "select"}
_EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 "
    "h4 h5 h6 head header hr html legend li main menu nav ol optgroup option p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements that end when one of the listed ones starts inside the same list or table.
_CLOSED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"},
    "tr": {"tr", "tbody", "tfoot"}, "option": {"option", "optgroup"},
}
_CONTAINERS = {"ul", "ol", "menu", "dl", "table"}


class _Page:
    def __init__(self):
        self.open: list[tuple[str, tuple[str, ...]]] = []
        self.parts: list[tuple[str, bool]] = []
        self.blocks: list[Block] = []

    def text(self, text: str) -> None:
        if text:
            self.parts.append((html.unescape(text), any(name == "a" for name, _ in self.open)))

    def end_block(self) -> None:
        text = " ".join("".join(t for t, _ in self.parts).split())
        if text:
            linked = sum(len("".join(t.split())) for t, link in self.parts if link) / len(text.replace(" ", ""))
            self.blocks.append(Block(tuple(n for _, names in self.open for n in names), text, linked))
        self.parts = []

    def start(self, name: str, attributes: str) -> None:
        if name in _BLOCKS:
            self.end_block()
            self._close_implied(name)
        elif name == "br":
            self.parts.append((" ", False))
        if name not in _EMPTY:
            found = " ".join("".join(m) for m in _NAMES.findall(attributes)) if attributes else ""
            self.open.append((name, (name, *(f".{w}" for w in _WORDS.findall(found.lower())))))

    def _close_implied(self, name: str) -> None:
        for i in range(len(self.open) - 1, -1, -1):
            opened = self.open[i][0]
            if opened == "p" or name in _CLOSED_BY.get(opened, ()):
                del self.open[i:]
                if opened != "p":
                    return
            elif opened in _CONTAINERS or opened in _BLOCKS and name not in _CLOSED_BY:
                return

    def end(self, name: str) -> None:
        if name in _BLOCKS:
            self.end_block()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == name:
                del self.open[i:]
                return
            if name not in _BLOCKS and self.open[i][0] in _BLOCKS:
                return


def page_blocks(source: str) -> list[Block]:
    """All text blocks of a page in order, with character references decoded.

    Unclosed elements, stray end tags and pages cut off anywhere are read as
    far as they go.
    """
    page, at = _Page(), 0
    while (start := source.find("<", at)) >= 0:
        page.text(source[at:start])
        tag = _TAG.match(source, start)
        if tag is None:
            if source[start + 1 : start + 2].isalpha() or source[start + 1 : start + 2] in ("/", "!", "?"):
                at = len(source)  # cut off inside a tag
                break
            page.text("<")
            at = start + 1
            continue
        at = tag.end()
        name = (tag[1] or tag[3] or "").lower()
        if not name:
            continue
        if source[start + 1] == "/":
            page.end(name)
        elif name in _RAW and not (tag[2] or tag[4] or "").endswith("/"):
            end = re.compile(rf"</{name}\b[^>]*>", re.IGNORECASE).search(source, at)
            at = end.end() if end else len(source)
        else:
            page.start(name, tag[2] or tag[4] or "")
    page.text(source[at:])
    page.end_block()
    return page.blocks
