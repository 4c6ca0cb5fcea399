"""Cut an HTML page into text blocks, each with the branch of elements it stands in."""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

ASIDE, BODY, ARTICLE = 0, 1, 2

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([A-Za-z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<(/?)([A-Za-z][^\s/>]*+)([^>]*+)>",
    re.S,
)
_NAMED = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.I)
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
#: Elements whose content is not markup, and elements that never hold article text.
_RAW = {n: re.compile(rf"</{n}\b[^>]*>", re.I) for n in ("script", "style", "title", "textarea", "iframe", "noscript", "xmp")}
_ASIDE = frozenset("aside button datalist dialog footer form head menu nav object select svg template video audio canvas".split())
_ARTICLES = frozenset(("article", "main"))
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: A new one ends an open one of the same kind, up to what encloses both.
_SIBLINGS = {"li": "ul ol menu", "dt": "dl", "dd": "dl", "tr": "table", "td": "tr table", "th": "tr table", "option": "select"}
#: Class names, ids and roles made of these words alone mark menus, adverts, notices and reader comments.
_ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies "
    "disqus footer masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup promo related "
    "replies respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Those of them whose elements hold articles by others, after the page's own.
_OTHERS_WORDS = frozenset("comment comments disqus related replies respond".split())


class Block(NamedTuple):
    part: int
    branch: str
    look: str
    text: str


class _Element:
    """An open element; whether it stands aside is known once it is clear if it encloses an article."""

    __slots__ = ("name", "above", "branch", "aside", "doubtful", "encloses", "part")

    def __init__(self, name: str, above: _Element | None, branch: str, aside: bool = False, doubtful: bool = False):
        self.name, self.above, self.branch = name, above, branch
        self.aside, self.doubtful, self.encloses = aside, doubtful, False
        self.part = BODY

    def settle(self) -> None:
        """Set the part, after that of the element above."""
        self.part = self.above.part
        if self.aside or (self.doubtful and not self.encloses):
            self.part = ASIDE
        elif self.part == BODY and self.name in _ARTICLES:
            self.part = ARTICLE


def _marks(names: list[str], words: frozenset[str]) -> bool:
    """Whether one of the names consists of such words only."""
    for name in names:
        parts = [w for w in re.split(r"[\W\d_]+", name) if w]
        if parts and words.issuperset(parts):
            return True
    return False


def page_blocks(html: str | None) -> list[Block]:
    """All text blocks in page order, white space made single.

    ``part`` tells whether a block stands in an article, elsewhere in the
    body, or aside (menus, adverts, forms and the like); ``look`` lists the
    inline elements in it.  Unclosed elements end with what encloses them.
    Names never put an article or what encloses one aside, except comments
    and related pieces that follow article text.
    """
    html = html or ""
    blocks: list[tuple[_Element, str, str]] = []
    stack = [_Element("", None, "")]
    elements: list[_Element] = []
    told = False  # whether an article had text so far
    pieces: list[str] = []
    looks: list[str] = []

    def flush() -> None:
        nonlocal told
        if pieces:
            if text := " ".join("".join(pieces).split()):
                blocks.append((stack[-1], " ".join(looks[:8]), text))
                told = told or (any(e.name in _ARTICLES for e in stack) and not any(e.aside for e in stack))
            pieces.clear()
        looks.clear()

    def close(name: str, within: str = "") -> None:
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].name == name:
                del stack[i:]
                return
            if stack[i].name in within.split():
                return

    at = 0
    while m := _MARKUP.search(html, at):
        if m.start() > at:
            pieces.append(unescape(html[at : m.start()]))
        at = m.end()
        name = (m[2] or m[5] or "").lower()
        if not name:
            continue
        if m[1] or m[4]:
            if name in _BLOCKS or any(e.name == name for e in stack):
                flush()
                close(name)
            continue
        if name in _RAW:
            end = _RAW[name].search(html, at)
            at = end.end() if end else len(html)
            continue
        attributes = m[3] or m[6] or ""
        named = [next(filter(None, g), "") for g in _NAMED.findall(attributes)] if "=" in attributes else []
        names = [w for n in named for w in n.lower().split()]
        # Some sites wrap the whole page in a form.
        doubtful = name in ("form", "header") or (name not in _ARTICLES and _marks(names, _ASIDE_WORDS))
        aside = (name in _ASIDE and name != "form") or bool(attributes and _HIDDEN.search(attributes))
        if name in _EMPTY:
            pieces.append(" ")
            if name == "hr":
                flush()
            continue
        if name not in _BLOCKS and not aside and not doubtful:
            looks.append(name)
            continue
        flush()
        if name == "body":
            del stack[1:]
            aside = doubtful = False
        elif name in _BLOCKS:
            close("p", "article aside body blockquote button div footer form header li main nav section table td th")
        if name in _SIBLINGS:
            close(name, _SIBLINGS[name])
        above = stack[-1]
        if name == "header":
            # The heading of an article belongs to it.
            doubtful = _marks(names, _ASIDE_WORDS) or not any(e.name in _ARTICLES for e in stack)
        if told and name != "body" and _marks(names, _OTHERS_WORDS):
            aside = True
        label = f"{name}.{'.'.join(named[0].split())}" if named else name
        stack.append(_Element(name, above, f"{above.branch}/{label}", aside, doubtful))
        elements.append(stack[-1])
        if name in _ARTICLES and not any(e.aside for e in stack):
            for e in stack:
                e.encloses = True
    if at < len(html):
        pieces.append(unescape(html[at:]))
    flush()
    for element in elements:
        element.settle()
    return [Block(e.part, e.branch, look, text) for e, look, text in blocks]
