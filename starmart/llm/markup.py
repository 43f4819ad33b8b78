"""Text blocks of a web page, and where in the page each one stands."""

from __future__ import annotations

import re
from collections import defaultdict
from functools import lru_cache
from html import unescape

LOOSE, ARTICLE, BOILERPLATE = 0, 1, 2

_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer"
    " form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary table tbody tfoot"
    " thead title tr ul".split()
)
_SPACED = frozenset(("br", "td", "th"))
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold an article's own text.
_NOT_TEXT = frozenset(
    "aside audio button canvas datalist dialog embed footer form head iframe menu nav noscript object script select style"
    " svg template textarea title video".split()
)
_ARTICLES = frozenset(("article", "main"))
# Words in the class, id or role of elements around an article.
_ASIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert alertdialog banner breadcrumb breadcrumbs comment comments complementary"
    " consent contentinfo cookie cookies copyright disclaimer disqus footer gdpr login masthead menu modal nav navbar"
    " navigation newsletter notice notification pager pagination paywall popup promo promotion related search share"
    " sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Elements whose content has no tags of its own.
_RAW = frozenset("iframe noembed noframes script style textarea title xmp".split())
# A comment, another declaration, or a tag: each runs to the end of the page if it isn't closed,
# so that no part is searched twice.
_TAG = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))|[!?][^>]*+(?:>|\Z)"""
    r"""|(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?:>|\Z))""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/"']++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S++)))?""")


@lru_cache(maxsize=4096)
def _is_aside(attributes: str) -> bool:
    """Whether an element's attributes hide it or name it as something beside the article."""
    for name, *values in _ATTRIBUTE.findall(attributes):
        if name.lower() == "hidden":
            return True
        if name.lower() in ("class", "id", "role") and any(w.lower() in _ASIDE_WORDS for w in _WORD.findall("".join(values))):
            return True
    return False


class _Page:
    """The open elements and the text blocks read so far."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.places: list[int] = []
        self.place = LOOSE
        self._elements: list[tuple[str, int]] = []
        self._counts: dict[str, int] = defaultdict(int)
        self._text: list[str] = []

    def add(self, text: str) -> None:
        self._text.append(unescape(text) if "&" in text else text)

    def end_line(self) -> None:
        line = " ".join("".join(self._text).split())
        self._text.clear()
        if line:
            self.lines.append(line)
            self.places.append(self.place)

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCKS:
            self.end_line()
        elif tag in _SPACED:
            self._text.append(" ")
        if tag in _VOID:
            return
        if tag == "body":
            self._cut(0)
        elif tag in ("li", "p"):
            # These end an open element of their kind, whose end tag is often left out.
            self.close(tag, within=_BLOCKS)
        place = self.place
        if place != BOILERPLATE and tag not in ("body", "html"):
            if tag in _ARTICLES:
                place = ARTICLE
            elif tag in _NOT_TEXT or (tag == "header" and place != ARTICLE) or (attributes and _is_aside(attributes)):
                self.end_line()
                place = BOILERPLATE
        self._elements.append((tag, self.place))
        self._counts[tag] += 1
        self.place = place

    def close(self, tag: str, within: frozenset[str] = frozenset()) -> None:
        """End the last open element of this name, with all in it, unless it holds an element of `within`."""
        if not self._counts[tag]:
            return
        for at in range(len(self._elements) - 1, -1, -1):
            own = self._elements[at][0]
            if own == tag:
                return self._cut(at)
            if own in within:
                return

    def _cut(self, at: int) -> None:
        """End the elements from this one on."""
        if at == len(self._elements):
            return
        outside = self._elements[at][1]
        if outside != self.place:
            self.end_line()
        while len(self._elements) > at:
            self._counts[self._elements.pop()[0]] -= 1
        self.place = outside


def page_lines(html: str) -> tuple[list[str], list[int]]:
    """Non-empty text blocks in page order, and for each LOOSE, ARTICLE or BOILERPLATE.

    Character references are decoded and white space within a block becomes one
    space. ARTICLE is text inside an article or main element; BOILERPLATE is what its
    element or that element's class, id or role marks as no part of an article.
    """
    page, at = _Page(), 0
    while found := _TAG.search(html, at):
        if found.start() > at:
            page.add(html[at : found.start()])
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if found[1]:
            if tag in _BLOCKS:
                page.end_line()
            page.close(tag)
            continue
        page.open(tag, found[3])
        if tag in _RAW:
            end = re.compile(f"</{tag}(?![A-Za-z0-9-])", re.IGNORECASE).search(html, at)
            at = end.start() if end else len(html)
    page.add(html[at:])
    page.end_line()
    return page.lines, page.places
