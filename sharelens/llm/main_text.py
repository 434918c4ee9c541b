"""Main text of web pages by the distribution of text over lines.

Markup is stripped so that every block of a page becomes a line. The lengths of the
lines, less their link text, are summed over a sliding window; the main text begins
where the sums surge and ends where they dive to nothing. Elements then tell what
within it, or at its edges, is something else.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A comment, a whole script or style element, a tag, or text. Quotes count only where an attribute's value begins.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)(?:>|\Z)|<[!?][^>]*(?:>|\Z)|([^<]+|<)",
    re.DOTALL | re.IGNORECASE,
)
#: Elements that stand within a line of text.
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strong sub sup time tt u var wbr".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose end tag may be missing: the next of them ends the one before.
LOOSE = frozenset("p li dt dd tr td th option a".split())
#: Elements that are one line of the element around them.
LINES = frozenset("p br hr h1 h2 h3 h4 h5 h6".split())
#: Elements that never hold main text.
SIDE = frozenset("head title nav footer aside button select option dialog menu".split())
#: Names in class, id and role that mark an element as no main text, unless it encloses the article.
SIDE_NAME = re.compile(
    r"""(?:class|id|role)\s*=\s*["']?[^"'>]*?(?<![a-z])(?<!has-)(?<!with-)(?<!no-)(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|cookies?|disqus|footer"""
    r"""|menu|nav|navbar|navigation|newsletter|notices?|popup|promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)(?![a-z])""",
    re.IGNORECASE,
)
#: The same within an article, where only whole names and those that cannot mean the subject count.
INNER_NAME = re.compile(
    r"""(?:class|id|role)\s*=\s*(?:["'](?:[^"'>]*\s)?|)(?:(?:ads?|advert\w*|comments?|disqus|newsletter|sidebar|sponsor\w*)(?:[-_][\w-]*)?"""
    r"""|banner|breadcrumbs?|complementary|consent|cookies?|menu|nav|navbar|navigation|notices?|popup|promo\w*|related|replies|share|sharing|social|subscribe|widget)(?=["'\s/>]|$)""",
    re.IGNORECASE,
)
WINDOW = 3
#: Characters in a window that make a surge; on a page with less, its fullest window does.
SURGE = 86
#: Elements nested deeper than this stand beside each other instead.
DEPTH = 256


@dataclass(eq=False, slots=True)
class Element:
    """An element with the text in it: characters outside side elements, and lines."""

    name: str
    parent: Element | None
    side: str = ""
    depth: int = 0
    chars: int = 0
    lines: int = 0
    headed: bool = False

    def around(self) -> Iterator[Element]:
        """The element and all that enclose it."""
        element = self
        while element:
            yield element
            element = element.parent


@dataclass(eq=False, slots=True)
class Line:
    """Text of a block, its length less the link text, and the element it stands in."""

    text: str
    chars: int
    element: Element
    heading: bool


def page_lines(html: str) -> list[Line]:
    """The text of every block in page order."""
    lines: list[Line] = []
    text: list[str] = []
    linked = 0
    top = Element("html", None)

    def close() -> None:
        nonlocal linked
        line = " ".join(unescape("".join(text)).split())
        if line:
            element = top
            while element.parent and not element.side and (element.name in LINES or element.name in INLINE):
                element = element.parent
            heading = any(e.name in LINES and e.name[0] == "h" for e in top.around())
            lines.append(Line(line, max(0, len(line) - 2 * linked), element, heading))
        text.clear()
        linked = 0

    for token in TOKEN.finditer(html):
        end, name, attributes, words = token.group(2, 3, 4, 5)
        if words is not None:
            text.append(words)
            if any(e.name == "a" for e in top.around()):
                linked += len(" ".join(unescape(words).split()))
            continue
        if name is None:
            continue
        name = name.lower()
        inside = any(e.name in ("article", "main") for e in top.around())
        named = bool(attributes and (INNER_NAME if inside else SIDE_NAME).search(attributes))
        if name not in INLINE or named or (end and top.side and name == top.name):
            close()
        if name in VOID or name in ("html", "body"):
            continue
        if end:
            opened = next((e for e in top.around() if e.name == name and e.parent), None)
            # The end of an inline element does not end the blocks in it.
            if opened and (name not in INLINE or all(e.name in INLINE for e in _between(top, opened))):
                top = opened.parent
            continue
        if name in INLINE and name != "a" and not named and not top.side:
            continue
        if name not in INLINE:
            # A block ends the paragraph before it, with whatever was left open there.
            top = next((e.parent for e in top.around() if e.name == "p"), top)
        if name in LOOSE and top.name == name:
            top = top.parent
        whole = name in ("article", "main")
        side = "always" if name in SIDE else "maybe" if not whole and (named or name == "form" or (name == "header" and not inside)) else ""
        if top.depth == DEPTH:
            top = top.parent
        top = Element(name, top, side, top.depth + 1)
        if name == "h1" or (whole and not named):
            for element in top.around():
                element.headed = True
    close()
    return lines


def _between(inner: Element, outer: Element) -> Iterator[Element]:
    for element in inner.around():
        if element is outer:
            return
        yield element


def _without_sides(lines: list[Line]) -> list[Line]:
    """Lines outside side elements; an element that encloses the article is none, whatever its name."""
    while True:
        kept, aside = [], {}
        for line in lines:
            sides = [e for e in line.element.around() if e.side]
            if not sides:
                kept.append(line)
            elif all(e.side == "maybe" for e in sides):
                aside[sides[-1]] = aside.get(sides[-1], 0) + line.chars
        rest = sum(line.chars for line in kept)
        around = {e.name for line in kept if line.chars for e in line.element.around()}
        wrapper = max(aside, key=aside.get, default=None)
        if "article" in around or not wrapper or aside[wrapper] <= rest:
            return kept
        if not wrapper.headed and ("main" in around or not aside[wrapper] >= SURGE > rest):
            return kept
        wrapper.side = ""


def main_text(html: str | None, window: int = WINDOW) -> str:
    """The main text of a page, its blocks joined by one space; empty if there is none.

    Lines between the surge and the dive stay however short they are, but for those
    of side elements. If the text surges more than once, every part is kept.
    """
    lines = _without_sides(page_lines(html or ""))
    counts = np.array([line.chars for line in lines], int)
    full = np.flatnonzero(counts)
    if not len(full):
        return ""
    for line in lines:
        for element in line.element.around():
            element.chars += line.chars
            element.lines += 1
    sums = np.convolve(counts, np.ones(window, int))
    surge = min(SURGE, sums.max())
    kept: list[Line] = []
    # A window without text lies between two parts: there the sums dive to nothing.
    for part in np.split(full, np.flatnonzero(np.diff(full) > window) + 1):
        first, last = int(part[0]), int(part[-1])
        while first < last and _apart(lines[first], lines[first + 1], surge):
            first += 1
        while first < last and _apart(lines[last], lines[last - 1], surge):
            last -= 1
        if sums[first : last + window].max() >= surge or _article(lines[first]):
            kept += lines[first : last + 1]
    own = [line for line in kept if _article(line) or line.heading]
    article = sum(line.chars for line in own if _article(line))
    # Beside an article that holds most of the text, only its heading belongs to it.
    if 2 * article >= article + sum(line.chars for line in kept if not (_article(line) or line.heading)) > 0:
        kept = own
    return " ".join(line.text for line in kept)


def _article(line: Line) -> bool:
    return any(e.name == "article" for e in line.element.around())


def _apart(line: Line, inner: Line, surge: int) -> bool:
    """Whether a line at the edge is a notice or link list of its own rather than the article's first or last line."""
    own, next_to = line.element, inner.element
    if line.heading or _article(line) or own.chars >= surge or own in next_to.around():
        return False
    # Paragraphs may each have an element of their own.
    return not (own.lines == next_to.lines == 1 and own.parent is next_to.parent)


@F.arrow_udf(T.StringType())
def extract_main_text(html: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Main text of a column of pages; null counts as an empty page."""
    for pages in html:
        yield pa.array([main_text(p.as_py()) for p in pages], pa.string())
