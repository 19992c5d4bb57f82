"""Main text of web pages by two-pass block rules.

The first pass cuts a page into blocks and labels each one from its place on the
page, its length, its link density and its stop-word density. Short blocks that
these rules leave open inherit, in the second pass, the label of the nearest
decided neighbours.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegrid.llm.quality import STOP_WORDS
from ridegrid.session import ship_package

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"                                     # comment
    r"|<[!?][^>]*>"                                          # doctype, instruction
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:\"[^\"]*+\"|'[^']*+'|[^>\"'])*+|[^>]*)>", re.S)

# Elements whose content is never text of the page.
_SILENT = {"script", "style", "noscript", "template", "title", "textarea", "select", "svg", "iframe",
           "object", "button", "math", "canvas", "datalist"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_BLOCK = {"address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog",
          "div", "dl", "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5",
          "h6", "header", "hr", "html", "legend", "li", "main", "menu", "nav", "ol", "p", "pre", "section",
          "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
_CONTENT = {"article", "main"}
_APART = {"nav", "footer", "aside", "form", "menu", "dialog"}

# Words in class, id or role attributes that name parts beside the article.
_APART_NAMES = set(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion nav navbar navigation "
    "menu breadcrumb breadcrumbs footer contentinfo sidebar complementary widget comment comments disqus respond "
    "replies cookie cookies consent gdpr notice notification alert popup modal overlay newsletter subscribe "
    "subscription signup login search share sharing social related recommended pagination pager copyright".split())
# These name the page's head, but inside an article also its title.
_HEAD_NAMES = {"header", "masthead", "topbar"}
# Words that only say which piece of such a part is meant, as in "share-buttons".
_PIECES = set("area bar block box button buttons container group inner item items left link links list right row "
              "section site text top bottom wrap wrapper".split())

_STOP = frozenset(w for listed in STOP_WORDS.values() for w in listed.split())


@dataclass
class BlockRules:
    """Bounds of the first pass; lengths in characters, densities from 0 to 1."""

    short: int = 70
    long: int = 200
    stop_words_low: float = 0.1
    stop_words_high: float = 0.2
    links_high: float = 0.5


@dataclass
class _Block:
    text: str
    links: float
    inside: bool
    apart: bool
    doubtful: frozenset[int]
    heading: bool


def _names(attributes: str) -> list[set[str]]:
    """The words of each class, id and role."""
    found = re.findall(r"(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", attributes, re.I)
    return [set(re.findall(r"[a-z]+", name)) for value in found for name in value.lower().split()]


def _says(names: list[set[str]], listed: set[str]) -> bool:
    """Whether a name means one of the ``listed`` parts and nothing else."""
    return any(words & listed and words <= listed | _PIECES for words in names)


def _blocks(page: str) -> list[_Block]:
    """Blocks of text in page order, with what surrounds them.

    ``doubtful`` numbers the elements around a block whose names contain a word
    for a part beside the article but may mean something else ("no-sidebar").
    """
    out: list[_Block] = []
    # element, apart from the article, inside an article, doubtful elements
    stack: list[tuple[str, bool, bool, frozenset[int]]] = []
    text: list[str] = []
    linked: list[str] = []
    heading = False

    def close() -> None:
        nonlocal heading
        words = " ".join(html.unescape("".join(text)).split())
        if words:
            anchors = " ".join(html.unescape("".join(linked)).split())
            apart, inside, doubtful = stack[-1][1:] if stack else (False, False, frozenset())
            out.append(_Block(words, len(anchors) / len(words), inside, apart, doubtful, heading))
        text.clear()
        linked.clear()
        heading = False

    def say(piece: str) -> None:
        if piece:
            text.append(piece)
            if links:
                linked.append(piece)

    at, links = 0, 0
    while True:
        tag = _TAG.search(page, at)
        say(page[at:tag.start()] if tag else page[at:])
        if tag is None:
            break
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if tag[1]:
            if name == "a":
                links = max(0, links - 1)
            if name in _BLOCK:
                close()
                for i in range(len(stack) - 1, -1, -1):
                    if stack[i][0] == name:
                        del stack[i:]
                        break
            continue
        if name == "br":
            say(" ")
        elif name in _SILENT and not tag[3].endswith("/"):
            end = re.compile(rf"</{name}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif name == "a":
            links += 1
        if name in _BLOCK:
            close()
            links = 0
            if name in _VOID:
                continue
            if name in {"p", "li"} and stack and stack[-1][0] == name:
                stack.pop()  # an open paragraph or item ends where the next begins
            apart, inside, doubtful = stack[-1][1:] if stack else (False, False, frozenset())
            names = _names(tag[3]) if tag[3] else []
            hidden = bool(re.search(r"(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none", tag[3], re.I))
            landmark = name in {"body", "html"} | _CONTENT
            listed = {"comment", "comments"} if landmark else _APART_NAMES
            if not inside:
                listed = listed | _HEAD_NAMES
            apart = apart or hidden or name in _APART or (name == "header" and not inside) or _says(names, listed)
            if not landmark and any(words & listed for words in names):
                doubtful = doubtful | {at}
            stack.append((name, apart, inside or name in _CONTENT, doubtful))
            heading = name in {"h1", "h2", "h3", "h4", "h5", "h6"}
    close()
    return out


def main_text(page: str | None, rules: BlockRules = BlockRules()) -> str:
    """The article of one page, blocks joined by an empty line; empty if there is none."""
    blocks = _blocks(page or "")

    def by_text(b: _Block) -> bool | None:
        if b.links > rules.links_high and not b.heading:
            return False
        if b.heading or len(b.text) < rules.short:
            return None
        words = b.text.lower().split()
        density = sum(w.strip(".,;:!?\"'()") in _STOP for w in words) / len(words)
        if density >= rules.stop_words_high:
            return True
        if density >= rules.stop_words_low:
            return True if len(b.text) >= rules.long else None
        return False

    # an element of doubtful name counts as part of the article if it holds such text
    cleared = frozenset().union(*(b.doubtful for b in blocks if b.doubtful and not b.apart and by_text(b)))
    for b in blocks:
        b.apart = b.apart or not b.doubtful <= cleared
    has_article = any(b.inside and not b.apart for b in blocks)

    def first_pass(b: _Block) -> bool | None:
        if b.apart or (has_article and not b.inside):
            return False
        if b.inside:
            return b.heading or b.links <= rules.links_high
        return by_text(b)

    labels = [first_pass(b) for b in blocks]
    decided = [(i, x) for i, x in enumerate(labels) if x is not None]
    kept = []
    k = 0
    for i, (block, label) in enumerate(zip(blocks, labels)):
        while k < len(decided) and decided[k][0] < i:
            k += 1
        if label is None:
            before = decided[k - 1] if k else None
            after = decided[k] if k < len(decided) else None
            if block.heading and after:
                label = after[1]  # a heading belongs to what follows it
            elif before and after and before[1] != after[1]:
                label = before[1] if i - before[0] <= after[0] - i else after[1]
            else:
                label = (before or after or (0, False))[1]
        if label:
            kept.append(block.text)
    return "\n\n".join(kept)


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "main_text") -> DataFrame:
    """Add ``text_col``: the main text of every page.

    Articles are kept without menus, headers, footers, sidebars, notices,
    adverts, forms, scripts, styles and reader comments. White space inside a
    block becomes one space, blocks are joined by an empty line in page order.
    A null or empty page and one without an article give an empty text. Pages
    are independent of each other, so repeated rows give equal texts. An input
    column named ``text_col`` is replaced, all others pass through.
    """
    ship_package(pages.sparkSession)

    @F.pandas_udf("string")
    def extract(page: pd.Series) -> pd.Series:
        return page.map(main_text)

    return pages.withColumn(text_col, extract(F.col(html_col)))
