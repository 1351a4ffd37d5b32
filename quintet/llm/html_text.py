"""The main text of web pages by tag-path ratios.

A page's text blocks are grouped by their path of tags from the root. Text length
and punctuation per block of a path tell running text from the rest; both are
smoothed over neighbouring blocks, multiplied and compared with their spread. The
blocks above it are content and show where the article is: in the smallest element
that holds them, or the <article> or <main> around it. The page's text runs from the
first to the last block of running text there and leaves out links and parts that
are marked as something else.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][\w:-]*)((?:[^\"'>]|\"[^\"]*\"|'[^']*')*+)>", re.DOTALL
)
#: For the rest of a page once a quotation mark without its twin has been met.
PLAIN_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][\w:-]*)([^>]*)>", re.DOTALL)
ATTRIBUTES = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements whose content is no markup, or never text of the page.
OPAQUE = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "svg", "math", "object", "canvas"}
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div", "dl", "dt",
    "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header", "hr",
    "html", "li", "main", "menu", "nav", "ol", "p", "pre", "search", "section", "summary", "table", "tbody", "td",
    "tfoot", "th", "thead", "tr", "ul",
}
#: Start tags that end an open element of the same group, up to the element that holds the group.
SIBLINGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
}
NOT_CONTENT = {"nav", "footer", "aside", "menu", "button", "select", "dialog", "search"}
#: Elements that are no content unless they hold most of the page's running text.
FORMS = {"form", "fieldset"}
#: Words in class, id or role that mark parts which are not the article, with the same exception.
MARKS = set(
    "ad ads advert adverts advertisement advertising adsense banner sponsor sponsored promo promotion nav navbar "
    "navigation menu breadcrumb breadcrumbs sidebar footer cookie cookies consent gdpr notice alert popup modal overlay "
    "newsletter subscribe signup login comment comments commentlist reply replies respond disqus share sharing social "
    "related recommended widget toolbar pagination pager copyright complementary contentinfo search form".split()
)
#: Marks that only count outside an article, which may have a heading part of its own.
OUTER_MARKS = {"header", "masthead", "topbar"}
CORE = {"article", "main"}
HEADINGS = {"h2", "h3", "h4", "h5", "h6"}
#: Parts of an article that may be short.
SHORT_PARTS = HEADINGS | {"h1", "li", "dt", "dd", "th", "td", "caption", "figcaption", "blockquote", "pre", "summary"}
#: Paths with this many characters a block are text also where others are far longer.
LINE = 80
PUNCTUATION = re.compile(r"[.,;:!?。，；：！？]")


class _Element:
    """``hidden`` elements are never text of the page; ``apart`` is the innermost element
    from here up that looks like something other than the article. ``path`` numbers the
    tags from the root, of which ``block`` is the last."""

    __slots__ = ("tag", "parent", "depth", "paths", "path", "block", "hidden", "apart", "titled", "core", "article", "linked")

    def __init__(self, tag: str, parent: _Element | None, attributes: str = ""):
        self.tag, self.parent = tag, parent
        self.depth = parent.depth + 1 if parent else 0
        self.paths: dict[tuple[int, str], int] = parent.paths if parent else {}
        # Inline elements share the path of their block.
        if parent is None or tag in BLOCKS:
            self.block = tag
            self.path = self.paths.setdefault((parent.path if parent else -1, tag), len(self.paths))
        else:
            self.block, self.path = parent.block, parent.path
        self.core = tag in CORE or bool(parent and parent.core)
        self.article = self if tag == "article" else parent and parent.article
        self.linked = tag == "a" or bool(parent and parent.linked)
        self.hidden = bool(parent and parent.hidden) or tag in NOT_CONTENT or (tag == "header" and not self.core)
        self.apart = parent.apart if parent else None
        self.titled = False
        if tag in ("h1", "main") and self.apart:
            self.apart.titled = True
        if tag in FORMS:
            self.apart = self
        if attributes and tag not in ("html", "body"):
            self._read(attributes)

    def _read(self, attributes: str) -> None:
        for name, a, b, c in ATTRIBUTES.findall(attributes):
            name, value = name.lower(), (a or b or c).lower()
            if name == "hidden" or (name == "style" and "display:none" in value.replace(" ", "")):
                self.hidden = True
            elif name in ("class", "id", "role"):
                words = set(re.split(r"[^a-z]+", value))
                if words & MARKS or (not self.core and words & OUTER_MARKS):
                    self.apart = self
            elif name == "aria-hidden" and value == "true":
                self.apart = self


class _Block(NamedTuple):
    text: str
    element: _Element
    #: The text between tags, each with its element.
    parts: list[tuple[str, _Element]]


def _block(parts: list[tuple[str, _Element]], element: _Element) -> _Block:
    return _Block(" ".join(unescape("".join(text for text, _ in parts)).split()), element, parts)


def text_blocks(page: str) -> list[_Block]:
    """The visible text blocks of a page in order, also those that stand apart."""
    root = _Element("#", None)
    stack, blocks, parts = [root], [], []
    is_open: Counter[str] = Counter()
    at, end, last, tags = 0, len(page), page.rfind(">"), TAG

    def close_block() -> None:
        block = _block(parts.copy(), stack[-1])
        parts.clear()
        if block.text:
            blocks.append(block)

    def close_from(i: int) -> None:
        is_open.subtract(e.tag for e in stack[i:])
        del stack[i:]

    def close_up_to(name: str) -> None:
        i = len(stack) - 1
        while stack[i].tag != name:
            i -= 1
        close_from(i)

    while at < end:
        upto, tag = page.find("<", at, last), None
        while upto >= 0 and not (tag := tags.match(page, upto)):
            if tags is TAG and page[upto + 1 : upto + 2].strip("/").isalpha():
                tags = PLAIN_TAG
            else:
                upto = page.find("<", upto + 1, last)
        upto = upto if tag else end
        if upto > at and not stack[-1].hidden:
            parts.append((page[at:upto], stack[-1]))
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if tag[1]:
            if name in BLOCKS:
                close_block()
                if is_open[name] > 0:
                    close_up_to(name)
            elif stack[-1].tag == name:
                if name in NOT_CONTENT:
                    close_block()
                close_from(-1)
            continue
        if name in OPAQUE:
            if not tag[3].endswith("/"):
                close = re.compile(rf"</{name}\b[^>]*>", re.IGNORECASE).search(page, at)
                at = close.end() if close else end
            continue
        if name in BLOCKS:
            close_block()
            if is_open["p"] > 0:  # a paragraph holds no other block
                close_up_to("p")
            group, holder = SIBLINGS.get(name, ((), ()))
            i = len(stack) - 1
            while i > 0 and stack[i].tag not in holder and any(is_open[g] > 0 for g in group):
                if stack[i].tag in group:
                    close_from(i)
                i -= 1
        elif name == "br":
            parts.append((" ", stack[-1]))
        if name not in VOID:
            stack.append(_Element(name, stack[-1], tag[3]))
            is_open[name] += 1
    close_block()
    return blocks


def _content(blocks: list[_Block]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which blocks lie in running text, which belong to it by their own path, and which
    have a path that isn't mostly links."""
    paths: dict[int, np.ndarray] = {}
    for text, e, parts in blocks:
        plain = sum(len(t) for t, x in parts if not x.linked) / sum(len(t) for t, _ in parts)
        sums = paths.setdefault(e.path, np.zeros(4))
        sums += (1, plain * len(text), plain * len(PUNCTUATION.findall(text)), len(text))
    length, marks, every = np.array([paths[e.path][1:] / paths[e.path][0] for _, e, _ in blocks]).T
    around = np.pad(np.array([length, marks]), ((0, 0), (1, 1)), mode="edge")
    smooth = 0.25 * around[:, :-2] + 0.5 * around[:, 1:-1] + 0.25 * around[:, 2:]
    fused, own = smooth[0] * (1 + smooth[1]), length * (1 + marks)
    least = min(fused.std(), fused.max())
    short_part = np.array([e.block in SHORT_PARTS for _, e, _ in blocks])
    text = (own >= min(least, own.max())) | (2 * length > every) & (short_part | (length >= LINE))
    return fused >= least, text, 2 * length > every


def _without_parts_apart(blocks: list[_Block]) -> list[_Block]:
    """The blocks without what stands apart. Where no running text is left beside such parts,
    one that holds most of the page's is the article or lies around it, whatever its marks
    say; so does one with the page's title. A single block beside other text is never it."""
    if all(e.apart is None for b in blocks for _, e in b.parts):
        return blocks
    held: Counter[_Element] = Counter()  # running text
    beside: Counter[_Element | None] = Counter()  # sentences that are in no part further in
    size: Counter[_Element | None] = Counter()
    for block, there in zip(blocks, _content(blocks)[0]):
        e = block.element
        size[e.apart] += 1
        if not e.linked and PUNCTUATION.search(block.text):
            beside[e.apart] += len(block.text)
        for text, e in block.parts:
            held[e.apart] += len(text) * bool(there)
    total = sum(held.values())
    marked = {e for e in held if e}
    for e in list(marked):
        while (e := e.parent.apart) and e not in marked:
            marked.add(e)
    for e in sorted(marked, key=lambda e: -e.depth):
        held[e.parent.apart] += held[e]
        size[e.parent.apart] += size[e]
    stays: dict[_Element | None, bool] = {None: True}
    for e in sorted(marked, key=lambda e: e.depth):
        around = beside[e.parent.apart]
        article = 2 * held[e] > total and around < LINE and not (around and size[e] < 2)
        stays[e] = stays[e.parent.apart] and (e.titled or article)
    left = [_block([p for p in b.parts if stays[p[1].apart]], b.element) for b in blocks]
    return [b for b in left if b.text]


def _without_lone_headings(blocks: list[_Block], text: np.ndarray) -> np.ndarray:
    """Which blocks are text, without headings that only blocks follow which aren't."""
    left, follows = text.copy(), None
    for i in range(len(blocks) - 1, -1, -1):
        if blocks[i].element.block in HEADINGS:
            left[i], follows = text[i] and follows is not False, None
        else:
            follows = bool(text[i]) or bool(follows)
    return left


def _smallest_around(elements: list[_Element]) -> _Element:
    """The innermost element that holds all of ``elements``."""
    held = Counter(elements)
    around = set(held)
    for e in elements:
        while (e := e.parent) and e not in around:
            around.add(e)
    for e in sorted(around, key=lambda e: -e.depth):
        if held[e] == len(elements):
            return e
        held[e.parent] += held[e]
    raise ValueError("no elements")


def main_text(page: str | None) -> str:
    """The article's blocks, joined by an empty line; an empty text if there are none."""
    blocks = _without_parts_apart(text_blocks(page or ""))
    if not blocks:
        return ""
    content, text, plain = _content(blocks)
    chosen, articles = [], set()
    for (_, e, _), there in zip(blocks, content & text if (content & text).any() else content):
        if there:
            articles.add(e.article)
            while e.parent and (e.tag == "p" or e.tag not in BLOCKS):
                e = e.parent
            chosen.append(e)
    holder = _smallest_around(chosen)
    while holder.parent and holder.tag not in CORE and holder.parent.core:
        holder = holder.parent  # an article's parts belong together
    within = {holder: True, None: False}

    def is_within(e: _Element | None) -> bool:
        way = []
        while e not in within:
            way.append(e)
            e = e.parent
        within.update(dict.fromkeys(way, within[e]))
        return within[e]

    # An article within, but without running text, announces another page.
    inside = np.array([is_within(e) and (e.article is holder.article or e.article in articles) for _, e, _ in blocks])
    there = [b for b, i in zip(blocks, inside) if i]
    found = _without_lone_headings(there, text[inside])
    # Between the first and the last block of the text, short ones belong to it as well.
    upto = np.flatnonzero(found)
    if len(upto):
        found[upto[0] : upto[-1]] |= plain[inside][upto[0] : upto[-1]]
    return "\n\n".join(b.text for b, f in zip(there, found) if f)


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Per page: page_id, url, text and n_chars. A null or empty page has an empty text."""

    @F.pandas_udf("string")
    def text(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    found = pages.select(
        F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), text(F.coalesce(F.col(html_col), F.lit(""))).alias("text")
    )
    return found.withColumn("n_chars", F.length("text").cast("long"))
