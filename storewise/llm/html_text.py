"""Main text of web pages by tag-path ratios.

A page is read once into text nodes, each with its path of tags from the root.  Per path,
text length and punctuation per occurrence are summed up; both ratios are smoothed over the
page's order and fused, and paths above a threshold hold content.  The smallest container
that encloses all of that content is the article; its blocks are returned whole.  Menus,
forms, notices and comments are left out by their tags, and by roles and class names if they
hold little of the content.

Defined cases: NULL, empty and tagless input gives its plain text or an empty string; broken
markup (missing end tags, cut pages) is read as far as it goes.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A quote opens a value only after an equals sign, and closes it only before a space or the tag's end;
# so a missing quote costs no text and leaves no markup.
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)"""
                    r"""((?:=\s*"[^"]*"(?=[\s/>])|=\s*'[^']*'(?=[\s/>])|[^>])*+)(?:>|\Z)""", re.S)
# Elements that don't hold page text.
_SKIPPED = frozenset("script style noscript template textarea select button svg iframe object title nav aside footer "
                     "dialog menu canvas audio video annotation annotation-xml".split())
_RAW = frozenset("script style textarea title noscript iframe".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that stand within a line.
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
                    "small span strike strong sub sup time tt u var wbr audio button canvas iframe math noscript object script select "
                    "style svg template textarea video maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover "
                    "mpadded mphantom mroot mrow ms mspace msqrt mstyle msub msubsup msup mtext munder munderover semantics "
                    "annotation annotation-xml".split())
# Elements that end an open drawing; others belong to it.
_ENDS_DRAWING = frozenset("blockquote body center div dl h1 h2 h3 h4 h5 h6 hr li ol p pre table ul".split())
# Elements that can hold a whole article, its heading included.
_CONTAINERS = frozenset("html body main article section div td center".split())
# Start tags that end an open element of the named kinds.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
         "th": {"td", "th"}, "option": {"option"}}
_NAMES = re.compile(r"(?i)\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))")
# Words in class names, ids and roles of elements beside the article.
_BESIDE = frozenset(
    "ad ads adv advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disclaimer discussion footer menu nav navbar navigation newsletter notice notices overlay pagination popup promo "
    "promoted promotion related replies reply respond search share sharing sidebar social sponsor sponsored subscribe "
    "subscription toolbar widget complementary contentinfo masthead alert disqus modal".split())
_HIDDEN = re.compile(r"(?i)\shidden(?:[\s=>]|$)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true")
_MARKS = re.compile(r"[.,;:!?…。、，！？]")


class _Page:
    """Text nodes of a page (text, element, block) and its elements, each with its parent.

    An element's number is higher than its parent's, so one pass over all elements sums up
    subtrees or hands marks down, however deep they are nested.
    """

    def __init__(self, html: str):
        self.nodes: list[tuple[str, int, int]] = []
        self.parent, self.path = [0], [0]  # of each element; paths are numbered
        self.paths: dict[tuple[int, str], int] = {}
        self.open: list[tuple[int, str, bool]] = []  # element, tag, whether it is hidden
        self.count: dict[str, int] = defaultdict(int)  # open elements by tag
        self.block, self.beside = 0, 0
        self.named: set[int] = set()  # by their names beside the article, and forms
        self.articles: set[int] = set()
        self.containers: set[int] = set()
        at = 0
        while (m := _TOKEN.search(html, at)) is not None:
            self._text(html[at:m.start()])
            at = m.end()
            if m[2]:
                tag = m[2].lower()
                if m[1]:
                    self._close({tag})
                else:
                    self._start(tag, m[3])
                    if tag in _RAW and not m[3].endswith("/"):
                        end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(html, at)
                        at = end.end() if end else len(html)
                        self._close({tag})
        self._text(html[at:])

    def _text(self, text: str) -> None:
        if text and not self.beside:
            self.nodes.append((text, self.open[-1][0] if self.open else 0, self.block))

    def _close(self, tags: set[str]) -> None:
        """End the innermost open element of ``tags`` with all that is open in it."""
        if not any(self.count[t] for t in tags):
            return
        last = None
        while last not in tags:
            _, last, hidden = self.open.pop()
            self.count[last] -= 1
            self.beside -= hidden
            self.block += last not in _INLINE and not self.count["svg"]

    def _start(self, tag: str, attributes: str) -> None:
        if tag not in _INLINE and (not self.count["svg"] or tag in _ENDS_DRAWING):
            self.block += 1
            self._close({"p"})  # a block ends an open paragraph
        if tag in _ENDS and any(self.count[t] for t in _ENDS[tag]):
            for _, other, _ in reversed(self.open):
                if other in ("ul", "ol", "dl", "table", "select"):
                    break
                if other in _ENDS[tag]:
                    self._close({other})
                    break
        if tag in _VOID:
            if tag == "br":
                self._text(" ")
            return
        names = {w for m in _NAMES.finditer(attributes) for w in re.split(r"[^a-z]+", (m[1] or m[2] or m[3] or "").lower())}
        inside = self.count["article"] or self.count["main"]
        aside = (tag in _SKIPPED or tag == "header" and not inside
                 or bool(attributes and _HIDDEN.search(attributes)))
        element, parent = len(self.parent), self.open[-1][0] if self.open else 0
        self.parent.append(parent)
        self.path.append(self.paths.setdefault((self.path[parent], tag), len(self.paths) + 1))
        self.open.append((element, tag, aside))
        self.count[tag] += 1
        self.beside += aside
        if tag in ("article", "main") or {"articlebody", "main"} & names:
            self.articles.add(element)
        if names & _BESIDE or tag == "form":
            self.named.add(element)
        if tag in _CONTAINERS or "-" in tag:
            self.containers.add(element)

    def sums(self, amounts: list[tuple[int, int]]) -> list[int]:
        """The amounts of (element, amount) added up for every element and all in it."""
        out = [0] * len(self.parent)
        for element, amount in amounts:
            out[element] += amount
        for element in range(len(out) - 1, 0, -1):
            out[self.parent[element]] += out[element]
        return out

    def within(self, chosen: set[int]) -> list[bool]:
        """Which elements are among ``chosen`` or lie in one of them."""
        out = [0 in chosen]
        for element in range(1, len(self.parent)):
            out.append(element in chosen or out[self.parent[element]])
        return out


def _content(page: _Page, nodes: list, width: int = 1) -> np.ndarray:
    """Which nodes lie on content paths."""
    length, marks, uses = defaultdict(int), defaultdict(int), defaultdict(int)
    paths = [page.path[element] for _, element, _ in nodes]
    for (text, *_), path in zip(nodes, paths):
        length[path] += len(text.strip())
        marks[path] += len(_MARKS.findall(text))
        uses[path] += 1

    def smooth(x: list[float]) -> np.ndarray:
        kernel = np.exp(-np.arange(-width, width + 1) ** 2 / 2.0)
        return np.convolve(np.pad(np.array(x), width, mode="edge"), kernel / kernel.sum(), mode="valid")

    lengths = [length[p] / uses[p] for p in paths]
    signs = [(1 + marks[p]) / uses[p] for p in paths]
    fused = np.sqrt(smooth(lengths) * smooth(signs))
    least = min(fused.mean(), 0.5 * fused.max())
    near = fused >= least
    own = near & (np.sqrt(np.array(lengths) * signs) >= least)  # not just beside content
    return own if own.any() else near


def _without_named(page: _Page, nodes: list) -> list:
    """``nodes`` without forms and elements that are named like a menu, notice or comment.

    A name alone doesn't decide (``no-sidebar``, ``page-with-menu``, a form around the whole
    page): elements around an article stay, and so do those with half the content, unless
    an article lies beside them.  If little would be left, names don't count.
    """
    if not page.named:
        return nodes
    size = page.sums([(e, len(text)) for text, e, _ in nodes])
    held = page.sums([(e, len(text)) for (text, e, _), content in zip(nodes, _content(page, nodes)) if content])
    articles = {i for i in page.articles if i not in page.named and size[i] >= 0.1 * size[0]}  # no teasers or comments
    around = page.sums([(i, 1) for i in articles])
    inside = page.within(articles or {0})
    dropped = {i for i in page.named if i not in page.articles and not around[i] and not (inside[i] and held[i] >= 0.5 * held[0])}
    gone = page.within(dropped)
    texts = [(len(text), not gone[e]) for text, e, _ in nodes if inside[e]]
    if sum(n for n, kept in texts if kept) < 0.2 * sum(n for n, _ in texts):
        gone = page.within({i for i in dropped if not inside[i]})
    return [n for n in nodes if not gone[n[1]]]


def _article(page: _Page, nodes: list) -> int:
    """The smallest container of all nodes on content paths; 0 is the whole page.

    Content outside elements marked as article counts only if it is more than a fifth.
    """
    held = [(e, len(text)) for (text, e, _), content in zip(nodes, _content(page, nodes)) if content]
    in_article = page.within(page.articles)
    marked = [(e, n) for e, n in held if in_article[e]]
    if sum(n for _, n in marked) >= 0.8 * sum(n for _, n in held):
        held = marked
    holds = page.sums([(e, 1) for e, _ in held])
    shared = [i for i, n in enumerate(holds) if n == len(held)]
    return max([i for i in shared if i in page.articles] or [i for i in shared if i in page.containers], default=0)


def main_text(html: str | None) -> str:
    page = _Page(html or "")
    nodes = [n for n in page.nodes if n[0].strip() or n[0] == " "]
    if not nodes:
        return ""
    nodes = _without_named(page, nodes)
    chosen = page.within({_article(page, nodes)})
    blocks: dict[int, list[str]] = defaultdict(list)
    for text, element, block in nodes:
        if chosen[element]:
            blocks[block].append(text)
    lines = (" ".join(unescape("".join(parts)).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` (with ``html``) plus ``text``: blocks of the article, one per line."""
    @F.pandas_udf("string")
    def extracted(html: pd.Series) -> pd.Series:
        return pd.Series([main_text(h) for h in html], dtype="object")

    kept = pages.drop("text")
    return kept.select("*", extracted("html").alias("text"))
