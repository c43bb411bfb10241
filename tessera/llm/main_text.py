"""Main text of web pages by composite text density.

Every element of a page gets its characters per tag, lowered by the share of them that
is link text.  The element whose children have the largest sum of densities holds the
article, or a part of it; from there the search climbs the path to the body as long
as the parent is still denser than the body as a whole.  If it gets to a child of the body
that has equally dense siblings of its kind, the article is made of all of them.

Names in an element's class or id mark menus, adverts and the like.  As they also describe
the layout around an article, an element with most of the page's text stays all the same.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from itertools import chain
from math import e, log

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text_udf import apply_to_texts
from tessera.sources.tables import read_table

#: Elements that never hold an article's text.
SKIPPED = frozenset(
    "script style noscript template head title nav footer aside form button select textarea input iframe object svg canvas audio video dialog menu".split()
)
#: Their content is plain characters up to their end tag.
RAW = frozenset("script style textarea title noscript iframe".split())
#: Words in an element's class or id that mark it as something beside the article.
BESIDE = frozenset(
    "ad ads adv advert adverts advertisement sponsored sponsor promo promotion banner cookie cookies consent notice notices notification alert popup modal overlay "
    "nav navbar navigation menu menus breadcrumb breadcrumbs sidebar sidebars footer masthead related recommended "
    "share sharing social newsletter subscribe subscription signup login search widget pagination pager toolbar copyright skip".split()
)
#: Such words mark what readers wrote, however long it is.
READERS = frozenset("comment comments disqus replies".split())
ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert alertdialog menu menubar".split())
#: Elements that run on within a line of text; all others start a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q ruby rb rp rt s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An open element of these that a start tag of the given name ends.
ENDED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"},
    "tbody": {"thead", "tbody", "tr", "td", "th"}, "tfoot": {"thead", "tbody", "tr", "td", "th"},
}
SCOPES = frozenset("ul ol dl table article section div main body blockquote".split())

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*'|[\"'])*+)>?", re.DOTALL)
_MARK = re.compile(r"""(?:^|\s|/)(class|id|role|hidden|aria-hidden)(?=[\s=/]|$)\s*(?:=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+")


@dataclass
class Element:
    """An element with its characters and tags, those below it included."""

    name: str
    parent: Element | None
    first: int  #: number of text pieces before it
    skipped: bool = False
    last: int = 0
    chars: int = 0
    link_chars: int = 0
    tags: int = 1
    link_tags: int = 0
    children: list[Element] = field(default_factory=list)


def _beside(name: str, attributes: str, inside_article: bool) -> bool | None:
    """Whether an element lies beside the article; None if only a name says so."""
    if name in SKIPPED or name == "header" and not inside_article:
        return True
    doubtful = False
    for key, value in _MARK.findall(attributes) if attributes else ():
        key, value = key.lower(), value.strip("\"'").lower()
        if key == "hidden" or key == "aria-hidden" and value == "true" or key == "role" and value in ROLES:
            return True
        if key in ("class", "id") and name not in ("html", "body", "article", "main"):
            words = _WORD.findall(value)
            if not READERS.isdisjoint(words):
                return True
            doubtful = doubtful or not BESIDE.isdisjoint(words)
    return None if doubtful else False


def _drop_beside(body: Element, doubtful: list[Element], articles: list[Element], pieces: list[tuple[bool, str]]) -> None:
    """Take elements that a name marks out of the page, but for those that hold most of its text
    and have no article element beside them."""
    total, end = body.chars, 0
    for x in doubtful:
        if x.first < end:
            continue  # it went with the element around it
        most = 2 * x.chars > total and 2 * x.link_chars < x.chars
        if most and not any(a.chars and (a.last <= x.first or a.first >= x.last) for a in articles):
            continue
        end = x.last
        if any(starts for starts, _ in pieces[x.first : end]) and end < len(pieces):
            pieces[end] = True, pieces[end][1]
        pieces[x.first : end] = [(False, "")] * (end - x.first)
        above = x.parent
        while above:
            above.chars -= x.chars
            above.link_chars -= x.link_chars
            above.link_tags -= x.link_tags
            above.tags -= x.tags
            above = above.parent
        x.chars = x.link_chars = 0
        x.children = []


def _parse(html: str) -> tuple[Element, list[tuple[bool, str]]]:
    """The body's elements, and the page's text in pieces, each with whether it starts a block."""
    root = at = Element("body", None, 0)
    pieces: list[tuple[bool, str]] = []
    block, position, links, articles = True, 0, 0, 0
    doubtful: list[Element] = []
    found_articles: list[Element] = []
    opened: Counter[str] = Counter()

    def close(element: Element) -> None:
        nonlocal at, links, articles
        while True:
            done, at = at, at.parent
            done.last = len(pieces)
            opened[done.name] -= 1
            links -= done.name == "a"
            articles -= done.name in ("article", "main")
            if not done.skipped:
                at.chars += done.chars
                at.link_chars += done.link_chars
                at.link_tags += done.link_tags
                at.tags += done.tags
            if done is element:
                return

    def text(to: int) -> None:
        nonlocal block
        if to > position and not at.skipped:
            piece = unescape(html[position:to])
            size = sum(map(len, piece.split()))
            if piece:
                pieces.append((block and size > 0, piece))
                block = block and not size
            at.chars += size
            at.link_chars += size if links else 0

    def open_above(names: set[str] | frozenset[str]) -> Element | None:
        if not any(opened[n] for n in names):
            return None
        element = at
        while element.parent and element.name not in SCOPES:
            if element.name in names:
                return element
            element = element.parent
        return element if element.parent and element.name in names else None

    while found := _TAG.search(html, position):
        text(found.start())
        position = found.end()
        if not found[2]:
            continue
        name = found[2].lower()
        if name not in INLINE:
            block = True
        if found[1]:
            if opened[name]:
                element = at
                while element.name != name:
                    element = element.parent
                close(element)
            continue
        if name in ("html", "body"):
            continue
        ended = open_above(ENDED_BY[name]) if name in ENDED_BY else open_above({"p"}) if name not in INLINE else None
        if ended:
            close(ended)
        if name in VOID:
            at.tags += name not in INLINE
            if name == "br" and not at.skipped:
                pieces.append((False, "\n"))
            continue
        beside = at.skipped or _beside(name, found[3], articles > 0)
        if name in RAW:
            end = re.compile(f"</{name}[^>]*>", re.IGNORECASE).search(html, position)
            position = end.end() if end else len(html)
            continue
        inline = name in INLINE
        element = Element(name, at, len(pieces), bool(beside), tags=0 if inline else 1, link_tags=int(name == "a"))
        if not beside and not inline:
            at.children.append(element)
        if beside is None:
            doubtful.append(element)
        if not beside and name in ("article", "main"):
            found_articles.append(element)
        opened[name] += 1
        links += name == "a"
        articles += name in ("article", "main")
        at = element
    text(len(html))
    while at.parent:
        close(at)
    root.last = len(pieces)
    _drop_beside(root, doubtful, found_articles, pieces)
    return root, pieces


def _density(x: Element, body: Element) -> float:
    """Characters per tag, divided by a logarithm that grows with the share of link text."""
    if not x.chars:
        return 0.0
    plain = max(x.chars - x.link_chars, 1)
    base = log(x.chars / plain * x.link_chars + body.link_chars / max(body.chars, 1) * x.chars + e)
    weight = log(x.chars / max(x.link_chars, 1) * max(x.tags, 1) / max(x.link_tags, 1) + e) / base
    return x.chars / max(x.tags, 1) * weight


def extract(html: str | None) -> str:
    """Main text of one page, its blocks joined by line breaks; empty if there is none."""
    body, pieces = _parse(html or "")
    best, most, todo = body, -1.0, [body]
    while todo:
        element = todo.pop()
        total = sum(_density(c, body) for c in element.children)
        if total > most:
            best, most = element, total
        todo += reversed(element.children)
    threshold = _density(body, body)
    while best.parent and best.parent is not body and _density(best.parent, body) >= threshold:
        best = best.parent
    if best.parent and best.name not in SCOPES:  # a single paragraph or heading: its container is the article
        best = best.parent
    parts = [best]
    if best.parent is body:
        alike = [c for c in body.children if c.name == best.name and 2 * _density(c, body) >= _density(best, body)]
        parts = alike if len(alike) > 1 else parts
    blocks: list[list[str]] = []
    for starts, piece in chain.from_iterable([(True, ""), *pieces[x.first : x.last]] for x in parts):
        if starts or not blocks:
            blocks.append([])
        blocks[-1].append(piece)
    return "\n".join(filter(None, (" ".join("".join(b).split()) for b in blocks)))


def main_text(html: Column | str) -> Column:
    """Main text of a page; null or empty markup gives an empty text.

    Inside a block, white space counts as one blank; character references are decoded.
    """
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            yield pa.array((extract(p.as_py()) for p in pages), pa.string(), size=len(pages))

    return apply_to_texts(run, "string", html)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = read_table(spark, data_dir, "pages").withColumn("text", main_text("html"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
