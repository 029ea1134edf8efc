"""Main text of web pages by paths that the pages of a host agree on.

On each page the container that holds nearly all of the prose is found and written as a path of
tags and classes, numbers left out (``body/div.post/article``).  Every page votes for its path;
the path with most votes wins its host, and pages are then extracted at the winning path.  A
page without it, or with much more prose around it, is extracted at its own.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators.joins import broadcast_if_small, materialize

#: Share of a page's prose that its container must hold.
PROSE_SHARE = 0.97
#: Share of the prose of a page's own container that the host's must hold to be used instead.
HOST_SHARE = 0.9
#: Steps of a path that count, from its end.
PATH_STEPS = 6

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+(?<=/)>"
    r"|<(script|style|noscript|template|svg|iframe|object|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[/!?a-zA-Z][^>]*>", re.S | re.I)
_CLASS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_LETTERS = re.compile(r"[a-z]+")
#: Elements that hold a text and are named after what it says.
_TEXTS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th pre blockquote".split())

_INLINE = frozenset("a abbr acronym b bdi bdo big cite code del dfn em font i img ins kbd label mark q s samp small "
                    "span strike strong sub sup time tt u var wbr br".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th pre blockquote figcaption caption tr ul ol dl table tbody thead".split())
_CLOSES_ITSELF = frozenset("p li dt dd tr td th option".split())
_DROPPED = frozenset("nav footer aside form button select textarea dialog menu".split())
_DROPPED_CLASSES = frozenset(
    "ad ads advert adverts advertisement advertising sponsored sponsor promo promotion banner nav navbar navigation menu "
    "breadcrumb breadcrumbs sidebar aside footer cookie cookies consent gdpr notice notices alert popup modal overlay "
    "newsletter subscribe subscription share sharing social related recommended comment comments disqus reply replies "
    "respond form search login pagination pager toolbar widget copyright".split())
#: Words beside one of these that leave it boilerplate: ``comment-list``, but not ``comment-culture``.
_PLAIN_WORDS = frozenset(
    "area bar block body bottom box button buttons card cards col column container content desktop fixed form global group header "
    "holder icon icons inner items item left link links list main mobile module outer page panel post posts primary right row "
    "secondary section site slot sticky the thread top unit wrap wrapper".split())
#: Of these, the ones whose sections may hold more prose than the page's own text.
_ASIDES = frozenset("cookie cookies consent gdpr sponsored sponsor related recommended comment comments disqus reply replies "
                    "respond".split())
_KEPT = frozenset("html body main article".split())


@dataclass
class Element:
    parent: int
    tag: str
    path: str
    paths: tuple = ()  # its own path and those of the containers around it
    in_article: bool = False
    dropped: bool = False  # a menu, form or the like by its tag, or inside one
    suspect: bool = False  # boilerplate by its class words
    aside: bool = False
    hidden: bool = False


@dataclass
class Page:
    """Elements in page order, the first one around all, and the ``(text, characters inside links,
    element)`` of each block of text outside menus, forms and the like."""

    elements: list[Element] = field(default_factory=lambda: [Element(-1, "", "", ("",))])
    blocks: list[tuple[str, int, int]] = field(default_factory=list)

    def sums(self, values: list[int], within: bool = True) -> list[int]:
        """For each element the sum over its blocks and, unless they are suspect and ``within`` is
        false, over the elements inside it."""
        total = [0] * len(self.elements)
        for (_, _, at), value in zip(self.blocks, values, strict=True):
            total[at] += value
        for i in range(len(total) - 1, 0, -1):
            if within or not self.elements[i].suspect:
                total[self.elements[i].parent] += total[i]
        return total


def _is_boilerplate(name: str, in_article: bool) -> bool:
    """Whether a class or id says that its element is no part of the text."""
    words = set(_LETTERS.findall(name))
    odd = words - _DROPPED_CLASSES
    return odd <= _PLAIN_WORDS and (odd != words or "header" in words and not in_article)


def parse(html: str) -> Page:
    """``html`` as a page.  A tag that is open at the end of it is closed there, as browsers do."""
    html += ">"
    page = Page()
    elements, stack = page.elements, [0]
    pieces: list[str] = []
    linked, in_link, at = 0, False, 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            page.blocks.append((text, linked, stack[-1]))
        pieces.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text and not elements[stack[-1]].dropped:
            pieces.append(unescape(text) if "&" in text else text)
            if in_link:
                linked += len(text)

    for token in _TOKEN.finditer(html):
        add(html[at : token.start()])
        at = token.end()
        if not token[3]:
            continue
        tag, closing = token[3].lower(), bool(token[2])
        if tag in _INLINE:
            if tag == "a":
                in_link = not closing
            elif tag == "br":
                add(" ")
            continue
        end_block()
        if tag in _VOID or tag == "head":  # its end may be left out
            continue
        if closing:
            if any(tag == elements[e].tag for e in stack):
                while elements[stack[-1]].tag != tag:
                    stack.pop()
                stack.pop()
            continue
        if tag in _CLOSES_ITSELF and elements[stack[-1]].tag == tag:
            stack.pop()
        outer = elements[stack[-1]]
        names = [(m[1] or m[2] or m[3] or "").lower() for m in _CLASS.finditer(token[4])]
        words = [w for name in names for w in _LETTERS.findall(name)]
        path, paths = outer.path, outer.paths
        if tag not in _BLOCKS:
            path = "/".join([*path.split("/")[1 - PATH_STEPS :], ".".join([tag, *dict.fromkeys(words)])]).lstrip("/")
            paths = (*paths[1 - 4 * PATH_STEPS :], path)
        elements.append(Element(
            stack[-1], tag, path, paths, outer.in_article or tag in ("article", "main"),
            outer.dropped or tag in _DROPPED or tag == "header" and not outer.in_article,
            tag not in _KEPT and tag not in _TEXTS and any(_is_boilerplate(n, outer.in_article) for name in names for n in name.split()),
            not _ASIDES.isdisjoint(words)))
        stack.append(len(elements) - 1)
    add(html[at:-1])
    end_block()
    _hide(page)
    return page


def _hide(page: Page) -> None:
    """Hide what is boilerplate by its class words, and drop its blocks.

    Such words also stand on wrappers of whole pages (``site has-sidebar``).  So an element with
    most of the prose, counted in articles if there are any, stays; one named after comments or
    the like only if next to nothing is left without it."""
    prose = [max(len(text) - linked, 0) for text, linked, _ in page.blocks]
    inside = [n * page.elements[at].in_article for n, (_, _, at) in zip(prose, page.blocks, strict=True)]
    prose = inside if any(inside) else prose
    whole, plain = page.sums(prose), page.sums(prose, within=False)
    shown = plain[0]
    for i, e in enumerate(page.elements[1:], 1):
        e.hidden = page.elements[e.parent].hidden
        if e.suspect and not e.hidden:
            e.hidden = 2 * whole[i] <= whole[0] or e.aside and shown > (1 - PROSE_SHARE) * whole[0]
            shown += 0 if e.hidden else plain[i]
    page.blocks = [b for b in page.blocks if not page.elements[b[2]].hidden]


def _prose_at(page: Page) -> Counter:
    prose: Counter = Counter()
    for text, linked, at in page.blocks:
        for path in set(page.elements[at].paths):
            prose[path] += max(len(text) - linked, 0)
    return prose


def main_path(page: Page) -> str:
    """Path of the innermost container with nearly all of the page's prose, or of the article or
    main element around it; link texts are no prose."""
    prose = _prose_at(page)
    most = max(prose.values(), default=0)
    full = {p for p, n in prose.items() if n >= PROSE_SHARE * most and n}
    first = {e.path: i for i, e in reversed([*enumerate(page.elements)]) if e.path in full}
    if not first:
        return ""
    path = max(first, key=first.__getitem__)
    sizes, links = page.sums([len(text) for text, _, _ in page.blocks]), page.sums([linked for _, linked, _ in page.blocks])
    at = inner = max((i for i, e in enumerate(page.elements) if e.path == path and e.tag not in _BLOCKS), key=sizes.__getitem__)
    own = {at if e.tag not in _BLOCKS else e.parent for _, _, at in page.blocks for e in [page.elements[at]]}
    while at:
        at = page.elements[at].parent
        # headings and leads beside the container belong to it, lists of links don't
        if (page.elements[at].tag in ("article", "main") or at in own and page.elements[at].tag in ("div", "section")) and 2 * (links[at] - links[inner]) <= sizes[at] - sizes[inner]:
            inner, path = at, page.elements[at].path
    return path


def text_at(page: Page, path: str) -> str:
    """The blocks inside containers at ``path``, a line each."""
    inside = [False] * len(page.elements)
    for i, e in enumerate(page.elements):
        inside[i] = i > 0 and inside[e.parent] or e.path == path and e.tag not in _BLOCKS
    return "\n".join(text for text, _, at in page.blocks if inside[at])


def best_path(page: Page, hosts: str | None) -> str:
    """The host's path, unless the page has no text there or its own container lies around it and
    holds clearly more prose."""
    own = main_path(page)
    if not hosts or not any(hosts in page.elements[at].paths for _, _, at in page.blocks):
        return own
    around = all(own in page.elements[at].paths for _, _, at in page.blocks if hosts in page.elements[at].paths)
    prose = _prose_at(page)
    return own if around and prose[hosts] < HOST_SHARE * prose[own] else hosts


def page_host(url: Column) -> Column:
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))


def extract_text(pages: DataFrame, key: str = "page_id") -> DataFrame:
    """For each row of ``pages`` (with ``url`` and ``html``): ``key, url, path, text``.

    NULL, empty and textless pages give an empty text; pages without a host vote together;
    repeated rows are extracted one by one; other columns are ignored.
    """
    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = [main_path(parse(html.as_py() or "")) for html in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(paths, pa.string())], names=["host", "path"])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths, texts = [], []
            for html, path in zip(batch.column(2), batch.column(3).to_pylist(), strict=True):
                page = parse(html.as_py() or "")
                paths.append(best_path(page, path))
                texts.append(text_at(page, paths[-1]))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(paths, pa.string()), pa.array(texts, pa.string())],
                                             names=["key", "url", "path", "text"])

    rows = pages.select(F.col(key).alias("key"), F.col("url").cast("string").alias("url"),
                        F.col("html").cast("string").alias("html"), page_host(F.col("url").cast("string")).alias("host"))
    votes = rows.select("host", "html").mapInArrow(vote, "host string, path string").where("path != ''") \
        .groupBy("host", "path").count()
    # a row a host: small enough to send to every task, or else pages are shuffled by host
    winners = broadcast_if_small(materialize(votes.groupBy("host").agg(F.max(F.struct("count", "path"))["path"].alias("path"))))
    key_type = rows.schema["key"].dataType.simpleString()
    return rows.join(winners, "host", "left").select("key", "url", "html", "path") \
        .mapInArrow(extract, f"key {key_type}, url string, path string, text string").withColumnRenamed("key", key)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
