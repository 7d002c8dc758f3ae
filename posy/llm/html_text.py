"""Main text of web pages, found with the template that the pages of a host share.

After Arasu and Garcia-Molina, "Extracting Structured Data from Web Pages"
(SIGMOD 2003): tokens that occur equally often in the same pages form an
equivalence class, and classes shared by most pages make up the template. The
tokens here are the opening tags of container elements, told apart by their
place in the page. Text between them fills the template's slots; slots whose
text never changes are part of the template themselves.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator
from html import unescape
from itertools import takewhile
from typing import NamedTuple
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from posy.llm.url_filter import url_host
from posy.sources.store import cut_lineage

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*+)>""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is no text.
RAW = frozenset("script style noscript template textarea title iframe svg".split())
#: Elements that begin a block of text and end the one before.
TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote figcaption td th tr caption".split())
#: Elements that group blocks: the template's tokens.
CONTAINERS = frozenset("html head body main article section div nav header footer aside form table ul ol dl figure fieldset menu dialog".split())
#: Never part of the main text, whatever the host's template. A header inside an article is its heading.
OUTSIDE = frozenset("head nav footer aside form menu dialog button select".split())
#: Whole class names, ids and roles of containers that are not part of it either, unless they hold the page's article.
OUTSIDE_NAMES = re.compile(
    r"(?<!\S)(?:site[-_]|global[-_])?(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|newsletter|subscribe|sidebar|menu|nav\w*"
    r"|breadcrumbs?|comments?|disqus|repl(?:y|ies)|footer|header|masthead|share|sharing|social|related|recommended|widget)"
    r"(?:[-_](?:area|list|box|block|slot|unit|bar|banner|notice|popup|consent|form|links|buttons|posts|articles))?(?:[-_]?#)*(?!\S)"
)
#: Places in an article or main element.
IN_ARTICLE = r"/(article|main)(\[|/|$)"
#: A class of tokens belongs to the template if it is in this share of the host's pages.
TEMPLATE_SHARE = 0.5
#: Templates are sent to the pages up to so many rows, and joined by a shuffle beyond.
BROADCAST_ROWS = 100_000


class Block(NamedTuple):
    """A block of text, or no text where a container opens."""

    place: str
    text: str
    #: Numbers of the open containers that have a name of OUTSIDE_NAMES.
    listed: tuple[int, ...]
    #: Number of the outermost open article or main element, or 0.
    article: int


def blocks(html: str) -> list[tuple[str, str]]:
    """(place, text) of each block of text in page order, and (place, "") where a container opens.

    A place is the path of open containers, with their class, id and role. Blocks outside the main text are left out.
    """
    articles: dict[int, tuple[bool, tuple[int, ...]]] = {}
    found = list(_all_blocks(html, articles))
    spared: set[int] = set()
    if articles and not any(b.text and b.article and not b.listed for b in found):
        # Comments and teasers can be articles too: the page's own is a main element, or longer than all other text.
        size = dict.fromkeys(articles, 0)
        for b in found:
            if b.article and b.listed == articles[b.article][1]:
                size[b.article] += len(b.text)
        own = max(articles, key=lambda k: (articles[k][0] and size[k] > 0, size[k]))
        if articles[own][0] or size[own] > sum(len(b.text) for b in found if not b.listed):
            spared.update(articles[own][1])
    return [(b.place, b.text) for b in found if spared.issuperset(b.listed)]


def _all_blocks(html: str, articles: dict[int, tuple[bool, tuple[int, ...]]]) -> Iterator[Block]:
    """Blocks, also of containers with a listed name; ``articles`` gets (is main, listed) of outermost articles."""
    # Element, place, outside the main text, listed, article
    open_: list[tuple[str, str, bool, tuple[int, ...], int]] = [("", "", False, (), 0)]
    parts: list[str] = []
    at = 0

    def text() -> Iterator[Block]:
        joined = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if joined and not open_[-1][2]:
            yield Block(open_[-1][1], joined, *open_[-1][3:])

    while at < len(html):
        start = html.find("<", at)
        tag = TAG.match(html, start) if start >= 0 else None
        if tag is None:  # text, or a stray "<"
            stop = len(html) if start < 0 else start + 1
            parts.append(html[at:stop])
            at = stop
            continue
        parts.append(html[at:start])
        at = tag.end()
        if tag[2] is None:
            continue
        name = tag[2].lower()
        if name == "br":
            parts.append(" ")
        if name in RAW and not tag[1]:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif name in TEXT_BLOCKS or name in CONTAINERS:
            yield from text()
            if tag[1]:
                depth = next((k for k in range(len(open_) - 1, 0, -1) if open_[k][0] == name), None)
                if depth:
                    del open_[depth:]
            elif name in CONTAINERS:
                names = re.sub(r"\d+|/", "#", " ".join(sorted(n.strip("\"'").lower() for n in NAMES.findall(tag[3]))))
                _, above, outside, listed, article = open_[-1]
                place = f"{above}/{name}" + (f"[{names}]" if names else "")
                outside = outside or (name in OUTSIDE if name != "header" else not article)
                if name not in ("html", "body", "main", "article", "header") and OUTSIDE_NAMES.search(names):
                    listed = (*listed, at)
                if name in ("article", "main") and not article:
                    article = at
                    if not outside:
                        articles[article] = name == "main", listed
                open_.append((name, place, outside, listed, article))
                if not outside:
                    yield Block(place, "", listed, article)
    yield from text()


def _page_slots(html: str) -> dict[str, list[int]]:
    """Per place: how often it opens, the length of its text and a checksum of it."""
    slots: dict[str, list[int]] = {}
    for place, text in blocks(html):
        slot = slots.setdefault(place, [0, 0, 0])
        slot[0] += not text
        slot[1] += len(text)
        slot[2] = crc32(text.encode("utf-8", "replace"), slot[2])
    return slots


def content_root(tokens: list[tuple[int, str, int, bool]]) -> str | None:
    """Place that holds the main text of pages without an article, from the template's (vector, place, chars, fixed) tokens.

    The innermost container around the larger slots of the equivalence class
    that holds most of the changing text; none if no text changes.
    """
    slots = [t for t in tokens if t[2] and not t[3]]
    if not slots:
        return None
    classes: dict[int, int] = {}
    for vector, _, chars, _ in slots:
        classes[vector] = classes.get(vector, 0) + chars
    best = max(classes, key=lambda v: (classes[v], v))
    places = [place.split("/") for vector, place, chars, _ in slots if vector == best and 10 * chars >= classes[best]]
    return "/".join(part[0] for part in takewhile(lambda part: len(set(part)) == 1, zip(*places, strict=False)))


def main_text(html: str | None, root: str | None, fixed: Collection[str] = ()) -> str:
    """Blocks of the main text, joined by two newlines.

    These are the blocks of all article and main elements, unless they have
    text only in ``fixed`` places, whose text is the same on all pages. Then
    they are the blocks inside ``root``, or inside the page's own root where
    it has no such place.
    """
    found = [(place, text) for place, text in blocks(html or "") if text]
    inside = lambda top: [text for place, text in found if place == top or place.startswith(f"{top}/")]
    named = [(place, text) for place, text in found if re.search(IN_ARTICLE, place)]
    if any(place not in fixed for place, _ in named):
        return "\n\n".join(text for _, text in named)
    text = (inside(root) if root is not None else []) or [text for _, text in named]
    if found and not text:
        text = inside(content_root([(0, place, slot[1], False) for place, slot in _page_slots(html or "").items()]))
    return "\n\n".join(text)


@F.arrow_udf(T.ArrayType(T.StructType().add("place", "string").add("opened", "long").add("chars", "long").add("text", "long")))
def _slots(pages: Iterator[pa.Array]) -> Iterator[pa.Array]:
    kind = pa.list_(pa.struct({"place": pa.string(), "opened": pa.int64(), "chars": pa.int64(), "text": pa.int64()}))
    for batch in pages:
        rows = [_page_slots(html.as_py() or "").items() for html in batch]
        yield pa.array([[{"place": p, "opened": n, "chars": c, "text": t} for p, (n, c, t) in row] for row in rows], kind)


@F.arrow_udf(T.StringType())
def _root(tokens: pa.Array) -> pa.Array:
    return pa.array([content_root([tuple(t.values()) for t in own]) for own in tokens.to_pylist()], pa.string())


@F.arrow_udf(T.StringType())
def _main_text(html: pa.Array, root: pa.Array, fixed: pa.Array) -> pa.Array:
    return pa.array([main_text(h.as_py(), r.as_py(), f.as_py() or ()) for h, r, f in zip(html, root, fixed, strict=True)], pa.string())


def host_templates(pages: DataFrame) -> DataFrame:
    """(host, root, fixed) from (host, page, html): where the main text lies on the pages of each host.

    ``fixed`` has the places in articles whose text never changes.

    Occurrence vectors are compared by a sum over pages of page hash times
    count, so the tokens of a host's pages never meet in one task.
    """
    slots = pages.select("host", "page", F.explode(_slots(F.col("html"))).alias("s")).select("host", "page", "s.*")
    tokens = slots.groupBy("host", "place").agg(
        F.sum(F.col("opened") * F.pmod("page", F.lit(1 << 31))).alias("vector"),
        F.count(F.lit(1)).alias("pages"), F.sum("chars").alias("chars"),
        ((F.min("text") == F.max("text")) & (F.count(F.lit(1)) > 2)).alias("fixed"),
    )
    total = pages.groupBy("host").agg(F.count(F.lit(1)).alias("all_pages"))
    shared = tokens.join(total, "host").filter(F.col("pages") >= TEMPLATE_SHARE * F.col("all_pages"))
    # A host keeps at most 1 / TEMPLATE_SHARE times as many tokens as a page has.
    return shared.groupBy("host").agg(
        _root(F.collect_list(F.struct("vector", "place", "chars", "fixed"))).alias("root"),
        F.collect_list(F.when(F.col("fixed") & (F.col("chars") > 0) & F.col("place").rlike(IN_ARTICLE), F.col("place"))).alias("fixed"),
    )


def extract_main_text(pages: DataFrame, *, url: str = "url", html: str = "html", into: str = "text") -> DataFrame:
    """``pages`` with the main text of each page.

    White space within a block becomes one space, blocks are joined by
    two newlines, character references are decoded. Menus, headers, footers,
    sidebars, notices, adverts, forms, scripts, styles and comments are left
    out; nothing else is dropped or cut.

    A null or empty page has an empty text. Pages without a host share one
    template. Repeated pages count each time. A column named like ``into`` is
    replaced.
    """
    known = pages.select(url_host(F.col(url)).alias("host"), F.xxhash64(url, html).alias("page"), F.col(html).alias("html"))
    roots = cut_lineage(host_templates(known))
    if roots.count() <= BROADCAST_ROWS:
        roots = F.broadcast(roots)
    roots = roots.select(F.col("host").alias("_host"), F.col("root").alias("_root"), F.col("fixed").alias("_fixed"))
    return (
        pages.withColumn("_host", url_host(F.col(url))).join(roots, "_host", "left")
        .withColumn(into, _main_text(F.col(html), F.col("_root"), F.col("_fixed"))).drop("_host", "_root", "_fixed")
    )
