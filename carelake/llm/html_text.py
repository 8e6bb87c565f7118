"""Main text of web pages.

Pages of one site share menus, notices and other template parts.  Every block
element gets a hash of its whole subtree (tags and text); Spark counts on how many
different pages of a host each hash occurs, and subtrees that recur on many of them are
deleted.  Copies of a page count once, so its own text never passes for a template.
Parts whose markup says what they are (navigation, adverts, forms, reader comments)
go on every page, recurring or not.  What is left of the article is the text, or all
that is left where the article holds the smaller part of it.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from html import unescape
from itertools import accumulate

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.llm.common import written

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/<>]*)((?:=\s*+(?:"[^"]*+"|'[^']*+')|[^<>])*+)>|<[!?/][^>]*>""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title xmp".split())
# Elements that start a line of their own.
BLOCK = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody "
    "tfoot thead tr ul".split())
# An opening tag ends the open elements of its group, up to one of the third.
CLOSES = [
    (BLOCK - {"html"}, {"head"}, set()), ({"a"}, {"a"}, {"table"}),
    (BLOCK - {"html", "body"}, {"p"}, {"table", "button"}), ({"li"}, {"li"}, {"ul", "ol", "menu"}),
    ({"dt", "dd"}, {"dt", "dd"}, {"dl"}), ({"tr"}, {"tr"}, {"table"}), ({"td", "th"}, {"td", "th"}, {"tr", "table"})]

# Elements that never hold the page's own text.
CHROME = frozenset("head button select noscript template iframe object svg canvas audio video".split())
# Elements that rarely do: some sites put whole pages into them.
LAYOUT = frozenset("nav aside footer form dialog menu".split())
# Names (class, id or role) that mark such parts.  A name counts if it has one of these words and
# no others but FILLER: `site-footer` does, `share-price` and `has-sidebar` don't.
LAYOUT_NAMES = frozenset(
    "banner nav navbar navigation menu breadcrumb breadcrumbs pagination sidebar widget recommended cookie cookies consent "
    "notice newsletter subscribe signup popup modal share sharing social footer contentinfo complementary".split())
FILLER = frozenset("site page main top bottom left right global box bar block list links section area buttons posts articles".split())
# Outside an article only.
PAGE_NAMES = frozenset("header masthead topbar".split())
# Names of what is none of the page's own text, however much it holds.
FOREIGN_NAMES = frozenset("ad ads adsense advert advertisement sponsored promo related comment comments disqus replies".split())

# Parts of an article that count as template when they recur; its prose never does.
CONTAINERS = frozenset("div section aside header details figure".split())
# Elements that hold a box or menu; others are single lines, which pages also share by chance.
BOXES = CONTAINERS | frozenset("ul ol dl table".split())

PRIME, BASE = (1 << 61) - 1, 0x1F3D5B79A2C4E6


@dataclass
class Page:
    """Texts of a page with their line, and where they stand: 2 in an article, 1 in
    `main`, 0 elsewhere, -1 in a part that is no text; `prose` is 0 in links, 2 in
    paragraphs and 1 elsewhere.  `subtrees` has the hash and the range of texts of each
    element that may belong to a template, and whether it is a box."""

    texts: list[str] = field(default_factory=list)
    lines: list[int] = field(default_factory=list)
    places: list[int] = field(default_factory=list)
    prose: list[int] = field(default_factory=list)
    subtrees: list[tuple[int, int, int, bool]] = field(default_factory=list)

    def sums(self, least: int) -> list[int]:
        """Characters of visible text with `prose` of at least `least`, before each text."""
        own = (len(t.strip()) if p >= 0 and k >= least else 0 for t, p, k in zip(self.texts, self.places, self.prose))
        return [0, *accumulate(own)]


def covered(ranges: Iterable[tuple[int, int]], size: int) -> list[bool]:
    """Which of `size` places lie in a range; ranges may nest to any depth."""
    steps = [0] * (size + 1)
    for start, end in ranges:
        steps[start] += 1
        steps[end] -= 1
    return [depth > 0 for depth in accumulate(steps[:size])]


def marks(attributes: str) -> frozenset[str]:
    """The words of those class, id and role names that hold nothing but known words."""
    found = set()
    for match in NAMES.finditer(attributes):
        for name in "".join(filter(None, match.groups())).lower().split():
            words = set(re.findall("[^\\W\\d_]+", name))
            if words <= LAYOUT_NAMES | PAGE_NAMES | FOREIGN_NAMES | FILLER:
                found |= words - FILLER
    return frozenset(found)


def read_page(html: str) -> Page:
    """Parse a page, however broken its markup, in time linear in its length.

    A part marked by its tag or name is no text, unless it holds an article or `main`.  Of
    pages that have neither, no part is dropped for its layout that holds most of the prose."""
    page, line, at = Page(), 0, 0
    sums = [0]  # running hash over tags and texts
    stack: list[tuple[str, int, int, int, int | None, bool]] = []  # tag, place, first sum, first text, articles before a marked part, foreign
    depths: dict[str, list[int]] = defaultdict(lambda: [-1])  # where each tag is open
    dropped: list[tuple[int, int, bool]] = []
    articles = 0  # articles and `main` elements so far

    def add(token: str) -> None:
        sums.append((sums[-1] * BASE + xxhash.xxh64_intdigest(token)) % PRIME)

    def close(depth: int) -> None:
        nonlocal line
        while len(stack) > depth:
            tag, _, first, text, before, foreign = stack.pop()
            depths[tag].pop()
            line += tag in BLOCK
            if before == articles:
                dropped.append((text, len(page.texts), foreign))
            outer = stack[-1][1] if stack else 0
            if tag in BLOCK - {"html", "body", "main", "article"} and text < len(page.texts) and (outer < 2 or tag in CONTAINERS):
                page.subtrees.append(((sums[-1] - sums[first] * pow(BASE, len(sums) - 1 - first, PRIME)) % PRIME, text, len(page.texts), tag in BOXES))

    def say(text: str) -> None:
        if text and not text.isspace():
            add(text)
        page.texts.append(unescape(text) if "&" in text else text)
        page.lines.append(line)
        page.places.append(stack[-1][1] if stack else 0)
        page.prose.append(0 if len(depths["a"]) > 1 else 1 + (len(depths["p"]) > 1))

    while match := TOKEN.search(html, at):
        if match.start() > at:
            say(html[at : match.start()])
        at = match.end()
        end, tag, attributes = match.groups()
        if not tag:
            continue
        tag = tag.lower()
        if end:
            if depths[tag][-1] >= 0:
                close(depths[tag][-1])
            continue
        for opening, closed, walls in CLOSES:
            if tag in opening:
                wall = max((depths[t][-1] for t in walls), default=-1)
                while (depth := max(depths[t][-1] for t in closed)) > wall:
                    close(depth)
        if tag in RAW:
            stop = re.compile(f"</{tag}", re.I).search(html, at)
            at = stop.start() if stop else len(html)
        elif tag in VOID:
            line += tag == "hr"
            if tag == "br":
                say(" ")
        else:
            line += tag in BLOCK
            if tag in ("td", "th"):
                say(" ")
            outer, names = stack[-1][1] if stack else 0, marks(attributes) if attributes else frozenset()
            foreign = bool(names & FOREIGN_NAMES)
            if outer < 0 or tag in CHROME or (tag == "article" and foreign):
                place, marked = -1, False
            elif tag in ("html", "body", "main", "article"):
                place, marked = max(outer, {"article": 2, "main": 1}.get(tag, 0)), False
            else:
                place = outer
                marked = foreign or tag in LAYOUT or bool(names & LAYOUT_NAMES) or (outer < 2 and (tag == "header" or bool(names & PAGE_NAMES)))
                if foreign and articles and outer < 2:
                    place, marked = -1, False  # after the article, with the articles it lists
            depths[tag].append(len(stack))
            stack.append((tag, place, len(sums) - 1, len(page.texts), articles if marked else None, foreign))
            articles += place >= 0 and tag in ("article", "main")
            add(f"<{tag}")
    if at < len(html):
        say(html[at:])
    close(0)

    prose = page.sums(1)
    parts = [(start, end) for start, end, foreign in dropped if foreign or articles or 2 * (prose[end] - prose[start]) <= prose[-1]]
    page.places = [-1 if out else place for out, place in zip(covered(parts, len(page.texts)), page.places)]
    return page


def main_text(page: Page, template: frozenset[int] = frozenset()) -> str:
    """The page's lines outside the subtrees whose hash is in `template`: those of
    `main` if it has any, and of these the article's alone if they are most of the
    text.  White space in a line becomes one space."""
    deleted = covered(((start, end) for subtree, start, end, _ in page.subtrees if subtree in template), len(page.texts))
    places = [-1 if out else place for out, place in zip(deleted, page.places)]
    sizes = [0, 0, 0, 0]  # characters by place, the last for -1
    for text, place in zip(page.texts, places):
        sizes[place] += len(text.strip())
    least = int(sizes[1] > 0)
    if sizes[2] > sum(sizes[least:2]):
        least = 2
    lines: dict[int, list[str]] = {}
    for text, line, place in zip(page.texts, page.lines, places):
        if place >= least:
            lines.setdefault(line, []).append(text)
    return "\n".join(filter(None, (" ".join("".join(own).split()) for own in lines.values())))


def host_of(url: Column) -> Column:
    """Host of a URL in lower case; empty if there is none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))


@F.pandas_udf(T.StructType().add("own", T.LongType()).add("subtrees", T.ArrayType(T.LongType())))
def page_parts(pages: pd.Series) -> pd.DataFrame:
    """Hash of the texts outside marked parts, which copies of a page share, and the
    hashes of the subtrees that hold such texts, negative for those that are no box."""
    found = []
    for html in pages:
        page = read_page(html or "")
        own = " ".join(" ".join(t for t, p in zip(page.texts, page.places) if p >= 0).split())
        upto, paragraphs = page.sums(0), page.sums(2)
        boxes: dict[int, bool] = {}
        for subtree, start, end, box in page.subtrees:
            if upto[end] > upto[start]:
                # Paragraphs that are most of a page may be a story published often.
                boxes[subtree] = box and 2 * (paragraphs[end] - paragraphs[start]) <= upto[-1]
        found.append((xxhash.xxh64_intdigest(own) >> 1, sorted(h if box else -h for h, box in boxes.items())))
    return pd.DataFrame(found, columns=["own", "subtrees"])


@F.pandas_udf(T.StringType())
def text_without(pages: pd.Series, templates: pd.Series) -> pd.Series:
    sets = [frozenset() if t is None else frozenset(map(int, t)) for t in templates]
    return pd.Series([main_text(read_page(p or ""), t) for p, t in zip(pages, sets)], dtype=object)


def site_templates(parts: DataFrame, least_pages: int = 10, box_share: float = 0.01, line_share: float = 0.3) -> DataFrame:
    """`host` and `subtree` of the parts that a site repeats, from `host`, `own` and
    `subtrees` of its pages.

    They are on at least `least_pages` pages, where pages with the same text count as
    one.  A box must be on `box_share` of the host's pages, so that those of a single
    section count; a line, or a box whose paragraphs are most of a page, on `line_share`."""
    different = parts.groupBy("host", "own").agg(F.max("subtrees").alias("subtrees"))
    counted = (
        different.select("host", F.explode("subtrees").alias("part"))
        .groupBy("host", F.abs("part").alias("subtree")).agg(F.count("*").alias("seen"), F.count_if(F.col("part") > 0).alias("boxes"))
        .where(F.col("seen") >= least_pages))
    sizes = different.groupBy("host").agg(F.count("*").alias("pages"))
    as_box = (F.col("boxes") >= least_pages) & (F.col("boxes") >= box_share * F.col("pages"))
    return counted.join(sizes, "host").where(as_box | (F.col("seen") >= line_share * F.col("pages"))).select("host", "subtree")


def extract_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html", **limits) -> DataFrame:
    """Key, URL and main `text` of every page.

    A null or empty page has an empty text; pages without a URL or host form a site
    of their own; repeated rows each give a row; an empty table gives none.  `limits`
    as in `site_templates`.  A page gets only those template parts that it holds
    itself, however many its site has."""
    rows = pages.select(
        F.col(f"`{key}`").alias("id"), F.col(f"`{url}`").alias("url"), F.col(f"`{html}`").alias("html"),
        host_of(F.col(f"`{url}`")).alias("host"), F.xxhash64(F.col(f"`{html}`")).alias("content"))
    parts = written(rows.select("host", "content", page_parts("html").alias("parts")).select("host", "content", "parts.*"), "page-parts")
    templates = written(site_templates(parts, **limits), "templates")
    held = written(
        parts.select("host", "content", F.explode("subtrees").alias("part")).withColumn("subtree", F.abs("part"))
        .join(templates, ["host", "subtree"]).groupBy("host", "content").agg(F.collect_set("subtree").alias("template")), "page-templates")
    return rows.join(held, ["host", "content"], "left").select(
        F.col("id").alias(key), F.col("url").alias(url), text_without("html", "template").alias("text"))
