"""Main text of web pages through site wrappers: union-free regular expressions over a site's elements.

The pages of one host share a template.  Their element streams are aligned one
after the other.  Where they differ, the wrapper is generalised: elements that
only some pages have become optional, elements that follow each other in kind
become a repeated group, and texts that differ become slots.  The slots show
where a site puts its articles; boxes beside them that never change are the
template's own.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payhist.llm.markup import RAW, Element, parse, pieces
from payhist.llm.tables import narrow, others, written
from payhist.session import ship_package

#: Hosts that a task holds before it passes on their wrappers, and groups that first merge a host's wrappers.
HELD_HOSTS, FIRST_GROUPS = 500, 16
#: Longest repeated group of elements, and alternatives within one element from which the rare ones are joined.
LONGEST_GROUP, MOST_PARTS = 4, 200
#: Elements that are never part of an article.
_SURROUNDINGS = frozenset("nav footer aside form button select dialog noscript iframe svg template head".split()) | RAW
#: Words in a class, id or role that mark adverts, notices, forms and reader comments, whatever element they name.
_ADDED = frozenset("""ad ads advert advertisement adverts comment comments consent cookie cookies disqus footer gdpr masthead
    newsletter notice popup promo replies signup sponsor sponsored subscribe""".split())
#: Those and words that mark menus and the like, but on a paragraph may say what it is about.
_MARKS = _ADDED | frozenset("""banner breadcrumb breadcrumbs header login menu modal nav navbar navigation pager pagination
    related responses search share sharing sidebar social toolbar widget""".split())
#: Elements that hold text rather than parts of a page.
_TEXTS = frozenset("p h1 h2 h3 h4 h5 h6 li dd dt blockquote td th pre figcaption span em strong b i".split())
_WORD = re.compile(r"[a-z]+")
#: Elements whose headers are their own, not the site's.
_SECTIONS = frozenset("article main section".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())


@dataclass(slots=True)
class Part:
    """An element of a wrapper with what its pages have there."""

    key: str
    parts: list[Part] = field(default_factory=list)
    pages: int = 1
    optional: bool = False
    repeated: bool = False
    #: The text of all pages if it is one, else None: a slot.
    text: str | None = ""
    #: Characters of text outside links, and within.
    chars: int = 0
    linked: int = 0


def surrounds(key: str) -> bool:
    """Whether an element with this key is a part of a page that is no article."""
    name, _, marks = key.partition(" ")
    if name in _SURROUNDINGS:
        return True
    return bool(marks) and name not in ("body", "html", "article", "main") and not _MARKS.isdisjoint(_WORD.findall(marks))


@lru_cache(maxsize=100_000)
def general_key(key: str) -> str:
    """One key for all elements of a name that differ in class, id or role; surroundings and named articles stay apart."""
    name, _, marks = key.partition(" ")
    kind = next((f" {k}" for k in ("main", "article") if f" {k}" in key), "")
    if surrounds(key):
        kind = " " + min(_MARKS.intersection(_WORD.findall(marks)), default="")
    return f"{name} *{kind}".rstrip()


def join_alternatives(parts: list[Part], fewest: float) -> list[Part]:
    """``parts`` with those on fewer than ``fewest`` pages joined to one general part for each general key."""
    groups: dict[str, list[Part]] = {}
    for part in parts:
        key = general_key(part.key)
        if part.pages < fewest or part.key == key:
            groups.setdefault(key, []).append(part)
    joined: dict[int, Part | None] = {}
    for key, group in groups.items():
        if len(group) > 1:
            joined |= {id(p): None for p in group}
            first = group[0]
            for other in group[1:]:
                first = align(first, other)
            first.key, first.optional = key, True
            joined[id(first)] = first
    return [p for p in parts if joined.get(id(p), p) is not None]


def own_text(element: Element) -> str:
    """The text of an element without that of the elements within; white space is one blank."""
    return " ".join("".join(c for c in element.children if isinstance(c, str)).split()) if element.name not in RAW else ""


def page_wrapper(element: Element, in_link: bool = False) -> Part:
    """The wrapper of one page, its repeated groups folded."""
    in_link |= element.name == "a"
    text = own_text(element)
    parts = [page_wrapper(c, in_link) for c in element.children if not isinstance(c, str)]
    return Part(element.key, _fold(parts), text=text, chars=0 if in_link else len(text), linked=len(text) if in_link else 0)


def _fold(parts: list[Part]) -> list[Part]:
    """Join groups of elements that follow each other in kind."""
    for n in range(1, LONGEST_GROUP + 1):
        out: list[Part] = []
        for part in parts:
            out.append(part)
            if len(out) >= 2 * n and all(out[-i].key == out[-i - n].key for i in range(1, n + 1)):
                last = out[-n:]
                del out[-n:]
                for i, new in enumerate(last):
                    old = out[i - n]
                    pages = old.pages
                    out[i - n] = align(old, new)
                    out[i - n].repeated, out[i - n].pages = True, pages
        parts = out
    return parts


def align(a: Part, b: Part) -> Part:
    """The wrapper that both fit."""
    a.pages += b.pages
    a.optional |= b.optional
    a.repeated |= b.repeated
    a.text = a.text if a.text == b.text else None
    a.chars += b.chars
    a.linked += b.linked
    if [p.key for p in a.parts] == [p.key for p in b.parts]:
        for x, y in zip(a.parts, b.parts):
            align(x, y)
        return a
    merged: list[Part] = []
    at = 0
    for part in b.parts:
        same = next((i for i in range(at, len(a.parts)) if a.parts[i].key == part.key), None)
        if same is None:
            part.optional = True
            merged.append(part)
            continue
        for skipped in a.parts[at:same]:
            skipped.optional = True
        merged += a.parts[at:same]
        merged.append(align(a.parts[same], part))
        at = same + 1
    for skipped in a.parts[at:]:
        skipped.optional = True
    a.parts = _fold(merged + a.parts[at:])
    if len(a.parts) > MOST_PARTS:
        a.parts = join_alternatives(a.parts, a.pages / 4)
        if len(a.parts) > MOST_PARTS:
            a.parts = join_alternatives(a.parts, float("inf"))
    return a


@dataclass
class Region:
    """Where a site's articles stand: the keys from the page down."""

    path: tuple[str, ...]
    #: Keys of elements that belong to the article although their marks name surroundings: containers of all of
    #: it, as in ``has-sidebar``, and paragraphs in it, as in ``menu-item``.
    holders: frozenset[str] = frozenset()
    #: Keys with a part of their own beside a general part that would fit them too.
    apart: frozenset[str] = frozenset()

    def fits(self, key: str, part: str) -> bool:
        """Whether an element with this key is the part's."""
        return key == part or (key not in self.apart and general_key(key) == part)


def article_holders(wrapper: Part) -> frozenset[str]:
    """Keys of elements that are marked as surroundings and yet hold the article, or most text outside links."""
    marked: list[tuple[int, str]] = []
    articles: list[tuple[int, bool, int, tuple[str, ...]]] = []

    def weigh(part: Part, around: tuple[str, ...]) -> int:
        name = part.key.split(" ")[0]
        if name in _SURROUNDINGS:
            return 0
        is_marked = surrounds(part.key)
        inside = (*around, part.key) if is_marked else around
        own = part.chars + sum(weigh(p, inside) for p in part.parts)
        if is_marked:
            marked.append((own, part.key))
        if name in ("article", "main") and own:
            articles.append((-len(around), not part.repeated, own, around))
        return own

    total = weigh(wrapper, ())
    # Reader comments and teasers can be articles too, but they stand in more marked containers, or repeat.
    _, _, size, around = max(articles, key=lambda a: a[:3], default=(0, False, 0, None))
    if around is not None and size * 4 >= total:
        return frozenset(around)
    return frozenset(key for own, key in marked if own and own * 10 >= 7 * total and (around is None or key in around))


def article_region(wrapper: Part) -> Region:
    """The element that holds the articles of a wrapper's pages."""
    found: list[tuple[int, int, tuple[str, ...], Part]] = []
    for p in _all(wrapper):
        p.parts = join_alternatives(p.parts, wrapper.pages / 4)
    keys = {p.key for p in _all(wrapper)}
    apart = frozenset(k for k in keys if general_key(k) != k and general_key(k) in keys)
    holders = article_holders(wrapper)

    def weigh(part: Part, path: tuple[str, ...]) -> int:
        """Characters outside links and surroundings; notes elements that say that they hold the article."""
        if (surrounds(part.key) and part.key not in holders) or (part.key.startswith("header") and not found):
            return 0
        own = part.chars + sum(weigh(p, path + (p.key,)) for p in part.parts)
        kind = part.key.split(" ")[0]
        if kind in ("article", "main") or " main" in part.key or " article" in part.key:
            found.append((kind == "article", own, path, part))
        weights[id(part)] = own
        return own

    weights: dict[int, int] = {}
    total = weigh(wrapper, ())
    best = max((f for f in found if f[1] * 4 >= total), key=lambda f: f[:2], default=None)
    if best:
        path, part = best[2:]
    else:
        path, part = (), wrapper
        slots = slot_chars(wrapper, holders)
        while True:
            inner = max(part.parts, key=lambda p: slots.get(id(p), 0), default=None)
            # Go on while one container has all the text that is a page's own; paragraphs are no containers.
            if not inner or not inner.parts or slots.get(id(inner), 0) < slots[id(part)] or inner.repeated:
                break
            path, part = path + (inner.key,), inner
    return Region(path, holders | marked_paragraphs(part), apart)


def slot_chars(wrapper: Part, holders: frozenset[str]) -> dict[int, int]:
    """For each part outside surroundings, the characters of its pages' own texts, by the part's ``id``.

    Own are texts that differ between pages or that only some have; of a single
    page, or of equal ones, all texts count.
    """
    held: dict[int, int] = {}

    def weigh(part: Part, every: bool) -> int:
        if surrounds(part.key) and part.key not in holders:
            return 0
        own = part.chars if every or part.text is None or part.pages < wrapper.pages else 0
        held[id(part)] = own + sum(weigh(p, every) for p in part.parts)
        return held[id(part)]

    if not weigh(wrapper, wrapper.pages == 1):
        weigh(wrapper, True)
    return held


def marked_paragraphs(article: Part) -> frozenset[str]:
    """Keys of text elements in an article whose marks name menus and the like, but which are no links."""

    def totals(part: Part) -> tuple[int, int]:
        inner = [totals(p) for p in part.parts]
        return part.chars + sum(c for c, _ in inner), part.linked + sum(n for _, n in inner)

    marked: dict[str, list[Part]] = {}
    for p in _all(article):
        name, _, marks = p.key.partition(" ")
        if name in _TEXTS and marks and surrounds(p.key) and _ADDED.isdisjoint(_WORD.findall(marks)):
            marked.setdefault(p.key, []).append(p)
    sums = {key: [sum(n) for n in zip(*map(totals, parts))] for key, parts in marked.items()}
    return frozenset(key for key, (chars, linked) in sums.items() if chars > linked)


def _in_section(path: tuple[str, ...]) -> bool:
    return any(key.split(" ")[0] in _SECTIONS for key in path)


def _all(part: Part) -> Iterator[Part]:
    yield part
    for p in part.parts:
        yield from _all(p)


def extract(page: str | None, region: Region | None) -> str:
    """The article of a page: its blocks in page order, joined by blanks."""
    if not page:
        return ""
    tree = parse(page)
    elements = _at(tree, region) if region else []
    if not elements:
        # The page does not fit its site's wrapper, so its own decides.
        region = article_region(page_wrapper(tree))
        elements = _at(tree, region)
    headers = set() if _in_section(region.path) else _site_headers(elements)
    skip = lambda e: id(e) in headers or (surrounds(e.key) and not any(region.fits(e.key, h) for h in region.holders))
    return " ".join("".join(t for e in elements for t in ["\n", *pieces(e, skip)]).split())


def _at(tree: Element, region: Region) -> list[Element]:
    found = [tree]
    for part in region.path:
        found = [c for e in found for c in e.children if not isinstance(c, str) and region.fits(c.key, part)]
    return found


def _site_headers(elements: list[Element]) -> set[int]:
    """Headers outside articles and sections, but for one that holds the only heading of the first rank."""
    headers: list[tuple[Element, bool]] = []
    titles = 0

    def titled(e: Element) -> bool:
        """Whether a heading with text outside links stands within."""
        return any(not isinstance(c, str) and c.name != "a" and (
            (c.name in _HEADINGS and bool("".join(pieces(c, lambda x: x.name == "a")).strip())) or titled(c)) for c in e.children)

    def walk(e: Element) -> None:
        nonlocal titles
        if e.name == "header":
            headers.append((e, titled(e)))
            return
        titles += e.name == "h1"
        if e.name not in _SECTIONS:
            for c in e.children:
                if not isinstance(c, str):
                    walk(c)

    for e in elements:
        walk(e)
    return {id(e) for e, has_title in headers if titles or not has_title}


def host_of(url: str | None) -> str:
    """The host of an address in lower case; empty if there is none."""
    try:
        return urlsplit(url or "").hostname or ""
    except ValueError:
        return ""


def _merge(frames: list[bytes]) -> Part:
    merged = pickle.loads(frames[0])
    for data in frames[1:]:
        merged = align(merged, pickle.loads(data))
    return merged


def site_regions(pages: DataFrame) -> DataFrame:
    """``host, region`` for each host of ``pages`` (``host, html``), from all its pages.

    Tasks align what they read; then wrappers, not pages, are merged, in two
    steps, so a host with any share of all pages is spread over many tasks.
    """

    def infer(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[str, Part] = {}
        for frame in frames:
            for host, page in zip(frame["host"], frame["html"]):
                if page:
                    new = page_wrapper(parse(page))
                    held[host] = align(held[host], new) if host in held else new
                if len(held) >= HELD_HOSTS:
                    yield pd.DataFrame({"host": list(held), "wrapper": [pickle.dumps(w) for w in held.values()]})
                    held = {}
        if held:
            yield pd.DataFrame({"host": list(held), "wrapper": [pickle.dumps(w) for w in held.values()]})

    def merge(frame: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"host": [frame["host"].iloc[0]], "wrapper": [pickle.dumps(_merge(frame["wrapper"].tolist()))]})

    def settle(frame: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"host": [frame["host"].iloc[0]],
                             "region": [pickle.dumps(article_region(_merge(frame["wrapper"].tolist())))]})

    found = pages.mapInPandas(infer, "host string, wrapper binary").withColumn(
        "part", F.xxhash64("wrapper") % FIRST_GROUPS)
    return (found.groupBy("host", "part").applyInPandas(merge, "host string, wrapper binary")
            .groupBy("host").applyInPandas(settle, "host string, region binary"))


def main_texts(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``pages`` with ``text``, the article of the whole page, and ``n_chars``, its code points.

    Left out are menus, headers, footers, sidebars, notices, adverts, forms,
    scripts, styles and reader comments.  Character references are decoded, white
    space is one blank, and blocks are joined by one.  A null or empty page, or one
    without an article, has an empty text.  Pages without a host share one
    wrapper; a page that does not fit its wrapper is judged by itself.  Columns that
    are named ``text`` or ``n_chars`` are replaced.
    """
    ship_package(pages.sparkSession)

    @F.pandas_udf("string")
    def host(urls: pd.Series) -> pd.Series:
        return pd.Series([host_of(u) for u in urls], dtype=object)

    @F.pandas_udf("string")
    def article(texts: pd.Series, regions: pd.Series) -> pd.Series:
        known = {r: pickle.loads(r) for r in regions.dropna().unique()}
        return pd.Series([extract(t, known.get(r)) for t, r in zip(texts, regions)], dtype=object)

    hosted = pages.withColumn("_host", host(url_col))
    regions = narrow(written(site_regions(hosted.select(F.col("_host").alias("host"), F.col(html_col).alias("html"))),
                             "site-regions"), 20_000).toDF("_site", "_region")
    joined = hosted.join(regions, F.col("_host") == F.col("_site"), "left")
    return (joined.withColumn("text", article(html_col, "_region")).select(
        *others(pages, "text", "n_chars"), "text")
            .withColumn("n_chars", F.length("text").cast("long")))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every row of ``pages``."""
    return main_texts(spark.read.parquet(f"{data_dir}/pages.parquet")).select("page_id", "url", "text", "n_chars")
