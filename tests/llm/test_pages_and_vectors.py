"""Operators on pages, WARC records and embeddings, on small rows that the tests make up."""

from __future__ import annotations

import gzip

import numpy as np
import pytest
from pyspark.sql import functions as F

from payhist.llm import markup, similar_vectors, site_wrappers, warc_derivatives


def page(i: int, extra: str = "") -> str:
    return (f'<html><head><title>T{i}</title><script>var a="</p><p>no";</script></head><body><header>Site</header>'
            f'<nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies</div><div id="content"><h1>Head {i}</h1>'
            f'<p>Text &amp;amp; <b>bo</b>ld {i}<br>line<p>second\n  block {i} {"word " * 30}</p>{extra}</div>'
            f'<div class="comments"><p>I disagree {i}</p></div><form><input>Send</form><footer>Imprint</footer></body></html>')


def article(i: int) -> str:
    return f"Head {i} Text &amp; bold {i} line second block {i} {'word ' * 30}".strip()


def test_articles_from_wrappers(spark):
    pages = [(i, f"http://one.example/{i}", page(i), "clash") for i in range(12)]
    pages += [(20, None, page(20), None), (21, "http://[bad", None, None), (22, "http://two.example", "", None),
              (23, "http://two.example", "just text &lt;3", None), (24, "http://one.example/", "<p>no fit</p>", None),
              (25, "http://one.example/", page(25, '<ul><li>x<li>y</ul><div class="ad">Buy</div>'), None)]
    found = {r["page_id"]: r for r in site_wrappers.main_texts(
        spark.createDataFrame(pages, "page_id long, url string, html string, text string")).collect()}
    assert len(found) == len(pages)
    assert all(found[i]["text"] == article(i) for i in [*range(12), 20])
    assert [found[i]["text"] for i in range(21, 26)] == ["", "", "just text <3", "no fit", article(25) + " x y"]
    assert all(r["n_chars"] == len(r["text"]) for r in found.values())


def test_alignment_resolves_mismatches():
    """Repeats fold into a group, missing elements become optional, differing texts become slots."""
    first = site_wrappers.page_wrapper(site_wrappers.parse("<div><h2>Same</h2><p>a</p><p>b</p></div>"))
    second = site_wrappers.page_wrapper(site_wrappers.parse("<div><h2>Same</h2><img><p>c</p></div>"))
    parts = {p.key: p for p in site_wrappers.align(first, second).parts[0].parts}
    assert list(parts) == ["h2", "img", "p"]
    assert parts["img"].optional and not parts["p"].optional
    assert parts["p"].repeated and parts["p"].text is None and parts["h2"].text == "Same"


def site_articles(pages: list[str]) -> list[str]:
    """The articles of one site's pages."""
    wrapper = site_wrappers.page_wrapper(site_wrappers.parse(pages[0]))
    for other in pages[1:]:
        wrapper = site_wrappers.align(wrapper, site_wrappers.page_wrapper(site_wrappers.parse(other)))
    region = site_wrappers.article_region(wrapper)
    return [site_wrappers.extract(p, region) for p in pages]


SIZES = pytest.mark.parametrize("n", [1, 9, 12, 450])


@SIZES
@pytest.mark.parametrize("name", ["p", "div"])
def test_text_that_all_articles_share(name, n):
    """Notes, labels and author lines within articles stay, even if every page of the site has them."""
    pages = [f"<article><{name}>Same <b>note</b></{name}><h1>Head {i}</h1><p>By Ann Lee</p><{name}>Body <b>note</b> {i}</{name}>"
             f"<h2>Ingredients</h2><section>Label<p>Part {i}</p></section></article>" for i in range(n)]
    assert site_articles(pages) == [f"Same note Head {i} By Ann Lee Body note {i} Ingredients Label Part {i}" for i in range(n)]


@SIZES
@pytest.mark.parametrize("closing", ["Thanks for reading", "Closing {i}"])
def test_pages_without_an_article_element(closing, n):
    """Title, lead and closing line stand beside the container with most of the text."""
    long = "word " * 80
    pages = [f'<body><nav><a href="/">Home</a></nav><div class="page"><h1>Head {i}</h1><p>Lead {i}</p><div class="body"><p>{long}{i}</p>'
             f'<p>{long}</p></div><p>{closing.format(i=i)}</p></div><footer>Imprint</footer></body>' for i in range(n)]
    assert site_articles(pages) == [f"Head {i} Lead {i} {long}{i} {long}{closing.format(i=i)}" for i in range(n)]


@SIZES
@pytest.mark.parametrize("marks", ["menu-item", "related"])
def test_marked_paragraphs_of_an_article(marks, n):
    """What a paragraph is about does not make it a menu; links and adverts still go."""
    pages = [f'<article><h1>Head {i}</h1><p class="{marks}">Soup {i}</p><p>{"word " * 9}{i}</p><p class="share"><a>Share {i}</a></p>'
             f'<p class="advert">Buy {i}</p></article>' for i in range(n)]
    assert site_articles(pages) == [f"Head {i} Soup {i} {'word ' * 9}{i}" for i in range(n)]


@pytest.mark.parametrize("n", [2, 12])
def test_boxes_that_never_change(n):
    """Without an article element, the smallest container of all that differs between pages is the article."""
    pages = [f'<body><div id="top">Welcome</div><div id="text"><h1>Head {i}</h1><p>By Ann Lee</p><p>Text {i}</p></div><div id="end">Bye</div></body>'
             for i in range(n)]
    assert site_articles(pages) == [f"Head {i} By Ann Lee Text {i}" for i in range(n)]


@pytest.mark.parametrize("marks", ["layout has-sidebar", "no-sidebar", "comments-open", "header-fixed"])
@pytest.mark.parametrize("name", ["article", "div"])
def test_containers_named_after_surroundings(marks, name):
    """A container that holds the article is none of its surroundings; what it holds beside the article still is."""
    pages = [f'<body><div class="{marks}"><{name}><h1>Head {i}</h1><p>{"word " * 40}{i}</p></{name}><div class="sidebar">Side {i}</div>'
             f'<div class="comments"><article>I disagree {i}</article></div></div></body>' for i in range(3)]
    expected = [f"Head {i} {'word ' * 40}{i}" for i in range(3)]
    assert site_articles(pages) == expected and [site_wrappers.extract(p, None) for p in pages] == expected


@pytest.mark.parametrize("marks", ["content", "has-sidebar"])
def test_long_comments_are_no_article(marks):
    pages = [f'<body><div class="{marks}"><article><p>Short {i}</p></article><div class="comments"><article>{"no " * 99}{i}</article>'
             f'<article>{"yes " * 99}{i}</article></div></div></body>' for i in range(3)]
    assert site_articles(pages) == [f"Short {i}" for i in range(3)]


@pytest.mark.parametrize("n", [3, 7, 40, 450])
def test_pages_with_marks_of_their_own(n):
    """Articles and notes are found on sites of any size whose pages name their elements differently."""
    name = lambda i: "".join("abcdefghij"[int(d)] for d in str(i))
    pages = [f'<body><header>Site</header><div class="top">Welcome</div><div id="x{name(i)}">Hello</div><article id="{name(i)}">'
             f'<h1>Head {i}</h1><p>{"word " * (20 + i % 9)}{i}</p></article><div id="z{name(i)}">Bye</div></body>' for i in range(n)]
    assert site_articles(pages) == [f"Head {i} {'word ' * (20 + i % 9)}{i}" for i in range(n)]


@pytest.mark.parametrize("n", [1, 2, 9, 12])
def test_site_headers_go_at_every_size(n):
    pages = [f"<body><header>Site</header><p>First {i}</p><p>{'word ' * 20}{i}</p></body>" for i in range(n)]
    assert site_articles(pages) == [f"First {i} {'word ' * 20}{i}" for i in range(n)]
    titled = [f"<body><header><h1>Head {i}</h1></header><p>{'word ' * 20}{i}</p></body>" for i in range(n)]
    assert site_articles(titled) == [f"Head {i} {'word ' * 20}{i}" for i in range(n)]


def warc(body: bytes, headers: str = "Content-Type: text/html; charset=latin-1", kind: str = "response") -> bytes:
    http = f"HTTP/1.1 200 OK\r\n{headers}\r\n\r\n".encode() + body
    head = (f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Target-URI: http://a.example/\r\n"
            f"WARC-Date: 2024-02-03T04:05:06Z\r\nWARC-Payload-Digest: {warc_derivatives.digest(body)}\r\n"
            f"Content-Length: {len(http)}\r\n\r\n")
    return head.encode() + http + b"\r\n\r\n"


def test_derivatives_refer_to_their_source(spark):
    body = "<title>T</title><p>caf\xe9 &amp; more<p>next".encode("latin-1")
    metadata, text = warc_derivatives.derive_records(
        spark.createDataFrame([(bytearray(warc(body)),)], "record binary")).orderBy(F.desc("record_type")).collect()
    assert text["text"] == "café & more\nnext"
    for r in (metadata, text):
        version, fields, block = warc_derivatives.header_fields(bytes(r["record"]))
        fields = dict(fields)
        assert fields["WARC-Refers-To"] == r["refers_to"] == "<urn:uuid:1>" and fields["WARC-Type"] == r["record_type"]
        assert fields["WARC-Date"] == "2024-02-03T04:05:06Z" and fields["WARC-Target-URI"] == "http://a.example/"
        content = block[:int(fields["Content-Length"])]
        assert content.decode() == r["text"] and fields["WARC-Block-Digest"] == warc_derivatives.digest(content)
        assert r["source_payload_digest"] == warc_derivatives.digest(body) and r["digest_ok"]
    assert "source-header-content-type: text/html; charset=latin-1" in metadata["text"]


def test_encoded_broken_and_other_records():
    packed = warc(gzip.compress(b"<p>hi"), "Content-Type: text/html\r\nContent-Encoding: gzip")
    assert warc_derivatives.derive(packed)[1]["text"] == "hi"
    chunked = warc(b"3\r\n<p>\r\n2\r\nyo\r\n0\r\n\r\n", "Content-Type: text/html\r\nTransfer-Encoding: chunked")
    assert warc_derivatives.derive(chunked)[1]["text"] == "yo"
    broken = warc_derivatives.derive(warc(b"no gzip", "Content-Type: text/html\r\nContent-Encoding: gzip"))
    assert [r["record_type"] for r in broken] == ["metadata"] and "gzip" in broken[0]["problem"]
    assert [r["record_type"] for r in warc_derivatives.derive(warc(b"\x89PNG", "Content-Type: image/png"))] == ["metadata"]
    assert warc_derivatives.derive(warc(b"", kind="request")) == []
    assert [r["problem"] for x in (None, b"", b"noise") for r in warc_derivatives.derive(x)] == ["not a WARC record"] * 3


def test_whole_bodies_or_a_problem():
    """Bodies in several members, cut short on purpose, or joined before they were stored."""
    packed = lambda body: warc_derivatives.derive(warc(body, "Content-Type: text/html\r\nContent-Encoding: gzip"))
    chunked = lambda body: warc_derivatives.derive(warc(body, "Content-Type: text/html\r\nTransfer-Encoding: chunked"))
    page = gzip.compress(b"<p>one") + gzip.compress(b"<p>two")
    assert packed(page)[1]["text"] == packed(page + b"\0\0")[1]["text"] == "one\ntwo"
    assert chunked(b"<p>joined")[1]["text"] == chunked(b"<p>\r\njoined")[1]["text"] == "joined"
    for cut in (packed(page[:-9]), chunked(b"3\r\n<p>\r\n5\r\nyo")):
        assert len(cut) == 1 and "ends early" in cut[0]["problem"]


@pytest.fixture(scope="module")
def vectors():
    """Groups of close vectors with copies among them, lone vectors, and unusable ones."""
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 64))
    rows = [c + rng.normal(scale=0.18, size=64) for c in centres for _ in range(60)] + list(rng.normal(size=(200, 64)))
    rows += [rows[0], rows[0], 3 * rows[1]]
    odd = [None, [], [0.0] * 64, [float("nan")] * 64, [float("inf")] + [1.0] * 63, [None] + [1.0] * 63, [1.0, 2.0]]
    return [(7 * i, None if r is None else [None if x is None else float(x) for x in r]) for i, r in enumerate([*rows, *odd])]


def test_vector_links_equal_brute_force(spark, vectors):
    usable = [(i, np.array(v)) for i, v in vectors[:-7]]
    unit = np.stack([v / np.linalg.norm(v) for _, v in usable])
    near = unit @ unit.T >= 0.95
    component = np.array([i for i, _ in usable])
    for _ in range(20):
        component = np.where(near, component, component.max()).min(axis=1)
    found = {r["vec_id"]: r for r in similar_vectors.near_vectors(
        spark.createDataFrame(vectors, "vec_id long, embedding array<double>")).collect()}
    assert len(found) == len(vectors)
    links = np.array([found[i]["n_links"] for i, _ in usable])
    exact = near.sum(axis=1) - 1
    assert (links <= exact).all() and links.sum() >= 0.98 * exact.sum()
    assert [found[i]["component_id"] for i, _ in usable] == component.tolist()
    assert all(found[i]["n_links"] == 0 and found[i]["component_id"] == i and found[i]["kept"] for i, _ in vectors[-7:])


@pytest.mark.parametrize("size", [16, 64, 384])
@pytest.mark.parametrize("shared", [0.0, 0.8, 0.9])
def test_tables_fit_vectors_with_a_common_direction(size, shared):
    """At least 98% of the links are between vectors that meet in a table, however alike all vectors are."""
    rng = np.random.default_rng(size)
    own = similar_vectors.unit_rows(list(rng.normal(size=(2000, size))))
    common = np.eye(size)[0]
    rows = similar_vectors.unit_rows(list(np.sqrt(shared) * common + np.sqrt(1 - shared) * own))
    noise = similar_vectors.unit_rows(list(rng.normal(size=rows.shape)))
    close = similar_vectors.unit_rows(list(rows + rng.uniform(0.1, 0.33, size=(len(rows), 1)) * noise))
    linked = (rows * close).sum(axis=1) >= similar_vectors.COSINE
    index = similar_vectors.fit_index(np.concatenate([rows, close]))
    assert linked.sum() > 500 and index.finds(rows[linked], close[linked]).mean() >= 0.98


def test_vectors_of_several_lengths(spark):
    vectors = [[1.0, 0.0, 0.0]] * 2 + [[1.0, 0.1, 0.0], [0.0, 1.0, 0.0], [1.0, 0.0], [0.9, 0.1], [0.0, 1.0]]
    found = similar_vectors.near_vectors(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>"))
    assert [(r["n_links"], r["component_id"]) for r in found.orderBy("vec_id").collect()] == [
        (2, 0), (2, 0), (2, 0), (0, 3), (1, 4), (1, 4), (0, 6)]


def test_no_usable_vectors(spark):
    empty = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert [r["n_links"] for r in similar_vectors.near_vectors(empty).collect()] == [0]
    assert similar_vectors.near_vectors(empty.where("false")).count() == 0


def test_text_lines_of_odd_markup():
    assert markup.text_lines("") == []
    assert markup.text_lines("a<textarea>x<b>&amp;</textarea>y<p>b<script>if(a<b)</script>c</p>d<br>e &lt;p&gt;<title>t") == [
        "ax<b>&y", "bc", "d", "e <p>"]
