"""Main text of pages whose article is known."""

from __future__ import annotations

import html
import re
import time

import pytest

from churnstar.llm import pages

PROSE = "The quick brown fox jumps over the lazy dog, and then it rests for a while."


def page(body, number=1):
    return (f"<!DOCTYPE html><html><head><title>Site</title><style>p{{a:b}}</style><script>var t='</p>';</script></head>"
            f"<body><header>Big Site</header><nav><ul><li><a href='/a'>Home page of this site</a></li></ul></nav>"
            f"<div class='ad'>Buy this now, it is the best thing there is!</div>{body}"
            f"<aside>See also this and that and more of it</aside><footer>&copy; {number} all rights reserved by us</footer></body></html>")


@pytest.mark.parametrize("most_broadcast", [1000, -1])
def test_article_text(spark, most_broadcast):
    rest = "<div class='comments'><p>First! I liked this article very much, thanks.</p></div><form>Your name <input></form>"
    cases = {
        1: (page(f"<article><h1>Title &amp; more</h1><p>{PROSE}<br>Next\n  line<p><b>Bo</b>ld &eacute;t&#233; {PROSE}{rest}</article>"),
            f"Title & more {PROSE} Next line Bold été {PROSE}"),
        2: (page(f"<div class=post-12><div class='text'><p>{PROSE}</p></div><div class='text'><p>{PROSE}</p></div></div>"), f"{PROSE} {PROSE}"),
        3: (None, ""), 4: ("", ""), 5: ("no markup at all, only this sentence", "no markup at all, only this sentence"),
        6: ("<div><p>cut off in a tag " + PROSE + "<a href='", f"cut off in a tag {PROSE}"),
        7: (page("<article><p>Short.</p></article>"), "Short."),
        8: (page(f"<article>{'<p>' + PROSE}{'<p>x' * 20000}</article>"), PROSE + " x" * 20000),
    }
    urls = {1: "http://a.com/1", 2: "http://B.com/2?x", 7: "http://a.com/7", 8: "http://a.com/8"}
    df = spark.createDataFrame([(i, urls.get(i), h) for i, (h, _) in cases.items()],
                               "page_id long, url string, html string").selectExpr("*", "1 AS main_text")
    got = {r["row"]["page_id"]: r["main_text"] for r in pages.extract_text(df, most_broadcast=most_broadcast).collect()}
    for i, (_, text) in cases.items():
        assert got[i] == text, i
    assert pages.extract_text(df.limit(0)).count() == 0


@pytest.mark.parametrize("layout", ["has-sidebar", "no-sidebar", "comments-open", "widget-ready", "page-with-menu"])
def test_layout_classes_keep_the_article(layout):
    for source in (f"<body class='single-post {layout}'><div><p>{PROSE}</p></div></body>",
                   f"<body class='sidebar'><main id=menu><article class='post {layout}'><p>{PROSE}</p></article></main></body>",
                   f"<body><div class='content {layout}'><p>{PROSE}</p></div></body>"):
        assert pages.Page.read(source).text(None) == PROSE


@pytest.mark.parametrize("name", ["sidebar", "left Sidebar", "widget-3", "ad2", "site-footer", "related-posts", "comments-area", "commentlist",
                                  "comment-respond", "reader-comments", "cookie-consent", "kommentare"])
def test_named_parts_are_left_out(name):
    source = f"<body><article><p>{PROSE}</p><div class='{name}'><p>Not part of the article.</p></div></article></body>"
    assert pages.Page.read(source).text(None) == PROSE


def test_forms_and_headers_around_and_in_the_article():
    inside = f"<body><form id='page'><input name=q><nav>Menu</nav><div class='text'><p>{PROSE}</p><p>{PROSE}</p></div></form></body>"
    assert pages.Page.read(inside).text(None) == f"{PROSE} {PROSE}"
    headed = f"<body><header>Big Site</header><article><header><h1>Title</h1></header><p>{PROSE}</p><form>Your mail <input></form></article></body>"
    assert pages.Page.read(headed).text(None) == f"Title {PROSE}"


@pytest.mark.parametrize("source", [
    "<script " * 100_000, "<div " * 100_000, "<div class='x'>" * 100_000 + PROSE, "<ul>" * 50_000 + "</nav>" * 50_000 + PROSE,
    "<div>" * 50_000 + PROSE + "</div>" * 50_000, "<a href='" * 20_000])
def test_odd_markup_takes_little_time(source):
    start = time.process_time()
    text = pages.Page.read(source).text(None)
    assert text in ("", PROSE) and time.process_time() - start < 10


def test_the_host_decides_where_a_page_alone_would_not(spark):
    """A short article loses to a long notice on its own page, but not where other pages show the place of articles."""
    notice = "<div class='box'><p>" + "This long text stands on one page only and says nothing of interest. " * 3 + "</p></div>"
    rows = [(i, "http://a.com/x", f"<body><div class='story'><p>{i} {PROSE * 5}</p></div></body>") for i in range(5)]
    rows.append((9, "http://a.com/y", f"<body><div class='story'><p>{PROSE}</p></div>{notice}</body>"))
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["row"]["page_id"]: r["main_text"] for r in pages.extract_text(df).collect()}
    assert got[9] == PROSE and pages.Page.read(rows[-1][2]).text(None) != PROSE


def test_every_page_of_the_table(spark, folder):
    df = spark.read.parquet(f"{folder}/pages.parquet")
    for r in pages.extract_text(df).collect():
        article = re.search(r"<article>(.*?)</article>", r["row"]["html"], re.S)[1]
        blocks = re.sub(r"</?(?:p|h1|br)>", " ", article)
        assert r["main_text"] == " ".join(html.unescape(re.sub(r"<[^>]+>", "", blocks)).split())
