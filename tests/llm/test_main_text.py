"""Main text by markup and by differencing neighbouring pages."""

from __future__ import annotations

import os
import re
from html import unescape

from hypothesis import given, settings
from hypothesis import strategies as st

from adlens.llm.main_text import main_text, page_lines, page_texts, shared_lines


@settings(max_examples=200, deadline=None)
@given(a=st.lists(st.sampled_from("abcd"), max_size=9), b=st.lists(st.sampled_from("abcd"), max_size=9))
def test_longest_common_subsequence(a, b):
    size = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            size[i + 1][j + 1] = size[i][j] + 1 if x == y else max(size[i][j + 1], size[i + 1][j])
    found = sorted(shared_lines(a, b))
    rest = iter(b)
    assert len(found) == size[-1][-1] and all(a[i] in rest for i in found)


def test_markup():
    html = """<head><title>T</title></head><nav><ul><li>Menu</ul></nav><div class="top ad">Buy</div><p>Stray</p>
    <article><h1>A &amp; B</h1><p>One\n <b>two<br>three<p>x &lt; y <!-- no <p> --><script>"</p>"</script>
    <div class='comments'><div>Me too</div></div><form>f</form>end</article><footer>&copy;</footer>"""
    assert page_lines(html) == [("Stray", False), ("A & B", True), ("One two three", True), ("x < y", True), ("end", True)]
    assert page_lines("") == [] and page_lines("a < b") == [("a < b", False)] and page_lines("<p") == [("<p", False)]


def test_skipped_elements_without_end_tags():
    texts = lambda html: [line for line, _ in page_lines(html)]
    assert texts('<p class="notice">Cookies<p>Article text</p>') == ["Article text"]
    assert page_lines('<p class="notice">Cookies<article><p>Text</article>') == [("Text", True)]
    assert texts('<ul><li class="share">Share<ul><li>Inner</ul><li>One<li class="ad">Buy</ul>Two') == ["One", "Two"]
    assert texts('<div><span class="promo">Buy</div>Text') == ["Text"]
    assert texts('<table><tr><td class="menu">Menu<td>Cell<tr class="ad"><td>Buy</table>Text') == ["Cell", "Text"]
    assert texts("<head><title>T</title><body>Text") == ["Text"] and texts("<div><nav>Menu<p>More</div>Text") == ["Text"]


def test_neighbours_share_templates(spark):
    page = lambda own: f"<div>Site name</div><div>{own}</div><div>All about us</div>"
    rows = [(1, "http://a.org/x/1", page("One")), (2, "http://a.org/x/2", page("Two")), (3, "http://b.org/x/1", page("Three")),
            (4, None, page("Four")), (5, None, None), (6, "http://a.org/x/2", page("Two")),
            (7, "http://c.org/1", "<article>Same</article>"), (8, "http://c.org/2", "<article>Same</article>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "page_id as host", "'old' as text")
    got = main_text(pages.coalesce(1))
    assert got.columns == ["page_id", "url", "host", "text"]
    full = lambda own: f"Site name\n{own}\nAll about us"
    assert {r.page_id: r.text for r in got.collect()} == {
        1: "One", 2: "Two", 3: full("Three"), 4: full("Four"), 5: "", 6: "Two", 7: "Same", 8: "Same"}
    assert main_text(pages.limit(0)).count() == 0


def test_neighbours_by_query_in_any_partitioning(spark):
    page = lambda own: f"<div>Site name</div><div>{own}</div><div>All about us</div>"
    rows = [(i, f"http://a.org/topic?t={i % 40}#{i}", page(f"Topic {i % 40}")) for i in range(120)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    for parts in (1, 7):
        assert {r.page_id: r.text for r in main_text(pages.repartition(parts)).collect()} == {i: f"Topic {i % 40}" for i in range(120)}


def test_job_on_tables(spark, sf001):
    got = {r.page_id: r.text for r in page_texts(spark, sf001).collect()}
    pages = spark.read.parquet(os.path.join(sf001, "pages.parquet")).collect()
    assert len(got) == len(pages)
    for p in pages:
        article = re.search("<article>(.*)</article>", p.html, re.S)[1]
        blocks = re.split("</?(?:p|h1)>", re.sub("</?b>|<br>", "", article))
        assert got[p.page_id] == "\n".join(" ".join(unescape(b).split()) for b in blocks if b.strip())


def test_articles_keep_their_titles_and_own_names():
    page = ('<header>Site</header><article><header><h1>Title</h1></header><div class="article-header">Lead</div>'
            '<p class="share-price">Shares rose.</p><section class="related-work">Others</section><div class="share">Tell</div>'
            '<div class="adverts">Buy</div></article><div class="share-box">Post</div>')
    assert [line for line, _ in page_lines(page)] == ["Title", "Lead", "Shares rose.", "Others"]


def test_differencing_decides_on_blocks_beside_an_article(spark):
    page = lambda i: f"<div>Site name</div><h1>Headline {i}</h1><article><p>Text {i}</p><p>Quoted</p></article><div>All about us</div>"
    rows = [(i, f"http://a.org/{i}", page(i)) for i in range(4)] + [(9, "http://b.org/", page(9)), (10, None, page(10))]
    got = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Headline {i}\nText {i}\nQuoted" for i in range(4)} | {i: f"Text {i}\nQuoted" for i in (9, 10)}
