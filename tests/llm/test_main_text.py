"""Main text of web pages. All pages are made up for the tests."""

from __future__ import annotations

import html
import random

import pytest
from pyspark.sql import functions as F

from friendgraph.llm.main_text import main_text, page_text

LONG = "First sentence, which is long enough to be read; it has marks. And more."
AROUND = """<!doctype html><html><head><title>T</title><style>p{}</style></head><body class="has-sidebar">
<header class="site-header"><h1>Site</h1></header><nav><a href="/1">One</a></nav><!-- <p>gone</p> -->
<div class="cookie-notice">We use cookies, please accept them all, thanks a lot. Really, all of them.</div>%s
<aside>Other news, which is good.</aside><script>var t = "</p>";</script><footer>(c) me, myself, and I.</footer></body></html>"""

CASES = {
    "article": ("<article><h1>Head</h1><p>%s<p>Short.<p><b>a</b>b<br>c</article><p>Buy now, it is cheap.</p>" % LONG, f"Head {LONG} Short. ab c"),
    "very short article": ("<article><p>Yes.</article>", "Yes."),
    "article with header and comments": (
        "<main><article><header><h1>Head</h1></header><p>%s</p><footer>By me</footer><article><p>I disagree, strongly, with all of it!</p></article></article></main>" % LONG,
        f"Head {LONG}",
    ),
    "no article": (
        '<div class="wrap"><h1>Head&nbsp;&#x6c;ine</h1><div class="text"><p>%s</p><ul><li>one<li>two</ul><form><p>Subscribe, it is free, really.</p></form>'
        '<table><tr><td>a<td>b</table></div><div id="comments"><p>I disagree, strongly, with this.</p></div></div><div><a>x</a> <a>y</a></div>' % LONG,
        f"Head line {LONG} one two a b",
    ),
    "cut off": ("<article><p>%s</p><p>a &lt; b &amp" % LONG, f"{LONG} a < b &"),
}


@pytest.mark.parametrize("case", CASES)
def test_articles_are_found_on_pages(case):
    body, text = CASES[case]
    if case == "cut off":
        assert page_text((AROUND % body).split("&amp")[0] + "&amp") == text
    else:
        assert page_text(AROUND % body) == text


def test_paragraphs_come_back_whole_and_in_order():
    draw = random.Random(1)
    for _ in range(50):
        blocks = [" ".join(draw.choices(["word", "a&b", "<x>", "end.", "è,", '"'], k=draw.randint(1, 60))) for _ in range(draw.randint(1, 30))]
        tags = draw.choices(["p", "h2", "li", "blockquote", "section"], k=len(blocks))
        body = "".join(f"<{t}>\n {html.escape(b)}\t</{t}>" for t, b in zip(tags, blocks))
        assert page_text(AROUND % f"<article>{body}</article>") == " ".join(blocks)


@pytest.mark.parametrize("part", ["<", "<a", '<a b="', "<div>", "<b>", "</div>", "<!--", "<script ", "&amp;", "<p>a</b>", "<![x", "<td><li>"])
def test_broken_pages_are_read_in_reasonable_time(part):
    assert isinstance(page_text(part * 20_000), str)


def test_odd_rows_have_an_empty_text(spark):
    pages = spark.createDataFrame([(1, None), (2, ""), (3, "<p>"), (4, "plain"), (5, "<article><p>x</p></article>")], "text int, html string")
    assert [r[0] for r in pages.orderBy("text").select(main_text(F.col("html"))).collect()] == ["", "", "", "plain", "x"]
    assert pages.limit(0).select(main_text(F.col("html"))).count() == 0
