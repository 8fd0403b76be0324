"""Main texts of web pages; all pages are made up for the test."""

from __future__ import annotations

import pytest

from railstar.llm.html_text import PageReader, best_path, extract_articles, text_under

FRAME = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p><p>no";</script>
</head><body><header><a href="/">Home</a> A site</header><nav><ul><li>Menu</ul></nav>
<div class="cookie-notice">We use cookies</div><div id="sidebar"><p>Beside</p></div>%s
<!-- <p>not this</p> --><form><p>Your address</p></form><aside>More</aside><footer>&copy; us</footer>"""
ARTICLE = "Title &amp; more", "First<br>line &nbsp; of <b>text", "Sec&#111;nd &lt;p&gt;"
TEXT = "Title & more\nFirst line of text\nSecond <p>"


def own_text(html: str) -> str:
    page = PageReader(html)
    return text_under(page, [best_path(page)])


@pytest.mark.parametrize("layout", [
    "<article><h1>{}</h1><p>{}<p>{}</article></body></html>",
    '<main><article class="post-7 comment-open"><header><h1>{}</h1></header><div class="e"><p>{}</p>\n<p>{}'
    '</p></div><footer>Tags</footer><article>A comment</article></article></main>',
    '<div class="content"><h2>{}</h2><div>{}</b></div><p>{}</p><div class="share">Share</div></div>',
    "<table><tr><td><h1>{}</h1><p>{}</p><p>{}</p></td></tr></table>",
])
def test_layouts(layout):
    assert own_text(FRAME % layout.format(*ARTICLE)) == TEXT


def test_lists_and_quotes_are_blocks_of_their_own():
    assert own_text("<body><article><ul><li>one<li>two</ul><blockquote><p>three</blockquote>four") == (
        "one\ntwo\nthree\nfour")


def test_host_outvotes_a_page_with_long_comments(spark):
    page = '<body><div class="text n%d"><p>%s</p></div><div class="talk"><p>%s</p></div></body>'
    rows = [(i, "https://Host.example:80/a?b", page % (i, f"story {i} " * 9, "hm"), "x") for i in range(9)]
    rows += [(9, "http://host.example", page % (9, "the story", "a comment " * 99), "x"),
             (10, "http://host.example/x", "<p>no layout</p>", "x"), (11, None, None, "x"), (12, "", "", None)]
    pages = spark.createDataFrame(rows + rows[-1:], "page_id long, url string, html string, host string")
    found = extract_articles(pages)
    assert found.columns == ["page_id", "url", "html", "host", "text"]
    got = [(r.page_id, r.host, r.text) for r in found.orderBy("page_id").collect()]
    assert got[:2] == [(0, "x", ("story 0 " * 9).strip()), (1, "x", ("story 1 " * 9).strip())]
    assert got[9:] == [(9, "x", "the story"), (10, "x", "no layout"), (11, "x", ""), (12, None, ""), (12, None, "")]
    assert extract_articles(pages.limit(0)).isEmpty()


def test_very_long_page():
    text = "word " * 400_000
    assert len(own_text(f"<article><p>{text}</p></article>")) == len(text) - 1
