"""Main texts of pages whose parts the test puts together, and the wrappers behind them."""

from __future__ import annotations

import html
import json
import os
import re

from fraudlens.llm import page_text

SCHEMA = "page_id long, url string, html string, host string, _host0 int"


def texts(spark, pages: list[tuple[str, str]]) -> list[str]:
    rows = [(n, url, page, "h", n) for n, (url, page) in enumerate(pages)]
    found = page_text.extract_text(spark.createDataFrame(rows, SCHEMA))
    assert found.columns == ["page_id", "url", "html", "host", "_host0", "text"]
    return [r["text"] for r in sorted(found.collect(), key=lambda r: r["page_id"])]


def test_an_article_among_everything_else(spark):
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var x="</p><article>no</article>";</script></head>
    <body class="has-sidebar"><header><h1>Site</h1></header><div class="cookie-notice">We use cookies</div><nav><ul><li><a href="/">Menu</a></ul></nav>
    <main><article class="post"><header><h1>A &amp; B</h1></header><!-- <p>hidden</p> --><p>One <b>two</b>\n three<br>four<p>5 &lt; 6 &amp;amp; é&nbsp;z
    <ul><li>first<li>second</ul><table><tr><td>a<td>b</tr></table><div class="ad">Buy</div><form><p>Mail?</p></form><p title="x > y">last</article>
    <section id="comments"><article class="comment">I disagree</article></section></main>
    <aside>Side</aside><footer>&copy; me</footer></body></html>"""
    assert texts(spark, [("http://u@A.example:80/x?y", page)]) == ["A & B\nOne two three four\n5 < 6 &amp; é z\nfirst\nsecond\na b\nlast"]


def test_template_texts_are_learned_from_the_other_pages_of_the_host(spark):
    pages = [("https://b.example/%d" % n, f"<div class=top>Welcome to B</div><div class=body><h2>Title {n}</h2><p>Text {n}</p></div>") for n in range(5)]
    assert texts(spark, pages) == [f"Title {n}\nText {n}" for n in range(5)]
    assert texts(spark, pages[:1]) == ["Welcome to B\nTitle 0\nText 0"]


def test_odd_pages(spark):
    long = "word " * 200_000
    pages = [(None, None), ("", ""), ("x", "no markup at all"), ("http://c.example", "<article><p>cut off <b>he"), ("http://c.example", '<article><p>a</p><a href="open'),
             ("http://d.example", f"<article>{long}</article>"), ("http://d.example", f"<article>{long}</article>"),
             ("http://e.example", "<div>" * 3000 + "deep" + "</p></div>" * 3000), ("http://f.example", "<a =\"" * 20_000 + "<" * 20_000)]
    found = texts(spark, pages)
    assert found[:5] == ["", "", "no markup at all", "cut off he", "a"]
    assert found[5] == found[6] == long.strip() and found[7] == "deep"
    assert texts(spark, []) == []


def test_a_wrapper_has_optional_and_repeated_parts():
    known = page_text.infer("<article><h1>a</h1><p>x</p><p>y</p></article><footer>f</footer>")
    page_text.align(known, page_text.infer("<article><h1>b</h1><h2>c</h2><p>x</p><h2>d</h2><p>z</p></article><footer>f</footer>"))
    article = known["inside"]["article"]
    assert list(article["inside"]) == ["h1", "h2", "p"]
    assert article["inside"]["h2"]["optional"] and not article["inside"]["h1"]["optional"]
    assert ["p", "p"] in article["groups"] and ["h2", "p"] in article["groups"]
    assert article["inside"]["h1"]["text"] == "*" and known["inside"]["footer"]["text"] not in (None, "*")


def test_many_wrappers_of_a_host_become_one(spark):
    pages = spark.range(400, numPartitions=20).selectExpr(
        "'h' AS host", "concat('<article>', if(id % 3 = 0, '<h2>t</h2>', ''), '<p>', id, '</p></article>') AS html")
    merged = page_text.infer_wrappers(pages, 4).collect()
    assert [(r["host"], r["pages"]) for r in merged] == [("h", 400)]
    assert json.loads(merged[0]["wrapper"])["inside"]["article"]["inside"]["h2"]["optional"]


def test_articles_of_the_tables(spark, small):
    """The tables' articles hold one heading and paragraphs, so a pattern finds the same text."""
    for row in page_text.main_texts(spark, small).join(spark.read.parquet(os.path.join(small, "pages.parquet")), ["page_id", "url"]).collect():
        blocks = re.split("</?(?:h1|p)>", re.search("<article>(.*?)</article>", row["html"], re.S)[1])
        lines = [" ".join(html.unescape(re.sub("<[^>]*>", " ", b)).split()) for b in blocks]
        assert row["text"] == "\n".join(filter(None, lines)) and row["n_chars"] == len(row["text"])
