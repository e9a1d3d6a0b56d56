"""Main text of small pages written for the test."""

from __future__ import annotations

from wardline.llm import html_extraction

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p><p>no";</script></head><body>
<nav><ul><li><a href="/a>b">Menu</a></ul></nav><!-- <p>hidden --><div class="ad">Buy</div><article><h1>Head &amp; {0}</h1>
<p><b>First {0}
 line<br>goes&nbsp;on<p>Next <i>one</i>, a &lt; b</p><div class="cookie-notice">Accept?</div><p>Same words everywhere</p>
<form>Mail <input></form><section id="comments"><p>First!</p></section></article><footer>&copy; x</footer></body></html>"""


def test_articles_are_taken_whole_and_nothing_else(spark):
    rows = [(i, f"http://h.example/{i}", PAGE.format(f"é{i}"), "x") for i in range(6)]
    rows += [(10, "https://one.example/", PAGE.format("z"), "x"), (11, None, None, "x"), (12, "", "", "x"), (13, "//p.example", "plain  text", "x")]
    rows += [(20 + i, "http://div.example/", f"<div id=top>Top {i}</div><div><div>Own text number {i} is long <p>and {i}<p>Read on</div></div><a href='x", "x") for i in range(5)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string").repartition(3)
    found = {r.page_id: r.text for r in html_extraction.main_text(pages).collect()}
    article = "Head & {0}\n\nFirst {0} line goes on\n\nNext one, a < b\n\nSame words everywhere"
    assert {i: found[i] for i in range(6)} == {i: article.format(f"é{i}") for i in range(6)}
    assert found[10] == article.format("z")
    assert (found[11], found[12], found[13]) == ("", "", "plain text")
    assert found[23] == "Top 3\n\nOwn text number 3 is long\n\nand 3", "the template's wording goes, all that varies stays"
    assert html_extraction.main_text(pages.limit(0)).count() == 0


def texts_of(spark, pages):
    rows = [(i, url, page) for i, (url, page) in enumerate(pages)]
    found = html_extraction.main_text(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3))
    return [r.text for r in found.orderBy("page_id").collect()]


def test_every_varying_slot_of_each_layout_stays(spark):
    lists = [(None, f"<div><p>Intro {i}</p><ul><li>A long first item of page {i}<li>A long second item of page {i}</ul></div>") for i in range(9)]
    tables = [(None, f"<table><tr><td>Cell {i}</td></tr></table>") for i in range(5)]
    found = texts_of(spark, lists + tables)
    assert found[4] == "Intro 4\n\nA long first item of page 4\n\nA long second item of page 4"
    assert found[9:] == [f"Cell {i}" for i in range(5)]


def test_blank_and_error_pages_do_not_hide_the_template(spark):
    url = "http://wiki.example/"
    item = "<li>Note {0}<div>Reply</div></li>"
    pages = [(url, f"<div>Our menu</div><div>Text {i}<ul>{''.join(item.format(f'{i}.{j}') for j in range(i % 3 * 2))}</ul></div>") for i in range(12)]
    pages += [(url, f"<table><tr><td>Old menu</td><td>Cell {i}</td></tr></table>") for i in range(6)]
    found = texts_of(spark, [*pages, (url, None), (url, " "), (url, "<div>Not found</div>")])
    assert found[3] == "Text 3" and found[4] == "Text 4\n\nNote 4.0\n\nNote 4.1"
    assert found[12:] == [*(f"Cell {i}" for i in range(6)), "", "", "Not found"]


def test_article_elements_only_choose_among_slots(spark):
    main = "<div>Side {0}</div><main><h2>Our magazine</h2><p>Story {0}</p><p>Share this</p></main>"
    offer = "<article>Join our club</article><article>Report {0}<p>All rights reserved</p></article>"
    pages = [("http://main.example/", main.format(i)) for i in range(6)] + [("http://offer.example/", offer.format(i)) for i in range(6)]
    found = texts_of(spark, pages)
    assert found == [f"Story {i}" for i in range(6)] + [f"Report {i}\n\nAll rights reserved" for i in range(6)]


def test_only_whole_names_mark_asides(spark):
    page = """<body><div class="site-header">Shop {0}</div><article><header class="entry-header"><h1>Title {0}</h1></header>
<h2 class="section-header">Part {0}</h2><div class="related-work">Earlier studies {0}</div><div class="share">Share {0}</div>
<div class="comment-list">First {0}!</div><nav>Next {0}</nav></article><header>Menu {0}</header></body>"""
    found = texts_of(spark, [("http://h.example/", page.format(i)) for i in range(4)])
    assert found[2] == "Title 2\n\nPart 2\n\nEarlier studies 2"
