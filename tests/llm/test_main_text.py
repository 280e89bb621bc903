"""Main text of made-up pages, with what a reader would take for their article written beside them."""

from __future__ import annotations

import pytest

from payfacts.llm.main_text import extract_main_text, main_text, main_text_report

LONG = "Long sentences make up the article, one after the other. " * 5

PAGES = [
    (None, ""),
    ("", ""),
    ("plain text &amp; no markup", "plain text & no markup"),
    ("<nav><a href=/>Home</a></nav><footer>end</footer>", ""),
    ("<article><h1>T</h1><p>a <b>b</b>\n c<br>d<p>e &lt;f&gt; &eacute;&#33;</article><footer>x</footer>", "T\na b c d\ne <f> é!"),
    ("<script>var t='</p><p>no</p>';</script><article><p>yes<!-- <p>no --></article>", "yes"),
    ("<article><header><h1>T</h1><p>by me</p></header><p>a</p><aside>b</aside></article>", "T\na"),
    ("<main><p>1 < 2 and</p><div class='ad-box'>buy</div><p title='>'>3</p><form>mail</form></main>", "1 < 2 and\n3"),
    ("<body class='has-sidebar'><div class=text><p>kept</p></div><div id=comments><p>first!</p></div>", "kept"),
    ("<article><p>cut off in a tag</p><p cla", "cut off in a tag"),
    ("</div></p><article><p>unopened</div></b> tags</article>", "unopened tags"),
    ("<form id=all><article><p>inside a form</p><input></article></form>", "inside a form"),
    ("<table><tr><td class=menu>m<td><p>cell</table>", "cell"),
]


@pytest.mark.parametrize(("source", "expected"), PAGES)
def test_single_pages(source, expected):
    assert main_text(source) == expected


def test_deep_and_long_pages():
    assert main_text("<div>" * 50_000 + "<p>deep" + "</section>" * 50_000) == "deep"
    assert main_text("<article>" + "<p>word word</p>" * 50_000).count("\n") == 49_999


def site_page(article, rail):
    return f"<div class='post-{len(article)} big'><p>{article}</p></div><div class=rail><p>{rail}</p></div>"


def test_pages_follow_their_host(spark):
    rows = [(i, f"http://user@A.example:80/{i}", site_page(LONG, "Short."), "x") for i in range(5)]
    rows.append((5, "http://a.example/short", site_page("Brief.", LONG), "x"))
    rows.append((6, "http://b.example/short", site_page("Brief.", LONG), "x"))
    rows.append((6, None, site_page("Brief.", LONG), None))
    rows.append((None, "not a url", None, None))
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    found = [(r.page_id, r.text) for r in extract_main_text(pages).collect()]
    expected = [(i, LONG.strip()) for i in range(5)] + [(5, "Brief."), (6, LONG.strip()), (6, LONG.strip()), (None, "")]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_empty_table_and_lengths(spark):
    schema = "page_id long, url string, html string"
    assert main_text_report(spark.createDataFrame([], schema)).collect() == []
    row = main_text_report(spark.createDataFrame([(1, None, "<p>😀é")], schema)).first()
    assert (row.text, row.n_chars) == ("😀é", 2)
