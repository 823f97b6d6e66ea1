"""The main text of web pages on made-up pages: whole articles, and nothing around them."""

from __future__ import annotations

import pytest

from kinrate.llm.main_text import extract_main_text, main_text

LONG = "The river rose for three days before the bridge gave way to the water."
MORE = "Nobody was hurt, though two boats and a mill were lost further down."

# (made-up page, its article)
PAGES = {
    "tags": (f"<html><head><title>T</title><script>var a='</p>'</script></head><body><header><h1>Daily</h1></header>"
             f"<nav><a href=/>Home</a><a href=/a>News</a></nav><article><header><h1>Flood</h1></header><p>{LONG}</p>"
             f"<p>{MORE}</p></article><aside><p>{MORE} {LONG}</p></aside><footer>&copy; Daily</footer></body></html>",
             f"Flood {LONG} {MORE}"),
    "class names": (f"<body class='has-sidebar'><div class='site-header'>Daily</div><div class='cookieNotice'>{MORE}</div>"
                    f"<div class=post><h1>Flood</h1><p>{LONG}</p><p>{MORE}</p></div><div id=comments><p>{LONG}</p>"
                    f"<p>{LONG} {MORE} {LONG}</p></div><div role=complementary>{LONG}</div>", f"Flood {LONG} {MORE}"),
    "density alone": (f"<body><div><a href=1>Home</a> <a href=2>News</a> <a href=3>Sport</a></div><div><div><p>{LONG}</p>"
                      f"<p>{MORE}</p><p>{LONG}</p></div></div><div><ul><li><a href=4>About</a><li><a href=5>Jobs</a>"
                      f"<li><a href=6>Terms</a></ul></div>", f"{LONG} {MORE} {LONG}"),
    "two sections": (f"<body><main><section><p>{LONG} {LONG}</p></section><section><p>{MORE}</p></section></main>",
                     f"{LONG} {LONG} {MORE}"),
    "open tags": (f"<article><p><b>{LONG}<br><p>{MORE}<ul><li>one<li>two</ul></article>", f"{LONG} {MORE} one two"),
    "white space": ("<p>a&nbsp;&amp;\n\n b</p><p>c<em>d</em> &lt;e&gt;<!-- f --></p><form>g</form>", "a & b cd <e>"),
    "hidden": (f"<p>{LONG}</p><div hidden>x</div><p style='display: none'>y</p>", LONG),
    "no tags": ("only  text", "only text"),
    "bare signs": ("a < b & c", "a < b & c"),
    "no article": ("<body><nav><a href=/>Home</a></nav><script>1</script></body>", ""),
}


@pytest.mark.parametrize("name", sorted(PAGES))
def test_whole_article_and_nothing_else(name):
    page, article = PAGES[name]
    assert main_text(page) == article


def test_deep_and_long_pages():
    assert main_text("<div>" * 50_000 + "deep") == "deep"
    text = " ".join([LONG] * 20_000)
    assert main_text(f"<nav>x</nav><p>{text}</p>") == text


def test_table_of_pages(spark):
    rows = [(1, None, "old", 1.0), (1, "<p>a</p>", "old", None), (1, "<p>a</p>", None, None), (None, "", "old", None)]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string, n_chars double")
    out = extract_main_text(pages)
    assert out.columns == pages.columns
    assert sorted(r.text for r in out.collect()) == ["", "", "a", "a"]
    assert extract_main_text(pages.limit(0)).collect() == []
