from __future__ import annotations

import pytest

from rentwise.llm.html_text import extract_main_text, host_templates, main_text, page_tokens

from .conftest import prose


@pytest.mark.parametrize("page, text", [
    (None, ""),
    ("", ""),
    ("plain words", "plain words"),
    ("<p>a&amp;b <b>c</b>d<br>e<p>f", "a&b cd e f"),
    ("<article><h1>T</h1><p>x<script>'</p>'</script>y<!-- no --></p></article><footer>z</footer>", "T xy"),
    ("<body><nav>menu</nav><main><form>find</form>text<div class='reader-comments'>wow</div></main>", "text"),
    ("<article>1 < 2 <i title='>'>yes</i>", "1 < 2 yes"),
    ("<div class='content has-sidebar'><article>text</article><div class=sidebar>more</div></div>", "text"),
    ("<body><form><div>all of the text</div><div class=share>send</div></form>", "all of the text"),
    ("<article>text</article><div class=comments>a lot more to say</div>", "text"),
    ("<article><header><h1>Title</h1><nav>menu</nav></header><p>x</p></article><header>site</header>", "Title x"),
    ("<article>one <div class='related-research'>two</div><p>three and a few more</article>", "one two three and a few more"),
    ("<article>one</article><aside>ad</aside><article>two", "one two"),
])
def test_single_pages(page, text):
    assert main_text(page, None) == text


def site(host, i, body):
    """A page whose article sits in a plain division, beside changing and constant boilerplate."""
    return (f"https://{host}/{i}", f"<html><body><div class='top'>Welcome to all of our many readers here</div><div class='teasers'>"
            f"<a href='/'>{prose(i, 50)}</a></div><div class='text'><p>{body}</p></div><div class='end'>{prose(500 + i, 3)}</div></body>")


def test_articles_are_found_by_what_pages_share(spark):
    bodies = [prose(1000 + i, 30 + i) for i in range(12)]
    rows = [(i, *site("news.example", i, body), "extra") for i, body in enumerate(bodies)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    got = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    assert got == dict(enumerate(bodies))


def test_titles_and_introductions_belong_to_the_article(spark):
    parts = [(f"Title {prose(i, 2)}", prose(100 + i, 8), prose(200 + i, 60)) for i in range(6)]
    rows = [(i, f"http://blog.example/{i}", f"<body><div class=top>Welcome to all readers</div><div id=content><h1>{title}</h1>"
             f"<div class=intro>{intro}</div><div class=text>{text}</div><div class=rules>Be kind to others</div></div>")
            for i, (title, intro, text) in enumerate(parts)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.page_id: r.text for r in extract_main_text(pages).collect()} == {i: " ".join(p) for i, p in enumerate(parts)}


def test_templates_per_host(spark):
    rows = [(*site("a.example", i, prose(i, 40)),) for i in range(5)] + [(*site("b.example", 1, "x"),)]
    pages = spark.createDataFrame(rows, "url string, html string").selectExpr("split(url, '/')[2] as host", "html")
    found = host_templates(page_tokens(pages)).collect()
    assert [(r.host, r.slot, r.beside, len(r.template)) for r in found] == [("a.example", "/body/div.text", None, 1)]


def test_constant_text_is_template_only_if_it_goes_with_an_element(spark):
    quote = "A passage that most of the articles quote word for word"
    bodies = [(prose(i, 40), quote if i % 4 else prose(300 + i, 9)) for i in range(12)]
    rows = [(i, f"http://plain.example/{i}", f"<body><div id=text><p>Read this first</p><p>{first}</p><p>{second}</p>"
             + ("<div class=box><p>Prices are in dollars</p></div>" if i % 3 else "") + "</div></body>")
            for i, (first, second) in enumerate(bodies)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.page_id: r.text for r in extract_main_text(pages).collect()} == {i: " ".join(b) for i, b in enumerate(bodies)}


def test_equal_pages_without_any_change_are_read_whole(spark):
    pages = spark.createDataFrame([(i, "http://one.example/", "<body><p>all</p><div>the same</div>") for i in range(4)],
                                  "page_id long, url string, html string")
    assert [r.text for r in extract_main_text(pages).collect()] == ["all the same"] * 4


def test_odd_rows(spark):
    copy = "<article>same text</article>"
    rows = [(1, None, None), (2, "", ""), (3, "no url", copy), (None, "http://h/x", copy)] + [(4, "http://h/y", copy)] * 5
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = sorted(((r.page_id or 0, r.text) for r in extract_main_text(pages).collect()))
    assert got == [(0, "same text"), (1, ""), (2, ""), (3, "same text")] + [(4, "same text")] * 5
    assert extract_main_text(pages.limit(0)).count() == 0
