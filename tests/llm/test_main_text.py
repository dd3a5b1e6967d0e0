"""Main text of made-up pages whose article is known."""

from __future__ import annotations

import random
import time

import pytest

from fraudscope.llm.main_text import extract_text, main_text

WORDS = "river stone, window letter garden, music paper silver morning, quiet village summer".split()

AROUND = [
    "<nav><ul><li><a href='/a'>Home</a><li><a href='/b'>News, sport</a></ul></nav>",
    "<header><h2>The Daily Page</h2><p>All the news, every day, for everyone who reads, and writes.</p></header>",
    "<div class='cookie-notice'><p>We use cookies, and partners do too, to show adverts, and more.</p></div>",
    "<div id=sidebarLeft><p>Sign up, log in, read more, and more, and so on, and on.</p></div>",
    "<section id='comments'><article><p>First! I read it all, twice, and liked it, mostly.</p></article></section>",
    "<form action=/s><label>Search, find</label><input name=q></form>",
    "<div><a href=/1>Ten things, you will not believe</a> <a href=/2>More, and more</a></div>",
    "<script>var x = '<p>no, no, no</p>';</script><style>p{margin:0}</style><!-- <p>old, text</p> -->",
    "<div role=complementary>Partner content, sponsored, by others, for you</div>",
]
HOLDERS = ["<article>{}</article>", "<main><div class='post has-sidebar'>{}</div></main>", "<div><div id=story>{}</div></div>",
           "<article><header></header><div class=body>{}</div></article>"]


@pytest.mark.parametrize("seed", range(40))
def test_article_is_found_among_other_parts(seed):
    rng = random.Random(seed)
    paragraphs = [" ".join(rng.choices(WORDS, k=rng.randint(15, 80))) for _ in range(rng.randint(2, 9))]
    marked = "".join(rng.choice(["<p>{}</p>", "<p>{}", "<p class=x><b>{}</b></p>\n", "<blockquote>{}</blockquote>"]).format(
        p.replace(" ", rng.choice([" ", "\n  ", "&#32;"]), 1)) for p in paragraphs)
    before, after = rng.sample(AROUND, 3), rng.sample(AROUND, 3)
    page = "<!DOCTYPE html><html><head><title>T</title></head><body>" + "".join(before) + rng.choice(HOLDERS).format(marked) + "".join(
        after) + rng.choice(["</body></html>", "", "<p"])
    assert extract_text(page) == "\n\n".join(paragraphs)


def test_markup_and_references():
    page = "<article><h1>A &amp; B</h1><p><b>One<br><p>t&eacute;xt &lt;p&gt; 1 < 2<ul><li>x<li>y</ul><table><tr><td>c<td>d</table></article>"
    assert extract_text(page) == "A & B\n\nOne\n\ntéxt <p> 1 < 2\n\nx\n\ny\n\nc\n\nd"


@pytest.mark.parametrize("page", ["", None, "<", "<p", "<nav>only a menu</nav>", "<script>unfinished", "</p></div>"])
def test_pages_without_text(page):
    assert extract_text(page) in ("", "<")


def test_odd_pages_take_time_in_proportion():
    start = time.monotonic()
    for part in ("<", "<p", '<a "', "<p>x", "<div>", "<li><ul>", "&amp;", "</p>", "<script>"):
        extract_text(part * 50_000)
    assert time.monotonic() - start < 20


def test_column_keeps_rows_and_order(spark):
    rows = [(1, "<p>a, b</p>", "kept"), (1, "<p>a, b</p>", "kept"), (2, None, "kept"), (3, "", None)]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    got = pages.select("page_id", main_text("html").alias("found"), "text").collect()
    assert sorted(tuple(r) for r in got if r.text) == [(1, "a, b", "kept"), (1, "a, b", "kept"), (2, "", "kept")]
    assert pages.where("false").select(main_text("html")).count() == 0
