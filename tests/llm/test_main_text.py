"""Main texts of invented pages with known articles, and of marked pages with the marks removed."""

from __future__ import annotations

import html
import re

import pytest
from pyspark.sql import functions as F

from shoplens.llm import main_text
from tests.conftest import data_root

# An invented page around an article, with all that must go.
PAGE = """<!DOCTYPE html><html><head><title>Site</title><style>p{{}}</style></head><body class="page sidebar-left">
<header><h1>Site name</h1></header><nav><ul><li><a href="/a">Home</a><li><a href="/b">More</a></ul></nav>
<div class="cookie-notice"><p>We store things, do you agree to that?</p><div><button>Yes</button></div></div>
<{tag}><header><h2>A fine  title</h2></header><script>if (a < b) {{ track("</p>") }}</script>
<p>First &amp;amp; best <i>wor</i>ds of the text<br>go on &eacute; here &lt;now&gt;
<p>Then <a href="x>y">a link</a> and more words.<div class="ad ad-wide">Buy <div>this</div> now and here!</div>
<ul><li>one point<li>two points</ul><table><tr><td>cell<td>next</table></{tag}>
<aside>Other things to read on this site today</aside><form><p>Write to us</p><input></form>
<section id="comments"><article class="comment"><p>I liked this article a lot, thank you!</p></article></section>
<footer>All rights kept &copy; by us</footer></body></html>"""
TEXT = "A fine title|First &amp; best words of the text go on é here <now>|Then a link and more words.|one point|two points|cell|next"


@pytest.fixture(scope="module")
def stored_pages(spark):
    return spark.read.parquet(f"{data_root()}/sf0.01/pages.parquet")


@pytest.fixture(scope="module")
def weights(stored_pages):
    return main_text.fit(stored_pages, train_pages=100)


@pytest.mark.parametrize("tag", ["article", "main", 'div class="content"'])
def test_everything_beside_the_article_goes(weights, tag):
    page = PAGE.format(tag=tag).replace('</div class="content">', "</div>")
    if tag.startswith("div"):
        page = page.replace("<header><h2>", "<h2>").replace("</h2></header>", "</h2>")
    assert weights.main_text(page) == TEXT.replace("|", "\n\n")


def test_articles_are_found_without_their_marks(spark, stored_pages, weights):
    """The stored pages mark their article; the text must be the same when they don't."""

    def marked(page: str) -> str:
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1].replace("<br>", " ")
        blocks = re.split("</?(?:p|h1)>", re.sub("</?b>", "", article))
        return "\n\n".join(" ".join(html.unescape(b).split()) for b in blocks if b.strip())

    expected = {r.page_id: marked(r.html) for r in stored_pages.collect()}
    plain = stored_pages.withColumn("html", F.regexp_replace("html", "(</?)article>", "$1div>"))
    for pages in (stored_pages, plain):
        found = main_text.main_texts(pages, weights).collect()
        assert {r.page_id: r.text for r in found} == expected
        assert all(r.n_chars == len(r.text) for r in found)


def test_odd_pages_and_empty_table(spark, weights):
    texts = {
        None: "",
        "": "",
        "<nav>Home</nav>": "",
        "no markup at all": "no markup at all",
        "<p>left <!-- open": "left",
        "<p>a < b &amp; c</p></div></div>": "a < b & c",
        '<div class="ad">open <article><p>text that counts</p></article>': "text that counts",
        "<div>" * 20_000 + "deep words" + "<p>more words" * 5_000: "\n\n".join(["deep words"] + ["more words"] * 5_000),
    }
    rows = [(2**60 + 1 if i else None, None, page, "x") for i, page in enumerate(texts)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, text string").coalesce(1)
    found = main_text.main_texts(pages, weights).collect()
    assert [(r.page_id, r.text) for r in found] == [(row[0], text) for row, text in zip(rows, texts.values())]
    nothing = pages.limit(0)
    assert main_text.main_texts(nothing, main_text.fit(nothing)).count() == 0


def test_best_run_is_the_highest_sum():
    scores = [1.0, -2.0, 3.0, -1.0, 2.0, -5.0, 4.0 - 0.5]
    runs = {(i, j): sum(scores[i:j]) for i in range(7) for j in range(i + 1, 8)}
    assert main_text.best_run(scores) == max(runs, key=runs.get)
    assert main_text.best_run([-1.0, 0.0]) == (0, 0)
