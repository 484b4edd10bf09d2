"""Main text of small pages written for the tests."""

from __future__ import annotations

import tracemalloc

import pytest
from pyspark.sql import functions as F

from courtside.llm.page_text import main_text, page_text

LONG = "This sentence belongs to the article and is long enough to stand out from menus and links around it."


def test_article_without_its_surroundings():
    page = f"""<html><head><title>T</title><style>p {{}}</style></head><body>
    <header><h1>Site name</h1></header><nav><ul><li><a href=/>Home</a><li><a href=/a>About</a></ul></nav>
    <div class="cookie-notice">We use cookies, and this notice is a long one that says so in many words indeed.</div>
    <article><header><h1>Head&shy;line &amp; more</h1></header><p>{LONG}<p>Short.</p><div class=ad>Buy</div>
    <p>{LONG}   with\n <b>bold</b><br>and a break</p><script>var x = "<p>no</p>";</script></article>
    <section id="comments"><p>{LONG}</p></section><footer>Imprint</footer></body></html>"""
    assert main_text(page).split("\n") == ["Head­line & more", LONG, "Short.", LONG + " with bold and a break"]


def test_plain_boxes_are_told_apart_by_their_ratio():
    links = "".join(f"<p><a href=/{i}>Link {i}</a></p>" for i in range(12))
    page = f"<body><div>{links}</div><div><p>{LONG}</p><p>Yes.</p><p>{LONG}</p></div></body>"
    assert main_text(page).split("\n") == [LONG, "Yes.", LONG]


@pytest.mark.parametrize("wrapper", ['div class="content has-sidebar"', 'div id="post-with-comments"', 'div class="sidebar-right"', "form"])
@pytest.mark.parametrize("tag", ["article", "div"])
def test_wrappers_do_not_remove_the_article(wrapper, tag):
    page = f"""<body><nav>Menu</nav><{wrapper}><{tag}>{f'<p>{LONG}</p>' * 6}</{tag}>
    <section id=comments><article>{f'<p>{LONG} No.</p>' * 4}</article></section></{wrapper.split()[0]}></body>"""
    assert main_text(page).split("\n") == [LONG] * 6


@pytest.mark.parametrize("outer", ["article", "main", "div"])
@pytest.mark.parametrize("inner", ["div", "section"])
def test_headline_and_short_closing_section_stay(outer, inner):
    long = f"<p>{LONG}</p>" * 3
    page = f"""<body><div>{'<p><a href=/>Link</a></p>' * 12}</div><{outer}><h1>Headline</h1><{inner}>{long}</{inner}><{inner}>{long}</{inner}>
    <div class=ad>Buy</div><{inner}><p>The end.</p></{inner}></{outer}></body>"""
    assert main_text(page).split("\n") == ["Headline", *[LONG] * 6, "The end."]


def test_wrapper_within_main():
    page = f'<main><h1>Site</h1><div class="sidebar-right"><article><h1>Headline</h1><div>{f"<p>{LONG}</p>" * 6}</div></article></div></main>'
    assert main_text(page).split("\n") == ["Headline", *[LONG] * 6]


def test_comments_stay_out_where_the_text_has_no_article_element():
    page = f"<body><div><p>{LONG}</p><p>{LONG}</p></div><section id=comments><article><p>{LONG} No.</p></article></section></body>"
    assert main_text(page).split("\n") == [LONG] * 2


def test_odd_pages(spark):
    pages = [None, "", "<nav>only a menu</nav>", "no tags at all", "<p>open <b>tags <i>everywhere", "</div></p>&lt;", "<p>" * 5000 + "deep"]
    rows = spark.createDataFrame([(i, p) for i, p in enumerate(pages)], "page_id int, html string")
    found = dict(rows.select("page_id", page_text(F.col("html"))).collect())
    assert [found[i] for i in range(len(pages))] == ["", "", "", "no tags at all", "open tags everywhere", "<", "deep"]


PASSAGE = "A passage of an article, long enough to be told from a menu or a list of links beside it."


def test_open_paragraphs_and_telling_names():
    assert main_text(f"<article><p class='share'>Share this<p>{PASSAGE}<p>{PASSAGE}</article>") == f"{PASSAGE}\n{PASSAGE}"
    page = (f"<article><h1>Prices</h1><p id='share-price'>{PASSAGE}</p><h2 id='comments-on-the-law'>The law</h2>"
            f"<div class='social-history'><p>{PASSAGE}</p></div><div class='comments-list'><p>{PASSAGE}</p></div></article>")
    assert main_text(page) == f"Prices\n{PASSAGE}\nThe law\n{PASSAGE}"


def test_unclosed_elements_take_little_memory():
    tracemalloc.start()
    assert main_text("<table><tr>" + "<td>cell" * 20_000).count("cell") > 19_000
    assert PASSAGE in main_text("<div>" * 20_000 + PASSAGE)
    assert tracemalloc.get_traced_memory()[1] < 50_000_000
    tracemalloc.stop()
