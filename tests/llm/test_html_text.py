from __future__ import annotations

import re

import pytest

from salescast.llm.html_text import extract_text, main_text

LONG = "The council met on Monday and agreed on a plan for the old harbour, with two votes against it."
MENU = "<nav><ul>" + "".join(f"<li><a href='/{i}'>Section {i}</a></li>" for i in range(9)) + "</ul></nav>"

# Made up for the test: small pages, some with broken markup.
PAGES = {
    f"<html><head><title>T</title></head><body>{MENU}<article><h1>News</h1><p>{LONG}</p></article>"
    "<footer>Imprint and more text</footer></body></html>": f"News {LONG}",
    f"<body><div class='ad'>Buy now, only today, for everyone</div><div><p>{LONG}<p><b>Then &amp; now"
    f"<br>they\n  left.<p>{LONG}</div>": f"{LONG} Then & now they left. {LONG}",
    f"<article><p>{LONG}</p><script>var t='</p><p>no</p>';</script><!-- <p>no</p> --><p>a<i>b</i>c</p>"
    f"<form><input>Your name</form></article><div id=comments><p>{LONG}</p></div>": f"{LONG} abc",
    f"<div><aside><p>{LONG}</p></aside><main><header><h1>Top</h1></header><p>{LONG}</p></main></div>":
        f"Top {LONG}",
    f"<div role='navigation'>x</div>{LONG}": LONG,
    "": "", "<": "<", "<p></p>": "", "&lt;b&gt; &eacute;&#x41;": "<b> éA",
}


@pytest.mark.parametrize("page", PAGES)
def test_main_text(page):
    assert main_text(page) == PAGES[page]


PART = f"<p>{LONG}</p>" * 5
SHORT = "<p>Nobody spoke against it.</p><p>The vote is on Friday.</p>"
LINKS = "<ul>" + "".join(f"<li><a href='/{i}'>Another story {i}</a></li>" for i in range(9)) + "</ul>"


def words(markup: str) -> str:
    return " ".join(re.sub("<[^>]*>", " ", markup).split())


@pytest.mark.parametrize("kind", ["section", "div"])
@pytest.mark.parametrize("second", [PART, f"<p>{LONG}</p>" * 2])
def test_articles_of_several_parts_are_whole(kind, second):
    parts = f"<{kind}>{PART}</{kind}><{kind}>{second}</{kind}>"
    for page in (f"<article>{parts}</article>", f"<div>{parts}</div>"):
        assert main_text(f"<body>{MENU}{page}{LINKS}</body>") == words(parts)


def test_short_parts_and_headings_beside_the_text():
    page = f"<main><h1>Harbour</h1><div>{PART}</div><section>{SHORT}</section>{LINKS}</main>"
    assert main_text(page) == words(f"Harbour {PART} {SHORT}")
    assert main_text(f"<div><div><h1>Harbour</h1></div><div>{PART}</div></div>{LINKS}") == words(
        f"Harbour {PART}")


@pytest.mark.parametrize("name", [
    "content no-sidebar", "has-sidebar", "post with-comments", "sidebar-layout", "widget", "menu-open"])
def test_wrappers_named_like_skipped_parts(name):
    advert = "<div class='ad-top'>Buy now, only today, for everyone</div>"
    for inner in (PART, f"<article>{PART}</article>", f"<main>{PART}</main>"):
        assert main_text(f"<div class='{name}'>{advert}{inner}</div>") == words(PART)
    assert main_text(f"<main><div id='{name}'>{PART}</div></main>") == words(PART)
    assert main_text(f"<form>{PART}</form>") == words(PART)


def test_long_comments_beside_an_article_are_skipped():
    page = f"<main><article><p>{LONG}</p></article><div id='comments'>{PART}</div></main>"
    assert main_text(page) == LONG


@pytest.mark.parametrize("extra", [
    "<svg/>", "<svg class='i'/>", "<svg viewBox=\"0 0 9 9\" />", "<svg><path d='M0'/></svg>",
    "<svg class='a/b'><text>Up</text></svg>", "<script src='x'/></script>"])
def test_icons_and_scripts_end_where_they_should(extra):
    assert main_text(f"<body><header>{extra}</header><article><h1>Top{extra}</h1>{PART}</article>") == (
        words(f"Top {PART}"))


@pytest.mark.parametrize("tag", ["style-box", "script-note", "svg-frame", "template-part"])
def test_custom_tags_are_no_scripts(tag):
    assert main_text(f"<article><{tag}><p>{LONG}</p></{tag}>{PART}</article>") == words(
        f"{LONG} {PART}")


@pytest.mark.parametrize("name, stays", [
    ("related-work", True), ("social-policy", True), ("share-of-votes", True), ("notice-period", True),
    ("related", False), ("related-posts", False), ("share-buttons", False), ("ad-top", False),
    ("social_media_links", False), ("comments-area", False), ("newsletter-form box", False)])
def test_chapters_named_like_extras(name, stays):
    chapter = f"<section class='{name}'><h2>More</h2><p>{LONG}</p></section>"
    expected = f"{PART} {chapter}" if stays else PART
    assert main_text(f"<article>{PART}{chapter}</article>") == words(expected)


def test_odd_rows(spark):
    deep = "<div>" * 3000 + LONG + "</div>" * 2999
    pages = spark.createDataFrame(
        [(1, None, "m"), (1, "", "m"), (None, deep, "m"), (2, f"<p>{LONG * 3000}", None)],
        "page_id long, html string, main_text string")
    found = sorted(r.main_text for r in extract_text(pages).select("main_text").collect())
    assert found == ["", "", LONG, LONG * 3000]
    assert extract_text(pages.limit(0)).count() == 0
