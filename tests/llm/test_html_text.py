"""Tests for main-text extraction from HTML. The inline pages are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowtrail.llm.html_text import extract_page_text, main_text
from rowtrail.llm.queries import page_texts
from tests.llm.corpora import read_parquet_rows, table
from tests.support.compare import assert_same_rows

LONG_PARAGRAPH = "The tide came in slowly, covered the flats, and turned. Nobody, it seems, had noticed."
BODY = f"<p>{LONG_PARAGRAPH}</p><p>Yes.</p><h2>Later</h2><ul><li>one<li>two</ul><p>{LONG_PARAGRAPH}<p>{LONG_PARAGRAPH}"
EXPECTED_TEXT = f"Title\n{LONG_PARAGRAPH}\nYes.\nLater\none\ntwo\n{LONG_PARAGRAPH}\n{LONG_PARAGRAPH}"
MENU = "<ul>" + "<li><a href='/'>Section name</a></li>" * 30 + "</ul>"
HTML_FRAGMENTS = "<p> </p> <b> </b> <ul> <li> <td> <div> </div> <nav> <form> <main> <article> <h1> </html> <! < &# a".split()
COMMENTS = "<div><p>Nice one, thanks.</p></div>" * 3


@pytest.mark.parametrize(
    "page",
    [
        f"<div class=a1>{MENU}</div><div class=b2><h1>Title</h1><div class=c3>{BODY}</div></div><div>Buy now!</div>"
        f"<div class=d4>{COMMENTS}</div><div class=e5>© Nobody, 2020.</div>",
        f"<table><tr><td class=l>{MENU}<td class=m><h1>Title</h1>{BODY}<td class=r><p>Cheap, fast.</table>",
        f"<header><h1>Site</h1></header><div class=cookieBanner>{LONG_PARAGRAPH}</div><main><article>"
        f"<header><h1>Title</h1></header><div class=ad>{LONG_PARAGRAPH}</div><div class=body>{BODY}</div>"
        f"<footer>{LONG_PARAGRAPH}</footer><article>{BODY}</article></article>"
        f"<section id=comments>{BODY * 5}</section></main><aside>{BODY}</aside><form><p>{LONG_PARAGRAPH}</form>",
        f"<body class=sidebar><form><div class='page has-sidebar'><nav>{MENU}"
        f"<article class=tag-cookies><h1>Title</h1>{BODY}",
        f"<title>Site</title><h1>Title</h1>{BODY}<div><p>Imprint.</div><p hidden>{LONG_PARAGRAPH}<script>'</p>{LONG_PARAGRAPH}'</script>",
    ],
    ids=[
        "unnamed divs",
        "layout table",
        "declared furniture",
        "wrapped and unclosed",
        "bare body",
    ],
)
def test_extracts_article_across_layouts(page):
    assert extract_page_text(page) == EXPECTED_TEXT


ARTICLE = f"<h1>Title</h1>{BODY}"
FOOTER = "<p>Copyright, all rights kept.</p>"
PAGE_LAYOUTS = {
    "numbered classes": f"<div class=x1>{MENU}</div><div class=x2>{ARTICLE}</div><div class=x3>{FOOTER}</div>",
    "no names": f"<div><div><p>Accept?</div><div>{MENU}</div><div>{ARTICLE}</div><div>{FOOTER}</div></div>",
    "unnamed cells": f"<table><tr><td>{MENU}<p>About us.<td>{ARTICLE}<tr><td>Copyright, 2020.</table>",
    "unnamed comments": f"<div class=a>{ARTICLE}</div><div class=b>{f'<div><b>ann</b><p>{LONG_PARAGRAPH}</div>' * 40}</div>",
    "comments as articles": f"<article>{ARTICLE}</article><section>{f'<article>{BODY * 3}</article>' * 9}</section>",
    "teaser": f"<main><article>{ARTICLE}</article><article><h2>Other</h2><p>{LONG_PARAGRAPH}</article></main>",
    "header of main": f"<header><h1>Site</h1></header><main><header><h1>Title</h1></header>{BODY}</main>",
    "header of a post": f"<div class=post><header><h1>Title</h1></header><div>{BODY}</div></div>",
    "named header": f"<div><div class=entry-header><h1>Title</h1></div><div>{BODY}</div></div>",
    "headline outside": f"<div><h1>Title</h1><article>{BODY}</article>{FOOTER}</div>",
    "second-rank headline": f"<h1><a href=/>Site</a></h1><div><h2>Title</h2><div>{BODY}</div></div>",
    "site name": f"<div><div id=top><h1>Site</h1></div><div>{ARTICLE}</div><div>{FOOTER}</div></div>",
    "page in a form": f"<form><div>{MENU}</div><div>{ARTICLE}</div></form>",
    "layout class": f"<div class=content-sidebar-wrap><div>{ARTICLE}</div><div class=sidebar><p>{LONG_PARAGRAPH}</div></div>",
    "titled notice": f"<div class=consent><h1>Privacy</h1>{BODY * 3}</div><div>{ARTICLE}</div>",
    "inner adverts": f"<article>{ARTICLE}<div class=adslot>Buy now.</div><div aria-hidden=true>Close.</div></article>",
    "inner links": f"<article>{ARTICLE}{MENU}<div><h3>Read also</h3>{MENU}</div></article>",
}


@pytest.mark.parametrize("layout", PAGE_LAYOUTS)
def test_distinguishes_article_from_similar_boilerplate(layout):
    assert (
        extract_page_text(f"<title>Title - Site</title><body>{PAGE_LAYOUTS[layout]}")
        == EXPECTED_TEXT
    )


def test_keeps_lead_and_separately_wrapped_short_blocks():
    blocks = f"<div><p>{LONG_PARAGRAPH}</div><div><ul><li>one</ul></div><div><p>{LONG_PARAGRAPH}</div><section id=end><p>Bye</section>"
    assert (
        extract_page_text(f"<div><h1>Title</h1><p>Lead{blocks}</div>")
        == f"Title\nLead\n{LONG_PARAGRAPH}\none\n{LONG_PARAGRAPH}\nBye"
    )


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<p> a&amp;b \n&lt;i&gt;&nbsp;&#x1F600; un<b>bro</b>ken<br>next<!-- no --></p>",
            "a&b <i> 😀 unbroken\nnext",
        ),
        (f"<div>{LONG_PARAGRAPH}</div><article><p>Hi</p></article>", "Hi"),
        (
            "<article><p>See <a href=x>this</a>.<button>Share</button><span class=ad>Buy</span></article>",
            "See this.",
        ),
        (f"<nav>{MENU}</nav><footer>{LONG_PARAGRAPH}</footer>", ""),
        ("no markup", "no markup"),
        ("<div>" * 20_000 + "<b>" * 20_000 + "deep" + "</i>" * 20_000, "deep"),
        ("<![odd[ x ]]><p>&#" + "9" * 5000 + ";", "\ufffd"),
    ],
    ids=[
        "references",
        "one word",
        "inline furniture",
        "only furniture",
        "plain",
        "deep",
        "broken",
    ],
)
def test_blocks_are_decoded_and_trimmed(page, text):
    assert extract_page_text(page) == text


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=60))
def test_malformed_html_yields_trimmed_blocks(fragments):
    assert all(
        line and line == " ".join(line.split())
        for line in extract_page_text(" ".join(fragments)).splitlines()
    )


def test_extracts_article_element_text_from_stored_pages(spark, data_folder):
    def build_expected_row(page):
        blocks = re.split(
            "</?(?:h1|p|br)>",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        lines = (
            " ".join(html.unescape(re.sub("</?b>", "", block)).split())
            for block in blocks
        )
        text = "\n".join(filter(None, lines))
        return page["page_id"], page["url"], text, len(text)

    assert_same_rows(
        page_texts(spark, data_folder),
        map(build_expected_row, read_parquet_rows(data_folder, "pages")),
    )


def test_handles_null_empty_long_and_duplicate_pages(spark):
    pages = table(
        spark,
        "pages",
        [
            (None, None, None),
            (1, "", ""),
            (1, "", ""),
            (2, "u", f"<p>{LONG_PARAGRAPH}" * 10_000),
        ],
    )
    texts = pages.select("page_id", main_text("html").alias("text"))
    assert_same_rows(
        texts, [(None, ""), (1, ""), (1, ""), (2, "\n".join([LONG_PARAGRAPH] * 10_000))]
    )
    assert pages.limit(0).select(main_text("html")).count() == 0


def test_invalid_utf8_does_not_fail_job(spark):
    pages = spark.sql("SELECT string(X'3C703E636166E9') AS html")
    assert_same_rows(pages.select(main_text("html").alias("text")), [("caf\ufffd",)])
