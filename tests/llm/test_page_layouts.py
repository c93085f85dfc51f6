"""Tests for the HTML extraction query on the sample pages and for its model on layouts unseen in training."""

import re
from html import unescape

import pytest

from riskloom.llm.html_extraction import train_content_model
from riskloom.llm.page_layouts import generate_labelled_pages
from riskloom.llm.queries import page_main_text, read_table

# Synthetic pages. LINES is the expected main text of every layout.
LINES = [
    "Harbour ferry returns",
    "The old ferry crossed the harbour again on Monday, two years after a storm tore it from its berth.",
    "Tickets cost the same as before, the operator said, and dogs & bicycles still travel free of charge.",
]
TITLE, FIRST, SECOND = (line.replace("&", "&amp;") for line in LINES)
USER_COMMENT = (
    "I have taken this ferry every day for twenty years and I must say that it was never this slow before. "
    * 3
)
MENU = '<ul><li><a href="/">Home</a><li><a href="/n">News</a><li><a href="/s">Sport</a></ul>'
LAYOUTS = [
    f"<header><h1>Daily Gull</h1><nav>{MENU}</nav></header><main><article><header><h1>{TITLE}</h1></header><p>{FIRST}"
    f'<aside><p>{USER_COMMENT}</p></aside><p>{SECOND}</article><section id="comments"><h2>Comments</h2>'
    f"{f'<article><p>{USER_COMMENT}</p></article>' * 40}</section></main><footer><p>{USER_COMMENT}</p></footer>",
    f'<div id="cookieConsent"><p>{USER_COMMENT}</p></div><div class="top">{MENU}</div><div class="layout with-sidebar">'
    f'<div class="c1"><h1>{TITLE}</h1><div class="txt"><p>{FIRST}</p><div class="advertisement">Buy boats now</div>'
    f'<p>{SECOND}</p></div></div><div class="sidebar"><h3>About</h3><p>{USER_COMMENT}</p></div></div>',
    f"<div>{MENU}</div><div><h1>{TITLE}</h1><p>{FIRST}</p><p>{SECOND}</p></div>"
    "<div>Daily Gull <a href=/i>Imprint</a></div>",
    f"<table><tr><td>{MENU}</td><td><h1>{TITLE}</h1><p>{FIRST}</p><p>{SECOND}</p></td></tr>"
    "<tr><td>Daily Gull, all rights reserved</td></tr></table>",
    f'<form id="aspnetForm"><nav>{MENU}</nav><div role="main"><h1>{TITLE}</h1><div>{FIRST}</div>'
    f'<div>{SECOND}</div></div><div role="contentinfo">Daily Gull</div></form>',
    f'<article><h1>{TITLE}</h1><p>{FIRST}<p>{SECOND}</p><form><p>{USER_COMMENT}<input></form><div class="user-comments">'
    f"<p>{USER_COMMENT}</p></div></article>",
    f'<div class="x1">{MENU}</div><div class="x2"><div class="x3"><h1>{TITLE}</h1><p>{FIRST}</p><p>{SECOND}</p></div>'
    f'<div class="x4">{f"<div><b>Ann</b><p>{USER_COMMENT}</p></div>" * 4}</div></div>',
    f'<div class="post"><h1>{TITLE}</h1>{FIRST}<br><br>{SECOND}</div><div class="footer">Daily Gull</div>',
]


@pytest.fixture(scope="module")
def model(spark, tables):
    return train_content_model(
        generate_labelled_pages(read_table(spark, tables, "pages"))
    )


@pytest.mark.parametrize("layout", range(len(LAYOUTS)))
def test_extracts_main_text_from_unseen_layouts(model, layout):
    (blocks,) = model.blocks(
        [f"<html><title>{TITLE} - Daily Gull</title><body>{LAYOUTS[layout]}"]
    ).to_pylist()
    assert [block["text"] for block in blocks if block["probability"] >= 0.5] == LINES


@pytest.mark.parametrize(
    "inserted, kept",
    [
        ("<ins class=adsbygoogle>ADVERT text here</ins>", []),
        (
            "<p>Boats leave <span class=advert>BUY NOW</span> every hour.</p>",
            ["Boats leave every hour."],
        ),
        (
            "<ul><li><a href=/a>Harbour report</a><li><a href=/b>Timetable</a></ul>",
            ["Harbour report", "Timetable"],
        ),
        (
            "<p>said <my-tag>Ann</my-tag> of <math><mi>x</mi><mo>=</mo><mn>2</mn></math></p>",
            ["said Ann of x=2"],
        ),
        (
            "<p><b class=first>B</b>oats, <a class=more href=/b>see</a> <i id=comment>here</i>.",
            ["Boats, see here."],
        ),
    ],
)
def test_keeps_content_and_drops_ads_between_paragraphs(model, inserted, kept):
    article = (
        f"<article><h1>{TITLE}</h1><p>{FIRST}</p>{inserted}<p>{SECOND}</p></article>"
    )
    (text,) = model.main_texts(
        [f"<html><body><nav>{MENU}</nav>{article}<footer>Daily Gull</footer>"]
    ).to_pylist()
    assert text.split("\n") == [*LINES[:2], *kept, LINES[2]]


@pytest.mark.parametrize("n_pages", [0, 2])
def test_query_handles_empty_table_and_null_pages(spark, tmp_path, n_pages):
    pages = spark.createDataFrame(
        [(None, None, None)] * n_pages, "page_id long, url string, html string"
    )
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    assert (
        page_main_text(spark, str(tmp_path)).collect()
        == [(None, None, "", 0)] * n_pages
    )


def test_query_extracts_article_text(spark, tables):
    expected = {}
    for page_id, url, html in read_table(spark, tables, "pages").collect():
        blocks = re.split(
            r"</?(?:p|h1)>", re.search(r"<article>(.*)</article>", html, re.DOTALL)[1]
        )
        lines = (
            " ".join(unescape(re.sub(r"<[^>]*>", "", block)).split())
            for block in blocks
        )
        text = "\n".join(filter(None, lines))
        expected[page_id] = (page_id, url, text, len(text))
    assert {
        row.page_id: tuple(row) for row in page_main_text(spark, tables).collect()
    } == expected
