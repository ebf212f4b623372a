"""Tests for main text extraction from synthetic HTML pages, some intentionally malformed."""

import pytest

from tests.builders import make_df
from tests.llm.corpora import corpus, generate_random_texts, prose, rows_match
from waymark.llm.html_extraction import extract_main_text, extract_page_text

ONE, TWO, THREE, NOISE = (
    prose(seed, 40).replace(" the ", ", the ") for seed in range(4)
)
BODY = f"<h1>Title</h1><p>{ONE}</p><p>Short.</p><p>{TWO}</p>"
LINKS = "<ul>" + f"<li><a href='/x'>{NOISE}</a>" * 9 + "</ul>"
BOILERPLATE_SNIPPETS = [
    f"<div class='site-header'><h1>Site</h1><p>{NOISE}</p></div>",
    f"<nav>{NOISE}</nav><aside><p>{NOISE}</p></aside><footer><p>{NOISE}</footer>",
    f"<div>{LINKS}</div>",
    f"<div class='cookie-notice'><p>{NOISE}</p></div><div id=ad_top>{NOISE}</div>",
    "<section id='comments'>"
    + f"<article><p>{NOISE}</p></article>" * 20
    + "</section>",
    f"<div role=navigation>{NOISE}</div><p hidden>{NOISE}</p><p style='display: none'>{NOISE}</p>",
    "<form><label>Your address, please</label><input name=a><button>Send</button></form>",
    f'<script>var t = "</p><p>{NOISE}";</script><STYLE>p {{}}</STYLE><!-- <p>{NOISE} -->',
]


@pytest.mark.parametrize(
    "container", ["article", "main", "div class='post-content'", "div", "section"]
)
@pytest.mark.parametrize(
    "other", BOILERPLATE_SNIPPETS, ids=range(len(BOILERPLATE_SNIPPETS))
)
def test_removes_boilerplate_around_and_inside_article(container, other):
    page = f"<html><head><title>T</title></head><body>{other}<{container}>{BODY}{other}</{container.split()[0]}>{other}"
    assert extract_page_text(page) == f"Title\n{ONE}\nShort.\n{TWO}"


@pytest.mark.parametrize(
    "page, blocks",
    [
        (
            f"<div><div>Today only</div><div>{BODY}</div><div>All rights</div></div>",
            ["Title", ONE, "Short.", TWO],
        ),
        (
            f"<div><h1>T</h1><div><p>{ONE}<p>{TWO}</div><div><p>{THREE}</div><p>End.</div>",
            ["T", ONE, TWO, THREE, "End."],
        ),
        (f"<header><h1>Site</h1><p>{NOISE}</p></header><div><p>{ONE}</div>", [ONE]),
        (
            f"<article><header><h1>T</h1></header><div><div><p>{ONE}</div></div><p>End.</article>",
            ["T", ONE, "End."],
        ),
        (f"<table><tr><td>{LINKS}<td>{ONE}<br><br>{TWO}</table>", [ONE, TWO]),
        (
            f"<form><div class='has-sidebar'>{BODY}</div></form>",
            ["Title", ONE, "Short.", TWO],
        ),
        (
            f"<article><p>{ONE}<ul><li>a<li>b</ul><blockquote>c</blockquote><table><tr><td>d<td>e",
            [ONE, *"abcde"],
        ),
        (
            "<p> a \n\t<b>b</b>c <a href='>'>d</a> &lt;i&gt; &amp;amp; &#233;&#x1F389; 1 < 2",
            ["a bc d <i> &amp; é🎉 1 < 2"],
        ),
        (f"<article><p><b>{ONE}<br><p>{TWO}</i></div><p cla", [ONE, TWO]),
        (
            f"<div class=content-sidebar-wrap><main><p>{ONE}</main><div class=sidebar><p>{NOISE}",
            [ONE],
        ),
        (
            f"<main><div class=a><p>{ONE}<p>{TWO}</div><div class=b>"
            + f"<div><p>{NOISE}</div>" * 3,
            [ONE, TWO],
        ),
        (
            f"<article><p>{ONE}</p><article><p>{NOISE}<p>{NOISE}</article></article><article><p>{NOISE}",
            [ONE],
        ),
        (
            f"<main><article><p>{ONE}<p>{TWO}</article>"
            + f"<article><p>{NOISE}</article>" * 30,
            [ONE, TWO],
        ),
        ("plain text", ["plain text"]),
        ("<p>&#" + "9" * 5000 + "; &#" + "0" * 5000 + "65;", ["\ufffd A"]),
        (LINKS, []),
    ],
    ids=range(16),
)
def test_extracts_expected_text_blocks(page, blocks):
    assert extract_page_text(page) == "\n".join(blocks)


@pytest.mark.parametrize(
    "unit", ["<div>", "<b>", "</i>", "<", "<a x='", "<!--", "<li><ul>", "<a ='"]
)
def test_parses_pathological_markup_in_linear_time(unit):
    assert extract_page_text(
        f"<article><p>{ONE}</p></article>" + unit * 100_000
    ).startswith(ONE)


def test_random_markup_yields_trimmed_nonempty_blocks():
    fragments = (
        "<p>|</p>|<div>|</div>|<a href=x>|<li>|<td>|<br/>|<nav>|<head>|<|>|a,| ".split(
            "|"
        )
    )
    for page in generate_random_texts(fragments, 3000, 14):
        assert all(
            block == " ".join(block.split()) != ""
            for block in extract_page_text(page).splitlines()
        )


def test_handles_edge_case_rows_and_long_page(spark):
    schema = "page_id bigint, html string, text string"
    rows = [
        (1, None),
        (2, ""),
        (None, "<p>🎉</p>"),
        (None, "<p>🎉</p>"),
        (3, f"<p>{ONE}</p>" * 20_000),
    ]
    extracted = (
        extract_main_text(corpus(spark, rows, schema))
        .select("page_id", "text", "n_chars", "size")
        .collect()
    )
    long_text = "\n".join([ONE] * 20_000)
    expected = [
        (1, "", 0),
        (2, "", 0),
        (None, "🎉", 1),
        (None, "🎉", 1),
        (3, long_text, len(long_text)),
    ]
    assert rows_match(extracted, [(*row, "mine") for row in expected])
    assert extract_main_text(make_df(spark, schema, [])).isEmpty()
